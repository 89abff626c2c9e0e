"""Sink that posts rows to an HTTP receiver."""

import logging
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.folders import scratch
from weirline.functions.json import encode_object
from weirline.web.options import HttpOptions
from weirline.web.transport import (
    NetworkTransport,
    Request,
    SpoolTransport,
    Transport,
    TransportError,
)

log = logging.getLogger(__name__)


class HttpSink:
    """Sends one POST per row as a JSON object. Rows are repartitioned evenly across parallel tasks.

    Delivery is at-least-once: a request without a 2xx response fails its task, and Spark retries the whole
    partition. Receivers should upsert by key.
    """

    def __init__(self, options: Mapping[str, str], transport: Transport | None = None):
        self.options = HttpOptions.for_sink(options)
        self.transport = transport or NetworkTransport()

    def post(self, df: DataFrame) -> int:
        """Post every row and return the row count. Unsupported column types fail before any request is sent."""
        options, transport = self.options, self.transport
        (url,) = options.urls

        def post_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with transport:
                for batch in batches:
                    for payload in batch.column("payload").to_pylist():
                        response = transport.send(
                            Request(
                                "POST", url, options.headers, payload, options.timeout
                            )
                        )
                        if not 200 <= response.status < 300:
                            raise TransportError(
                                f"the receiver answered with status {response.status}"
                            )
                    yield pa.record_batch({"posted": [batch.num_rows]})

        num_partitions = (
            options.parallelism or df.sparkSession.sparkContext.defaultParallelism
        )
        payloads_df = df.select(encode_object(df.schema).alias("payload")).repartition(
            num_partitions
        )
        return (
            payloads_df.mapInArrow(post_partition, "posted BIGINT")
            .agg(F.sum("posted"))
            .first()[0]
            or 0
        )

    def post_batch(self, df: DataFrame, batch_id: int) -> None:
        """Post a streaming micro-batch. Wraps ``post`` with the ``foreachBatch`` signature."""
        log.info("posted %d rows of batch %d", self.post(df), batch_id)


class StubReceiver:
    """Provides sink options and a transport that capture a job's requests in shared scratch space for inspection."""

    options = {"url": "receiver.invalid/input", "type": "POST", "format": "json"}

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.transport = SpoolTransport(scratch(spark, "receiver").path)

    def sink(self) -> HttpSink:
        return HttpSink(self.options, self.transport)

    def received(self) -> DataFrame:
        """Return one ``payload`` row per request received so far, including duplicate deliveries."""
        return self._spark.read.text(self.transport.folder, lineSep="\n").toDF(
            "payload"
        )
