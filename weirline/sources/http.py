"""Source that polls HTTP endpoints."""

import math
import time
from collections import Counter
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import islice
from queue import SimpleQueue

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from weirline.operators.decode import decode_valid_rows
from weirline.session import get_shuffle_partitions
from weirline.sinks.tables import BatchTable
from weirline.sources.tables import SCHEMAS
from weirline.streaming.job import JobFolders, StreamJob
from weirline.web.options import HttpOptions
from weirline.web.transport import NetworkTransport, Request, Transport, TransportError

RESPONSE_SCHEMA = f"{SCHEMAS['spend_polls']}, poll_no BIGINT"

# Number of hash buckets for endpoints. Each micro-batch emits one numbered rate-source row (tick) per bucket.
_LANES = 4096
_POLLS_PER_TICK = 1 << 24
_ROWS_PER_ARROW_BATCH = 2048


def _poll(
    endpoints: list[dict],
    options: HttpOptions,
    transport: Transport,
    poll_counts: Counter,
) -> Iterator[tuple]:
    """Poll endpoints concurrently, running each endpoint's polls sequentially from ``first`` to ``last``."""
    completed: SimpleQueue[Future] = SimpleQueue()

    def send_request(endpoint: dict, poll_no: int, not_before: float) -> tuple:
        if (delay := not_before - time.monotonic()) > 0:
            time.sleep(delay)
        url = endpoint["url"]
        body = endpoint["request_body"]
        try:
            request = Request(
                options.method, url, options.headers, body, options.timeout, poll_no
            )
            result = (*transport.send(request), None)
        except TransportError as error:
            result = (None, None, str(error))
        return (
            endpoint,
            datetime.now(UTC).replace(tzinfo=None),
            url,
            options.method,
            body,
            *result,
            poll_no,
        )

    with ThreadPoolExecutor(options.connections) as pool:

        def submit_poll(endpoint: dict, poll_no: int, not_before: float = 0) -> bool:
            if poll_no <= endpoint["last"]:
                pool.submit(
                    send_request, endpoint, poll_no, not_before
                ).add_done_callback(completed.put)
            return poll_no <= endpoint["last"]

        in_flight = sum(
            submit_poll(endpoint, endpoint["first"]) for endpoint in endpoints
        )
        while in_flight:
            endpoint, *response = completed.get().result()
            poll_counts[endpoint["tick"]] += 1
            if poll_counts[endpoint["tick"]] >= _POLLS_PER_TICK:
                raise ValueError(
                    "too many polls in one batch to number them: lower polls_per_batch"
                )
            in_flight -= not submit_poll(
                endpoint, response[-1] + 1, time.monotonic() + options.pause
            )
            yield endpoint["tick"] * _POLLS_PER_TICK + poll_counts[
                endpoint["tick"]
            ], *response


class HttpSource:
    """Polls any number of endpoints from the executors, producing one ``RESPONSE_SCHEMA`` row per request.

    A failed request produces a row with an ``error`` and a null status, and polling continues. Endpoints are
    distributed across the cluster, but each one is polled sequentially, so its responses stay in order.

    Polls are not replayable, so responses are always landed in a table before any downstream processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        transport: Transport | None = None,
    ):
        self.spark = spark
        self.options = HttpOptions.for_source(options)
        self.transport = transport or NetworkTransport()
        self.endpoints = self._list_endpoints()

    def _list_endpoints(self) -> DataFrame:
        options = self.options
        if options.endpoints:
            df = self.spark.read.parquet(options.endpoints)
        else:
            df = self.spark.range(1, numPartitions=1).select(
                explode(lit(list(options.urls))).alias("url")
            )
        body = df["request_body"] if "request_body" in df.columns else lit(options.body)
        polls = df["polls"] if "polls" in df.columns else lit(options.polls)
        post_body = when(lit(options.method == "POST"), body)
        return df.select(
            "url",
            post_body.cast("string").alias("request_body"),
            polls.cast("bigint").alias("polls"),
        )

    def _stream(self) -> DataFrame:
        options, transport = self.options, self.transport
        arrow_schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

        def poll_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            poll_counts = Counter()
            with transport:
                for batch in batches:
                    responses = _poll(
                        batch.to_pylist(), options, transport, poll_counts
                    )
                    while chunk := list(islice(responses, _ROWS_PER_ARROW_BATCH)):
                        yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=_LANES, numPartitions=1)
            .load()
        )
        poll_offset_expr = f"value div {_LANES} * {options.polls_per_batch}"
        polls_df = ticks_df.join(
            self.endpoints,
            expr(f"value % {_LANES} = pmod(xxhash64(url, request_body), {_LANES})"),
        )
        return (
            polls_df.selectExpr(
                "value AS tick",
                "url",
                "request_body",
                f"{poll_offset_expr} + 1 AS first",
                f"least({poll_offset_expr} + {options.polls_per_batch}, polls) AS last",
            )
            .repartition(min(_LANES, get_shuffle_partitions(self.spark)), "tick")
            .mapInArrow(poll_partition, RESPONSE_SCHEMA)
        )

    def landing_job(self, folders: JobFolders) -> StreamJob:
        """Build a job that polls the endpoints and appends raw responses to the landing table in its output folder."""
        landing_table = BatchTable(self.spark, folders.output)
        return StreamJob(
            self._stream(), landing_table.append, landing_table.read, folders
        )

    def land_all(self, folders: JobFolders) -> DataFrame:
        """Poll until every endpoint reaches its ``polls`` limit, then return the landed responses."""
        max_polls, num_unbounded = self.endpoints.agg(
            F.max("polls"), count_if(col("polls").isNull())
        ).first()
        if num_unbounded:
            raise ValueError("polling would never end: give the option polls")
        job = self.landing_job(folders)
        last_batch_id = max(
            math.ceil((max_polls or 0) / self.options.polls_per_batch) - 1, 0
        )
        while not BatchTable(self.spark, folders.output).has(last_batch_id):
            job.catch_up()
        return job.result()

    def read_typed(self, schema: StructType, folders: JobFolders) -> DataFrame:
        """Run ``land_all`` and add the columns decoded with ``schema``, dropping responses that fail to decode."""
        return decode_valid_rows(self.land_all(folders), "body", schema)
