"""Utilities for reading documents, processing them in size-limited batches and materialising intermediate tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from weirline.folders import ManagedFolder, materialize, scratch
from weirline.session import default_settings, get_shuffle_partitions
from weirline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}

IDENTITY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
MAX_BATCH_BYTES = 2 << 20
_SMALL_TABLE_BYTES = 24 << 20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held in memory twice: off-heap in the executor and again in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A row may hold an entire document or filter shard, so the default of 4,096 rows could load a whole file.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a composite key for identifying and sorting documents, even when IDs are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across cores, since it may be a single row group. Return larger tables unchanged."""
    spark = df.sparkSession
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _SMALL_TABLE_BYTES
    ):
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    return spread(docs_df).select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def split_batch(
    batch: pa.RecordBatch, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices of at most ``limit`` bytes of text, plus one document."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches limited by ``text`` size. It must return a dict of the columns in ``schema``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, limit):
                yield pa.record_batch(func(chunk))

    return df.mapInArrow(process_partition, schema)


def store(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Upstream shuffle files are cleaned up immediately."""
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, folder)


class Workspace:
    """Context manager that stores temporary tables and cleans them up on exit."""

    def __init__(self) -> None:
        self._cleanup = ExitStack()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    def _folder(self, spark: SparkSession) -> ManagedFolder:
        folder = scratch(spark, "step")
        self._cleanup.callback(folder.discard)
        return folder

    def store(self, df: DataFrame) -> DataFrame:
        return store(df, self._folder(df.sparkSession))

    def store_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Store ``df`` as a bucketed table that can be grouped or joined on ``key`` without a shuffle."""
        spark = df.sparkSession
        table_name = f"spark_catalog.default.weirline_step_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(get_shuffle_partitions(spark), key)
        with default_settings(spark, _STEP_SETTINGS):
            writer.saveAsTable(table_name, "parquet", path=self._folder(spark).path)
        self._cleanup.callback(spark.sql, f"DROP TABLE {table_name}")
        return spark.table(table_name)
