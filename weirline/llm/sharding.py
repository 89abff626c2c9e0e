"""Build training shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform random permutation
(Sanders, 1998), which is split into shards whose row counts differ by at most one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from weirline.llm.corpus import store, text_or_empty
from weirline.operators.ordered import with_running

DEFAULT_NUM_SHARDS = 8
BUCKET_BYTES = 8 << 20

_MIN_BUCKETS = 64
_ROW_OVERHEAD_BYTES = 100


def _assign_shards_and_slots(
    positions: np.ndarray, num_rows: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_starts = np.array([-(-shard * num_rows // shards) for shard in range(shards)])
    shard = np.searchsorted(shard_starts, positions, "right") - 1
    return shard.astype(np.int32), positions - shard_starts[shard]


def _rehash_duplicate_keys(duplicates: DataFrame) -> DataFrame:
    """Rehash duplicate shuffle keys (``ticket``), salting each with its row number within the key."""
    materialized = store(duplicates.withColumn("row", monotonically_increasing_id()))
    numbered = with_running(materialized, ["ticket"], ["row"], sums={"copy": lit(1)})
    return store(
        numbered.withColumn("ticket", xxhash64("ticket", "copy")).select(
            duplicates.columns
        )
    )


def _assign_shuffle_keys(docs: DataFrame, seed: int) -> list[DataFrame]:
    """Assign each row a unique shuffle key (``ticket``).

    Return two DataFrames: one with ``ticket``, ``size`` and ``document``, and one that omits ``document``
    and can be read without rescanning the input.
    """
    size = (octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES).alias("size")
    shuffle_key = xxhash64(lit(seed), "doc_id", "text").alias("ticket")
    records = docs.select(shuffle_key, size, struct("*").alias("document"))
    keys = store(records.drop("document"))
    duplicate_keys = store(
        keys.groupBy("ticket").count().filter("count > 1").select("ticket")
    )
    if duplicate_keys.isEmpty():
        return [records, keys]
    rehashed = _rehash_duplicate_keys(
        records.join(duplicate_keys, "ticket", "left_semi")
    )
    return [
        df.join(duplicate_keys, "ticket", "left_anti").union(
            rehashed.select(df.columns)
        )
        for df in (records, keys)
    ]


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's ``shard``, ``slot`` (contiguous from 0) and ``document`` (a struct of the input columns).

    The order depends on the ids, texts and parameters, not on the input's storage layout or partitioning.
    Duplicates are distributed like any other rows, even if they share an id, so they cannot skew a bucket.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs, keys = _assign_shuffle_keys(docs, seed)
    num_rows, total_bytes = keys.agg(count("*"), F.sum("size")).first()
    bucket = pmod(
        "ticket", lit(max((total_bytes or 0) // bucket_bytes + 1, _MIN_BUCKETS))
    )
    bucket_counts = store(keys.groupBy(bucket.alias("bucket")).count())
    bucket_ends = with_running(
        bucket_counts, [], ["bucket"], sums={"end": col("count")}
    )

    def shuffle_bucket(records: pa.Table, bucket_stats: pa.Table) -> pa.Table:
        (stats,) = bucket_stats.to_pylist()
        if stats["count"] != len(records):
            raise ValueError("the documents changed between the two passes")
        order = pc.sort_indices(records["ticket"]).to_numpy().copy()
        # RandomState.shuffle uses Fisher-Yates and is reproducible across NumPy versions.
        np.random.RandomState([seed % 2**32, stats["bucket"]]).shuffle(order)
        shard, slot = _assign_shards_and_slots(
            np.arange(stats["end"] - len(records), stats["end"]), num_rows, shards
        )
        return pa.table(
            {"shard": shard, "slot": slot, "document": records["document"].take(order)}
        )

    bucketed_docs = keyed_docs.select("ticket", "document", bucket.alias("bucket"))
    schema = bucketed_docs.selectExpr("0 AS shard", "0L AS slot", "document").schema
    return (
        bucketed_docs.groupBy("bucket")
        .cogroup(bucket_ends.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = DEFAULT_NUM_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory at ``path`` and read it back.

    Each shard is a partition directory of Parquet files written by multiple tasks. Each file is sorted by slot.
    """
    shuffled = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        docs.sparkSession.read.schema(shuffled.schema)
        .parquet(path)
        .select(shuffled.columns)
    )
