"""Skew-resistant joins with a lookup table."""

from collections import Counter
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from weirline.operators.ordered import RangeSlices


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` with a lookup table that has only a few rows per key. The join key types must match.

    A small lookup table is left for Spark to broadcast. Otherwise hot keys are detected by sampling and salted
    with a hash of the ``spread_by`` columns, and their lookup rows are replicated for each salt value. Adaptive
    query execution is not enough: it skips skew handling if the next step reuses the join's partitioning.
    """
    keys = list(keys)
    if _will_be_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)

    key_hash = xxhash64(*keys)
    row_hash = xxhash64(*spread_by)
    boundaries = RangeSlices(
        df.select(key_hash.alias("key"), row_hash.alias("row")), ["key"], ["row"]
    ).cuts
    boundary_counts = Counter(boundary["key"] for boundary in boundaries.elements)
    if not boundary_counts:
        return df.join(lookup_df, keys, how)

    num_salts = when(
        key_hash.isin(*boundary_counts), max(boundary_counts.values()) + 1
    ).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("_lane", pmod(row_hash, num_salts).cast("int"))
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")
