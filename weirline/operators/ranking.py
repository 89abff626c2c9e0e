"""Top-N rows and exact percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, row_number, struct, when, xxhash64

from weirline.folders import materialize
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import with_running

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SHARDS = 1024


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark's window group limit keeps only each map task's top rows before the shuffle, so no task receives a whole
    group. It applies only up to a configured threshold; for larger ``n``, the top rows are first taken per shard.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(df, *keys, pmod(xxhash64(*df.columns), _NUM_SHARDS))
    return take_top_n(df, *keys)


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``count``, ``mean`` and each named percentile of the non-null values per group.

    Uses the nearest-rank method: the smallest value with at least the given percentage of values at or below it.
    Percentiles come from a distributed cumulative histogram, because Spark's built-in ``percentile`` holds a whole
    group in one task's memory.
    """
    # Pack the keys into a struct so that null keys still match in the join.
    counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    histogram = materialize(
        counts.select(
            struct(*keys).alias("group"), col(value_col).alias("value"), "count"
        )
    )
    group_sizes = histogram.groupBy("group").agg(F.sum("count").alias("size"))
    cumulative = with_running(
        histogram, ["group"], ["value"], sums={"reached": col("count")}
    )
    percentiles = [
        F.min(when(col("reached") * 100 >= col("size") * percent, col("value"))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        join_lookup(
            cumulative, materialize(group_sizes), ["group"], spread_by=["value"]
        )
        .groupBy(*(col("group")[key].alias(key) for key in keys))
        .agg(
            F.sum("count").alias("count"),
            expr("sum(double(value) * count) / sum(count) AS mean"),
            *percentiles
        )
    )
