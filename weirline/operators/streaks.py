"""Streak detection (gaps and islands): maximal runs of consecutive rows that meet a condition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from weirline.operators.ordered import ARRIVAL_ORDER, with_run_number


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    *,
    min_length: int,
    ended_by: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` consecutive rows of a key that meet ``condition``.

    ``first`` and ``last`` are structs of the ``order`` columns, and ``length`` is the run's row count.
    ``ended_by`` is a struct of the requested columns from the row that broke the run, or null if it is still open.
    """
    previous_in_streak = expr("coalesce(previous._holds, false)")
    in_streak = col("_holds")
    position = when(in_streak, struct(*order))
    flagged_df = df.withColumn("_holds", coalesce(condition, lit(False)))
    return (
        with_run_number(
            flagged_df, keys, ["_holds"], in_streak & ~previous_in_streak, order
        )
        .filter(in_streak | previous_in_streak)
        .groupBy(*keys, "run")
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            count_if(in_streak).alias("length"),
            any_value(when(~in_streak, struct(*ended_by)), True).alias("ended_by"),
        )
        .filter(col("length") >= min_length)
        .drop("run")
    )
