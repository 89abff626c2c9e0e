"""Exact running totals of integers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weirline.functions.numbers import to_bigint_checked, widen_for_sum
from weirline.operators.ordered import ARRIVAL_ORDER, with_running


def with_running_sum(
    df: DataFrame,
    value: Column,
    keys: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL_ORDER,
    name: str = "total",
) -> DataFrame:
    """Add the running BIGINT sum of ``value`` per key. Nulls are ignored; overflow raises an error."""
    return with_running(df, keys, order, sums={name: widen_for_sum(value)}).withColumn(
        name, to_bigint_checked(col(name))
    )
