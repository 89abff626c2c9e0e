"""Column expressions for numeric edge cases: NaN, infinities and 64-bit overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error


def is_finite(number: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def widen_for_sum(integer: Column) -> Column:
    """Cast an integer to a wide decimal so partial sums cannot overflow, treating null as 0."""
    return coalesce(integer, lit(0)).cast("decimal(28,0)")


def to_bigint_checked(total: Column) -> Column:
    """Cast a widened total to BIGINT, raising an error on overflow regardless of ANSI mode."""
    return coalesce(
        total.try_cast("bigint"), raise_error("a total does not fit into 64 bits")
    )
