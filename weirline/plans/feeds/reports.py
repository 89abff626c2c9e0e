"""Feed monitoring reports."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit

from weirline.functions.time import MINUTE, interval
from weirline.operators.windows import count_by_session


def find_feed_gaps(
    feeds: Mapping[str, DataFrame], threshold: timedelta = MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold`` in each feed, computed as the intervals between its session windows."""
    arrivals = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("feed"), "ts") for name, df in feeds.items()),
    )
    gap_start = lag("session_end").over(
        Window.partitionBy("feed").orderBy("session_start")
    ) - interval(threshold)
    return (
        count_by_session(arrivals, ["feed"], threshold)
        .select(
            "feed",
            gap_start.alias("silent_from"),
            col("session_start").alias("silent_until"),
        )
        .dropna()
    )
