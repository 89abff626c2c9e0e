"""Per-row late data detection that is independent of micro-batch boundaries.

Spark advances the watermark only between micro-batches, so whether it drops a row depends on the batching.
Here a window is closed by a specific row: the first, in arrival order, whose event time reaches the window's
end plus the tolerance. Rows in the window that arrive after the closing row are late.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from weirline.folders import ManagedFolder, materialize
from weirline.functions.time import interval, window_start
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import ARRIVAL_ORDER


def find_window_closing_rows(
    df: DataFrame,
    time_col: str,
    width: timedelta,
    tolerance: Column,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return each ``window_start`` with its ``closer``: the closing row's ``ts`` and ``seq``, or null if still open.

    Each ``partition_by`` group has its own watermark. The input is never sorted: it is aggregated to the
    first arrival that closes each window, and only that result, with one row per window, is sorted.
    """
    latest_closed_window = window_start(
        col(time_col) - tolerance - interval(width), width
    )
    first_arrivals = (
        df.withColumn("window_start", window_start(time_col, width))
        .groupBy(*partition_by, "window_start", latest_closed_window.alias("closes"))
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    # A row that closes a window closes all earlier ones too.
    later_windows = Window.partitionBy(*partition_by).orderBy(desc("window_start"))
    return (
        first_arrivals.selectExpr(
            *partition_by,
            "stack(2, closes, arrival, window_start, NULL) AS (window_start, closer)"
        )
        .groupBy(*partition_by, "window_start")
        .agg(F.min("closer").alias("closer"))
        .withColumn("closer", F.min("closer").over(later_windows))
    )


def join_window_closing_rows(
    df: DataFrame, time_col: str, width: timedelta, closing_rows: DataFrame
) -> DataFrame:
    """Join each row with a non-null ``time_col`` to its window's closing rows and add the ``is_late`` flag."""
    windowed = df.withColumn("window_start", window_start(time_col, width))
    is_late = coalesce(struct(*ARRIVAL_ORDER) > col("closer"), lit(False))
    return join_lookup(
        windowed, closing_rows, ["window_start"], spread_by=ARRIVAL_ORDER
    ).withColumn("is_late", is_late)


def mark_late(
    df: DataFrame,
    time_col: str,
    width: timedelta,
    tolerance: timedelta,
    folder: ManagedFolder | None = None,
) -> DataFrame:
    """Add ``window_start``, ``closer`` and ``is_late``. The small closing-row table is materialized in ``folder``."""
    closing_rows = materialize(
        find_window_closing_rows(df, time_col, width, interval(tolerance)), folder
    )
    return join_window_closing_rows(df, time_col, width, closing_rows)
