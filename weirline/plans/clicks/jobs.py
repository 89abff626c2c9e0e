"""Streaming jobs over raw click lines. Malformed lines are dropped without failing the job."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hll_sketch_agg, hll_sketch_estimate

from weirline.functions.text import format_pair
from weirline.functions.time import HOUR, MINUTE, to_micros
from weirline.operators.ranking import top_n_per_group
from weirline.operators.windows import aggregate_by_window
from weirline.plans.clicks.parse import filter_identified_clicks, parse_clicks
from weirline.plans.clicks.reports import (
    BURST_GAP,
    KEYED_WINDOW,
    SITE_KEY,
    SKETCH_BITS,
    TOTAL_WINDOW,
    counted_clicks,
)
from weirline.sinks.output import Output
from weirline.sinks.tables import HourlyTable, KeyedTable
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import union_with_earlier
from weirline.streaming.wall_clock import wall_clock_job
from weirline.streaming.windows import session_job, count_job, upsert_job

LEADERBOARD_STEP = timedelta(minutes=15)


def metrics(
    lines: DataFrame,
    folders: JobFolders,
    keyed_width: timedelta = KEYED_WINDOW,
    total_width: timedelta = TOTAL_WINDOW,
    tolerance: timedelta | None = None,
) -> StreamJob:
    """Publish final click counts per user, per article and overall, also as ``(key,count)`` lines per metric.

    Counts are final at the end of the input or, if ``tolerance`` is set, once the watermark passes their window.
    """
    to_occurrences = partial(
        counted_clicks, keyed_width=keyed_width, total_width=total_width
    )
    sink = Output(
        lines.sparkSession,
        folders.output,
        format_pair("key", "count"),
        lines_by=["metric"],
    )
    return count_job(lines, to_occurrences, sink, folders, tolerance)


def wall_clock_metrics(
    lines: DataFrame,
    folders: JobFolders,
    keyed_width: timedelta = KEYED_WINDOW,
    total_width: timedelta = TOTAL_WINDOW,
) -> StreamJob:
    """Publish click counts in processing-time windows, which close on time even when the source is idle."""
    settings = {
        "keyed_width": keyed_width,
        "total_width": total_width,
        "tolerance": timedelta(0),
    }
    return wall_clock_job(lines, partial(metrics, folders=folders, **settings), folders)


def bursts(
    lines: DataFrame,
    folders: JobFolders,
    gap: timedelta = BURST_GAP,
    tolerance: timedelta = MINUTE,
) -> StreamJob:
    """Append each click session, per article and site-wide, after more than ``gap`` of inactivity.

    Clicks may arrive up to ``tolerance`` out of order. Anything later is written to the ``late`` table.
    """

    def explode_scopes(df: DataFrame) -> DataFrame:
        stack_expr = (
            f"stack(2, 'article', article_id, 'site', '{SITE_KEY}') AS (scope, key)"
        )
        return parse_clicks(df).selectExpr("ts", stack_expr)

    return session_job(
        lines,
        explode_scopes,
        gap,
        Output(lines.sparkSession, folders.output),
        folders,
        tolerance,
    )


def leaderboard(
    lines: DataFrame,
    folders: JobFolders,
    count: int = 10,
    width: timedelta = HOUR,
    slide: timedelta = LEADERBOARD_STEP,
) -> StreamJob:
    """Upsert the most clicked articles of each sliding window into the output table.

    Each click is counted once, in its pane (the interval between two window boundaries). Panes are partitioned by
    hour, and each micro-batch reads and ranks only the windows it affects. Late data is never dropped.
    """
    output_table = KeyedTable(
        lines.sparkSession, folders.output, ["window_start", "rank"]
    )
    panes = HourlyTable(lines.sparkSession, f"{folders.state}/panes")
    pane_width = timedelta(microseconds=math.gcd(to_micros(width), to_micros(slide)))
    width_hours = math.ceil(width / HOUR)
    window_cols = ["window_start", "window_end"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = aggregate_by_window(
            parse_clicks(batch_df),
            ["article_id"],
            pane_width,
            F.count("*").alias("clicks"),
        )
        new_panes = counts.selectExpr(
            "window_start AS ts", "article_id", "clicks"
        ).persist()
        try:
            hours = {
                hour + offset
                for hour in panes.hours_of(new_panes, col("ts"))
                for offset in range(-width_hours, width_hours + 1)
            }
            all_panes = union_with_earlier(
                panes.read(hours, before=batch_id), new_panes
            )
            changed_windows = aggregate_by_window(
                new_panes, [], width, F.count("*"), slide=slide
            )
            totals = aggregate_by_window(
                all_panes,
                ["article_id"],
                width,
                F.sum("clicks").alias("clicks"),
                slide=slide,
            )
            ranked = top_n_per_group(
                totals, window_cols, [desc("clicks"), "article_id"], count
            )
            updates = ranked.join(changed_windows, window_cols, "left_semi")
            output_table.upsert(
                updates.select(*window_cols, "rank", "article_id", "clicks"), batch_id
            )
            panes.append(new_panes, col("ts"), batch_id)
        finally:
            new_panes.unpersist()

    return StreamJob(lines, process_batch, output_table.read, folders)


def active_users(
    lines: DataFrame, folders: JobFolders, tolerance: timedelta | None = None
) -> StreamJob:
    """Upsert hourly click counts and approximate distinct users. State is one fixed-size HLL sketch per hour."""
    users = hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_BITS)).alias("users")
    clicks = F.count("*").alias("clicks")
    hourly = aggregate_by_window(
        filter_identified_clicks(parse_clicks(lines)),
        [],
        HOUR,
        clicks,
        users,
        tolerance=tolerance,
    )
    return upsert_job(
        hourly.selectExpr("window_start AS hour_start", "clicks", "users"),
        ["hour_start"],
        folders,
    )
