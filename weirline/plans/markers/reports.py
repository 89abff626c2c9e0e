"""Batch reports over stored markers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    max_by,
    percentile_approx,
    struct,
)

from weirline.folders import materialize
from weirline.functions.time import HOUR, MINUTE, window_start
from weirline.operators.ordered import ARRIVAL_ORDER, with_previous, with_running
from weirline.operators.ranking import compute_exact_percentiles
from weirline.plans.markers.parse import (
    END,
    START,
    get_completed_pairs,
    pair_starts_with_next,
    filter_starts_and_ends,
)

PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def compute_durations(markers: DataFrame) -> DataFrame:
    """Return every START/END pair with its duration."""
    return get_completed_pairs(pair_starts_with_next(markers))


def _get_state_transitions(markers: DataFrame) -> DataFrame:
    """Return each START and END with its key's state before (``was_open``) and after (``open``) the marker."""
    flagged = filter_starts_and_ends(markers).withColumn("open", col("marker") == START)
    paired = with_previous(flagged, ["key"], ["seq", "ts", "marker", "open"])
    return paired.withColumn("was_open", expr("coalesce(previous.open, false)"))


def find_unpaired_markers(markers: DataFrame) -> DataFrame:
    """Return the markers that are not part of a START/END pair, with the reason in ``problem``."""
    problems_expr = """stack(3,
        previous.seq, previous.ts, key, previous.marker, if(open AND was_open, 'replaced', NULL),
        seq, ts, key, marker, if(open AND is_last, 'never_ended', NULL),
        seq, ts, key, marker, if(NOT open AND NOT was_open, 'no_start', NULL)
    ) AS (seq, ts, key, marker, problem)"""
    other_markers = markers.filter(~col("marker").isin(START, END)).withColumn(
        "problem", lit("other_marker")
    )
    return (
        _get_state_transitions(markers)
        .selectExpr(problems_expr)
        .dropna(subset=["problem"])
        .unionByName(other_markers)
    )


def compute_hourly_stats(markers: DataFrame) -> DataFrame:
    """Compute the count, mean, exact percentiles and maximum of task durations, grouped by end hour."""
    durations = compute_durations(markers).withColumn(
        "hour_start", window_start("end_ts", HOUR)
    )
    stats = compute_exact_percentiles(
        durations, ["hour_start"], "duration_ms", {**PERCENTILES, "max_ms": 100}
    )
    return stats.withColumnsRenamed({"count": "pairs", "mean": "mean_ms"})


def estimate_duration_quantiles(markers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each key's median and tail durations in bounded memory.

    The relative rank error is at most about ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES.values()]
    return (
        compute_durations(markers)
        .groupBy("key")
        .agg(
            count("*").alias("pairs"),
            percentile_approx("duration_ms", probabilities, accuracy).alias("found"),
        )
        .select(
            "key",
            "pairs",
            *(get("found", index).alias(name) for index, name in enumerate(PERCENTILES))
        )
    )


def count_open_tasks(markers: DataFrame) -> DataFrame:
    """Return the peak and final number of open tasks for each minute that contains a START or END."""
    deltas = materialize(
        _get_state_transitions(markers).selectExpr(
            *ARRIVAL_ORDER, "int(open) - int(was_open) AS change"
        )
    )
    return (
        with_running(deltas, [], sums={"open": col("change")})
        .groupBy(window_start("ts", MINUTE).alias("minute_start"))
        .agg(
            F.max("open").alias("peak_open"),
            max_by("open", struct(*ARRIVAL_ORDER)).alias("open_at_end"),
        )
    )
