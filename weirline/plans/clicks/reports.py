"""Batch reports over stored clickstream data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    window,
)

from weirline.folders import materialize
from weirline.functions.time import DAY, HOUR, format_duration, interval, window_start
from weirline.operators.graph import page_rank
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import ARRIVAL_ORDER, with_previous, with_run_number
from weirline.operators.windows import aggregate_by_window, with_window_bounds
from weirline.plans.clicks.parse import (
    filter_identified_clicks,
    parse_clicks,
    parse_lines,
)
from weirline.sinks.tables import SnapshotTable

# Tumbling window sizes for the per-user and per-article counts, and for the site-wide count.
KEYED_WINDOW = timedelta(seconds=5)
TOTAL_WINDOW = timedelta(seconds=10)

# Grouping key for site-wide counts; the value means "all".
SITE_KEY = "全部"

# Inactivity gaps that close an activity burst and a user session, respectively.
BURST_GAP = timedelta(seconds=10)
VISIT_GAP = timedelta(minutes=30)

# Each HyperLogLog sketch has at most 2 ** 14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def ingest_clicks(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write parsed clicks to ``clicks`` and malformed lines, unchanged, to ``quarantine``.

    Returns the parse outcome of each line, read back from the two tables.
    """
    clicks_table, quarantine_table = (
        SnapshotTable(lines.sparkSession, f"{output_dir}/{name}")
        for name in ("clicks", "quarantine")
    )
    parsed = parse_lines(lines)
    clicks_table.replace(
        parsed.filter("accepted").select("seq", "ts", "user_id", "article_id")
    )
    quarantine_table.replace(
        parsed.filter("NOT accepted").select("seq", "ts", "value", "fields")
    )
    accepted = clicks_table.read().selectExpr(
        "seq", "ts", "2 AS fields", "true AS accepted", "user_id", "article_id"
    )
    rejected = quarantine_table.read().selectExpr(
        "seq", "ts", "fields", "false AS accepted"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def counted_clicks(
    lines: DataFrame,
    keyed_width: timedelta = KEYED_WINDOW,
    total_width: timedelta = TOTAL_WINDOW,
) -> DataFrame:
    """Parse each click once and emit one windowed row for each metric: user, article and total."""
    stack_expr = f"""stack(3, 'user', user_id, keyed,
                           'article', article_id, keyed,
                           'total', '{SITE_KEY}', total) AS (metric, key, window)"""
    return with_window_bounds(
        parse_clicks(lines)
        .withColumn("keyed", window("ts", format_duration(keyed_width)))
        .withColumn("total", window("ts", format_duration(total_width)))
        .selectExpr(stack_expr)
    )


def sessionize_clicks(clicks: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Group clicks into user sessions, with click and article counts and the entry and exit articles."""
    is_session_start = isnull("previous") | (
        col("ts") > col("previous.ts") + interval(gap)
    )
    return (
        with_run_number(clicks, ["user_id"], ["ts"], is_session_start)
        .groupBy("user_id", "run")
        .agg(
            F.min("ts").alias("session_start"),
            (F.max("ts") + interval(gap)).alias("session_end"),
            count("*").alias("count"),
            count_distinct("article_id").alias("articles"),
            min_by("article_id", struct(*ARRIVAL_ORDER)).alias("entry_article"),
            max_by("article_id", struct(*ARRIVAL_ORDER)).alias("exit_article"),
        )
        .drop("run")
    )


def build_traffic_rollup(clicks: DataFrame) -> DataFrame:
    """Count hourly and daily clicks and exact distinct readers, per article and site-wide (null ``article_id``)."""
    return (
        clicks.withColumn("hour", window_start("ts", HOUR))
        .withColumn("day", window_start("ts", DAY))
        .selectExpr(
            "user_id",
            "article_id",
            "stack(2, 'hour', hour, 'day', day) AS (period, period_start)",
        )
        .withColumn("article_id", expr("explode(array(article_id, NULL))"))
        .groupBy("period", "period_start", "article_id")
        .agg(
            count("*").alias("clicks"),
            expr("count(DISTINCT nullif(user_id, '')) AS readers"),
        )
    )


def detect_flood_users(
    clicks: DataFrame, min_clicks: int = 10, width: timedelta = KEYED_WINDOW
) -> DataFrame:
    """Find likely bots: users with a click flood, meaning at least ``min_clicks`` clicks in one window."""
    return (
        aggregate_by_window(
            filter_identified_clicks(clicks),
            ["user_id"],
            width,
            count("*").alias("clicks"),
        )
        .withColumn(
            "flood", when(col("clicks") >= min_clicks, struct("window_start", "clicks"))
        )
        .groupBy("user_id")
        .agg(
            count("flood").alias("floods"),
            F.min("flood.window_start").alias("first_flood"),
            F.max("flood.clicks").alias("peak_clicks"),
            F.sum("flood.clicks").alias("flood_clicks"),
            F.sum("clicks").alias("clicks"),
        )
        .filter("floods > 0")
    )


def extract_transitions(clicks: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per direct transition between two different articles within a user session."""
    return (
        with_previous(
            filter_identified_clicks(clicks), ["user_id"], ["ts", "article_id"]
        )
        .filter(
            expr("article_id != previous.article_id")
            & (col("ts") <= col("previous.ts") + interval(gap))
        )
        .selectExpr(
            "user_id", "previous.article_id AS from_article", "article_id AS to_article"
        )
    )


def summarize_transitions(clicks: DataFrame) -> DataFrame:
    """Count transitions and distinct users per article pair, with its share of the source's outgoing transitions."""
    pair_counts = materialize(
        extract_transitions(clicks)
        .groupBy("from_article", "to_article")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outgoing_totals = pair_counts.groupBy("from_article").agg(
        F.sum("moves").alias("exits")
    )
    joined = join_lookup(
        pair_counts, outgoing_totals, ["from_article"], spread_by=["to_article"]
    )
    return joined.selectExpr(*pair_counts.columns, "moves / exits AS share")


def compute_article_pagerank(clicks: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each article's PageRank in the transition graph, with edges weighted by transition count."""
    edges = (
        extract_transitions(clicks)
        .groupBy("from_article", "to_article")
        .count()
        .toDF("src", "dst", "weight")
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "article_id")


def build_reader_sketches(clicks: DataFrame) -> DataFrame:
    """Build a click count and a bounded-size HyperLogLog sketch of readers for each article and day."""
    return (
        filter_identified_clicks(clicks)
        .groupBy("article_id", col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("clicks"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_readers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and all-time (null ``day``) distinct readers per article from the stored sketches alone."""
    all_time = sketches.groupBy("article_id").agg(
        F.sum("clicks").alias("clicks"), hll_union_agg("sketch").alias("sketch")
    )
    combined = sketches.unionByName(all_time, allowMissingColumns=True)
    return combined.select(
        "article_id", "day", "clicks", hll_sketch_estimate("sketch").alias("readers")
    )


def compute_cohort_retention(clicks: DataFrame) -> DataFrame:
    """Compute daily retention by first-click cohort, from the cohort date through the latest active date."""
    user_days = (
        filter_identified_clicks(clicks)
        .groupBy("user_id")
        .agg(collect_set(col("ts").cast("date")).alias("days"))
    )
    cohort_activity = user_days.selectExpr(
        "array_min(days) AS cohort_day", "explode(days) AS day"
    )
    active_counts = materialize(cohort_activity.groupBy("cohort_day", "day").count())
    latest_day = lit(active_counts.agg(F.max("day")).first()[0]).cast("date")
    return (
        active_counts.filter("day = cohort_day")
        .select(
            "cohort_day",
            col("count").alias("cohort_users"),
            explode(sequence("day", latest_day)).alias("day"),
        )
        .join(active_counts, ["cohort_day", "day"], "left")
        .selectExpr(
            "cohort_day",
            "datediff(day, cohort_day) AS days_since",
            "cohort_users",
            "coalesce(count, 0) AS active_users",
            "coalesce(count, 0) / cohort_users AS retention",
        )
    )
