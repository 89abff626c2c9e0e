"""Forecasts and recommendations from click history. The latest day is always held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    hour,
    lit,
    max_by,
    median,
    struct,
    timestamp_add,
    when,
)

from weirline.folders import materialize
from weirline.functions.time import HOUR, window_start
from weirline.operators.graph import SWEEPS, bipartite_communities
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import with_running
from weirline.operators.ranking import top_n_per_group
from weirline.plans.clicks.parse import filter_identified_clicks
from weirline.session import get_shuffle_partitions

# Label of the community that contains every user. Article IDs are never empty, so it cannot collide with another.
_GLOBAL_COMMUNITY = ""
_RANKS_PER_BLOCK = 4096


def forecast_volume(clicks: DataFrame) -> DataFrame:
    """Return actual and forecast click counts for each hour of the latest day.

    The forecast is the median of the same hour on earlier days, which is robust to a single outage or traffic
    spike. Days with no clicks are skipped.
    """
    hourly = materialize(
        clicks.groupBy(window_start("ts", HOUR).alias("start")).count()
    )
    day = col("start").cast("date")
    is_training_day = day < lit(hourly.agg(F.max(day)).first()[0])
    all_hours = (
        hourly.select(day.cast("timestamp_ntz").alias("midnight"))
        .distinct()
        .selectExpr("midnight", "explode(sequence(0, 23)) AS hour")
        .select(timestamp_add("HOUR", "hour", "midnight").alias("start"))
    )
    return (
        all_hours.join(hourly, "start", "left")
        .fillna(0)
        .groupBy(hour("start"))
        .agg(
            F.max("start").alias("hour_start"),
            max_by("count", "start").alias("actual"),
            coalesce(median(when(is_training_day, col("count"))), lit(0.0)).alias(
                "forecast"
            ),
        )
        .select("hour_start", "actual", "forecast")
    )


def recommend_articles(
    history: DataFrame, count: int = 5, iterations: int = SWEEPS
) -> DataFrame:
    """Recommend to each user the ``count`` unread articles with the most readers in their community.

    Communities (the ``taste`` column) are detected in the full user-article graph, and their number is not fixed.
    If a community has too few articles, the global ranking is the fallback. For a user who has read n articles,
    the top n + ``count`` ranks are enough to find the unread ones, so only those are looked up. The result matches
    scoring every article for every user, at a cost linear in the size of the history.
    """
    reads = materialize(
        filter_identified_clicks(history)
        .groupBy("user_id", "article_id")
        .agg(F.count("*").alias("clicks"))
    )
    articles = materialize(
        reads.groupBy("article_id").agg(F.count("*").alias("readers"))
    )
    search_depths = reads.groupBy("user_id").agg((F.count("*") + count).alias("depth"))
    communities = bipartite_communities(
        reads.toDF("src", "dst", "weight"), iterations
    ).toDF("user_id", "taste")
    members = materialize(search_depths.join(communities, "user_id"))

    community_reads = join_lookup(reads, members, ["user_id"], spread_by=["article_id"])
    community_counts = community_reads.groupBy("taste", "article_id").count()
    scores = materialize(
        community_counts.unionByName(
            articles.selectExpr(
                f"'{_GLOBAL_COMMUNITY}' AS taste", "article_id", "readers AS count"
            )
        )
        .join(articles, "article_id")
        .selectExpr(
            "taste", "-count AS by_taste", "-readers AS by_everyone", "article_id"
        )
    )
    ranked = with_running(
        scores,
        ["taste"],
        ["by_taste", "by_everyone", "article_id"],
        sums={"place": lit(1)},
    )
    rankings = materialize(ranked.select("taste", "place", "article_id"))

    candidate_ranks = (
        members.withColumn("taste", explode(array("taste", lit(_GLOBAL_COMMUNITY))))
        .withColumn("block", expr(f"explode(sequence(1, depth, {_RANKS_PER_BLOCK}))"))
        .repartition(get_shuffle_partitions(history.sparkSession), "user_id", "block")
        .withColumn(
            "place",
            expr(
                f"explode(sequence(block, least(block + {_RANKS_PER_BLOCK} - 1, depth)))"
            ),
        )
    )
    unread = (
        join_lookup(
            candidate_ranks, rankings, ["taste", "place"], spread_by=["user_id"]
        )
        .join(reads, ["user_id", "article_id"], "left_anti")
        .groupBy("user_id", "article_id")
        .agg(
            F.min(struct(col("taste") == _GLOBAL_COMMUNITY, "place")).alias("priority")
        )
    )
    return top_n_per_group(unread, ["user_id"], ["priority"], count).select(
        "user_id", "rank", "article_id"
    )


def exclude_latest_day(clicks: DataFrame) -> DataFrame:
    """Return the training set: all clicks before the latest day."""
    latest_day: date | None = clicks.agg(F.max("ts").cast("date")).first()[0]
    return clicks.filter(col("ts") < lit(latest_day).cast("timestamp_ntz"))
