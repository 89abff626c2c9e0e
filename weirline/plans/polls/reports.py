"""Reports over archived poll responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from weirline.folders import materialize, scratch
from weirline.functions.json import (
    member_types,
    parse_with_sentinel,
    extract_valid_object,
)
from weirline.functions.time import HOUR, window_start
from weirline.operators.decode import decode_json
from weirline.operators.lookup import join_lookup
from weirline.operators.streaks import find_streaks
from weirline.plans.spend.reports import TRANSACTION_SCHEMA
from weirline.sinks.tables import SnapshotTable

POLL_ORDER = ("fetched_at", "poll_seq")


def is_successful() -> Column:
    """Return whether a poll has a 2xx status, or null if it received no response."""
    return col("status").between(200, 299)


def validate_polls(polls: DataFrame, output_dir: str) -> DataFrame:
    """Parse responses strictly, writing valid rows to ``transactions`` and raw invalid rows to ``quarantine``.

    Returns each poll's ``outcome``, read back from the two tables.
    """
    spark = polls.sparkSession
    schema = StructType.fromDDL(TRANSACTION_SCHEMA)
    outcome = coalesce(
        when(isnull("status"), "failed").when(~is_successful(), "bad_status"),
        col("problem"),
        when(isnull("transaction_time"), "no_time").otherwise("ok"),
    )
    # Parsing is the expensive step, so materialize the result once for both tables.
    staging = scratch(spark, "decoded")
    classified = materialize(
        decode_json(polls, "body", schema, strict=True)
        .withColumn("outcome", outcome)
        .withColumn("raw", expr("if(outcome = 'ok', NULL, struct(url, status, body))"))
        .select(*POLL_ORDER, *schema.names, "outcome", "raw"),
        staging,
    )
    transactions, quarantine = (
        SnapshotTable(spark, f"{output_dir}/{name}")
        for name in ("transactions", "quarantine")
    )
    transactions.replace(
        classified.filter("outcome = 'ok'").select(*POLL_ORDER, *schema.names)
    )
    quarantine.replace(
        classified.filter("outcome != 'ok'").select(*POLL_ORDER, "outcome", "raw.*")
    )
    staging.discard()
    valid_rows = transactions.read().selectExpr(
        "poll_seq", "'ok' AS outcome", *schema.names
    )
    return valid_rows.unionByName(
        quarantine.read().select("poll_seq", "outcome"), allowMissingColumns=True
    )


def summarize_feed_health(polls: DataFrame) -> DataFrame:
    """Count the failures, error responses and empty bodies that polling silently skips, per endpoint and hour."""
    body_bytes = coalesce(octet_length("body"), lit(0))
    return polls.groupBy(
        "url", window_start("fetched_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("polls"),
        count_if(isnull("status")).alias("failed"),
        count_if(~is_successful()).alias("bad_status"),
        count_if(is_successful() & (body_bytes == 0)).alias("empty_bodies"),
        F.sum(body_bytes).alias("body_bytes"),
    )


def find_outages(polls: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find each endpoint's streaks of consecutive failed polls and their recovery times."""
    health = polls.select(
        "url", *POLL_ORDER, (~coalesce(is_successful(), lit(False))).alias("bad")
    )
    runs = find_streaks(
        health,
        ["url"],
        col("bad"),
        min_length=min_polls,
        ended_by=["fetched_at"],
        order=POLL_ORDER,
    )
    return runs.selectExpr(
        "first.poll_seq AS first_seq",
        "url",
        "first.fetched_at AS started_at",
        "last.fetched_at AS last_bad_at",
        "length AS polls",
        "ended_by.fetched_at AS recovered_at",
    )


def detect_schema_drift(
    polls: DataFrame, expected_schema: str = TRANSACTION_SCHEMA
) -> DataFrame:
    """Profile the top-level JSON fields and types per URL, with counts and first and last seen times.

    ``share`` is relative to the URL's responses that are a single JSON object. ``declared`` indicates whether
    the field is in ``expected_schema``.
    """
    body = col("body")
    parsed = polls.withColumn("parsed", explode(array(parse_with_sentinel(body, []))))
    # Append one null entry per object so that the same pass also counts the objects.
    field_stats = materialize(
        parsed.filter(extract_valid_object(col("parsed"), body).isNotNull())
        .select(
            "url",
            "fetched_at",
            explode(array_append(member_types(body), None)).alias("found"),
        )
        .groupBy("url", "found.member", "found.json_type")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS polls",
                    "min(fetched_at) AS first_seen",
                    "max(fetched_at) AS last_seen",
                ),
            )
        )
    )
    object_counts = field_stats.filter("member IS NULL").selectExpr(
        "url", "polls AS objects"
    )
    return join_lookup(
        field_stats.filter("member IS NOT NULL"),
        object_counts,
        ["url"],
        spread_by=["member"],
    ).select(
        "url",
        "member",
        "json_type",
        col("member").isin(StructType.fromDDL(expected_schema).names).alias("declared"),
        "polls",
        expr("polls / objects AS share"),
        "first_seen",
        "last_seen",
    )
