"""Spend reports over stored transactions.

Transactions are grouped by the hour of their ``transaction_time`` and excluded if it is null. Unless a report
states otherwise, late and duplicate transactions are included and null account IDs are treated as one account.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.types import StructType

from weirline.folders import materialize
from weirline.functions.time import HOUR, SECOND, timestamp_literal, window_start
from weirline.operators.decode import decode_valid_rows
from weirline.operators.lateness import (
    join_window_closing_rows,
    mark_late,
    find_window_closing_rows,
)
from weirline.operators.ordered import ARRIVAL_ORDER
from weirline.operators.ranking import top_n_per_group
from weirline.operators.totals import with_running_sum
from weirline.sinks.tables import KeyedTable, SnapshotTable

TRANSACTION_SCHEMA = (
    "account_id BIGINT, amount BIGINT, transaction_time TIMESTAMP_NTZ NOT NULL"
)
REPORT_SCHEMA = "account_id BIGINT, log_ts TIMESTAMP_NTZ, amount BIGINT"
REPORT_KEY = ("account_id", "log_ts")

# How far event time must advance past the end of an hourly window before the streaming report closes it.
WATERMARK_TOLERANCE = timedelta(seconds=5)
SWEPT_TOLERANCE_SECONDS = (0, 5, 30, 300, 3600, 86400)


def with_hour(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("log_ts", window_start("transaction_time", HOUR))


def aggregate_hourly_spend(transactions: DataFrame) -> DataFrame:
    """Sum amounts per account and hour for a batch or streaming DataFrame."""
    return (
        with_hour(transactions)
        .groupBy(*REPORT_KEY)
        .agg(F.sum("amount").alias("amount"))
    )


def rebuild_report(responses: DataFrame, report: SnapshotTable) -> None:
    """Overwrite the stored report with one recomputed from all archived responses, including late data."""
    report.replace(
        aggregate_hourly_spend(
            decode_valid_rows(responses, "body", StructType.fromDDL(TRANSACTION_SCHEMA))
        )
    )


def merge_daily_loads(transactions: DataFrame, report: KeyedTable) -> list[date]:
    """Merge transactions into the stored report by arrival date, oldest first, and return the merged dates.

    Each load uses its date's ordinal as the batch ID, so it is applied and recorded in one atomic commit.
    Loads that are already applied are skipped, so a rerun resumes where the previous run stopped.
    For that reason, pass in a day's data only once it is complete.
    """
    applied_dates = [date.fromordinal(batch_id) for batch_id in report.batch_ids()]
    with_load_date = with_hour(transactions).withColumn(
        "last_load", col("ts").cast("date")
    )
    pending_loads = materialize(
        with_load_date.filter(~col("last_load").isin(applied_dates))
        .groupBy(*REPORT_KEY, "last_load")
        .agg(F.sum("amount").alias("amount"), lit(1).alias("loads"))
        .select(*REPORT_KEY, "amount", "loads", "last_load"),
        partition_by=["last_load"],
    )
    load_ranges = sorted(
        pending_loads.groupBy("last_load")
        .agg(F.min("log_ts"), F.max("log_ts"))
        .collect()
    )
    for load_date, first_hour, last_hour in load_ranges:
        report.merge(
            pending_loads.filter(col("last_load") == load_date),
            load_date.toordinal(),
            sums=["amount", "loads"],
            maxima=["last_load"],
            touching=col("log_ts").between(
                timestamp_literal(first_hour), timestamp_literal(last_hour)
            ),
        )
    return [load_date for load_date, _, _ in load_ranges]


def _flag_late_transactions(transactions: DataFrame, tolerance: timedelta) -> DataFrame:
    flagged = mark_late(transactions, "transaction_time", HOUR, tolerance)
    return flagged.withColumnRenamed("window_start", "log_ts")


def find_late_transactions(
    transactions: DataFrame, tolerance: timedelta = WATERMARK_TOLERANCE
) -> DataFrame:
    """Return the late transactions that the streaming report drops, each with the row that closed its window."""
    late = _flag_late_transactions(transactions, tolerance).filter("is_late")
    return late.selectExpr(
        "seq",
        "account_id",
        "amount",
        "log_ts",
        "closer.seq AS closed_by",
        "closer.ts AS closed_at",
    )


def compute_corrections(
    transactions: DataFrame, tolerance: timedelta = WATERMARK_TOLERANCE
) -> DataFrame:
    """Return the reported and corrected amounts for each account-hour that has late transactions."""
    return (
        _flag_late_transactions(transactions, tolerance)
        .groupBy(*REPORT_KEY)
        .agg(
            expr("count_if(NOT is_late) AS on_time_rows"),
            expr("count_if(is_late) AS late_rows"),
            expr("sum(amount) FILTER (WHERE NOT is_late) AS reported_amount"),
            expr("sum(amount) AS corrected_amount"),
        )
        .filter("late_rows > 0")
    )


def sweep_tolerances(
    transactions: DataFrame, tolerance_seconds: Sequence[int] = SWEPT_TOLERANCE_SECONDS
) -> DataFrame:
    """Compute the dropped row count, dropped amount and affected account-hours for each watermark tolerance."""
    tolerance_col = "tolerance_seconds"
    tolerances = explode(lit(sorted(set(tolerance_seconds)))).alias(tolerance_col)
    # Among rows in the same event-time second, only the first to arrive can close a window.
    first_arrivals = transactions.groupBy(
        window_start("transaction_time", SECOND).alias("second")
    ).agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    candidates = first_arrivals.select("second", "first.*", tolerances)
    closing_rows = materialize(
        find_window_closing_rows(
            candidates,
            "second",
            HOUR,
            make_dt_interval(secs=tolerance_col),
            [tolerance_col],
        )
    )
    late_totals = (
        join_window_closing_rows(transactions, "transaction_time", HOUR, closing_rows)
        .filter("is_late")
        .groupBy(tolerance_col, "account_id", "window_start")
        .agg(count("*").alias("late_rows"), F.sum("amount").alias("late_amount"))
    )
    return (
        late_totals.unionByName(
            transactions.sparkSession.range(1).select(tolerances),
            allowMissingColumns=True,
        )
        .groupBy(tolerance_col)
        .agg(
            F.sum("late_rows").alias("late_rows"),
            F.sum("late_amount").alias("late_amount"),
            count("window_start").alias("account_hours"),
        )
        .fillna(0)
    )


def compute_running_totals(transactions: DataFrame) -> DataFrame:
    """Compute per-account and overall cumulative spend after every transaction, in event-time order."""
    order_by = ["transaction_time", "seq"]
    valid_rows = transactions.dropna(subset=["transaction_time"]).select(
        "account_id", "amount", *order_by
    )
    per_account = materialize(
        with_running_sum(
            valid_rows, col("amount"), ["account_id"], order_by, "account_total"
        )
    )
    overall = with_running_sum(
        per_account, col("amount"), [], order_by, "overall_total"
    )
    return overall.select("seq", "account_id", "account_total", "overall_total")


def get_top_accounts(
    transactions: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each hour's top accounts by spend with their holders, excluding rows with a null account or amount."""
    hourly_spend = aggregate_hourly_spend(
        transactions.dropna(subset=["account_id", "amount"])
    )
    top_accounts = top_n_per_group(
        hourly_spend, ["log_ts"], [desc("amount"), "account_id"], top_n
    )
    return top_accounts.join(accounts, "account_id", "left").select(
        "log_ts", "rank", "account_id", "amount", "holder"
    )


def build_segment_rollup(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate spend by day and customer segment, with subtotals for each dimension and a grand total.

    Transactions are pre-aggregated per account and day, so a high-volume account adds only one row per day to the join.
    """
    daily_spend = (
        transactions.dropna(subset=["transaction_time"])
        .groupBy("account_id", col("transaction_time").cast("date").alias("day"))
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    return (
        daily_spend.join(accounts, "account_id", "left")
        .cube("day", "segment")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'day_segment', 'day', 'segment', 'all') AS level"
            ),
            F.sum("transactions").alias("transactions"),
            count_distinct("account_id").alias("accounts"),
            F.sum("amount").alias("amount"),
        )
        .select("level", "day", "segment", "transactions", "accounts", "amount")
    )


def detect_spend_spikes(
    transactions: DataFrame,
    factor: int = 5,
    lookback_hours: int = 24,
    min_hours: int = 3,
) -> DataFrame:
    """Find the hours in which an account's spend exceeds ``factor`` times its trailing mean per active hour.

    The window runs over hourly sums, so even a high-volume account contributes only one row per hour.
    """
    lookback = (
        Window.partitionBy("account_id")
        .orderBy("hour_no")
        .rangeBetween(-lookback_hours, -1)
    )
    decimal_amount = col("amount").cast("decimal(19,0)")
    active_hours = col("history_hours")
    history_sum = col("history_sum")
    return (
        aggregate_hourly_spend(transactions.dropna(subset=["account_id", "amount"]))
        .withColumn("hour_no", expr("unix_date(date(log_ts)) * 24L + hour(log_ts)"))
        .withColumns(
            {
                "history_hours": count("*").over(lookback),
                "history_sum": F.sum(decimal_amount).over(lookback),
            }
        )
        .filter(
            (active_hours >= min_hours)
            & (history_sum > 0)
            & (decimal_amount * active_hours > history_sum * factor)
        )
        .select(
            *REPORT_KEY,
            "amount",
            active_hours.cast("int"),
            (history_sum.cast("double") / active_hours).alias("history_mean")
        )
    )
