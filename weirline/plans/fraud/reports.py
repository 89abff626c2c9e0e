"""Fraud reports over the stored payment history."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    unix_micros,
    when,
)

from weirline.folders import materialize
from weirline.functions.numbers import is_finite
from weirline.functions.time import HOUR, interval, to_instant, window_start
from weirline.operators.graph import connected_components
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import with_running
from weirline.operators.streaks import find_streaks
from weirline.plans.fraud.rule import (
    ANY_TIME_RULE,
    ONE_MINUTE_RULE,
    FraudRule,
    filter_alerts,
    exceeds,
    with_previous_payment,
    get_latest_verdicts,
    deduplicate_payments,
)

# Parameter grid of (small threshold, large threshold, time limit in seconds), where 0 means no limit.
BACKTEST_SETTINGS = tuple(product((0.5, 1, 5), (250, 500, 1000), (60, 600, 0)))
PAYMENT_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def build_alert_history(
    payments: DataFrame, rule: FraudRule = ANY_TIME_RULE
) -> DataFrame:
    """Return every alert with both of its payments and whether they occurred within a minute of each other."""
    return (
        with_previous_payment(payments)
        .filter(rule.is_alert())
        .select(
            "seq",
            "account_id",
            "ts",
            col("previous.seq").alias("small_seq"),
            col("previous.amount").alias("small_amount"),
            col("amount").alias("large_amount"),
            ONE_MINUTE_RULE.in_time(col("previous.ts"), col("ts")).alias(
                "within_minute"
            ),
        )
    )


def summarize_alerted_accounts(
    payments: DataFrame, accounts: DataFrame, rule: FraudRule = ANY_TIME_RULE
) -> DataFrame:
    """Summarize each alerted account's alert history, with its segment and active status where available."""
    return (
        with_previous_payment(payments)
        .withColumn("alert", when(rule.is_alert(), struct("ts", "amount")))
        .groupBy("account_id")
        .agg(
            count("*").alias("payments"),
            count("alert").alias("alerts"),
            F.min("alert.ts").alias("first_alert"),
            F.max("alert.ts").alias("last_alert"),
            F.max("alert.amount").alias("largest_amount"),
        )
        .filter("alerts > 0")
        .join(accounts.select("account_id", "segment", "active"), "account_id", "left")
    )


def backtest_rule(
    payments: DataFrame,
    labels: DataFrame,
    settings: Sequence[tuple[float, float, int]] = BACKTEST_SETTINGS,
) -> DataFrame:
    """Count alerts, true positives, false positives and false negatives against the verdicts for each rule setting.

    Payments are paired once. Only known frauds and alerts at the loosest thresholds are evaluated under every setting.
    """
    setting_cols = ["small_below", "large_above", "within_seconds"]
    values_sql = ", ".join(
        f"double({small}), double({large}), {limit:d}"
        for small, large, limit in set(settings)
    )
    stack_expr = (
        f"stack({len(set(settings))}, {values_sql}) AS ({', '.join(setting_cols)})"
    )
    loosest_rule = FraudRule(
        max(small for small, _, _ in settings), min(large for _, large, _ in settings)
    )
    is_alert = (
        expr("previous.amount < small_below")
        & exceeds(col("amount"), col("large_above"))
        & expr(
            "within_seconds = 0 OR ts - previous.ts < make_dt_interval(0, 0, 0, within_seconds)"
        )
    )
    evaluations = (
        with_previous_payment(payments)
        .filter(loosest_rule.is_alert())
        .join(
            get_latest_verdicts(labels).join(
                payments.select("seq").distinct(), "seq", "left_semi"
            ),
            "seq",
            "full",
        )
        .filter("ts IS NOT NULL OR verdict")
        .selectExpr("*", stack_expr)
        .select(*setting_cols, "verdict", coalesce(is_alert, lit(False)).alias("alert"))
    )
    return (
        evaluations.unionByName(
            payments.sparkSession.range(1).selectExpr(stack_expr),
            allowMissingColumns=True,
        )
        .groupBy(*setting_cols)
        .agg(
            expr("count_if(alert) AS alerts"),
            expr("count_if(alert AND verdict) AS confirmed"),
            expr("count_if(alert AND NOT verdict) AS cleared"),
            expr("count_if(verdict AND NOT alert) AS missed"),
        )
    )


def compute_alert_exposure(
    payments: DataFrame, rule: FraudRule = ANY_TIME_RULE, horizon: timedelta = HOUR
) -> DataFrame:
    """Count and sum the account's positive payments within ``horizon`` after each alert.

    A range join of alerts to later payments would be quadratic for a high-volume account. Instead, time is bucketed
    into periods of length ``horizon``. An alert's range covers the rest of its own period and the start of the next,
    so it combines one backward and one forward running sum. Sums are never subtracted, which avoids losing
    precision when a small exposure is next to a very large payment.
    """
    alerts = materialize(
        with_previous_payment(payments)
        .filter(rule.is_alert())
        .select("seq", "account_id", "ts", struct("seq", "ts").alias("alert"))
    )
    range_starts = alerts.withColumn("forwards", lit(False))
    # A null seq sorts the range end before payments with the same timestamp, making the upper bound exclusive.
    range_ends = alerts.withColumns(
        {"forwards": lit(True), "ts": col("ts") + interval(horizon), "seq": lit(None)}
    )
    boundaries = range_starts.unionByName(range_ends).withColumn(
        "period", window_start("ts", horizon)
    )

    partition_keys = ["account_id", "period", "forwards"]
    positive_payments = deduplicate_payments(
        payments.filter(is_finite(col("amount")) & (col("amount") > 0))
    )
    bucketed_payments = positive_payments.withColumn(
        "period", window_start("ts", horizon)
    )
    matched_payments = join_lookup(
        bucketed_payments,
        boundaries.select(*partition_keys).distinct(),
        ["account_id", "period"],
        spread_by=["seq"],
    )
    # Bitwise NOT reverses the sort order. An alert's start boundary sorts before the payment that triggered it.
    timeline = materialize(
        boundaries.unionByName(matched_payments, allowMissingColumns=True)
        .withColumn("micros", unix_micros(to_instant(col("ts"))))
        .withColumns(
            {name: expr(f"if(forwards, {name}, ~{name})") for name in ("micros", "seq")}
        )
        .withColumn("is_payment", isnull("alert"))
    )
    sum_exprs = {
        "later_payments": col("is_payment").cast("int"),
        "later_amount": col("amount"),
    }
    return (
        with_running(
            timeline, partition_keys, ["micros", "seq", "is_payment"], sums=sum_exprs
        )
        .filter("NOT is_payment")
        .groupBy(
            col("alert.seq").alias("seq"), "account_id", col("alert.ts").alias("ts")
        )
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
    )


def find_probe_runs(
    payments: DataFrame, rule: FraudRule = ANY_TIME_RULE, min_probes: int = 2
) -> DataFrame:
    """Find card-testing runs (consecutive small payments on one account) and classify what follows each run."""
    runs = find_streaks(
        deduplicate_payments(payments),
        ["account_id"],
        rule.is_small("amount"),
        min_length=min_probes,
        ended_by=["amount"],
    )
    followed_by = (
        when(isnull("ended_by"), "nothing")
        .when(rule.is_large("ended_by.amount"), "large")
        .otherwise("other")
    )
    return runs.withColumn("followed_by", followed_by).selectExpr(
        "first.seq AS first_seq",
        "account_id",
        "first.ts AS started_at",
        "last.ts AS ended_at",
        "length AS probes",
        "followed_by",
    )


def find_fraud_rings(payments: DataFrame, rule: FraudRule = ANY_TIME_RULE) -> DataFrame:
    """Find connected components of accounts linked by alerts with the same two amounts on the same day.

    Each account is linked only to the lowest ``account_id`` sharing its signature, which avoids all-pairs edges.
    """
    signature_cols = ["day", "small_amount", "large_amount"]
    alerts = filter_alerts(with_previous_payment(payments), rule).withColumn(
        "day", col("ts").cast("date")
    )
    account_signatures = materialize(
        alerts.select("account_id", *signature_cols).distinct()
    )
    min_account_ids = account_signatures.groupBy(*signature_cols).agg(
        F.min("account_id").alias("dst")
    )
    edges = join_lookup(
        account_signatures, min_account_ids, signature_cols, spread_by=["account_id"]
    )
    components = connected_components(edges.selectExpr("account_id AS src", "dst"))
    component_sizes = components.groupBy("component").agg(count("*").alias("ring_size"))
    ring_members = join_lookup(
        components, component_sizes, ["component"], spread_by=["node"]
    )
    return ring_members.selectExpr(
        "node AS account_id", "component AS ring_id", "ring_size"
    )


def estimate_payment_quantiles(
    payments: DataFrame,
    accounts: DataFrame,
    quantiles: Sequence[float] = PAYMENT_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of finite amounts per customer segment, with a rank error of at most about ``1 / accuracy``."""
    valid_payments = deduplicate_payments(payments.filter(is_finite(col("amount"))))
    return (
        join_lookup(
            valid_payments,
            accounts.select("account_id", "segment"),
            ["account_id"],
            "left",
            spread_by=["seq"],
        )
        .groupBy("segment")
        .agg(
            count("*").alias("payments"),
            percentile_approx("amount", list(quantiles), accuracy).alias("amounts"),
        )
        .select("segment", "payments", posexplode("amounts").alias("place", "amount"))
        .select(
            "segment",
            get(lit(list(quantiles)), "place").alias("quantile"),
            "payments",
            "amount",
        )
    )
