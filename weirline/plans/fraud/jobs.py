"""Streaming jobs over the payment feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct

from weirline.functions.numbers import is_finite
from weirline.functions.time import DAY, HOUR, interval
from weirline.operators.as_of import join_as_of
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import ARRIVAL_ORDER
from weirline.operators.throttle import throttle_by_key
from weirline.plans.fraud.rule import (
    ANY_TIME_RULE,
    FraudRule,
    filter_alerts,
    with_previous_payment,
    deduplicate_payments,
)
from weirline.sinks.http import HttpSink
from weirline.sinks.output import Output
from weirline.sinks.tables import BatchTable, HourlyTable
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import (
    Batch,
    KeyedState,
    union_with_earlier,
    read_output_stream,
    is_expired,
    ordered_job,
)
from weirline.streaming.two_feeds import IDLE_TIMEOUT, AlignedBatch, aligned_feeds_job

PAYMENT_COLUMNS = ("seq", "ts", "account_id", "amount")

# Allowed lateness relative to the latest payment in the whole feed. Applies only to time-limited rules.
MAX_LAG = DAY


class _FraudDetector:
    """Pairs consecutive payments across micro-batches, keeping each account's last payment in state."""

    def __init__(
        self,
        spark: SparkSession,
        folders: JobFolders,
        output: Output,
        rule: FraudRule,
        max_lag: timedelta,
    ):
        self._last_payments = KeyedState(spark, folders, ["account_id"])
        self._output = output
        self._rule = rule
        self._max_lag = max_lag

    def alerts_in(self, batch: Batch) -> DataFrame:
        rule = self._rule
        last_payments = self._last_payments.touched_by(batch, batch.rows)
        payments = self._in_order(batch, last_payments) if batch.lags() else batch.rows
        pairs = batch.cache(
            with_previous_payment(union_with_earlier(last_payments, payments)).filter(
                rule.is_alert() | col("is_last")
            )
        )
        can_evict = batch.has_passed(
            None if rule.within is None else rule.within + self._max_lag
        )
        self._last_payments.update(
            batch, pairs.filter("is_last").select(*PAYMENT_COLUMNS), can_evict
        )
        return filter_alerts(pairs, rule)

    def _in_order(self, batch: Batch, last_payments: DataFrame) -> DataFrame:
        """Return in-order payments and divert late ones. A duplicate of an account's last payment counts as in order."""
        is_lagging = is_expired(batch.reached, timedelta(0))
        position = struct(*ARRIVAL_ORDER)
        last_position = col("known")
        account_positions = last_payments.select("account_id", position.alias("known"))
        late_candidates = batch.rows.filter(is_lagging)
        joined = batch.cache(
            join_lookup(
                late_candidates,
                account_positions,
                ["account_id"],
                "left",
                spread_by=["seq"],
            )
        )
        is_late = coalesce(position < last_position, lit(False))
        if self._rule.within is not None:
            is_late |= is_expired(batch.reached, self._max_lag + timedelta.resolution)
        self._output.set_aside(
            deduplicate_payments(joined.filter(is_late).select(*PAYMENT_COLUMNS)),
            batch.id,
        )
        return batch.rows.filter(~is_lagging).unionByName(
            joined.filter(~is_late).drop("known")
        )


def alerts(
    payments: DataFrame,
    folders: JobFolders,
    rule: FraudRule = ANY_TIME_RULE,
    sink: HttpSink | None = None,
    max_lag: timedelta = MAX_LAG,
) -> StreamJob:
    """Emit an alert whenever a small payment is immediately followed by a large one on the same account.

    Each alert is appended once to the output table and posted to ``sink``, if provided. Payments only need to be
    ordered per account. Any payment older than its account's last one, whether a late arrival or an old duplicate,
    goes to the ``late`` table. With a time-limited rule, so does any payment more than ``max_lag`` behind the whole
    feed, and an account's state is evicted after the time limit plus ``max_lag``.
    """
    output = Output(
        payments.sparkSession, folders.output, forward=sink and sink.post_batch
    )
    detector = _FraudDetector(payments.sparkSession, folders, output, rule, max_lag)
    stream = payments.select(*PAYMENT_COLUMNS)
    return ordered_job(
        stream,
        lambda batch: (detector.alerts_in(batch), None),
        output,
        folders,
        clock="ts",
    )


def notifications(
    payments: DataFrame,
    folders: JobFolders,
    sink: HttpSink,
    rule: FraudRule = ANY_TIME_RULE,
    quiet: timedelta = HOUR,
) -> StreamJob:
    """Post alerts to ``sink``, throttled to one per account within ``quiet``, each with a count of suppressed alerts.

    Throttling runs as a second stage that reads only the alerts the first appends to ``alerts`` in the output folder.
    Per-account state holds the last notification's timestamp and alert number, and the total alert count.
    """
    detection_job = alerts(
        payments,
        JobFolders(f"{folders.output}/alerts", folders.stage("alerts").state),
        rule,
    )
    alert_stream = read_output_stream(
        detection_job,
        "seq BIGINT, account_id BIGINT, ts TIMESTAMP_NTZ, large_amount DOUBLE",
    )
    account_state = KeyedState(detection_job.spark, folders, ["account_id"])

    def process_batch(batch: Batch) -> tuple[DataFrame, None]:
        new_alerts = batch.rows.selectExpr(
            "*", "1L AS alerts", "CAST(NULL AS BIGINT) AS sent_number"
        )
        alerts_with_state = union_with_earlier(
            account_state.touched_by(batch, new_alerts), new_alerts
        )
        unsuppressed = throttle_by_key(
            alerts_with_state, "account_id", quiet, col("alerts")
        )
        unsuppressed = batch.cache(
            unsuppressed.withColumn("sent_number", coalesce("sent_number", "number"))
        )
        last_sent = unsuppressed.groupBy("account_id").agg(
            F.max("ts").alias("ts"), F.max("sent_number").alias("sent_number")
        )
        alert_counts = alerts_with_state.groupBy("account_id").agg(
            F.sum("alerts").alias("alerts")
        )
        account_state.update(batch, last_sent.join(alert_counts, "account_id"))

        prev_sent_number = lag("sent_number", default=0).over(
            Window.partitionBy("account_id").orderBy("number")
        )
        to_send = unsuppressed.withColumn(
            "held_back", col("sent_number") - prev_sent_number - 1
        ).filter("seq IS NOT NULL")
        return (
            to_send.selectExpr(
                "seq", "account_id", "ts", "large_amount AS amount", "held_back"
            ),
            None,
        )

    output = Output(detection_job.spark, folders.output, forward=sink.post_batch)
    return ordered_job(alert_stream, process_batch, output, folders, clock="ts").after(
        detection_job
    )


def spend_after_alerts(
    payments: DataFrame,
    transactions: DataFrame,
    folders: JobFolders,
    rule: FraudRule = ANY_TIME_RULE,
    horizon: timedelta = DAY,
    patience: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Flag the transactions that arrive less than ``horizon`` after an alert on their account.

    Either feed may lag: a transaction is buffered until the payment feed advances past it or is idle for ``patience``.
    The job keeps the same state as ``alerts``, plus each alert until the transaction feed passes its horizon.
    """
    output = Output(payments.sparkSession, folders.output)
    detector = _FraudDetector(payments.sparkSession, folders, output, rule, MAX_LAG)

    def process_batch(batch: AlignedBatch) -> tuple[DataFrame, DataFrame]:
        active_alerts = batch.leader.behind_carried(
            detector.alerts_in(batch.leader).select("seq", "ts", "account_id")
        )
        flagged = (
            join_as_of(batch.ready, active_alerts, "alert", ["account_id"])
            .filter(col("ts") < col("alert.ts") + interval(horizon))
            .selectExpr(
                *PAYMENT_COLUMNS, "alert.seq AS alert_seq", "alert.ts AS alert_ts"
            )
        )
        return flagged, active_alerts.filter(~is_expired(batch.frontier, horizon))

    feeds = (feed.select(*PAYMENT_COLUMNS) for feed in (payments, transactions))
    return aligned_feeds_job(*feeds, process_batch, output, folders, patience)


def landing(payments: DataFrame, folders: JobFolders) -> StreamJob:
    """Write each payment exactly once: to ``payments`` if its amount is finite, otherwise to ``quarantine``.

    Seen ``seq`` values are partitioned by the hour of ``ts``, which duplicates share. Duplicates are therefore
    detected however late they arrive, and each micro-batch reads only the partitions for its own hours.
    """
    spark = payments.sparkSession
    payments_table, quarantine_table = (
        BatchTable(spark, f"{folders.output}/{name}")
        for name in ("payments", "quarantine")
    )
    seen_table = HourlyTable(spark, f"{folders.state}/seen")
    is_valid = is_finite(col("amount"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = deduplicate_payments(batch_df)
        if (
            seen_keys := seen_table.read(
                seen_table.hours_of(batch_df, col("ts")), before=batch_id
            )
        ) is not None:
            new_payments = new_payments.join(seen_keys, "seq", "left_anti")
        new_payments.persist()
        try:
            payments_table.append(new_payments.filter(is_valid), batch_id)
            quarantine_table.append(new_payments.filter(~is_valid), batch_id)
            seen_table.append(new_payments.select("seq", "ts"), col("ts"), batch_id)
        finally:
            new_payments.unpersist()

    return StreamJob(
        payments.select(*PAYMENT_COLUMNS), process_batch, payments_table.read, folders
    )
