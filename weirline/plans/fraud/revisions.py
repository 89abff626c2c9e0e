"""Fraud alerts that are emitted immediately and revised when late payments arrive.

A payment is *on time* if no later payment for the same account was delivered before it. Late payments fall between
two on-time payments, and can only affect each other and the next on-time payment. An account's history can
therefore be partitioned across tasks at every on-time payment.
"""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import (
    ARRIVAL_ORDER,
    with_next,
    with_previous,
    with_running,
)
from weirline.plans.fraud.rule import ANY_TIME_RULE, FraudRule
from weirline.sinks.http import HttpSink
from weirline.sinks.output import Output
from weirline.sinks.tables import HourlyTable, KeyedTable
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.keyed import KeyContext, KeyedLogic, process_keyed
from weirline.streaming.ordered import (
    Batch,
    KeyedState,
    union_with_earlier,
    ordered_job,
)
from weirline.streaming.reorder import DELIVERY_ORDER

RAISE = "raise"
WITHDRAW = "withdraw"

_COLUMNS = (*ARRIVAL_ORDER, *DELIVERY_ORDER, "account_id", "amount")


class _AlertRevisionLogic(KeyedLogic):
    """Emits alert changes by scanning an account's payments with a monotonic stack of candidate predecessors.

    The top of the stack is the latest delivery. Each entry delivered after a payment replaced the entry below it
    as that payment's predecessor.
    """

    output_schema = "delivery_no BIGINT, seq BIGINT, change STRING, account_id BIGINT, ts TIMESTAMP_NTZ, amount DOUBLE"
    restarts_when = "on_time"

    def __init__(self, rule: FraudRule):
        self.within = rule.within

    def on_row(self, row: Any, context: KeyContext) -> Iterator[tuple]:
        stack = context.state or []

        def is_alert() -> bool:
            follows_small = bool(row.large and stack and stack[-1].small)
            return follows_small and (
                self.within is None or row.ts - stack[-1].ts < self.within
            )

        def build_change(cause: Any, raised: bool) -> tuple:
            return (
                cause.delivery_no,
                row.seq,
                RAISE if raised else WITHDRAW,
                row.account_id,
                row.ts,
                row.amount,
            )

        while stack and (stack[-1].stored_at, stack[-1].delivery_no) > (
            row.stored_at,
            row.delivery_no,
        ):
            alert_after_delivery, cause = is_alert(), stack.pop()
            if cause.fresh and alert_after_delivery != is_alert():
                yield build_change(cause, alert_after_delivery)
        if row.fresh and is_alert():
            yield build_change(row, True)
        context.state = [] if row.on_time else stack
        context.state.append(row)


def _changes(payments: DataFrame, rule: FraudRule, batch: Batch) -> DataFrame:
    """Return the alert changes caused by the ``fresh`` rows of the deduplicated ``payments``.

    Few payments need row-by-row processing, so the rest are filtered out first.
    """
    position = struct(*ARRIVAL_ORDER)
    flags = {
        "on_time": position == col("newest"),
        "small": rule.is_small("amount"),
        "large": rule.is_large("amount"),
    }
    flagged = with_running(
        payments, ["account_id"], DELIVERY_ORDER, maxima={"newest": position}
    ).withColumns(flags)
    pairs = with_next(
        batch.store(flagged.drop("newest")), ["account_id"], ["on_time", "large"]
    )
    candidates = pairs.filter(
        "large OR next.large OR NOT on_time OR NOT next.on_time"
    ).drop("next")
    return process_keyed(
        batch.store(candidates), ["account_id"], _AlertRevisionLogic(rule)
    )


def _get_context_payments(
    new_payments: DataFrame, stored: DataFrame, batch: Batch
) -> DataFrame:
    """Return each account's stored payments, starting from the last one before its earliest new payment."""
    earliest = batch.cache(
        new_payments.groupBy("account_id").agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("earliest")
        )
    )
    group_key = when(struct(*ARRIVAL_ORDER) > col("earliest"), col("seq"))
    return (
        join_lookup(stored, earliest, ["account_id"], spread_by=["seq"])
        .groupBy("account_id", group_key)
        .agg(F.max(struct(*_COLUMNS)).alias("payment"))
        .select("payment.*")
    )


class _PaymentHistory:
    """The full payment history, partitioned by hour so that a batch reads back only as far as its oldest row.

    Each payment is stored with its predecessor, and stored again whenever a late payment falls between them. A
    predecessor can therefore be found at any age: with its successor or, if it has none, as its account's last payment.
    Each hour's ``seq`` range is tracked to locate earlier deliveries, even if a duplicate has a different timestamp.
    """

    def __init__(self, spark: SparkSession, folders: JobFolders):
        self._filed = HourlyTable(spark, f"{folders.state}/payments")
        self._last_payments = KeyedState(spark, folders, ["account_id"])

    def _reach(self, batch: Batch) -> tuple[list[int], list[int]]:
        """Return the hours whose ``seq`` ranges overlap the batch's, and the hours from its oldest row onward.

        Also records the updated ranges in ``batch.notes``.
        """
        seq_ranges = {
            hour: (low, high) for hour, low, high in batch.noted.get("ranges", [])
        }
        batch_ranges = (
            batch.rows.groupBy(HourlyTable.hour(col("ts")))
            .agg(F.min("seq"), F.max("seq"))
            .collect()
        )
        overlapping_hours = [
            hour
            for hour, (low, high) in seq_ranges.items()
            if any(first <= high and low <= last for _, first, last in batch_ranges)
        ]
        recent_hours = [
            hour
            for hour in seq_ranges
            if any(hour >= batch_hour for batch_hour, *_ in batch_ranges)
        ]
        for hour, *bounds in batch_ranges:
            bounds += seq_ranges.get(hour, ())
            seq_ranges[hour] = min(bounds), max(bounds)
        batch.notes["ranges"] = [(hour, *bounds) for hour, bounds in seq_ranges.items()]
        return overlapping_hours, recent_hours

    def around(self, batch: Batch, delivered: DataFrame) -> DataFrame:
        """Return the new payments, flagged as ``fresh``, and the stored payments that they can affect.

        ``delivered`` must already be deduplicated within the batch.
        """
        overlapping_hours, recent_hours = self._reach(batch)
        if (seen := self._filed.read(overlapping_hours, before=batch.id)) is not None:
            delivered = delivered.join(seen, "seq", "left_anti").select(*_COLUMNS)
        new_payments = batch.store(delivered.withColumn("fresh", lit(True)))
        if (stored := self._last_payments.touched_by(batch, new_payments)) is None:
            return new_payments
        if (pairs := self._filed.read(recent_hours, before=batch.id)) is not None:
            stored = union_with_earlier(
                stored,
                pairs.select(
                    inline(array_compact(array(struct(*_COLUMNS), "previous")))
                ),
            )
        return batch.store(
            union_with_earlier(
                _get_context_payments(new_payments, stored, batch), new_payments
            )
        )

    def extend(self, batch: Batch, payments: DataFrame) -> None:
        """Append the new pairs in ``payments`` (the output of ``around``) and update each account's last payment."""
        pairs = with_previous(payments, ["account_id"], [*_COLUMNS, "fresh"]).filter(
            "fresh OR previous.fresh"
        )
        pairs = batch.cache(
            pairs.withColumn("previous", col("previous").dropFields("fresh"))
        )
        self._filed.append(pairs.select(*_COLUMNS, "previous"), col("ts"), batch.id)
        self._last_payments.update(batch, pairs.filter("is_last").select(*_COLUMNS))


def _get_active_alerts_table(spark: SparkSession, folders: JobFolders) -> KeyedTable:
    return KeyedTable(spark, f"{folders.output}/standing", ["seq"])


def read_active_alerts(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Read the alerts of a ``revised_alerts`` job that have not been withdrawn."""
    return (
        _get_active_alerts_table(spark, folders)
        .read()
        .filter(col("change") == RAISE)
        .drop("change")
    )


def revised_alerts(
    deliveries: DataFrame,
    folders: JobFolders,
    rule: FraudRule = ANY_TIME_RULE,
    sink: HttpSink | None = None,
) -> StreamJob:
    """Log every delivery that raises or withdraws an alert, and upsert the net changes into the active alerts table.

    Lateness is unbounded, so all payments are retained. Each batch reads history back to the hour of its oldest row,
    and pairs payments only for its own accounts, from each account's earliest new payment onward. Deliveries are
    deduplicated by ``seq``, keeping the first. Changes are also posted to ``sink`` if provided.
    """
    spark = deliveries.sparkSession
    history = _PaymentHistory(spark, folders)
    active_alerts = _get_active_alerts_table(spark, folders)

    def process_batch(batch: Batch) -> tuple[DataFrame, None]:
        first_delivery = min_by(struct(*_COLUMNS), struct(*DELIVERY_ORDER)).alias(
            "first"
        )
        payments = history.around(
            batch, batch.rows.groupBy("seq").agg(first_delivery).select("first.*")
        )
        history.extend(batch, payments)
        return _changes(payments, rule, batch), None

    def publish(changes: DataFrame, batch_id: int) -> None:
        # A payment's raises and withdrawals alternate, so equal counts cancel out.
        net_raises = F.sum(when(col("change") == RAISE, 1).otherwise(-1))
        change_type = (
            when(net_raises > 0, RAISE).when(net_raises < 0, WITHDRAW).alias("change")
        )
        net_changes = (
            changes.groupBy("seq", "account_id", "ts", "amount")
            .agg(change_type)
            .dropna(subset=["change"])
        )
        active_alerts.upsert(net_changes, batch_id, obsolete=col("change") == WITHDRAW)
        if sink:
            sink.post_batch(changes, batch_id)

    return ordered_job(
        deliveries,
        process_batch,
        Output(spark, folders.output, forward=publish),
        folders,
        clock="stored_at",
    )
