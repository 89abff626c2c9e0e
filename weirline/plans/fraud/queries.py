"""Entry points that run the fraud reports and jobs on the tables in ``data_dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import scratch
from weirline.plans.fraud import jobs, model, reports, revisions
from weirline.plans.fraud.rule import ONE_MINUTE_RULE
from weirline.sinks.http import StubReceiver
from weirline.sources.replay import Replay
from weirline.sources.tables import read_table
from weirline.streaming.job import JobFolders


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_payments")


def fraud_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small payments immediately followed by large ones in the payment stream."""
    replay = Replay(_read_payments(spark, data_dir))
    return replay.through(jobs.alerts(replay.stream, JobFolders.scratch(spark)))


def fraud_alerts_within_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the one-minute fraud rule to the ordered payment stream, evicting state once the minute has passed."""
    replay = Replay(_read_payments(spark, data_dir))
    return replay.through(
        jobs.alerts(
            replay.stream,
            JobFolders.scratch(spark),
            ONE_MINUTE_RULE,
            max_lag=timedelta(0),
        )
    )


def fraud_alert_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the changelog of alerts raised or retracted by late payments, restarting the job midway."""
    replay = Replay(read_table(spark, data_dir, "payment_deliveries"), "stored_at")
    folders = JobFolders.scratch(spark)
    replay.play(revisions.revised_alerts(replay.stream, folders), share=0.5)
    return replay.through(revisions.revised_alerts(replay.stream, folders))


def fraud_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post alerts to a stub receiver, throttled to one per account per hour, and return those sent."""
    replay = Replay(_read_payments(spark, data_dir))
    return replay.through(
        jobs.notifications(
            replay.stream, JobFolders.scratch(spark), StubReceiver(spark).sink()
        )
    )


def alerted_account_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed spend transactions that arrive within a day after an alert on their account."""
    spend_transactions = read_table(spark, data_dir, "spend_transactions").drop(
        "transaction_time"
    )
    replay, (payments, transactions) = Replay.together(
        _read_payments(spark, data_dir), spend_transactions
    )
    return replay.through(
        jobs.spend_after_alerts(payments, transactions, JobFolders.scratch(spark))
    )


def payments_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid payment from the at-least-once feed exactly once, restarting the job midway."""
    replay = Replay(_read_payments(spark, data_dir))
    folders = JobFolders.scratch(spark)
    replay.play(jobs.landing(replay.stream, folders), share=0.5)
    return replay.through(jobs.landing(replay.stream, folders))


def fraud_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all alerts from the stored payment history."""
    return reports.build_alert_history(_read_payments(spark, data_dir))


def fraud_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alert history and attributes of each alerted account."""
    return reports.summarize_alerted_accounts(
        _read_payments(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 27 parameter combinations of the fraud rule against analyst verdicts."""
    return reports.backtest_rule(
        _read_payments(spark, data_dir), read_table(spark, data_dir, "payment_labels")
    )


def fraud_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's spend in the hour after each alert."""
    return reports.compute_alert_exposure(_read_payments(spark, data_dir))


def fraud_probe_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive small payments on the same account."""
    return reports.find_probe_runs(_read_payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts linked by alerts with the same amounts on the same day."""
    return reports.find_fraud_rings(_read_payments(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per customer segment."""
    return reports.estimate_payment_quantiles(
        _read_payments(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last two calendar days of payments with a model trained on earlier verdicts."""
    labels = read_table(spark, data_dir, "payment_labels")
    return model.score_latest_payments(
        _read_payments(spark, data_dir),
        labels,
        f"{scratch(spark, 'model').path}/forest",
    )
