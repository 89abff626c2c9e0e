"""Entry points that run the spend reports and jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import scratch
from weirline.functions.time import DAY
from weirline.plans.spend import clusters, jobs, reports
from weirline.sinks.http import StubReceiver
from weirline.sinks.tables import KeyedTable, SnapshotTable
from weirline.sources.declared import TableCatalog
from weirline.sources.replay import Replay
from weirline.sources.tables import SCHEMAS, read_table, table_path
from weirline.streaming.job import JobFolders

FLOOR_HOUR = "timestampadd(HOUR, hour(t), CAST(CAST(t AS DATE) AS TIMESTAMP_NTZ))"
SPEND_OF_ALL_ACCOUNTS = """
    SELECT floor_hour(transaction_time) AS log_ts,
           count(*) AS transactions,
           count(DISTINCT account_id) AS accounts,
           sum(amount) AS amount
    FROM typed_transactions
    WHERE transaction_time IS NOT NULL
    GROUP BY log_ts
"""
WINDOWED_SPEND = """
    SELECT account_id, window.start AS log_ts, sum(amount) AS amount
    FROM streamed_transactions
    GROUP BY account_id, window(transaction_time, '1 hour')
"""
WINDOWED_COUNTS = """
    SELECT account_id, window.start AS log_ts, count(*) AS transactions, sum(amount) AS amount
    FROM streamed_transactions
    GROUP BY account_id, window(transaction_time, '1 hour')
"""


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_transactions")


def spend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream final spend per account and closed hourly window from polled JSON to a stub HTTP receiver."""
    replay = Replay(
        read_table(spark, data_dir, "spend_polls").select(
            "poll_seq", "fetched_at", "body"
        ),
        "fetched_at",
    )
    receiver = StubReceiver(spark)
    source_options = {"connector": "responses", "path": replay.inbox, "format": "json"}
    sink_options = {"connector": "http", **receiver.options}
    job = jobs.final_report(
        spark,
        source_options,
        sink_options,
        JobFolders.scratch(spark),
        transport=receiver.transport,
    )
    return replay.through(job)


def spend_report_updating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly report with streaming upserts, including late transactions."""
    replay = Replay(_read_transactions(spark, data_dir))
    return replay.through(
        jobs.updating_report(replay.stream, JobFolders.scratch(spark))
    )


def segment_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly spend per customer segment from the transaction stream."""
    replay = Replay(_read_transactions(spark, data_dir))
    accounts = read_table(spark, data_dir, "accounts")
    return replay.through(
        jobs.segment_spend(replay.stream, accounts, JobFolders.scratch(spark))
    )


def account_running_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running total after every streamed transaction, restarting the job midway."""
    replay = Replay(_read_transactions(spark, data_dir).drop("transaction_time"))
    folders = JobFolders.scratch(spark)
    replay.play(jobs.account_totals(replay.stream, folders), share=0.5)
    return replay.through(jobs.account_totals(replay.stream, folders))


def spend_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full hourly report from the archived raw responses."""
    report = SnapshotTable(spark, scratch(spark, "report").path)
    reports.rebuild_report(read_table(spark, data_dir, "spend_polls"), report)
    return report.read()


def spend_report_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report by incrementally merging daily loads."""
    report = KeyedTable(spark, scratch(spark, "report").path, reports.REPORT_KEY)
    merged_dates = reports.merge_daily_loads(
        _read_transactions(spark, data_dir), report
    )
    return (
        report.read()
        if merged_dates
        else spark.createDataFrame(
            [], f"{reports.REPORT_SCHEMA}, loads INT, last_load DATE"
        )
    )


def declared_tables_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly spend across all accounts from a declared source into a declared sink, using a SQL UDF."""
    catalog = TableCatalog(spark)
    source_options = {
        "connector": "parquet",
        "path": table_path(data_dir, "spend_transactions"),
    }
    catalog.declare_source(
        "typed_transactions", SCHEMAS["spend_transactions"], source_options
    )
    sink = catalog.declare_sink(
        "hourly_spend",
        "log_ts TIMESTAMP_NTZ, transactions BIGINT, accounts BIGINT, amount BIGINT",
        {"connector": "parquet", "path": scratch(spark, "sink").path},
    )
    catalog.define_function(
        "floor_hour", "t TIMESTAMP_NTZ", "TIMESTAMP_NTZ", FLOOR_HOUR
    )
    catalog.insert_into("hourly_spend", SPEND_OF_ALL_ACCOUNTS)
    return sink.read()


def _run_continuous_insert(replay: Replay, sql: str, sink_schema: str) -> DataFrame:
    spark = replay.stream.sparkSession
    folders = JobFolders.scratch(spark)
    catalog = TableCatalog(spark, folders)
    catalog.declare_source(
        "streamed_transactions",
        SCHEMAS["spend_transactions"],
        {"connector": "parquet", "path": replay.inbox},
        event_time="transaction_time",
        tolerance=reports.WATERMARK_TOLERANCE,
    )
    sink_options = {"connector": "parquet", "path": folders.output}
    catalog.declare_sink(
        "spend_report", sink_schema, sink_options, key=reports.REPORT_KEY
    )
    return replay.through(catalog.insert_job("spend_report", sql))


def spend_report_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit closed hourly windows with a watermarked continuous SQL insert, replaying input in event-time order."""
    replay = Replay(_read_transactions(spark, data_dir), "transaction_time")
    return _run_continuous_insert(replay, WINDOWED_SPEND, reports.REPORT_SCHEMA)


def continuous_sql_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a continuous SQL insert on half-day batches of arrivals, so that its watermark drops late rows."""
    schema = (
        "account_id BIGINT, log_ts TIMESTAMP_NTZ, transactions BIGINT, amount BIGINT"
    )
    return _run_continuous_insert(
        Replay(_read_transactions(spark, data_dir), deliveries=DAY / 2),
        WINDOWED_COUNTS,
        schema,
    )


def spend_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions that arrived after their hourly window closed."""
    return reports.find_late_transactions(_read_transactions(spark, data_dir))


def spend_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections for the account-hours affected by late transactions."""
    return reports.compute_corrections(_read_transactions(spark, data_dir))


def spend_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late data the hourly report would drop at each of several watermark tolerances."""
    return reports.sweep_tolerances(_read_transactions(spark, data_dir))


def spend_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account and overall cumulative spend after every stored transaction."""
    return reports.compute_running_totals(_read_transactions(spark, data_dir))


def spend_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by spend for each hour."""
    return reports.get_top_accounts(
        _read_transactions(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def spend_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by day and customer segment, with subtotals."""
    return reports.build_segment_rollup(
        _read_transactions(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an account's spend far exceeds its trailing 24-hour average."""
    return reports.detect_spend_spikes(_read_transactions(spark, data_dir))


def account_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into four clusters by hour-of-day spending pattern."""
    return clusters.cluster_accounts(_read_transactions(spark, data_dir))
