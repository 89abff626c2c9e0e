"""Streaming spend jobs."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from weirline.functions.time import HOUR
from weirline.operators.lateness import mark_late
from weirline.plans.spend.reports import (
    REPORT_SCHEMA,
    REPORT_KEY,
    WATERMARK_TOLERANCE,
    TRANSACTION_SCHEMA,
    aggregate_hourly_spend,
    with_hour,
)
from weirline.sinks.output import Output
from weirline.sinks.tables import KeyedTable
from weirline.sources.declared import TableCatalog
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import Batch, KeyedState, ordered_job, running_sum_step
from weirline.streaming.windows import upsert_job
from weirline.web.transport import Transport


def final_report(
    spark: SparkSession,
    source_options: Mapping[str, str],
    sink_options: Mapping[str, str],
    folders: JobFolders,
    tolerance: timedelta = WATERMARK_TOLERANCE,
    transport: Transport | None = None,
) -> StreamJob:
    """Sum polled transactions per account and hourly event-time window, emitting each window once when it closes.

    A window closes when any transaction arrives with an event time at least ``tolerance`` past the window end.
    Transactions that arrive for a closed window are dropped. The state holds the partial sums of open windows.
    Each keeps its latest transaction time, so the next batch can treat it as a single transaction that arrived first.
    """
    catalog = TableCatalog(spark, folders, transport)
    sink = catalog.declare_sink(
        "spend_report", REPORT_SCHEMA, sink_options, key=REPORT_KEY
    )
    source = catalog.declare_source(
        "transactions",
        TRANSACTION_SCHEMA,
        source_options,
        event_time="transaction_time",
        tolerance=tolerance,
    )

    def process_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
        transactions = batch.cache(batch.behind_carried(batch.rows))
        hourly_sums = batch.cache(
            mark_late(
                transactions, source.event_time, HOUR, source.tolerance, batch.scratch()
            )
            .filter("NOT is_late")
            .groupBy(
                "account_id",
                col("window_start").alias("log_ts"),
                isnotnull("closer").alias("closed"),
            )
            .agg(
                F.sum("amount").alias("amount"),
                F.max("transaction_time").alias("transaction_time"),
            )
        )
        open_windows = hourly_sums.filter("NOT closed").select(
            "account_id", "amount", "transaction_time"
        )
        return hourly_sums.filter("closed").select(*REPORT_KEY, "amount"), open_windows

    output = Output(spark, folders.output, forward=sink.insert)
    return ordered_job(source.rows, process_batch, output, folders, clock="ts").after(
        *catalog.pollers
    )


def updating_report(transactions: DataFrame, folders: JobFolders) -> StreamJob:
    """Maintain the hourly report with upserts, so totals are visible immediately and late data is never dropped."""
    return upsert_job(aggregate_hourly_spend(transactions), REPORT_KEY, folders)


def segment_spend(
    transactions: DataFrame, accounts: DataFrame, folders: JobFolders
) -> StreamJob:
    """Maintain hourly spend per customer segment by joining the stream to ``accounts``.

    Each batch is pre-aggregated per account so that high-volume accounts do not skew the join.
    """
    table = KeyedTable(transactions.sparkSession, folders.output, ["segment", "log_ts"])
    sum_cols = ["transactions", "amount"]
    max_cols = ["largest_amount"]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in max_cols),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_row = with_hour(batch_df).selectExpr(
            *REPORT_KEY, "1 AS transactions", "amount", "amount AS largest_amount"
        )
        per_account = per_row.groupBy(*REPORT_KEY).agg(*agg_exprs)
        per_segment = (
            per_account.join(accounts, "account_id", "left")
            .groupBy(*table.key)
            .agg(*agg_exprs)
        )
        table.merge(per_segment, batch_id, sums=sum_cols, maxima=max_cols)

    return StreamJob(transactions, process_batch, table.read, folders)


def account_totals(transactions: DataFrame, folders: JobFolders) -> StreamJob:
    """Append each account's cumulative spend after every transaction, in arrival order."""
    state = KeyedState(transactions.sparkSession, folders, ["account_id"])
    step = running_sum_step(col("amount"), ["seq", "ts", "account_id", "total"], state)
    return ordered_job(
        transactions,
        step,
        Output(transactions.sparkSession, folders.output),
        folders,
        clock="ts",
    )
