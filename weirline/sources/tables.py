"""Schemas and readers for the source tables.

Each feed row is assigned an arrival time, ``ts``, and a sequence number, ``seq``, at ingestion. Arrival order
is ``(ts, seq)``; physical row order is not significant.
"""

from pyspark.sql import DataFrame, SparkSession

from weirline.folders import read_file_stream

LINES_SCHEMA = "seq BIGINT, ts TIMESTAMP_NTZ, value STRING"

SCHEMAS = {
    "accounts": (
        "account_id BIGINT, holder STRING, segment STRING, active BOOLEAN, tier TINYINT, branch SMALLINT, "
        "points INT, fee_rate FLOAT, balance DOUBLE, credit_limit DECIMAL(12,2), opened_on DATE, "
        "updated_at TIMESTAMP_NTZ, tags ARRAY<STRING>"
    ),
    "card_payments": "seq BIGINT, ts TIMESTAMP_NTZ, account_id BIGINT, amount DOUBLE",
    "click_lines": LINES_SCHEMA,
    "keyword_updates": "seq BIGINT, ts TIMESTAMP_NTZ, keyword STRING",
    "marker_lines": LINES_SCHEMA,
    "number_feed": "seq BIGINT, value INT",
    "payment_deliveries": (
        "delivery_no BIGINT, stored_at TIMESTAMP_NTZ, seq BIGINT, ts TIMESTAMP_NTZ, account_id BIGINT, amount DOUBLE"
    ),
    "payment_labels": "payment_seq BIGINT, reviewed_at TIMESTAMP_NTZ, is_fraud BOOLEAN",
    "spend_polls": (
        "poll_seq BIGINT, fetched_at TIMESTAMP_NTZ, url STRING, method STRING, request_body STRING, "
        "status INT, body STRING, error STRING"
    ),
    "spend_transactions": (
        "seq BIGINT, ts TIMESTAMP_NTZ, account_id BIGINT, amount BIGINT, transaction_time TIMESTAMP_NTZ"
    ),
    "text_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_feed(spark: SparkSession, source_dir: str, feed_name: str) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the schema of ``feed_name``."""
    return read_file_stream(spark, source_dir, SCHEMAS[feed_name])
