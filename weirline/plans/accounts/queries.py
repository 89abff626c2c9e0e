"""Entry point for exporting the accounts table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, from_json, json_object_keys, sort_array

from weirline.sinks.http import StubReceiver
from weirline.sources.tables import read_table

_READ_BACK_SCHEMA = (
    "account_id BIGINT, holder STRING, active INT, balance DOUBLE, credit_limit DECIMAL(12,2), "
    "opened_on STRING, updated_at STRING"
)


def http_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """POST each account as a JSON object to a stub receiver and return the deduplicated, parsed payloads."""
    receiver = StubReceiver(spark)
    receiver.sink().post(read_table(spark, data_dir, "accounts").drop("tags"))
    json_keys = array_join(sort_array(json_object_keys("payload")), ",")
    parsed_df = (
        receiver.received()
        .distinct()
        .withColumn("values", from_json("payload", _READ_BACK_SCHEMA))
    )
    account_id, *other_cols = (
        f"values.{name}" for name in parsed_df.schema["values"].dataType.names
    )
    return parsed_df.select(
        account_id, "payload", json_keys.alias("members"), *other_cols
    )
