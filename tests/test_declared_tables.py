import json
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from tests.fake_web import ScriptedTransport
from tests.support import Feed, at, row_multiset
from weirline.sinks.http import StubReceiver
from weirline.sources.declared import TableCatalog

TRANSACTION_SCHEMA = "account_id BIGINT, amount BIGINT, transaction_time TIMESTAMP_NTZ"


def parquet(path) -> dict[str, str]:
    return {"connector": "parquet", "path": str(path)}


@pytest.mark.parametrize(
    ("schema", "options", "complaint"),
    [
        ("id INT", {"path": "x"}, "needs the option connector"),
        ("id INT", {"connector": "ftp"}, "needs the option connector"),
        ("id INT", {"connector": "parquet"}, "missing or blank options: path"),
        (
            "id INT",
            {"connector": "parquet", "path": "x", "url": "x"},
            "unknown options: url",
        ),
        ("id INT", {"connector": "http", "url": " "}, "missing or blank options: url"),
        ("tags ARRAY<INT>", {"connector": "http", "url": "x"}, "unsupported type"),
    ],
)
@pytest.mark.parametrize(
    "declare", [TableCatalog.declare_source, TableCatalog.declare_sink]
)
def test_invalid_declarations_raise_descriptive_errors(
    spark, declare, schema, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        declare(TableCatalog(spark), "t", schema, options)


def test_key_and_event_time_columns_must_exist_in_schema(spark):
    with pytest.raises(ValueError, match="no column key"):
        TableCatalog(spark).declare_sink("t", "id INT", parquet("x"), key=["key"])
    with pytest.raises(ValueError, match="no column time"):
        TableCatalog(spark).declare_source(
            "t", "id INT", parquet("x"), event_time="time"
        )


@pytest.mark.parametrize(
    "sql", ["SELECT 1 AS other", "SELECT 'x' AS id", "SELECT 1 AS id, 2 AS more"]
)
def test_insert_rejects_sink_schema_mismatch(spark, tmp_path, sql):
    catalog = TableCatalog(spark)
    catalog.declare_sink("target", "id INT", parquet(tmp_path))
    with pytest.raises(ValueError, match="target takes"):
        catalog.insert_into("target", sql)
    assert not list(tmp_path.iterdir())


def test_upserts_from_http_source_with_sql_function_and_pandas_udf(spark, tmp_path):
    @pandas_udf("string")
    def to_uppercase(texts: pd.Series) -> pd.Series:
        return texts.str.upper()

    responses = [
        (200, '{"id":1,"body":"a"}'),
        None,
        (200, "oops"),
        (500, '{"id":"2","body":"b"}'),
    ]
    catalog = TableCatalog(spark, transport=ScriptedTransport({"a": responses}))
    catalog.declare_source(
        "notes",
        "id INT, body STRING",
        {"connector": "http", "url": "a", "polls": "4", "pause": "0"},
    )
    sink = catalog.declare_sink(
        "target", "id INT, body STRING", parquet(tmp_path), key=["id"]
    )
    catalog.define_function("doubled", "n INT", "INT", "2 * n")
    spark.udf.register("shouted", to_uppercase)

    catalog.insert_into("target", "SELECT body, id FROM notes")
    catalog.insert_into(
        "target", "SELECT doubled(id) AS id, shouted(body) AS body FROM notes"
    )
    assert row_multiset(sink.read()) == row_multiset([(1, "a"), (2, "A"), (4, "B")])


def test_streaming_sql_posts_each_closed_hourly_window(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "spend_transactions")
    receiver = StubReceiver(spark)
    catalog = TableCatalog(spark, folders, receiver.transport)
    source_options = parquet(feed.folder)
    tolerance = timedelta(seconds=5)
    catalog.declare_source(
        "spent",
        TRANSACTION_SCHEMA,
        source_options,
        event_time="transaction_time",
        tolerance=tolerance,
    )
    catalog.declare_sink(
        "report",
        "log_ts TIMESTAMP_NTZ, amount BIGINT",
        {"connector": "http", **receiver.options},
    )
    job = catalog.insert_job(
        "report",
        "SELECT window.start AS log_ts, sum(amount) AS amount FROM spent GROUP BY window(transaction_time, '1 hour')",
    )

    for batch, expected_totals in [
        ([(1, 600), (2, 3604)], []),
        ([(4, 1200), (8, 3605)], [5]),
        ([(16, 1800)], [5]),
    ]:
        feed.deliver([(0, at(0), 1, amount, at(seconds)) for amount, seconds in batch])
        job.catch_up()
        posted = [json.loads(payload) for (payload,) in receiver.received().collect()]
        assert posted == [
            {"log_ts": "2024-03-10 00:00:00", "amount": amount}
            for amount in expected_totals
        ]


def test_update_mode_requires_key_and_upserts_by_key(spark, tmp_path, folders):
    feed = Feed(spark, tmp_path, "spend_transactions")
    catalog = TableCatalog(spark, folders)
    catalog.declare_source("spent", TRANSACTION_SCHEMA, parquet(feed.folder))
    catalog.declare_sink(
        "keyless", "account_id BIGINT, total BIGINT", parquet(folders.output)
    )
    catalog.declare_sink(
        "totals",
        "account_id BIGINT, total BIGINT",
        parquet(folders.output),
        key=["account_id"],
    )
    sql = "SELECT account_id, sum(amount) AS total FROM spent GROUP BY account_id"

    with pytest.raises(ValueError, match="needs a key"):
        catalog.insert_job("keyless", sql, updating=True)
    job = catalog.insert_job("totals", sql, updating=True)
    assert row_multiset(
        feed.play(job, [(1, at(0), 7, 1, None)], [(2, at(0), 7, 2, None)])
    ) == row_multiset([(7, 3)])
