"""Test helpers for building small inputs, running streaming jobs batch by batch, and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from weirline.sources.tables import SCHEMAS, read_feed, table_path
from weirline.streaming.job import StreamJob

MIDNIGHT = datetime(2024, 3, 10)

_ARROW_TYPES = {
    "ARRAY<STRING>": pa.list_(pa.string()),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
    "DOUBLE": pa.float64(),
    "FLOAT": pa.float32(),
    "INT": pa.int32(),
    "SMALLINT": pa.int16(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "TINYINT": pa.int8(),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight on the day DST starts in the test session's time zone."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_feed_rows(*entries: tuple, first_seq: int = 1) -> list[tuple]:
    """Convert ``(seconds, values...)`` entries to feed rows ``(seq, ts, values...)``."""
    return [
        (seq, at(seconds), *values)
        for seq, (seconds, *values) in enumerate(entries, first_seq)
    ]


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
    )


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def text_lines(directory: str) -> list[str]:
    """Return the sorted lines of all text part files under a directory."""
    return sorted(
        line
        for file in Path(directory).rglob("part-*")
        for line in file.read_bytes().decode().split("\n")[:-1]
    )


class Feed:
    """A streaming file source that tests write to one micro-batch at a time."""

    def __init__(self, spark: SparkSession, root: Path, name: str):
        self.folder = root / name
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), name)
        self._schema = SCHEMAS[name]
        self._files = 0

    def deliver(self, rows: Iterable[tuple]) -> None:
        self._files += 1
        pq.write_table(create_arrow_table(rows, self._schema), self.folder / "_writing")
        (self.folder / "_writing").rename(self.folder / f"{self._files}.parquet")

    def play(self, job: StreamJob, *batches: Sequence[tuple]) -> DataFrame:
        """Start or resume the job, process the batches in order, then stop it and return its current result."""
        with job.running() as queries:
            for rows in batches:
                self.deliver(rows)
                drain(queries)
        return job.result()


def drain(queries: list) -> None:
    for query in queries:
        query.processAllAvailable()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(table_path(data_dir, name)).exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names and rows match the DuckDB query result, and return the row count.

    Floats are compared with a relative tolerance of 1e-9. All other values must match exactly.
    """
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    actual_rows = sorted(map(tuple, result_df.collect()), key=sort_key)
    expected_rows = sorted(expected.fetchall(), key=sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        for value, expected_value in zip(row, expected_row):
            both_floats = isinstance(value, float) and isinstance(expected_value, float)
            assert (
                math.isclose(value, expected_value, rel_tol=1e-9)
                if both_floats
                else value == expected_value
            ), f"{row} is not {expected_row}"
    return len(actual_rows)


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Return the total shuffle records and bytes written while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def probe_stage_id() -> int:
        tag = uuid.uuid4().hex
        context.addJobTag(tag)
        spark.range(1).collect()
        context.removeJobTag(tag)
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(
            context.statusTracker().getJobIdsForTag(tag)[0]
        ).stageIds[0]

    first_stage_id, stages = probe_stage_id(), []
    action()
    for stage_id in range(first_stage_id, probe_stage_id()):
        if tracker.getStageInfo(stage_id):
            stages.append(context.statusStore().lastStageAttempt(stage_id))
    return ShuffleMetrics(
        *map(
            sum,
            zip(
                *(
                    (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
                    for stage in stages
                )
            ),
        )
    )
