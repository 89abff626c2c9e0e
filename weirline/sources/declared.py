"""Source and sink tables declared by name, schema and options, and connected by Spark SQL queries.

The ``connector`` option selects a table's backend:

``parquet``
    Parquet data at ``path``. Sinks upsert if they have a key and append otherwise.
``http``
    Endpoints to poll or a receiver to post to, configured as described by ``HttpOptions``.
``responses``
    Raw HTTP responses already landed at ``path``, decoded the same way as an ``http`` source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import (
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from weirline.folders import read_file_stream
from weirline.functions.json import check_supported
from weirline.functions.time import arrival_time, from_instant
from weirline.operators.decode import decode_valid_rows
from weirline.operators.windows import with_watermark
from weirline.sinks.http import HttpSink
from weirline.sinks.tables import BatchTable, KeyedTable
from weirline.sources.http import RESPONSE_SCHEMA, HttpSource
from weirline.streaming.job import JobFolders, StreamJob
from weirline.web.options import validate_option_names
from weirline.web.transport import Transport

_ARRIVAL_FIELDS = (
    StructField("ts", TimestampNTZType()),
    StructField("seq", LongType()),
)


@dataclass(frozen=True)
class SourceTable:
    """A source whose ``rows`` hold the declared columns plus the arrival metadata columns ``ts`` and ``seq``.

    If the data has no arrival metadata, ``ts`` is the timestamp of the batch that read the row and ``seq`` is null.
    """

    rows: DataFrame
    event_time: str | None
    tolerance: timedelta


@dataclass(frozen=True)
class SinkTable:
    name: str
    schema: StructType
    key: tuple[str, ...]
    target: HttpSink | BatchTable | KeyedTable

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the sink schema and reorder its columns to match.

        Names and types must match, except that TIMESTAMP is converted to UTC where the sink expects TIMESTAMP_NTZ.
        """
        ltz_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampType)
        ]
        ntz_columns = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, TimestampNTZType)
        ]
        df = df.withColumns(
            {
                name: from_instant(col(name))
                for name in ltz_columns
                if name in ntz_columns
            }
        )
        actual, expected = (
            [field.simpleString() for field in schema]
            for schema in (df.schema, self.schema)
        )
        if sorted(actual) != sorted(expected):
            raise ValueError(
                f"table {self.name} takes ({', '.join(expected)}), not ({', '.join(actual)})"
            )
        return df.select(*self.schema.names)

    def insert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` to the sink. ``batch_id`` defaults to the next batch id."""
        df = self.conform(df)
        if isinstance(self.target, HttpSink):
            self.target.post(df)
            return
        if batch_id is None:
            batch_id = max(self.target.batch_ids(), default=-1) + 1
        write_batch = (
            self.target.upsert
            if isinstance(self.target, KeyedTable)
            else self.target.append
        )
        write_batch(df, batch_id)

    def read(self) -> DataFrame:
        if isinstance(self.target, HttpSink):
            raise ValueError(
                f"table {self.name} is an HTTP receiver and cannot be read"
            )
        return self.target.read()


def _parse_declaration(
    name: str,
    ddl: str,
    required_columns: Sequence[str],
    options: Mapping[str, str],
    connectors: Sequence[str],
) -> tuple[StructType, str, dict[str, str]]:
    """Validate a table declaration and return its parsed schema, connector and connector options."""
    schema = StructType.fromDDL(ddl)
    if missing_columns := [
        column for column in required_columns if column not in schema.names
    ]:
        raise ValueError(f"table {name} has no column {', '.join(missing_columns)}")
    config = dict(options)
    connector = config.pop("connector", None)
    if connector not in connectors:
        raise ValueError(
            f"table {name} needs the option connector, one of {', '.join(connectors)}"
        )
    if connector == "responses" and config.pop("format", "json").lower() != "json":
        raise ValueError("option format must be json")
    if connector != "http":
        validate_option_names(config, ["path"], required=["path"])
    if connector != "parquet":
        check_supported(schema)
    return schema, connector, config


class TableCatalog:
    """A catalog of declared tables. Sources are read as streams if ``folders`` is given, otherwise in batch mode."""

    def __init__(
        self,
        spark: SparkSession,
        folders: JobFolders | None = None,
        transport: Transport | None = None,
    ):
        self.spark = spark
        self.pollers: list[StreamJob] = []
        self._folders = folders
        self._transport = transport
        self._sinks: dict[str, SinkTable] = {}

    def _read_files(self, path: str, schema: StructType | str) -> DataFrame:
        return (
            read_file_stream(self.spark, path, schema)
            if self._folders
            else self.spark.read.schema(schema).parquet(path)
        )

    def _poll(self, name: str, options: Mapping[str, str]) -> DataFrame:
        source = HttpSource(self.spark, options, self._transport)
        if not self._folders:
            return source.land_all(JobFolders.scratch(self.spark))
        landing_folders = self._folders.stage(name)
        self.pollers.append(source.landing_job(landing_folders))
        return BatchTable(self.spark, landing_folders.output).read_stream(
            RESPONSE_SCHEMA
        )

    def declare_source(
        self,
        name: str,
        ddl: str,
        options: Mapping[str, str],
        *,
        event_time: str | None = None,
        tolerance: timedelta = timedelta(0),
    ) -> SourceTable:
        """Register a source as a temp view. Streams are watermarked on ``event_time`` with a delay of ``tolerance``."""
        required = [event_time] if event_time else []
        schema, connector, config = _parse_declaration(
            name, ddl, required, options, ("parquet", "http", "responses")
        )
        arrival_fields = [
            field for field in _ARRIVAL_FIELDS if field.name not in schema.names
        ]
        if connector == "parquet":
            df = self._read_files(
                config["path"], StructType([*schema, *arrival_fields])
            )
            if "ts" not in schema.names:
                df = df.withColumn("ts", coalesce("ts", arrival_time()))
        else:
            raw_df = (
                self._poll(name, config)
                if connector == "http"
                else self._read_files(config["path"], RESPONSE_SCHEMA)
            )
            bodies_df = raw_df.selectExpr(
                "fetched_at AS ts", "poll_seq AS seq", "body AS _body"
            ).drop(*schema.names)
            df = decode_valid_rows(bodies_df, "_body", schema).drop("_body")
        view_df = df.select(*schema.names)
        (
            with_watermark(view_df, event_time, tolerance) if event_time else view_df
        ).createOrReplaceTempView(name)
        return SourceTable(df, event_time, tolerance)

    def declare_sink(
        self,
        name: str,
        ddl: str,
        options: Mapping[str, str],
        *,
        key: Sequence[str] = (),
    ) -> SinkTable:
        """Register a sink under ``name``. Rows are upserted by ``key`` if one is given."""
        schema, connector, config = _parse_declaration(
            name, ddl, key, options, ("parquet", "http")
        )
        if connector == "http":
            target = HttpSink(config, self._transport)
        else:
            target = (
                KeyedTable(self.spark, config["path"], key)
                if key
                else BatchTable(self.spark, config["path"])
            )
        self._sinks[name] = SinkTable(name, schema, tuple(key), target)
        return self._sinks[name]

    def define_function(
        self, name: str, parameters: str, return_type: str, body: str
    ) -> None:
        """Register a temporary scalar SQL function. For Python UDFs, use ``spark.udf.register``."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
        )

    def sink(self, name: str) -> SinkTable:
        if name not in self._sinks:
            raise ValueError(f"no sink is declared as {name}")
        return self._sinks[name]

    def insert_into(self, name: str, sql: str) -> None:
        """Run ``sql`` once and write its result to a sink."""
        self.sink(name).insert(self.spark.sql(sql))

    def insert_job(self, name: str, sql: str, *, updating: bool = False) -> StreamJob:
        """Build a job that streams the result of ``sql`` to a sink in append mode, or update mode if ``updating``."""
        sink = self.sink(name)
        if not self._folders:
            raise ValueError(
                "a continuous insert needs tables that were declared with job folders"
            )
        if updating and not sink.key:
            raise ValueError(f"table {name} needs a key to take updates")
        df = sink.conform(self.spark.sql(sql))
        output_mode = "update" if updating else "append"
        return StreamJob(df, sink.insert, sink.read, self._folders, output_mode).after(
            *self.pollers
        )
