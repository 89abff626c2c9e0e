"""Folder-backed tables, written one numbered batch at a time.

Each batch is written to a hidden staging folder and committed by renaming it to ``batch=<id>``, unless that id
already exists. Readers therefore never see a partial batch, and retries are idempotent. Like Spark's
streaming checkpoints, this requires a file system with atomic folder renames.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    max_by,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from weirline import folders
from weirline.folders import ManagedFolder
from weirline.functions.time import to_instant

BATCH_COLUMN = "batch"
_DAY, _HOUR = "day", "hour"
_METADATA_FILE = "_notes.json"


class BatchTable:
    """An append-only table partitioned by batch id."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._schema: StructType | None = None

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def has(self, batch_id: int) -> bool:
        return folders.exists(self.spark, self._folder(batch_id))

    def batch_ids(self) -> list[int]:
        names = folders.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}="))
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        )

    def append(
        self,
        rows: DataFrame | None,
        batch_id: int,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> ManagedFolder | None:
        """Commit ``rows``, ``notes`` metadata or both as a batch. Return its folder, or None if the id exists.

        The rows are evaluated either way, because a stateful stream only commits its state during evaluation.
        """
        staging = ManagedFolder(self.spark, self.path, "_pending")
        try:
            if rows is not None:
                rows.write.save(
                    staging.path, self._format, "append", list(partition_by) or None
                )
                self._schema = rows.schema
            if notes is not None:
                folders.write_text(
                    self.spark, f"{staging.path}/{_METADATA_FILE}", json.dumps(notes)
                )
        except Exception:
            staging.discard()
            raise
        if self.has(batch_id):
            staging.discard()
            return None
        staging.publish_as(self._folder(batch_id))
        return staging

    def notes(self, batch_id: int) -> dict:
        return json.loads(
            folders.read_text(self.spark, f"{self._folder(batch_id)}/{_METADATA_FILE}")
        )

    def read_numbered(self, batch_ids: Sequence[int] = ()) -> DataFrame:
        """Read the given batches (all by default), including the batch id column."""
        reader = self.spark.read.format(self._format).options(
            basePath=self.path, lineSep="\n"
        )
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.load(
            [self._folder(batch_id) for batch_id in batch_ids] or self.path
        )

    def read(self, *batch_ids: int) -> DataFrame:
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_stream(self, schema: StructType | str) -> DataFrame:
        """Read the table as a stream. Batches arrive whole and in commit order."""
        return folders.read_file_stream(
            self.spark,
            folders.ensure_folder(self.spark, self.path),
            schema,
            self._format,
        )


class HourlyTable:
    """An append-only table partitioned by time, so that lookups scan only the hours they need.

    Hours and days are counted from the epoch. A batch has one folder in each day partition it writes to,
    suffixed with a bitmask of the hours it contains. Retrying a batch commits only the missing days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @staticmethod
    def hour(time_col: Column) -> Column:
        """Return the hour bucket of ``time_col``, in hours since the epoch."""
        return floor(unix_seconds(to_instant(time_col)) / 3600).alias(_HOUR)

    def _days_in(self, folder: str) -> list[int]:
        names = folders.list_names(self.spark, folder)
        return sorted(
            int(name.removeprefix(f"{_DAY}="))
            for name in names
            if name.startswith(f"{_DAY}=")
        )

    def _filed(self, days: Collection[int]) -> Iterator[tuple[str, int, set[int]]]:
        """Yield the path, batch id and hours of each batch folder in the given day partitions."""
        for day in days:
            for name in folders.list_names(self.spark, f"{self.path}/{_DAY}={day}"):
                batch_id, hour_mask = name.split("-")
                hours = {
                    24 * day + hour
                    for hour in range(24)
                    if int(hour_mask, 16) >> hour & 1
                }
                yield f"{self.path}/{_DAY}={day}/{name}", int(batch_id), hours

    def hours_of(self, rows: DataFrame, time_col: Column) -> list[int]:
        """Collect the distinct hour buckets of ``time_col`` in ``rows``."""
        return [
            hour for (hour,) in rows.select(self.hour(time_col)).distinct().collect()
        ]

    def next_after(self, hours: Collection[int]) -> set[int]:
        """Return the next non-empty hour after each of ``hours``, where one exists."""
        days = {hour // 24 for hour in hours}
        candidates = self._filed(
            days | _find_successors(days, self._days_in(self.path))
        )
        return _find_successors(
            hours,
            sorted({hour for *_, batch_hours in candidates for hour in batch_hours}),
        )

    def append(self, rows: DataFrame, time_col: Column, batch_id: int) -> None:
        staging = ManagedFolder(self.spark, self.path, "_pending")
        metrics = Observation()
        hourly_df = rows.select("*", self.hour(time_col)).withColumn(
            _DAY, floor(col(_HOUR) / 24)
        )
        try:
            hourly_df.observe(metrics, collect_set(_HOUR).alias("hours")).write.parquet(
                staging.path, "append", _DAY
            )
            for day in self._days_in(staging.path):
                hour_mask = sum(
                    1 << hour % 24 for hour in metrics.get["hours"] if hour // 24 == day
                )
                target = f"{folders.ensure_folder(self.spark, f'{self.path}/{_DAY}={day}')}/{batch_id}-{hour_mask:06x}"
                if not folders.exists(self.spark, target):
                    folders.rename(self.spark, f"{staging.path}/{_DAY}={day}", target)
        finally:
            staging.discard()

    def read(self, hours: Collection[int], before: int) -> DataFrame | None:
        """Read the given ``hours`` from batches with an id below ``before``. Return None if there is no data."""
        entries = self._filed({hour // 24 for hour in hours})
        paths = [
            path
            for path, batch_id, batch_hours in entries
            if batch_id < before and not batch_hours.isdisjoint(hours)
        ]
        if not paths:
            return None
        return (
            self.spark.read.parquet(*paths, recursiveFileLookup=True)
            .filter(col(_HOUR).isin(*hours))
            .drop(_HOUR)
        )


def _find_successors(values: Collection[int], sorted_values: list[int]) -> set[int]:
    return {
        sorted_values[idx]
        for value in values
        if (idx := bisect_right(sorted_values, value)) < len(sorted_values)
    }


class SnapshotTable:
    """A versioned table in which each snapshot fully replaces the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(spark, path)
        self._written: list[ManagedFolder] = []

    def versions(self) -> list[int]:
        return self._versions.batch_ids()

    def replace(
        self,
        rows: DataFrame | None,
        version: int | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Write a new version. Of the versions written by this instance, only the last two are retained.

        The previous version is kept for in-flight readers and for retries of the latest version.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if folder := self._versions.append(rows, version, notes=notes):
            self._written.append(folder)
        if len(self._written) > 2:
            self._written.pop(0).discard()

    def notes(self, version: int) -> dict:
        return self._versions.notes(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        return self._versions.read(
            max(self.versions(), default=0) if version is None else version
        )


class KeyedTable:
    """A merge-on-read table with one row per key, upserted with increasing batch ids. Null is a valid key.

    An upsert writes only the changed rows. Reads take the latest row per key from the last snapshot and
    subsequent deltas; a snapshot is taken every ``snapshot_every`` upserts. Deltas that this instance wrote
    two snapshots ago are purged, but their empty folders remain as commit markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.key = list(key)
        self._changes = BatchTable(spark, f"{path}/changes")
        self._snapshots = SnapshotTable(spark, f"{path}/snapshots")
        self._snapshot_every = snapshot_every
        self._written: list[ManagedFolder] = []

    def batch_ids(self) -> list[int]:
        """Return the ids of the batches applied so far."""
        return self._changes.batch_ids()

    def _unsettled(self, before: float = math.inf) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version and the ids of the batches applied after it."""
        snapshot_version = max(
            (version for version in self._snapshots.versions() if version < before),
            default=None,
        )
        lower_bound = -math.inf if snapshot_version is None else snapshot_version
        return snapshot_version, [
            batch_id for batch_id in self.batch_ids() if lower_bound < batch_id < before
        ]

    def _history(self, before: float = math.inf) -> DataFrame:
        snapshot_version, delta_ids = self._unsettled(before)
        if snapshot_version is None:
            return self._changes.read_numbered(delta_ids)
        snapshot_df = self._snapshots.read(snapshot_version).withColumn(
            BATCH_COLUMN, lit(snapshot_version)
        )
        return (
            snapshot_df.unionByName(self._changes.read_numbered(delta_ids))
            if delta_ids
            else snapshot_df
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row per key. Pass the latest batch id as ``before`` to read the state preceding it."""
        history_df = self._history(before)
        columns = [column for column in history_df.columns if column != BATCH_COLUMN]
        latest_values = [
            max_by(column, BATCH_COLUMN).alias(column)
            for column in columns
            if column not in self.key
        ]
        return (
            history_df.groupBy(*self.key)
            .agg(F.max(BATCH_COLUMN), *latest_values)
            .select(*columns)
        )

    def upsert(
        self, rows: DataFrame, batch_id: int, obsolete: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Replaying a batch is idempotent.

        If a snapshot is due, rows matching the ``obsolete`` predicate are dropped from it.
        """
        applied_ids = self.batch_ids()
        if applied_ids and batch_id < applied_ids[-1] and batch_id not in applied_ids:
            raise ValueError(
                f"batch {batch_id} cannot be applied after batch {applied_ids[-1]}"
            )
        if folder := self._changes.append(rows, batch_id):
            self._written.append(folder)
        if len(self._unsettled()[1]) >= self._snapshot_every:
            snapshot_df = (
                self.read() if obsolete is None else self.read().filter(~obsolete)
            )
            self._snapshots.replace(snapshot_df, self.batch_ids()[-1])
        if len(self._written) > 2 * self._snapshot_every:
            self._written.pop(0).discard_contents()

    def merge(
        self,
        rows: DataFrame,
        batch_id: int,
        *,
        sums: Sequence[str],
        maxima: Sequence[str] = (),
        touching: Column | None = None,
    ) -> None:
        """Merge ``rows``, which must be unique by key, into the stored sums and maxima, inserting new keys.

        ``touching`` is a key predicate used to prune the scan. All of ``rows`` must satisfy it.
        """
        applied_ids = self.batch_ids()
        if batch_id in applied_ids:
            return
        if applied_ids:
            history_df = (
                self._history()
                if touching is None
                else self._history().filter(touching)
            )

            def get_old_and_new(column: str) -> tuple[Column, Column]:
                return max_by(column, BATCH_COLUMN), F.max(
                    when(col(BATCH_COLUMN).isNull(), col(column))
                )

            def add_null_safe(old: Column, new: Column) -> Column:
                return coalesce(old + new, old, new)

            rows = (
                history_df.unionByName(rows, allowMissingColumns=True)
                .groupBy(*self.key)
                .agg(
                    bool_or(col(BATCH_COLUMN).isNull()).alias("_changed"),
                    *(
                        add_null_safe(*get_old_and_new(column)).alias(column)
                        for column in sums
                    ),
                    *(
                        greatest(*get_old_and_new(column)).alias(column)
                        for column in maxima
                    ),
                )
                .filter("_changed")
                .select(*rows.columns)
            )
        self.upsert(rows, batch_id)
