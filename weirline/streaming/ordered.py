"""Order-dependent stream processing, using the same operators that run on historical data.

Spark's per-key state API sends all of a key's rows through one Python call, so a hot key would bottleneck
the whole job, and an unkeyed rule would run on one core. This module stores state in a table instead, such
as each account's last payment. Every micro-batch is unioned with the relevant state rows, which sort first, and
processed by the regular sliced operators.

Short-lived state, such as open windows, is *carried over* in full from batch to batch. State with one row
per key is a ``KeyedState``, where each batch upserts only the keys that it changes.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from weirline.folders import ManagedFolder, materialize
from weirline.functions.numbers import to_bigint_checked, widen_for_sum
from weirline.functions.time import interval, timestamp_literal
from weirline.operators.bundles import extract_union_part
from weirline.operators.ordered import ARRIVAL_ORDER
from weirline.operators.totals import with_running_sum
from weirline.sinks.output import Output
from weirline.sinks.tables import KeyedTable, SnapshotTable
from weirline.streaming.backlog import BatchSplitter
from weirline.streaming.job import FINAL_BATCH_ID, JobFolders, StreamJob


def is_expired(now: datetime | None, ttl: timedelta, time_col: str = "ts") -> Column:
    """Return a predicate for rows whose ``time_col`` is at least ``ttl`` before ``now``; false if ``now`` is None."""
    return (
        lit(False)
        if now is None
        else col(time_col) <= timestamp_literal(now) - interval(ttl)
    )


def union_with_earlier(earlier_df: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Union ``rows`` by name with ``earlier_df``, if any. Missing columns are filled with nulls, which sort first."""
    return (
        rows
        if earlier_df is None
        else rows.unionByName(earlier_df, allowMissingColumns=True)
    )


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ``rows`` and the rows ``carried`` over from the previous batch (None if there are none).

    ``notes`` holds a small amount of JSON metadata that a step may set. Later batches read it from ``noted``.
    """

    id: int
    rows: DataFrame
    carried: DataFrame | None
    noted: Mapping
    notes: dict
    _state_folder: str
    _cleanup: ExitStack
    _clock_note: str = "clock"

    @property
    def is_final(self) -> bool:
        """Whether this is the empty batch that follows the end of the input."""
        return self.id == FINAL_BATCH_ID

    def part(self, name: str) -> "Batch":
        """Extract part ``name`` from the tagged unions in ``rows`` and ``carried``. A missing part becomes None."""
        rows, carryover_df = (
            (
                extract_union_part(df, name)
                if df is not None and name in df.columns
                else None
            )
            for df in (self.rows, self.carried)
        )
        return replace(
            self, rows=rows, carried=carryover_df, _clock_note=f"{name} clock"
        )

    def behind_carried(self, rows: DataFrame) -> DataFrame:
        return union_with_earlier(self.carried, rows)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch completes."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def scratch(self) -> ManagedFolder:
        """Return a new temporary directory that is deleted when the batch completes."""
        folder = ManagedFolder(self.rows.sparkSession, self._state_folder, "scratch")
        self._cleanup.callback(folder.discard)
        return folder

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table until the batch completes. Unlike caching, this truncates the lineage."""
        return materialize(rows, self.scratch())

    @cached_property
    def span(self) -> tuple[datetime | None, datetime | None]:
        """The batch's minimum and maximum ``ts``."""
        return self.rows.agg(F.min("ts"), F.max("ts")).first()

    @property
    def reached(self) -> datetime | None:
        """The stream time before this batch."""
        return _get_metadata_time(self.noted, self._clock_note)

    def advance_clock(self) -> datetime | None:
        """Return the stream time (the maximum ``ts`` so far) and record it in the metadata for the next batch."""
        stream_time = max(filter(None, (self.reached, self.span[1])), default=None)
        self.notes[self._clock_note] = stream_time and stream_time.isoformat()
        return stream_time

    def has_passed(self, ttl: timedelta | None, time_col: str = "ts") -> Column:
        """Return a predicate that is true once stream time is at least ``ttl`` past ``time_col``, or at end of input.

        It is false for every row if ``ttl`` is None.
        """
        if ttl is None or self.is_final:
            return lit(ttl is not None)
        return is_expired(self.advance_clock(), ttl, time_col)

    def lags(self, tolerance: timedelta = timedelta(0)) -> bool:
        """Return whether any row's ``ts`` is at least ``tolerance`` behind the previous batch's stream time."""
        self.advance_clock()
        return bool(
            self.reached and self.span[0] and self.reached - self.span[0] >= tolerance
        )


def _get_metadata_time(notes: Mapping, name: str) -> datetime | None:
    return datetime.fromisoformat(notes[name]) if notes.get(name) else None


class KeyedState:
    """A state table with one row per key. A batch reads the state as of the previous batch, even on retry."""

    def __init__(self, spark: SparkSession, folders: JobFolders, key: Sequence[str]):
        self.table = KeyedTable(spark, f"{folders.state}/keyed", key)

    def before(self, batch: Batch) -> DataFrame | None:
        return self.table.read(before=batch.id) if batch.id else None

    def touched_by(self, batch: Batch, rows: DataFrame) -> DataFrame | None:
        """Return the state for the keys in ``rows``.

        If there are few keys, Spark filters the scan by them and avoids shuffling the rest of the state.
        """
        if (state_df := self.before(batch)) is None:
            return None
        keys_df = rows.select(struct(*self.table.key).alias("_key")).distinct()
        return batch.cache(
            state_df.join(keys_df, struct(*self.table.key) == col("_key"), "left_semi")
        )

    def update(
        self, batch: Batch, updates_df: DataFrame, obsolete: Column | None = None
    ) -> None:
        """Upsert the state of changed keys. Rows matching ``obsolete`` are dropped at the next compaction."""
        self.table.upsert(updates_df, batch.id, obsolete)


Step = Callable[[Batch], tuple[DataFrame, DataFrame | None]]


def _get_carryover_table(spark: SparkSession, folders: JobFolders) -> SnapshotTable:
    return SnapshotTable(spark, f"{folders.state}/carried")


def ordered_job(
    stream: DataFrame,
    step: Step,
    output: Output,
    folders: JobFolders,
    *,
    final_step: bool = False,
    clock: str | None = None,
) -> StreamJob:
    """Build a job whose ``step`` maps each batch to its output rows and optional carryover rows for the next batch.

    Carryover is versioned by batch ID, so a retried batch starts from the same state. With ``final_step``,
    one extra empty batch runs at end of input. If ``clock`` names the column that orders the stream, large
    micro-batches are split into sub-batches; see ``BatchSplitter``.
    """
    spark = stream.sparkSession
    state = _get_carryover_table(stream.sparkSession, folders)
    splitter = BatchSplitter(spark, folders.state, clock) if clock else None

    def run_step(rows: DataFrame, batch_id: int, previous_batch_id: int) -> None:
        metadata = state.notes(previous_batch_id) if previous_batch_id >= 0 else {}
        with ExitStack() as cleanup:
            carryover_df = (
                state.read(previous_batch_id) if metadata.get("carries") else None
            )
            batch = Batch(
                batch_id,
                rows,
                carryover_df,
                metadata,
                dict(metadata),
                folders.state,
                cleanup,
            )
            output_df, next_carryover_df = step(batch)
            output.write(output_df, batch_id)
            state.replace(
                next_carryover_df,
                batch_id,
                batch.notes | {"carries": next_carryover_df is not None},
            )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        run_step(rows, batch_id, batch_id - 1)

    def process_sub_batches(rows: DataFrame, batch_id: int) -> None:
        splitter.work_off(
            rows, batch_id, process_batch, lambda: max(state.versions(), default=-1)
        )

    def on_end() -> None:
        if committed_ids := [
            version for version in state.versions() if version != FINAL_BATCH_ID
        ]:
            run_step(
                spark.createDataFrame([], stream.schema).limit(0),
                FINAL_BATCH_ID,
                committed_ids[-1],
            )

    on_batch = process_sub_batches if splitter else process_batch
    return StreamJob(
        stream, on_batch, output.read, folders, on_end=on_end if final_step else None
    )


def get_stream_time(job: StreamJob) -> datetime | None:
    """Return the stream time as of the last committed batch of an ``ordered_job``."""
    state = _get_carryover_table(job.spark, job.folders)
    return (
        _get_metadata_time(state.notes(versions[-1]), Batch._clock_note)
        if (versions := state.versions())
        else None
    )


def read_output_stream(job: StreamJob, schema: StructType | str) -> DataFrame:
    """Read the output of an ``ordered_job`` as a stream for a downstream stage."""
    return Output(job.spark, job.folders.output).rows.read_stream(schema)


def running_sum_step(
    value: Column,
    columns: Sequence[str],
    keyed_state: KeyedState | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    name: str = "total",
) -> Step:
    """Build a step that computes a per-key or global running total and emits ``columns`` for every input row."""
    keys = keyed_state.table.key if keyed_state else []
    addend = col("_addend")

    def step(batch: Batch) -> tuple[DataFrame, DataFrame | None]:
        new_df = batch.cache(
            batch.rows.withColumns({"_addend": value.cast("bigint"), "_new": lit(True)})
        )
        df = union_with_earlier(
            keyed_state.touched_by(batch, new_df) if keyed_state else batch.carried,
            new_df,
        )
        output_df = (
            with_running_sum(df, addend, keys, order, name)
            .filter("_new")
            .select(*columns)
        )
        totals_df = df.groupBy(*keys).agg(
            to_bigint_checked(widen_for_sum(F.sum(widen_for_sum(addend)))).alias(
                "_addend"
            )
        )
        if not keyed_state:
            return output_df, totals_df
        keyed_state.update(batch, totals_df)
        return output_df, None

    return step
