"""User-defined per-key processing with state and timers, on a stream or on historical data.

Use this as a fallback for rules that windows and aggregates cannot express. It calls Python for every row, so the
operators in ``weirline.operators.ordered`` are much faster where they apply.
"""

import pickle
from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from weirline.operators.bundles import extract_union_part
from weirline.operators.ordered import (
    ARRIVAL_ORDER,
    CONTINUED_COL,
    LEAD_IN_COL,
    SLICE_COL,
    RangeSlices,
)
from weirline.sinks.output import Output
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import (
    Batch,
    KeyedState,
    union_with_earlier,
    is_expired,
    ordered_job,
)

_ROWS_PER_ARROW_BATCH = 8192


@dataclass
class KeyContext:
    """The state and timers of one key. A key with no ``state`` and no ``timers`` is evicted."""

    key: tuple
    state: Any = None
    timers: set[datetime] = field(default_factory=set)

    def pickled(self) -> bytes | None:
        return (
            None
            if self.state is None and not self.timers
            else pickle.dumps((self.state, self.timers))
        )


class KeyedLogic(ABC):
    """Processes a key's rows in arrival order and yields tuples that match ``output_schema``.

    Timers are driven by the feed's ``ts``: a timer fires before the key's first row at or after its timestamp, or
    otherwise once stream time reaches it. Results therefore do not depend on micro-batch boundaries.

    ``restarts_when`` is an optional SQL predicate for rows after which state and timers no longer depend on earlier
    input. A hot key's history is split across tasks at these rows; without the predicate, it cannot be split.
    """

    output_schema: str
    restarts_when: str = "false"

    @abstractmethod
    def on_row(self, row: Any, context: KeyContext) -> Iterable[tuple]:
        """Handle one row, a named tuple of the input's columns."""

    def on_timer(self, timestamp: datetime, context: KeyContext) -> Iterable[tuple]:
        """Handle an expired timer that was registered in ``context.timers``."""
        return ()


def _fire_timers(
    logic: KeyedLogic, context: KeyContext, watermark: datetime
) -> Iterator[tuple]:
    while context.timers and (next_timer := min(context.timers)) <= watermark:
        context.timers.remove(next_timer)
        yield from logic.on_timer(next_timer, context)


def _process_row(logic: KeyedLogic, context: KeyContext, row: Any) -> list[tuple]:
    return [*_fire_timers(logic, context, row.ts), *logic.on_row(row, context)]


def _run_keyed_logic(
    df: DataFrame,
    keys: Sequence[str],
    logic: KeyedLogic,
    watermark: datetime | None,
    *,
    save: bool,
) -> DataFrame:
    """Return a tagged union of the ``emitted`` rows and, if ``save`` is set, each key's final ``context``.

    A row whose last column, ``_saved``, is not null restores its key's context. Spark sorts the slices, and each
    task makes a single pass over its partition, holding one key's context in memory at a time.
    """
    record_cls = namedtuple("Record", df.columns[:-1])
    context_type = df.selectExpr(*keys, "_saved", "ts AS _due").schema
    schema = (
        StructType()
        .add("emitted", StructType.fromDDL(logic.output_schema))
        .add("context", context_type)
    )
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    key_indices = [df.columns.index(key) for key in keys]

    def generate_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (*key, _), slice_records in groupby(
            records, lambda record: [record[i] for i in (*key_indices, -1)]
        ):
            context, is_continued = KeyContext(tuple(key)), False
            for *values, saved_state, is_overlap, is_continued, _ in slice_records:
                if saved_state:
                    context.state, context.timers = pickle.loads(saved_state)
                else:
                    yield from (
                        (row, None)
                        for row in _process_row(logic, context, record_cls(*values))
                        if not is_overlap
                    )
            if not is_continued:
                yield from (
                    (row, None) for row in _fire_timers(logic, context, watermark)
                )
                if save:
                    yield None, (
                        *key,
                        context.pickled(),
                        min(context.timers, default=None),
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = generate_results(batches)
        while chunk := list(islice(results, _ROWS_PER_ARROW_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    slices = RangeSlices(
        df, keys, ARRIVAL_ORDER, cut_at=isnull("_saved") & expr(logic.restarts_when)
    )
    sorted_df = slices.overlapping().sortWithinPartitions(*slices.group, *ARRIVAL_ORDER)
    return sorted_df.select(
        *df.columns, LEAD_IN_COL, CONTINUED_COL, SLICE_COL
    ).mapInArrow(process_partition, schema)


def _with_null_state(df: DataFrame) -> DataFrame:
    return df.withColumn("_saved", lit(None).cast("binary"))


def process_keyed(df: DataFrame, keys: Sequence[str], logic: KeyedLogic) -> DataFrame:
    """Run ``logic`` for each key of a batch DataFrame."""
    return extract_union_part(
        _run_keyed_logic(
            _with_null_state(df),
            keys,
            logic,
            df.agg(F.max("ts")).first()[0],
            save=False,
        ),
        "emitted",
    )


def keyed_job(
    stream: DataFrame,
    keys: Sequence[str],
    logic: KeyedLogic,
    folders: JobFolders,
    tolerance: timedelta = timedelta(0),
) -> StreamJob:
    """Build a job that runs ``logic`` for each key of a stream.

    An idle key's timers are delayed by ``tolerance`` to allow for late rows. Each micro-batch is sliced the same
    way as historical data, and loads state only for keys that have a new row or an expired timer.
    """
    state = KeyedState(stream.sparkSession, folders, keys)

    def step(batch: Batch) -> tuple[DataFrame, None]:
        stream_time = batch.advance_clock()
        df = _with_null_state(batch.rows)
        watermark = stream_time and (
            stream_time if batch.is_final else stream_time - tolerance
        )
        if (state_df := state.before(batch)) is not None:
            keys_df = df.select(*keys).union(
                state_df.where(is_expired(watermark, timedelta(0), "_due")).select(
                    *keys
                )
            )
            df = union_with_earlier(
                state.touched_by(batch, keys_df)
                .where("_saved IS NOT NULL")
                .drop("_due"),
                df,
            )
        results_df = batch.cache(
            _run_keyed_logic(df, keys, logic, watermark, save=True)
        )
        state.update(
            batch, extract_union_part(results_df, "context"), obsolete=isnull("_saved")
        )
        return extract_union_part(results_df, "emitted"), None

    sink = Output(stream.sparkSession, folders.output)
    return ordered_job(
        stream, step, sink, folders, final_step=bool(tolerance), clock="ts"
    )
