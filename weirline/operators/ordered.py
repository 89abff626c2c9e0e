"""Skew-resistant window operators that split hot keys across tasks.

A window partitioned by key sorts all of a key's rows in one task, and an unpartitioned window does so for the
whole table. These operators first sample the input to detect hot keys and pick some of their rows as range
boundaries. Each range between two boundaries, a *slice*, then becomes its own window partition:

* lag and lead stay exact because each boundary row is replicated to both adjacent slices;
* running totals stay exact because each slice is offset by the total of the preceding slices.

Sampling affects only the partitioning, never the result. Boundaries fall between rows rather than between
timestamps, so rows that share a timestamp can still be split. Small keys are not split and cost the same as
a plain window. The input is read more than once and must be deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from weirline.operators.search import SortedConstants
from weirline.session import get_shuffle_partitions

ARRIVAL_ORDER = ("ts", "seq")

MIN_SLICE_ROWS_SETTING = "spark.weirline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2048
MAX_SLICE_BOUNDARIES = 32_768
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 8
# Keys of at least this length are represented by their SHA-256. Rows whose position is still too long are
# never chosen as boundaries.
_DIGEST_BYTES = 64
_MAX_POSITION_BYTES = 512

SLICE_COL = "_slice"
LEAD_IN_COL = "_lead_in"
CONTINUED_COL = "_continued"

Store = Callable[[DataFrame], DataFrame]


def _is_fixed_size(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_fixed_size(field.dataType) for field in data_type)
    return not isinstance(
        data_type, (StringType, BinaryType, ArrayType, MapType, VariantType)
    )


def _shorten_key(key: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(octet_length(key) >= _DIGEST_BYTES, sha2(key, 256)).otherwise(key)
    return key


def _keys_equal_null_safe(left: Column, right: Column, keys: Sequence[str]) -> Column:
    """Compare two structs on ``keys`` using null-safe equality."""
    return reduce(and_, (left[key].eqNullSafe(right[key]) for key in keys), lit(True))


class RangeSlices:
    """Range partitioning of ``rows`` into slices of consecutive rows per key, each at most about one task's size.

    If ``cut_at`` is given, only rows that satisfy it can become slice boundaries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        cut_at: Column | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._rows = rows
        self._short_keys = [
            _shorten_key(col(key), rows.schema[key].dataType).alias(key) for key in keys
        ]
        self._position = struct(*self._short_keys, *order)
        self.cuts = self._choose_cuts(rows if cut_at is None else rows.filter(cut_at))
        self.group = self.keys if keys and not self.cuts else [*keys, SLICE_COL]

    def _choose_cuts(self, candidates: DataFrame) -> SortedConstants:
        """Take a bounded sample and place a boundary after each full slice's worth of samples from one key."""
        spark = candidates.sparkSession
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        stride = min(_SAMPLES_PER_SLICE, min_rows)
        num_buckets = stride * min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICE_BOUNDARIES
        )
        # Downsample on the order columns only, so Spark can apply the filter before the keys are parsed.
        downsampled = candidates.filter(
            shiftrightunsigned(xxhash64(*self.order), 2) < 2**62 * stride // min_rows
        )
        # xxhash64 skips nulls, so without the constant this would equal the downsampling hash for a null key.
        sample_hash = xxhash64(lit(1), *self.keys, *self.order)
        eligible = downsampled.filter(
            octet_length(to_json(self._position)) <= _MAX_POSITION_BYTES
        )
        buckets = eligible.groupBy(pmod(sample_hash, num_buckets))
        sample_df = buckets.agg(
            min_by(self._position, sample_hash).alias("drawn")
        ).select("drawn.*")
        sample = SortedConstants.fetch(sample_df, num_buckets)
        by_key = groupby(
            sample.elements, lambda position: [position.get(key) for key in self.keys]
        )
        # Exclude each key's last sample, so every boundary is followed by more rows of the same key.
        return replace(
            sample,
            elements=[
                row
                for _, group in by_key
                for row in list(group)[stride - 1 : -1 : stride]
            ],
        )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def labelled(self) -> DataFrame:
        """Add each row's slice index without shuffling. A boundary row is the last row of its slice."""
        df = self._rows.withColumn("_position", self._position)
        return self.cuts.with_count(
            df, SLICE_COL, lambda boundary: boundary < col("_position")
        ).drop("_position")

    def overlapping(self) -> DataFrame:
        """Repartition the rows by slice, replicating each boundary row to both adjacent slices.

        ``CONTINUED_COL`` flags the copy that ends a slice, and ``LEAD_IN_COL`` the copy that starts the next.
        """
        is_boundary = self.cuts.at(SLICE_COL).eqNullSafe(self._position)
        sides = when(is_boundary, F.expr("array(-1, 1)")).otherwise(F.expr("array(0)"))
        exprs = {
            CONTINUED_COL: "_side < 0",
            LEAD_IN_COL: "_side > 0",
            SLICE_COL: f"{SLICE_COL} + greatest(_side, 0)",
        }
        return (
            self.labelled()
            .withColumn("_side", explode(sides))
            .withColumns({name: F.expr(expr) for name, expr in exprs.items()})
            .drop("_side")
            .repartition(*self.group)
        )

    def accumulate(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
        *,
        shuffled: bool,
        inclusive: bool = True,
        store: Store | None = None,
    ) -> DataFrame:
        """Add running sums and maxima to ``rows``, which must have a slice index and may already be shuffled by it."""
        agg_fns: dict[str, Callable] = {
            **dict.fromkeys(sums, F.sum),
            **dict.fromkeys(maxima, F.max),
        }
        values = {
            **{name: coalesce(value, lit(0)) for name, value in sums.items()},
            **maxima,
        }
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )
        shuffled_df = rows if shuffled else rows.repartition(*self.group)
        local = shuffled_df.withColumns(
            {
                name: fn(values[name]).over(running_window)
                for name, fn in agg_fns.items()
            }
        )
        if sums and not inclusive:
            local = local.withColumns({name: coalesce(name, lit(0)) for name in sums})
        if not self.cuts:
            return store(local) if store else local

        boundary = self.cuts.at(SLICE_COL)
        offset_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        has_next_slice = boundary.isNotNull() & _keys_equal_null_safe(
            boundary, self._position, self.keys
        )
        if store and inclusive:
            local = store(
                local.withColumn("_last", lead(SLICE_COL).over(self.window).isNull())
            )
            totals = local.filter(col("_last") & has_next_slice).select(
                *self._short_keys, SLICE_COL, *agg_fns
            )
        else:
            local = store(local) if store else local
            slices = rows.filter(has_next_slice).groupBy(*self._short_keys, SLICE_COL)
            totals = slices.agg(
                *(fn(values[name]).alias(name) for name, fn in agg_fns.items())
            )
        offsets_df = totals.withColumns(
            {name: fn(name).over(offset_window) for name, fn in agg_fns.items()}
        )
        offsets_df = offsets_df.select(struct("*").alias("_before"))
        offset = col("_before")
        join_cond = (col(SLICE_COL) == offset[SLICE_COL] + 1) & _keys_equal_null_safe(
            offset, self._position, self.keys
        )
        # There is one row per boundary and its key is short, so the broadcast is bounded unless values vary in size.
        is_bounded = _is_fixed_size(local.select(*agg_fns).schema)
        return (
            local.join(
                broadcast(offsets_df) if is_bounded else offsets_df, join_cond, "left"
            )
            .withColumns(
                {name: col(name) + coalesce(offset[name], lit(0)) for name in sums}
            )
            .withColumns({name: greatest(name, offset[name]) for name in maxima})
            .drop("_before", "_last")
        )


def _lag_across_slices(slices: RangeSlices, columns: Sequence[str]) -> DataFrame:
    window_cols = {
        "previous": lag(struct(*columns)).over(slices.window),
        "is_last": lead(LEAD_IN_COL).over(slices.window).isNull() & ~col(CONTINUED_COL),
    }
    return (
        slices.overlapping()
        .withColumns(window_cols)
        .filter(f"NOT {LEAD_IN_COL}")
        .drop(LEAD_IN_COL, CONTINUED_COL)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, and an ``is_last`` flag.

    ``previous`` is null on a key's first row. The ``order`` values must be unique within each key.
    """
    return _lag_across_slices(RangeSlices(rows, keys, order), columns).drop(SLICE_COL)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's following row; null on its last row."""
    slices = RangeSlices(rows, keys, order)
    return (
        slices.overlapping()
        .withColumn("next", lead(struct(*columns)).over(slices.window))
        .filter(f"NOT {CONTINUED_COL}")
        .drop(SLICE_COL, LEAD_IN_COL, CONTINUED_COL)
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    inclusive: bool = True,
    store: Store | None = None,
) -> DataFrame:
    """Add named running sums and maxima per key, including the current row if ``inclusive``.

    Without keys, the aggregates span the whole table. Nulls are ignored and sums start at 0. Pass ``store`` to
    materialize the sorted slices when the result is read several times. If ``inclusive``, slice totals are then
    read from each slice's last row, which saves an aggregation pass.
    """
    slices = RangeSlices(rows, keys, order)
    return slices.accumulate(
        slices.labelled(),
        sums or {},
        maxima or {},
        shuffled=False,
        inclusive=inclusive,
        store=store,
    ).drop(SLICE_COL)


def with_run_number(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    is_start: Column,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add the ``with_previous`` columns and ``run``, the running count per key of rows that satisfy ``is_start``.

    ``is_start`` may reference ``previous``. Both steps share one shuffle.
    """
    slices = RangeSlices(rows, keys, order)
    return slices.accumulate(
        _lag_across_slices(slices, columns),
        {"run": is_start.cast("int")},
        {},
        shuffled=True,
    ).drop(SLICE_COL)
