"""Binary search over a small sorted array, for range lookups without a join."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

_FULL_PRECISION_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


@dataclass(frozen=True)
class SortedConstants:
    """Sorted structs embedded in the query plan, so that every task and retry sees the same values.

    They are stored as JSON objects and sent to the JVM as a single literal, regardless of their number.
    """

    elements: list[dict]
    schema: StructType

    @classmethod
    def fetch(cls, df: DataFrame, max_rows: int) -> "SortedConstants":
        """Collect ``df`` sorted by all its columns. Raise ``ValueError`` if it has more than ``max_rows`` rows."""
        json_rows = (
            df.orderBy(*df.columns)
            .select(to_json(struct("*"), _FULL_PRECISION_OPTIONS))
            .take(max_rows + 1)
        )
        if len(json_rows) > max_rows:
            raise ValueError(f"more than {max_rows} rows cannot be fixed into a plan")
        return cls([json.loads(text) for (text,) in json_rows], df.schema)

    def __len__(self) -> int:
        return len(self.elements)

    def _literal(self, elements: list[dict]) -> Column:
        return from_json(
            lit(json.dumps(elements)), ArrayType(self.schema), _FULL_PRECISION_OPTIONS
        )

    def at(self, index: Column | str) -> Column:
        """Return the element at the 0-based ``index``, or null if it is out of bounds."""
        return get(self._literal(self.elements), index)

    def with_count(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the count of leading elements that satisfy ``predicate``, which must stay false once it is false.

        The binary search is unrolled into one projection per step, because projections are compiled whereas a
        loop over an array would be interpreted. The final single-row generator blocks predicate pushdown through
        the projections, which would double the expression size at each step. The count uses bitwise operations,
        since Spark's overflow checks make addition and multiplication much slower.
        """
        df = df.withColumn(name, lit(0))
        index = col(name)
        shifted = shiftleft(index, 1)
        for level in reversed(range(len(self).bit_length())):
            pivots = self._literal(self.elements[(1 << level) - 1 :: 2 << level])
            df = df.withColumn(
                name,
                shifted.bitwiseOR(when(predicate(get(pivots, index)), 1).otherwise(0)),
            )
        return df.withColumn(name, explode(array(index))) if self else df
