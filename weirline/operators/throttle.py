"""Per-key throttling to at most one row per cooldown period."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from weirline.operators.ordered import ARRIVAL_ORDER


def throttle_by_key(
    df: DataFrame, key: str, cooldown: timedelta, weight: Column
) -> DataFrame:
    """Keep each key's first row, then every row that is at least ``cooldown`` after the last emitted one.

    Adds ``number``, the running sum of ``weight`` per key before throttling. Each emitted row depends on the
    previous one, so a key is processed in a single task. Spark sorts its rows, spilling to disk if needed, and the
    task finds the next row to emit by binary search, holding one batch in memory at a time.
    """
    window = Window.partitionBy(key).orderBy(*ARRIVAL_ORDER)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered_df = df.withColumns(
        {"number": F.sum(weight).over(frame), "_first": row_number().over(window) == 1}
    )
    cooldown_np = np.timedelta64(cooldown)

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooldown_end = None
        for batch in batches:
            timestamps, is_first = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("ts", "_first")
            )
            selected_indices = []
            for start, end in pairwise(
                np.unique([0, *np.flatnonzero(is_first), len(batch)])
            ):
                index = (
                    start
                    if is_first[start]
                    else start + np.searchsorted(timestamps[start:end], cooldown_end)
                )
                while index < end:
                    selected_indices.append(index)
                    cooldown_end = timestamps[index] + cooldown_np
                    index += 1 + np.searchsorted(
                        timestamps[index + 1 : end], cooldown_end
                    )
            yield batch.take(np.array(selected_indices, np.int64))

    return numbered_df.mapInArrow(throttle_batches, numbered_df.schema).drop("_first")
