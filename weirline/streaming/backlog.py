"""Process a backlog as consecutive sub-batches of bounded size.

All files that accumulate while a job is stopped arrive as one micro-batch. Limiting the files per trigger would
break arrival order, since a file may contain rows with any timestamp. Instead, a large batch is split at quantiles
of its ordering column, in one parallel write without a shuffle. Each sub-batch is then processed as a separate
batch, whose output and state are committed before the next one starts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, percentile_approx

from weirline.folders import ManagedFolder, materialize
from weirline.operators.search import SortedConstants
from weirline.session import get_shuffle_partitions
from weirline.sinks.tables import SnapshotTable

MAX_BATCH_BYTES_SETTING = "spark.weirline.maxBatchBytes"
BYTES_PER_PARTITION = 128 << 20
MAX_PARTS = 1000

_PART_COLUMN = "_part"
# Spark assumes exabytes for sources that report no size, such as sockets and message queues.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 1 << 56


def _estimate_part_count(rows: DataFrame) -> int:
    """Estimate the sub-batch count from file size statistics, without a scan. Return 1 if the size is unknown."""
    spark = rows.sparkSession
    max_bytes = int(
        spark.conf.get(
            MAX_BATCH_BYTES_SETTING,
            str(BYTES_PER_PARTITION * get_shuffle_partitions(spark)),
        )
    )
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        min(size_bytes // max_bytes + 1, MAX_PARTS)
        if size_bytes < _UNKNOWN_SIZE_THRESHOLD_BYTES
        else 1
    )


class BatchSplitter:
    """Splits a stream's micro-batches into sub-batches with consecutive IDs. A small batch yields one sub-batch.

    Rows with the same ``clock`` value stay together, and nulls come first. The boundaries are persisted before the
    first sub-batch runs, so a retried batch is split identically, even on a cluster of a different size.
    """

    def __init__(self, spark: SparkSession, state_folder: str, clock: str):
        self._state_folder = state_folder
        self._plans = SnapshotTable(spark, f"{state_folder}/parts")
        self._clock = clock

    def _choose_cuts(self, rows: DataFrame) -> list[dict]:
        """Return the inclusive upper bound of ``clock`` for every sub-batch except the last."""
        if (num_parts := _estimate_part_count(rows)) == 1:
            return []
        quantiles = percentile_approx(
            self._clock, [(i + 1) / num_parts for i in range(num_parts)], 10 * num_parts
        )
        upper_bounds_df = rows.select(
            explode(array_distinct(quantiles)).alias(self._clock)
        )
        return SortedConstants.fetch(upper_bounds_df, num_parts).elements[:-1]

    def _plan(self, rows: DataFrame, batch_id: int) -> dict:
        """Load or create the batch's split plan: the ``first`` sub-batch ID and the boundaries (``cuts``)."""
        planned_batch_ids = self._plans.versions()
        if batch_id in planned_batch_ids:
            return self._plans.notes(batch_id)
        first_part_id = batch_id
        if planned_batch_ids:
            previous_plan = self._plans.notes(planned_batch_ids[-1])
            first_part_id = previous_plan["first"] + len(previous_plan["cuts"]) + 1
        plan = {"first": first_part_id, "cuts": self._choose_cuts(rows)}
        self._plans.replace(None, batch_id, plan)
        return plan

    def work_off(
        self,
        rows: DataFrame,
        batch_id: int,
        on_part: Callable[[DataFrame, int], None],
        get_last_id: Callable[[], int],
    ) -> None:
        """Call ``on_part`` with each sub-batch's rows and ID.

        A split batch resumes after ``get_last_id()``, the ID of the last committed sub-batch.
        """
        plan = self._plan(rows, batch_id)
        first_part_id = plan["first"]
        if not plan["cuts"]:
            on_part(rows, first_part_id)
            return
        boundaries = SortedConstants(plan["cuts"], rows.select(self._clock).schema)
        parts_df = boundaries.with_count(
            rows, _PART_COLUMN, lambda bound: bound[self._clock] < col(self._clock)
        )
        staging_folder = ManagedFolder(rows.sparkSession, self._state_folder, "backlog")
        try:
            staged_df = materialize(parts_df, staging_folder, [_PART_COLUMN])
            for part_id in range(
                max(first_part_id, get_last_id() + 1),
                first_part_id + len(boundaries) + 1,
            ):
                on_part(
                    staged_df.filter(col(_PART_COLUMN) == part_id - first_part_id).drop(
                        _PART_COLUMN
                    ),
                    part_id,
                )
        finally:
            staging_folder.discard()
