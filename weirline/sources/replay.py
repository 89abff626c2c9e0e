"""Replay historical data as a bounded stream, to run a streaming job over it."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, percentile_approx, unix_micros

from weirline import folders
from weirline.functions.time import to_instant, window_start
from weirline.operators.bundles import tagged_union, extract_union_part
from weirline.operators.search import SortedConstants
from weirline.session import default_settings
from weirline.streaming.job import SAVE_INTERVAL, StreamJob, await_any_termination
from weirline.streaming.wall_clock import await_windows

MIN_DELIVERIES = 3
MAX_DELIVERIES = 10_000
_ROWS_PER_CORE = 2_000_000
_MIN_ROWS_PER_FILE = 30_000

# Each delivery rewrites most of the state, so snapshots are cheaper than changelog checkpointing.
_SNAPSHOTS_ONLY = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}


def _by_quantile(table: DataFrame, clock: str, deliveries: int) -> DataFrame:
    quantiles = percentile_approx(
        clock,
        [(index + 1) / deliveries for index in range(deliveries)],
        10 * deliveries,
    )
    upper_bounds = SortedConstants.fetch(
        table.select(explode(quantiles).alias("end")), deliveries
    )
    return upper_bounds.with_count(
        table, "delivery", lambda bound: bound["end"] < col(clock)
    )


def _stage_deliveries(
    table: DataFrame, clock: str, deliveries: int | timedelta | None, staging_dir: str
) -> None:
    """Write ``table`` to ``delivery=<number>`` partitions, each with up to one file per core."""
    row_count = table.count()
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    if not row_count:
        table.write.parquet(f"{staging_dir}/delivery=0")
        return
    num_deliveries = min(
        max(math.ceil(row_count / (num_cores * _ROWS_PER_CORE)), MIN_DELIVERIES),
        MAX_DELIVERIES,
    )
    if isinstance(deliveries, timedelta):
        deliveries_df = table.withColumn(
            "delivery", unix_micros(to_instant(window_start(clock, deliveries)))
        )
    else:
        num_deliveries = deliveries or num_deliveries
        deliveries_df = _by_quantile(table, clock, num_deliveries)
    rows_per_file = max(
        math.ceil(row_count / (num_deliveries * num_cores)), _MIN_ROWS_PER_FILE
    )
    deliveries_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "delivery"
    ).parquet(staging_dir)


class Replay:
    """Replays a table into a job as deliveries that cover consecutive ``clock`` ranges, oldest first.

    The table is partitioned by ``clock`` quantiles in one parallel write, without a shuffle or a global sort.
    A delivery is a set of files published together to ``inbox``, the source directory of ``stream``.
    ``deliveries`` is either the number of deliveries or the epoch-aligned interval that each covers. By default,
    the number scales with the row count, which keeps the micro-batch size stable.
    """

    def __init__(
        self,
        table: DataFrame,
        clock: str = "ts",
        deliveries: int | timedelta | None = None,
    ):
        self._spark = spark = table.sparkSession
        self._folder = folders.scratch(spark, "replay")
        self._staged = f"{self._folder.path}/staged"
        self.inbox = folders.ensure_folder(spark, f"{self._folder.path}/inbox")
        _stage_deliveries(table, clock, deliveries, self._staged)
        partition_dirs = [
            name
            for name in folders.list_names(spark, self._staged)
            if name.startswith("delivery=")
        ]
        self._waiting = sorted(
            int(name.removeprefix("delivery=")) for name in partition_dirs
        )
        self.stream = folders.read_file_stream(spark, self.inbox, table.schema)

    @classmethod
    def together(
        cls, *tables: DataFrame, deliveries: int | None = None
    ) -> tuple["Replay", list[DataFrame]]:
        """Return a single replay of several feeds aligned on ``ts``, and one stream per feed."""
        feeds = {f"feed_{index}": table for index, table in enumerate(tables)}
        arrival_ts = coalesce(*(f"{name}.ts" for name in feeds))
        replay = cls(
            tagged_union(**feeds).withColumn("ts", arrival_ts), deliveries=deliveries
        )
        return replay, [extract_union_part(replay.stream, name) for name in feeds]

    def deliver(self) -> bool:
        """Publish the next delivery. Return False if none remain."""
        if not self._waiting:
            return False
        delivery_id = self._waiting.pop(0)
        folders.rename(
            self._spark,
            f"{self._staged}/delivery={delivery_id}",
            f"{self.inbox}/{delivery_id}",
        )
        return True

    def play(self, job: StreamJob, share: float = 1.0) -> None:
        """Start or resume ``job``, process the fraction ``share`` of pending deliveries one at a time, then stop it."""
        num_deferred = math.floor(len(self._waiting) * (1 - share))
        with default_settings(self._spark, _SNAPSHOTS_ONLY), job.running() as queries:
            while True:
                for query in queries:
                    query.processAllAvailable()
                if len(self._waiting) <= num_deferred:
                    break
                self.deliver()

    def through(self, job: StreamJob) -> DataFrame:
        """Replay all pending deliveries, signal end of input, and return the job's result."""
        if not job.is_finishing:
            self.play(job)
        job.finish()
        self.discard()
        return job.result()

    def live(self, job: StreamJob, duration: timedelta, width: timedelta) -> DataFrame:
        """Feed a processing-time job evenly over ``duration``, then wait for its windows of ``width`` to close."""
        delivery_interval = duration / max(len(self._waiting) - 1, 1)
        with job.running(SAVE_INTERVAL) as queries:
            # The first batches are slow, so let the job catch up with the wall clock before publishing.
            await_windows(job, queries, timedelta.resolution)
            while self.deliver() and self._waiting:
                await_any_termination(queries, delivery_interval)
            await_windows(job, queries, width)
        self.discard()
        return job.result()

    def discard(self) -> None:
        """Delete the replay's temporary copy of the table."""
        self._folder.discard()
