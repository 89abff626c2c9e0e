"""An immutable streaming job definition that can be started, stopped, resumed and finished."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from time import sleep
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirline import folders
from weirline.functions.time import format_duration
from weirline.session import (
    SHUFFLE_PARTITIONS_SETTING,
    default_settings,
    get_shuffle_partitions,
)

# Defaults for the checkpoint interval, the maximum number of restarts after a failure, and the delay between them.
SAVE_INTERVAL = timedelta(seconds=10)
RESTARTS = 2
RESTART_DELAY = timedelta(seconds=10)

# How often arrival timestamps are assigned. All rows in a batch share one timestamp, so this sets their precision.
STAMP_INTERVAL = timedelta(seconds=1)

# The batch ID reserved for output emitted at end of input.
FINAL_BATCH_ID = 2**63 - 1

_STREAM_SETTINGS = {
    # Keep state on disk so it is not limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.numRecentProgressUpdates": "20",
}

_ENDING, _ENDED = "ending", "ended"

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobFolders:
    """A job's output directory and the state directory it resumes from. They must be used as a pair."""

    output: str
    state: str

    @classmethod
    def under(cls, root: str) -> "JobFolders":
        return cls(f"{root}/output", f"{root}/state")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "JobFolders":
        """Return new temporary directories scoped to the application's lifetime."""
        return cls.under(folders.scratch(spark, "job").path)

    def stage(self, name: str) -> "JobFolders":
        """Return the directories of an upstream stage whose output is used only by this job."""
        return JobFolders.under(f"{self.state}/{name}")

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Starting a job on previously used directories resumes it. The last batch may then be reprocessed with
    the same ID, so ``on_batch`` must be idempotent. ``result`` reads the output produced so far.
    ``on_end`` flushes pending output at end of input and must also be idempotent. ``upstream`` jobs write this
    job's input. Processing-time jobs set ``pace``, which caps the trigger interval.
    """

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    folders: JobFolders
    mode: str = "append"
    on_end: Callable[[], None] | None = None
    upstream: tuple["StreamJob", ...] = ()
    pace: timedelta = timedelta.max

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def _settings(self) -> dict[str, str]:
        return _STREAM_SETTINGS | {
            SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(self.spark))
        }

    def _is(self, marker: str) -> bool:
        return folders.exists(self.spark, f"{self.folders.state}/{marker}")

    def _mark(self, marker: str) -> None:
        folders.ensure_folder(self.spark, f"{self.folders.state}/{marker}")

    @property
    def is_finishing(self) -> bool:
        """Whether ``finish`` started but did not complete. Such a job can only be finished, not resumed."""
        finish_started = self._is(_ENDING) or any(
            job.is_finishing or job._is(_ENDED) for job in self.upstream
        )
        return finish_started and not self._is(_ENDED)

    def after(self, *upstream: "StreamJob") -> "StreamJob":
        """Return a copy of this job that also runs the given ``upstream`` jobs."""
        return replace(self, upstream=(*upstream, *self.upstream))

    def _claim_folders(self) -> None:
        """Validate, before any stage writes, that the directories are new or belong to a resumable run."""
        output = self.folders.output
        state = self.folders.state
        if self.is_finishing:
            raise ValueError(
                f"the job in {state} was interrupted while it ended, and can only be run to its end"
            )
        if self._is(_ENDED):
            raise ValueError(
                f"the job in {state} has closed its last windows and cannot resume"
            )
        if not folders.exists(self.spark, self.folders.checkpoint):
            # Batch IDs restart at 0 in a new run, so they would collide with a previous run's output.
            paths = [
                f"{output}/{name}"
                for name in folders.list_names(self.spark, output)
                if name[0] not in "._"
            ]
            if any(
                folders.contains_files(self.spark, path)
                for path in paths
                if path != state
            ):
                raise ValueError(
                    f"{output} already holds results, but {state} has no run to resume"
                )
            folders.ensure_folder(self.spark, self.folders.checkpoint)

    @contextmanager
    def _query(self, **trigger) -> Iterator[StreamingQuery]:
        writer = (
            self.rows.writeStream.outputMode(self.mode)
            .trigger(**trigger)
            .foreachBatch(self.on_batch)
        )
        # A query copies the session's settings when it starts.
        with default_settings(self.spark, self._settings):
            query = writer.option("checkpointLocation", self.folders.checkpoint).start()
        try:
            yield query
        finally:
            query.stop()

    @contextmanager
    def running(
        self, interval: timedelta = timedelta(0)
    ) -> Iterator[list[StreamingQuery]]:
        """Run the job with trigger ``interval`` until the context exits. Yields its queries, upstream ones first."""
        self._claim_folders()
        with ExitStack() as stack:
            queries = [
                query
                for job in self.upstream
                for query in stack.enter_context(job.running(interval))
            ]
            yield [
                *queries,
                stack.enter_context(
                    self._query(
                        processingTime=format_duration(min(interval, self.pace))
                    )
                ),
            ]

    def run(self, interval: timedelta = SAVE_INTERVAL) -> None:
        """Run until one of the job's queries fails or is stopped."""
        with self.running(interval) as queries:
            _monitor_queries(queries)

    def _process_available(self) -> None:
        with self._query(availableNow=True) as query:
            _monitor_queries([query])

    def catch_up(self) -> None:
        """Process all available input, then stop. The job can be resumed later."""
        self._claim_folders()
        for job in self.upstream:
            job.catch_up()
        self._process_available()

    def finish(self) -> bool:
        """Signal end of input to a stopped job, flushing its open windows and buffered rows.

        Safe to retry after a failure. Returns whether this job or any upstream job has an ``on_end`` handler.
        """
        upstream_flushed = any([job.finish() for job in self.upstream])
        if not upstream_flushed and not self.on_end:
            return False
        if upstream_flushed and not self._is(_ENDING):
            self._process_available()
        self._mark(_ENDING)
        if self.on_end and not self._is(_ENDED):
            with default_settings(self.spark, self._settings):
                self.on_end()
        self._mark(_ENDED)
        return True

    def run_to_end(self) -> None:
        """Process all available input and finish, or complete an interrupted ``finish``."""
        if not self.is_finishing:
            self.catch_up()
        self.finish()


def await_any_termination(
    queries: Sequence[StreamingQuery], timeout: timedelta
) -> bool:
    """Wait up to ``timeout`` and return whether any query has terminated. If one has failed, raise its error."""
    return any(
        query.awaitTermination(max(timeout.total_seconds() / len(queries), 0.001))
        for query in queries
    )


def _monitor_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates, logging each batch and warning if it dropped late rows."""
    last_logged_ids = [-1] * len(queries)
    while True:
        terminated = await_any_termination(queries, timedelta(seconds=1))
        for index, query in enumerate(queries):
            for batch in query.recentProgress:
                if (
                    batch.batchId > last_logged_ids[index]
                    and "addBatch" in batch.durationMs
                ):
                    last_logged_ids[index] = batch.batchId
                    log.info(
                        "query %s finished batch %d in %d ms",
                        batch.id,
                        batch.batchId,
                        batch.batchDuration,
                    )
                    if any(
                        operator.numRowsDroppedByWatermark
                        for operator in batch.stateOperators
                    ):
                        log.warning(
                            "query %s dropped late rows: raise its tolerance or reorder its feed",
                            batch.id,
                        )
        if terminated:
            return


def run_with_restarts(
    run: Callable[[], Result],
    restarts: int = RESTARTS,
    delay: timedelta = RESTART_DELAY,
) -> Result:
    """Call ``run``, retrying Spark and storage errors after ``delay``. Raise once ``restarts`` are exhausted."""
    for attempt in range(1, restarts + 1):
        try:
            return run()
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.warning(
                "restart %d of %d in %s after: %s", attempt, restarts, delay, error
            )
            sleep(delay.total_seconds())
    return run()
