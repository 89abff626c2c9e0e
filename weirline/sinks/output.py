"""Append-only sink for a job's output folder."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from weirline.sinks.tables import BatchTable

log = logging.getLogger(__name__)


class Output:
    """Writes each batch exactly once to ``<folder>/rows`` and forwards the committed rows downstream.

    If ``line_expr`` is given, it renders each row as text, which is written exactly once to ``<folder>/lines``,
    partitioned by ``lines_by``. ``forward`` is called at least once with each committed batch and its id.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_expr: Column | None = None,
        *,
        lines_by: Sequence[str] = (),
        forward: Callable[[DataFrame, int], None] | None = None,
    ):
        self.rows = BatchTable(spark, f"{folder}/rows")
        self.lines = BatchTable(spark, f"{folder}/lines", "text")
        self.late = BatchTable(spark, f"{folder}/late")
        self._line = line_expr
        self._lines_by = lines_by
        self._forward = forward

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.rows.append(df, batch_id)
        if self._line is not None:
            lines_df = self.rows.read(batch_id).select(
                self._line.alias("value"), *self._lines_by
            )
            self.lines.append(lines_df, batch_id, self._lines_by)
        if self._forward:
            self._forward(self.rows.read(batch_id), batch_id)

    def set_aside(self, late_df: DataFrame, batch_id: int) -> None:
        """Write any late-arriving rows excluded from the results to ``<folder>/late``."""
        if not late_df.isEmpty():
            self.late.append(late_df, batch_id)
            log.warning(
                "batch %d has late rows, which are stored in %s",
                batch_id,
                self.late.path,
            )

    def read(self) -> DataFrame:
        return self.rows.read()
