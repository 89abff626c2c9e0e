"""Plain-text ingestion as a stream of lines with arrival timestamps and sequence numbers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from weirline.folders import read_file_stream
from weirline.functions.time import arrival_time
from weirline.sinks.output import Output
from weirline.streaming.job import STAMP_INTERVAL, JobFolders, StreamJob
from weirline.streaming.ordered import Batch, ordered_job, running_sum_step

_SOCKET_PREFIX = "socket://"
_BOM = "\ufeff"


def _read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines into the ``value`` column. Any other columns are sort keys for the input file blocks."""
    if source.startswith(_SOCKET_PREFIX):
        host, _, port = source.removeprefix(_SOCKET_PREFIX).rpartition(":")
        if not host or not port.isdigit():
            raise ValueError(f"{source} is not of the form {_SOCKET_PREFIX}HOST:PORT")
        return (
            spark.readStream.format("socket")
            .options(host=host, port=port, numPartitions=1)
            .load()
        )
    sort_keys = (
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return read_file_stream(spark, source, "value STRING", "text").select(
        *sort_keys, "_metadata.file_size", "value"
    )


def _restore_bom(df: DataFrame, batch: Batch) -> DataFrame:
    """Restore the byte order mark (U+FEFF) that Spark's reader strips from the start of a file.

    A BOM is detected when the file is three bytes larger than its lines, or two if the last line has no LF.
    """
    missing_bytes = F.max("file_size") - F.sum(octet_length("value") + 1)
    first_line = F.min(when(col("file_block_start") == 0, col("line")))
    files_df = df.groupBy("file_path").agg(
        missing_bytes.isin(2, 3).alias("signed"), first_line.alias("line")
    )
    is_uncompressed = ~col("file_path").rlike(r"\.(bz2|deflate|gz|lz4|snappy|zst)$")
    bom_lines_df = batch.store(
        files_df.filter(col("signed") & is_uncompressed).select("line", "signed")
    )
    value = when(col("signed"), concat(lit(_BOM), "value")).otherwise(col("value"))
    return (
        df.join(bom_lines_df, "line", "left").withColumn("value", value).drop("signed")
    )


def ingest_text_job(spark: SparkSession, source: str, folders: JobFolders) -> StreamJob:
    """Build a job that streams UTF-8 files from a folder, storing each line once with its arrival time and number.

    LF is the only line separator. Lines are numbered from 1 without gaps, oldest files first. Timestamps and
    sequence numbers are assigned every second and persisted, which makes downstream jobs deterministic on replay.

    For manual testing, ``source`` may be ``socket://HOST:PORT``. Socket input is not replayable.
    """
    stream_df = _read_line_stream(spark, source)
    sort_keys = [*stream_df.drop("value").columns, "line"]
    assign_seq = running_sum_step(
        lit(1), ["seq", "ts", "value"], order=sort_keys, name="seq"
    )

    def process_batch(batch: Batch) -> tuple[DataFrame, DataFrame]:
        # Within a file block, this id increases in line order on every read.
        df = batch.rows.withColumn("line", monotonically_increasing_id())
        return assign_seq(
            replace(
                batch,
                rows=(
                    df if source.startswith(_SOCKET_PREFIX) else _restore_bom(df, batch)
                ),
            )
        )

    job = ordered_job(
        stream_df.withColumn("ts", arrival_time()),
        process_batch,
        Output(spark, folders.output),
        folders,
    )
    return replace(job, pace=STAMP_INTERVAL)
