"""Streaming running total over a feed of integers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirline.sinks.output import Output
from weirline.streaming.job import JobFolders, StreamJob
from weirline.streaming.ordered import ordered_job, running_sum_step


def running_total(
    numbers: DataFrame, folders: JobFolders, factor: int = 2
) -> StreamJob:
    """Multiply each ``value`` by ``factor`` and write the running total for every row, in ``seq`` order.

    The total is global, but each micro-batch is still summed in parallel across the cluster.
    """
    step = running_sum_step(
        col("value").cast("bigint") * factor, ["seq", "total"], order=["seq"]
    )
    output = Output(numbers.sparkSession, folders.output, col("total").cast("string"))
    return ordered_job(numbers, step, output, folders, clock="seq")
