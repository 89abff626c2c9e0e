"""Word statistics over stored text."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    spark_partition_id,
    when,
)

from weirline.functions.text import tokens, words
from weirline.functions.time import HOUR, interval, window_start
from weirline.operators.ranking import top_n_per_group
from weirline.operators.windows import with_window

WINDOW = timedelta(seconds=5)

# Pre-merge each day's sketches in this many groups so that no single task receives every map task's sketch.
_MERGE_GROUPS = 64


def windowed_tokens(lines: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Explode lines into one row per ``word``, including empty tokens, tagged with the line's arrival window."""
    word = explode(tokens(col("value"))).alias("word")
    return with_window(lines, width).select(word, "window_start", "window_end")


def _explode_words_by_hour(lines: DataFrame, *, once_per_line: bool) -> DataFrame:
    line_words = words(col("value"))
    return (
        lines.withColumn("hour_start", window_start("ts", HOUR))
        .select(
            "hour_start",
            explode(array_distinct(line_words) if once_per_line else line_words).alias(
                "word"
            ),
        )
        .groupBy("hour_start", "word")
        .count()
    )


def get_top_words(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent words per hour, with their share of that hour's total word count."""
    counts_df = _explode_words_by_hour(lines, once_per_line=False)
    totals_df = counts_df.groupBy("hour_start").agg(F.sum("count").alias("total"))
    return (
        top_n_per_group(counts_df, ["hour_start"], [desc("count"), "word"], top_n)
        .join(totals_df, "hour_start")
        .selectExpr("hour_start", "rank", "word", "count", "count / total AS share")
    )


def find_trending_words(
    lines: DataFrame, min_lines: int = 5, growth_factor: int = 3
) -> DataFrame:
    """Return words that appear in more than ``growth_factor`` times as many lines as in the previous hour.

    The window runs over hourly aggregates, so even the most frequent word contributes only one row per hour.
    """
    word_window = Window.partitionBy("word").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(word_window) == col(
        "hour_start"
    ) - interval(HOUR)
    return (
        _explode_words_by_hour(lines, once_per_line=True)
        .withColumnRenamed("count", "lines")
        .withColumn(
            "previous_lines",
            when(is_consecutive, lag("lines").over(word_window)).otherwise(0),
        )
        .filter(
            (col("lines") >= min_lines)
            & (col("lines") > col("previous_lines") * growth_factor)
        )
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return words above ``min_share`` of each day's word count, using memory independent of vocabulary size.

    Words below half of ``min_share`` are never reported. The frequent-items sketch is sized to overestimate by
    less than an eighth of ``min_share``, and the cutoff is midway between ``min_share / 2`` and ``min_share``.
    """
    sketch_size = 2 ** math.ceil(math.log2(32 / min_share))
    top_k = math.ceil(2 / min_share)
    return (
        lines.select(
            col("ts").cast("date").alias("day"),
            (spark_partition_id() % _MERGE_GROUPS).alias("part"),
            "value",
        )
        .select("day", "part", explode(words(col("value"))).alias("word"))
        .groupBy("day", "part")
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {sketch_size}) AS sketch"),
        )
        .groupBy("day")
        .agg(
            F.sum("words").alias("total_words"),
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            "day",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, estimate)",
            "total_words",
        )
        .filter(col("estimate") > col("total_words") * (0.75 * min_share))
    )
