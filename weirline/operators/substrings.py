"""Substring search for many literal patterns at once, using Aho-Corasick."""

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    octet_length,
    pandas_udf,
    pmod,
    xxhash64,
)

from weirline.folders import materialize, scratch

MAX_PATTERN_BYTES = 4 << 20


def _build_pattern_matcher(patterns: Broadcast) -> Callable[[str], Column]:
    """Build a UDF that returns the distinct patterns found in a text column, scanning each text once."""

    @pandas_udf("array<string>")
    def find_patterns(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        empty_match = {""}.intersection(patterns.value)
        automaton = ahocorasick.Automaton()
        for pattern in filter(None, patterns.value):
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        search = automaton.iter if len(automaton) else lambda text: ()
        for texts in batches:
            yield texts.map(
                lambda text: list(empty_match.union([hit for _, hit in search(text)])),
                na_action="ignore",
            )

    return find_patterns


def summarize_matches(
    df: DataFrame,
    text_col: str,
    patterns: DataFrame,
    *aggregates: Column,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """For each matched ``pattern``, aggregate the rows whose ``text_col`` contains it.

    The cost per row scales with the text length, not the number of patterns. Patterns are sized up front and
    broadcast in shards of about ``max_pattern_bytes``, so more patterns add passes rather than memory use.
    """
    spark = df.sparkSession
    patterns = patterns.select("pattern").dropna().distinct()
    total_bytes = patterns.agg(F.sum(octet_length("pattern") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / max_pattern_bytes)
    folder = scratch(spark, "matches")
    for shard in range(num_shards):
        shard_df = patterns.where(pmod(xxhash64("pattern"), num_shards) == shard).agg(
            collect_list("pattern")
        )
        broadcast_patterns = spark.sparkContext.broadcast(shard_df.first()[0])
        matches = df.withColumn(
            "pattern", explode(_build_pattern_matcher(broadcast_patterns)(text_col))
        )
        summaries = materialize(matches.groupBy("pattern").agg(*aggregates), folder)
        broadcast_patterns.destroy()
    return summaries
