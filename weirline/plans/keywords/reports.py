"""Batch keyword reports over stored lines and updates.

One keyword is active at a time. Each line uses the keyword from the latest update at or before its ``ts``;
updates with a null keyword are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    contains,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    size,
)

from weirline.functions.text import whole_word_matches, words
from weirline.operators.as_of import join_as_of
from weirline.operators.ordered import with_next
from weirline.operators.ranking import top_n_per_group
from weirline.operators.substrings import summarize_matches

# The active keyword before the first update.
INITIAL_KEYWORD = "java"

MatchRule = Callable[[Column, Column], Column]
"""Takes a line and its keyword, and returns a hit count or a boolean. Null, 0 and false mean no match."""


def substring(line: Column, keyword: Column) -> Column:
    """Match a literal, case-sensitive substring (the default rule). An empty keyword matches every line."""
    return contains(line, keyword)


def whole_words(line: Column, keyword: Column) -> Column:
    """Count whole-word matches of the keyword, ignoring ASCII case."""
    return size(whole_word_matches(line, keyword))


def with_keyword(
    lines: DataFrame, updates: DataFrame, initial: str = INITIAL_KEYWORD
) -> DataFrame:
    """Add each line's active ``keyword`` and the ``update_seq`` that set it (null for the initial keyword)."""
    joined = join_as_of(lines, updates.dropna(subset=["keyword"]), "update")
    keyword_columns = {
        "keyword": coalesce("update.keyword", lit(initial)),
        "update_seq": col("update.seq"),
    }
    return joined.withColumns(keyword_columns).drop("update")


def find_keyword_matches(
    lines: DataFrame,
    updates: DataFrame,
    rule: MatchRule = substring,
    initial: str = INITIAL_KEYWORD,
) -> DataFrame:
    """Return the lines that match their keyword under ``rule``, with the ``with_keyword`` columns and ``hits``."""
    hits = rule(col("value"), col("keyword")).cast("int")
    return (
        with_keyword(lines, updates, initial)
        .withColumn("hits", hits)
        .filter("hits > 0")
    )


def _settings(updates: DataFrame, initial: str) -> DataFrame:
    """Return the non-null keyword updates, plus a row for the initial keyword with null ``ts`` and ``seq``."""
    initial_update = updates.sparkSession.range(1, numPartitions=1).select(
        lit(initial).alias("keyword")
    )
    return updates.dropna(subset=["keyword"]).unionByName(
        initial_update, allowMissingColumns=True
    )


def compute_hit_rates(
    lines: DataFrame, updates: DataFrame, initial: str = INITIAL_KEYWORD
) -> DataFrame:
    """Compute the validity period, line count and match count for the initial keyword and each update."""
    periods = with_next(_settings(updates, initial), [], ["ts"])
    counts = (
        with_keyword(lines, updates, initial)
        .groupBy("update_seq")
        .agg(
            count("*").alias("lines"),
            count_if(substring(col("value"), col("keyword"))).alias("matches"),
        )
    )
    return (
        periods.join(counts, expr("seq <=> update_seq"), "left")
        .selectExpr(
            "seq AS update_seq",
            "keyword",
            "ts AS valid_from",
            "next.ts AS valid_to",
            "lines",
            "matches",
        )
        .fillna(0, ["lines", "matches"])
    )


def get_top_context_words(
    lines: DataFrame, updates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each keyword's ``top_n`` co-occurring words, ranked by the number of matched lines containing them."""
    cooccurrences = (
        find_keyword_matches(lines, updates)
        .select("keyword", explode(array_distinct(words(col("value")))).alias("word"))
        .filter("word != keyword")
        .groupBy("keyword", "word")
        .agg(count("*").alias("lines"))
    )
    ranked = top_n_per_group(cooccurrences, ["keyword"], [desc("lines"), "word"], top_n)
    return ranked.select("keyword", "rank", "word", "lines")


def scan_history(
    lines: DataFrame, updates: DataFrame, initial: str = INITIAL_KEYWORD
) -> DataFrame:
    """Search all lines for every past and current keyword. A match is ``missed`` if another keyword was active."""
    keywords = (
        _settings(updates, initial).select(col("keyword").alias("pattern")).distinct()
    )
    match_stats = summarize_matches(
        with_keyword(lines, updates, initial),
        "value",
        keywords,
        count("*").alias("matches"),
        expr("count_if(pattern != keyword) AS missed"),
        F.min("ts").alias("first_match"),
        F.max("ts").alias("last_match"),
    )
    return (
        keywords.join(match_stats, "pattern", "left")
        .withColumnRenamed("pattern", "keyword")
        .fillna(0)
    )
