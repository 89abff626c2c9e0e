"""Split lines into fields and words. Values are not trimmed, unquoted or normalised unless documented."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    when,
)

# Word delimiters: space, tab, LF, VT, FF and CR. Unicode spaces are treated as part of a word.
WHITE_SPACE = " \t\n\v\f\r"


def _split_without_trailing_empties(
    line: Column, delimiters: str, pattern: str
) -> Column:
    trimmed = rtrim(line, lit(delimiters))
    return when((line == "") | (trimmed != ""), split(trimmed, pattern)).otherwise(
        array()
    )


def split_fields(line: Column) -> Column:
    """Split a line on commas, dropping trailing empty fields.

    An empty line yields one empty field; a null or comma-only line yields an empty array.
    """
    return _split_without_trailing_empties(line, ",", ",")


def tokens(line: Column) -> Column:
    """Split a line on each whitespace character, dropping trailing empty tokens.

    Leading or consecutive whitespace produces empty tokens, as does an empty line.
    """
    return _split_without_trailing_empties(line, WHITE_SPACE, r"\s")


def words(line: Column) -> Column:
    """Extract the non-empty, whitespace-delimited words. A null line yields an empty array."""
    return regexp_extract_all(coalesce(line, lit("")), lit(r"\S+"), 0)


def whole_word_matches(line: Column, word: Column) -> Column:
    """Return whole-word matches of ``word`` in ``line``, preserving their original case.

    Matching is case-insensitive for ASCII letters only. A ``word`` that is empty or contains whitespace
    never matches.
    """
    escaped_word = regexp_replace(word, r"\p{Punct}", r"\\$0")
    pattern = when(
        word.rlike(r"\A\S+\z"),
        concat(lit(r"(?i)(?<!\S)"), escaped_word, lit(r"(?!\S)")),
    )
    return coalesce(regexp_extract_all(line, pattern, 0), array())


def format_pair(first: str, second: str) -> Column:
    """Format two columns as the string ``(first,second)``."""
    return concat(lit("("), first, lit(","), col(second).cast("string"), lit(")"))
