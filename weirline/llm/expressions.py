"""Column expressions for text and word arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    lit,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
)

WHITESPACE_CLASS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def split_words(text: Column, separators: str = WHITESPACE_CLASS) -> Column:
    """Split ``text`` into non-empty words on the regex character class ``separators``, which must include the space.

    The less common separators are replaced with spaces first, because Java splits on a single character without a regex.
    """
    return array_remove(
        split(regexp_replace(text, f"[{separators}&&[^ ]]", " "), " "), ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"[{WHITESPACE_CLASS}]{{2,}}|[\x09-\x0D]", " "))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
