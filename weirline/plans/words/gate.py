"""A quality gate that keeps lines with a forbidden word out of a load."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, size

from weirline.functions.text import WHITE_SPACE, whole_word_matches
from weirline.sinks.tables import SnapshotTable

# Default forbidden word. Matching is case-insensitive.
FORBIDDEN_WORD = "gg"


class ForbiddenWordError(ValueError):
    """A load was stopped because one of its lines holds the forbidden word."""


def validate_word(word: str) -> None:
    if not word or set(word) & set(WHITE_SPACE):
        raise ValueError(f"{word!r} is not a single word")


def split_by_forbidden_word(
    lines: DataFrame, word: str = FORBIDDEN_WORD
) -> tuple[DataFrame, DataFrame]:
    """Split a batch or streaming DataFrame into clean lines and rejected lines that contain ``word``.

    Rejected lines get two extra columns: ``token``, the first match in its original case, and ``hits``, the match count.
    """
    validate_word(word)
    matches = whole_word_matches(col("value"), lit(word))
    rejected = lines.filter(size(matches) > 0).withColumns(
        {"token": get(matches, 0), "hits": size(matches)}
    )
    return lines.filter(size(matches) == 0), rejected


def validate_and_publish(
    lines: DataFrame,
    output_dir: str,
    mode: Literal["quarantine", "fail"] = "quarantine",
    word: str = FORBIDDEN_WORD,
) -> DataFrame:
    """Write lines to the ``clean`` and ``quarantine`` tables in ``output_dir`` and return the quarantined rows.

    In ``fail`` mode, any line containing ``word`` aborts the load before anything is written.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError(f"mode must be quarantine or fail, not {mode!r}")
    clean, rejected = split_by_forbidden_word(lines, word)
    if mode == "fail" and (violation := rejected.select("seq", "token").first()):
        raise ForbiddenWordError(
            f"line {violation.seq} holds the forbidden word {violation.token!r}"
        )
    quarantine = SnapshotTable(lines.sparkSession, f"{output_dir}/quarantine")
    quarantine.replace(rejected)
    SnapshotTable(lines.sparkSession, f"{output_dir}/clean").replace(clean)
    return quarantine.read()
