"""Parse raw ``key,marker`` lines and pair STARTs with ENDs.

Per key, a START sets or replaces the pending start and an END pairs with it. Other markers are ignored.
Once those are filtered out, a pair is a START immediately followed by an END.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, size, struct, when

from weirline.functions.text import split_fields
from weirline.functions.time import elapsed_ms
from weirline.operators.ordered import with_next

# The two markers used for pairing, and the key assigned to lines that do not have exactly two fields.
START = "START"
END = "END"
FALLBACK_KEY = "-1"

# How long a task may run before it times out.
TIME_LIMIT = timedelta(hours=4)


def parse_markers(lines: DataFrame) -> DataFrame:
    """Parse each line into ``key`` and ``marker``.

    Malformed lines get ``FALLBACK_KEY`` and use their first field as the marker. Lines with no fields are dropped.
    """
    fields = col("pieces")
    has_key = size(fields) == 2
    first_field = get(fields, 0)
    key = when(has_key, first_field).otherwise(FALLBACK_KEY).alias("key")
    marker = when(has_key, get(fields, 1)).otherwise(first_field).alias("marker")
    # The generator blocks predicate pushdown, so downstream filters on the marker do not split the line again.
    parsed = inline(when(size(fields) > 0, array(struct(key, marker))))
    return lines.withColumn("pieces", split_fields(col("value"))).select(
        "seq", "ts", parsed
    )


def filter_starts_and_ends(markers: DataFrame) -> DataFrame:
    return markers.filter(col("marker").isin(START, END))


def pair_starts_with_next(markers: DataFrame) -> DataFrame:
    """Return each START with its key's next START or END in ``next``, which is null while the START is pending."""
    return with_next(
        filter_starts_and_ends(markers), ["key"], ["seq", "ts", "marker"]
    ).filter(col("marker") == START)


def get_completed_pairs(starts: DataFrame) -> DataFrame:
    """Return the START/END pairs in the output of ``pair_starts_with_next``, with their durations."""
    return (
        starts.filter(col("next.marker") == END)
        .selectExpr(
            "next.seq AS end_seq",
            "seq AS start_seq",
            "key",
            "ts AS start_ts",
            "next.ts AS end_ts",
        )
        .withColumn("duration_ms", elapsed_ms(col("start_ts"), col("end_ts")))
    )
