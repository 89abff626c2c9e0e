"""Parsing of raw click lines in ``user,article`` format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from weirline.functions.text import split_fields


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` count, an ``accepted`` flag (exactly two fields) and, for accepted lines, both IDs."""
    fields = split_fields(col("value"))
    is_valid = size(fields) == 2
    return lines.withColumns(
        {
            "fields": size(fields),
            "accepted": is_valid,
            "user_id": when(is_valid, get(fields, 0)),
            "article_id": when(is_valid, get(fields, 1)),
        }
    )


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Parse well-formed batch or streaming lines into clicks. ``user_id`` may be empty; ``article_id`` cannot be.

    Uses a generator rather than a filter, so each line is split only once and dropped lines still advance
    the stream's watermark.
    """
    click_expr = "if(size(pieces) = 2, array(struct(pieces[0] AS user_id, pieces[1] AS article_id)), NULL)"
    split_df = lines.withColumn("pieces", split_fields(col("value")))
    return split_df.selectExpr("*", f"inline({click_expr})").drop("value", "pieces")


def filter_identified_clicks(clicks: DataFrame) -> DataFrame:
    """Keep only clicks with a non-empty ``user_id``."""
    return clicks.filter("user_id != ''")
