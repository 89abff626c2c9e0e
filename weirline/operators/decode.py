"""Decode a column of JSON bodies into typed columns."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from weirline.functions.json import (
    check_supported,
    decode_member,
    parse_with_sentinel,
    extract_valid_object,
)


def decode_json(
    df: DataFrame, body_col: str, schema: StructType, *, strict: bool = False
) -> DataFrame:
    """Add the columns of ``schema``, parsed from the JSON object in ``body_col``, and a ``problem`` error code.

    ``problem`` is ``not_object`` unless the body is exactly one object, ``bad_field`` if a member does not
    match its type, and otherwise null. Names are case-sensitive, missing members are null, extra members are
    ignored, and duplicate keys use the last value. Malformed input never fails the job.
    """
    check_supported(schema)
    text, members = col(body_col), col("_members")
    values = [
        decode_member(text, members[field.name], field, strict=strict).alias(field.name)
        for field in schema
    ]
    has_bad_field = reduce(
        or_, (isnull(name) & isnotnull(members[name]) for name in schema.names)
    )
    # Wrap parsing and decoding in single-row generators to block predicate pushdown. Otherwise every
    # filter on a decoded column would parse the body again.
    return (
        df.withColumn(
            "_members", explode(array(parse_with_sentinel(text, schema.names)))
        )
        .withColumn("_members", extract_valid_object(members, text))
        .select("*", inline(array(struct(*values))))
        .withColumn(
            "problem",
            when(members.isNull(), "not_object").when(has_bad_field, "bad_field"),
        )
        .drop("_members")
    )


def decode_valid_rows(df: DataFrame, body_col: str, schema: StructType) -> DataFrame:
    """Apply non-strict ``decode_json`` and drop rows that fail to decode or lack a NOT NULL field."""
    required_cols = [field.name for field in schema if not field.nullable]
    decoded = (
        decode_json(df, body_col, schema).filter("problem IS NULL").drop("problem")
    )
    return decoded.dropna(subset=required_cols) if required_cols else decoded
