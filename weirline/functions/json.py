"""Schema-driven encoding and decoding of flat JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from weirline.functions.numbers import is_finite

# Date and timestamp formats used in payloads. Decoding also accepts fractional seconds.
DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_BOOLEAN_PATTERN = r"\A(true|false|1|0)\z"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_TOKEN = r"(-?\d[\d.eE+-]*+)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_SUPPORTED_TYPES = (BooleanType, NumericType, StringType, DateType, TimestampNTZType)


def check_supported(schema: StructType) -> None:
    """Raise ``ValueError`` if any column's type cannot be represented in a flat JSON object."""
    unsupported = [
        field.simpleString()
        for field in schema
        if not isinstance(field.dataType, _SUPPORTED_TYPES)
    ]
    if unsupported:
        raise ValueError(
            f"unsupported type for JSON over HTTP: {', '.join(unsupported)}"
        )


def encode_object(schema: StructType) -> Column:
    """Serialize each row as a JSON object. Booleans become 1 or 0; nulls, NaN and infinities are omitted."""
    check_supported(schema)

    def encode_field(field: StructField) -> Column:
        value = col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, BooleanType):
            value = value.cast("int")
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            value = when(is_finite(value), value)
        return value.alias(field.name)

    options = {
        "dateFormat": DATE_FORMAT,
        "timestampNTZFormat": TIME_FORMAT,
        "ignoreNullFields": "true",
    }
    return to_json(struct(*map(encode_field, schema)), options)


def parse_with_sentinel(body: Column, field_names: list[str]) -> Column:
    """Parse ``body`` with a sentinel so ``extract_valid_object`` can verify it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is
    wrapped in an array and followed by a sentinel element containing the body's hash. The parser only
    reaches the sentinel if the body is one complete value, and the body cannot forge it.
    """
    element_schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, _SENTINEL_FIELD)]
    )
    wrapped = concat(
        lit("["),
        body,
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        xxhash64(body).cast("string"),
        lit('"}]'),
    )
    return from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)


def extract_valid_object(parsed: Column, body: Column) -> Column:
    """Return the parsed top-level fields as a struct of strings, or null if ``body`` is not exactly one object."""
    is_valid = (size(parsed) == 2) & (
        get(parsed, 1)[_SENTINEL_FIELD] == xxhash64(body).cast("string")
    )
    return when(is_valid, get(parsed, 0))


def decode_member(
    body: Column, text: Column, field: StructField, *, strict: bool
) -> Column:
    """Cast ``text``, a member extracted from ``body``, to the type of ``field``; null if missing or invalid.

    Unless ``strict`` is set, quoting is ignored and unquoted numbers are truncated for integer fields.
    """
    data_type = field.dataType
    # The extracted text does not show whether it was quoted. Reparse the body only when that is ambiguous.
    variant = from_json(
        body, StructType().add(field.name, VariantType()), _STRICT_JSON_OPTIONS
    )[field.name]
    maybe_quoted = body.contains(concat(lit('"'), text, lit('"'))) | body.contains("\\")
    is_quoted = when(maybe_quoted, schema_of_variant(variant) == "STRING").otherwise(
        False
    )

    if isinstance(data_type, StringType):
        return when(is_quoted, text) if strict else text
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return when(
            text.rlike(
                _DATE_PATTERN if isinstance(data_type, DateType) else _TIME_PATTERN
            ),
            text.try_cast(data_type),
        )
    is_integral = isinstance(data_type, IntegralType)
    matches_format = text.rlike(
        _INTEGER_PATTERN
        if is_integral
        else _NUMBER_PATTERN if isinstance(data_type, NumericType) else _BOOLEAN_PATTERN
    )
    value = when(
        matches_format & ~is_quoted if strict else matches_format,
        text.try_cast(data_type),
    )
    if strict or not is_integral:
        return value
    value = value.when(~text.rlike(_NUMBER_PATTERN) | is_quoted, None)
    value = value.when(
        schema_of_variant(variant) != "DOUBLE", variant.try_cast(data_type)
    )
    # Scientific notation is parsed as a double, which loses precision. Use the original literal instead.
    magnitude = F.abs(text.try_cast("double"))
    quoted_body = regexp_replace(body, f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$1$2"')
    raw_number = from_json(
        quoted_body, StructType().add(field.name, StringType()), _STRICT_JSON_OPTIONS
    )[field.name]
    truncated = raw_number.try_cast("decimal(38,19)").try_cast(data_type)
    return value.when(magnitude < 1, lit(0).cast(data_type)).when(
        magnitude < 1e19, truncated
    )


def member_types(body: Column) -> Column:
    """Return ``(member, json_type)`` for each top-level key of a JSON object. Duplicate keys use the last value."""
    # Prefix every string with a marker to distinguish it from other types once all values are read as strings.
    members = from_json(
        regexp_replace(body, _STRING_TOKEN, '"s$1"'),
        "MAP<STRING, STRING>",
        _STRICT_JSON_OPTIONS,
    )

    def infer_member_type(entry: Column) -> Column:
        types_by_prefix = {
            "s": "string",
            "{": "object",
            "[": "array",
            "t": "boolean",
            "f": "boolean",
        }
        json_type = when(entry["value"].isNull(), "null")
        for prefix, type_name in types_by_prefix.items():
            json_type = json_type.when(entry["value"].startswith(prefix), type_name)
        return struct(
            substr(entry["key"], lit(2)).alias("member"),
            json_type.otherwise("number").alias("json_type"),
        )

    def deduplicate_and_infer_types(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        last_entries = transform(
            array_distinct(keys),
            lambda key: reversed_entries[array_position(keys, key) - 1],
        )
        return transform(last_entries, infer_member_type)

    return transform(array(reverse(map_entries(members))), deduplicate_and_infer_types)[
        0
    ]
