"""Strict JSON parsing for message payloads.

Spark's JSON functions are lenient: they accept single quotes and NaN, ignore trailing content after
the first value and coerce any value to a string on request. These expressions reject such input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

CORRUPT_RECORD_COLUMN = "_damaged"

# JSON allows duplicate object keys, but Spark variants reject them without this session config.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_SENTINEL_FIELD = "_seal"

# ISO 8601 date and timestamp patterns.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def try_decode_utf8(payload: Column) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_leading_object(payload: Column, schema: StructType) -> Column:
    """Parse the payload's leading object, adding ``CORRUPT_RECORD_COLUMN`` (null on success)."""
    parse_schema = StructType(
        [*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return F.from_json(try_decode_utf8(payload), parse_schema, _STRICT_JSON_OPTIONS)


def ends_at_first_brace(payload: Column) -> Column:
    """Check that the only closing brace is the last byte, which rules out trailing content."""
    prefix = F.substring(payload, 1, F.length(payload) - 1)
    return F.endswith(payload, F.lit(b"}")) & ~F.contains(prefix, F.lit(b"}"))


def parse_single_object(
    payload: Column,
    data_type: StructType | MapType,
    convert: Callable[[Column], Column],
) -> Column:
    """Apply ``convert`` to the payload's variant fields; null unless it is exactly one object.

    The payload is parsed as the middle element of an array, between two sentinels. Each sentinel
    holds the payload's own hash, which the payload cannot contain, so any injected elements or
    truncation of the array are detected.
    """
    if isinstance(data_type, StructType):
        data_type = StructType(
            [*data_type, StructField(_SENTINEL_FIELD, VariantType())]
        )
    schema = StructType().add("body", ArrayType(data_type))
    digest = F.md5(payload)
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), digest, F.lit('"}')).cast(
        "binary"
    )
    comma = F.lit(b",")
    wrapped = F.concat(
        F.lit(b'{"body":['), sentinel, comma, payload, comma, sentinel, F.lit(b"]}")
    )

    def unwrap(parsed: Column) -> Column:
        leading, value, trailing = (F.get(parsed["body"], index) for index in range(3))
        is_valid = (
            parsed[CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(parsed["body"]) == 3)
            & value.isNotNull()
        )
        for boundary in (leading, trailing):
            is_valid &= boundary[_SENTINEL_FIELD].try_cast("string") == digest
        return F.when(is_valid, convert(value))

    # Transforming a one-element array parses the JSON once, however often the result is referenced.
    return F.get(F.transform(F.array(parse_leading_object(wrapped, schema)), unwrap), 0)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, string, boolean, array, object or number."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``; return null if its JSON type differs or the cast fails.

    Decimals are rounded half away from zero. Dates and timestamps must be ISO 8601 strings, and a
    timestamp without an offset is treated as UTC.
    """
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.transform(
            elements, lambda element: strict_cast(element, data_type.elementType)
        )
    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, DateType):
        value = value.try_cast("string")
        matches_type = value.rlike(rf"^{_DATE_PATTERN}\z")
    elif isinstance(data_type, TimestampType):
        value = F.regexp_replace(value.try_cast("string"), rf"{_TIME_PATTERN}\z", "$0Z")
        matches_type = value.rlike(
            rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"
        )
    elif isinstance(data_type, StringType):
        matches_type = variant_type == "STRING"
    elif isinstance(data_type, BooleanType):
        matches_type = variant_type == "BOOLEAN"
    elif isinstance(data_type, IntegralType):
        matches_type = variant_type == "BIGINT"
    elif isinstance(data_type, FractionalType):
        matches_type = ~variant_type.isin("STRING", "BOOLEAN")
    else:
        raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")
    return F.when(matches_type, value.try_cast(data_type))


def is_type_mismatch(value: Column, data_type: DataType) -> Column:
    """Check whether ``strict_cast`` would null out a value or element. Nulls match any type."""
    is_present = value.isNotNull() & ~F.is_variant_null(value)
    if not isinstance(data_type, ArrayType):
        return is_present & strict_cast(value, data_type).isNull()
    elements = value.try_cast("array<variant>")
    has_mismatch = F.exists(
        elements, lambda element: is_type_mismatch(element, data_type.elementType)
    )
    return is_present & F.coalesce(has_mismatch, F.lit(True))


def to_json_payload(*fields: Column | str) -> Column:
    """Serialise the fields as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
