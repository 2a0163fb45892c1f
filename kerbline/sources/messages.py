"""Decode JSON messages into typed records for both batch and streaming jobs."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from kerbline.functions.json import (
    CORRUPT_RECORD_COLUMN,
    ends_at_first_brace,
    strict_cast,
    is_type_mismatch,
    parse_leading_object,
    parse_single_object,
    try_decode_utf8,
)
from kerbline.plans.shaping import with_column_no_pushdown

# The broker's message envelope. Rows with the same message_id are duplicates.
ENVELOPE_SCHEMA = (
    "message_id bigint, event_time timestamp, arrival_time timestamp, payload binary"
)

# Matches strings that Spark's JSON parser may have coerced from a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?Infinity|-?(?:0|[1-9]\d*)(?:[.eE][-+\deE]+)?)$)'
)

# Types for which Spark's typed parser accepts too many formats to be used for validation.
_LENIENT_TYPES_PATTERN = "date|timestamp|decimal"

_CORRUPT_RECORD_COLUMN = "_misfits"


@dataclass(frozen=True)
class Field:
    """A payload field: a string, number, boolean, date, timestamp or an array of those.

    A message is rejected if a required field is missing, null, has the wrong JSON type or fails its
    check. An optional field with the wrong type becomes null, unless ``typed`` is set: the field
    may then be missing or null, but a type mismatch rejects the message.
    """

    name: str
    data_type: DataType
    check: Callable[[Column], Column] | None = None
    required: bool = True
    typed: bool = False


@dataclass(frozen=True)
class MessageFormat:
    """The declared schema of a topic: its payload fields and its envelope columns as DDL."""

    fields: Sequence[Field]
    envelope: str = ENVELOPE_SCHEMA

    @classmethod
    def from_ddl(cls, schema: str, allow_nulls: bool = False) -> "MessageFormat":
        """Build a format with one strictly typed field for each column of ``schema``."""
        columns = DataType.fromDDL(schema)
        return cls(
            [
                Field(c.name, c.dataType, None, not allow_nulls, allow_nulls)
                for c in columns
            ]
        )


def is_not_empty(text: Column) -> Column:
    return text != ""


def decode(messages_df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add the parsed payload as ``record`` and a rejection ``reason``, null for valid messages.

    The reason is the first of ``empty``, ``bad_utf8``, ``bad_json`` and ``bad_<field>`` to apply.
    Nearly all messages need only a single typed parse. Ambiguous ones are reparsed as variants,
    which is slower but preserves the original JSON types.
    """
    fast_record, record, reason = _build_decode_exprs(tuple(message_format.fields))
    decoded_df = with_column_no_pushdown(
        messages_df.withColumn("_quick", fast_record), "record", record
    )
    validated_df = decoded_df.drop("_quick").withColumn("reason", reason)
    if any(field.typed for field in message_format.fields):
        return validated_df.withColumn(
            "record", F.col("record").dropFields(_CORRUPT_RECORD_COLUMN)
        )
    return validated_df


def is_accepted(reason: Column, strict: bool) -> Column:
    """Return a predicate that ``reason`` is null. In strict mode, it raises instead of being false."""
    if not strict:
        return reason.isNull()
    error_message = F.format_string("invalid message %d: %s", "message_id", reason)
    return F.when(reason.isNull(), True).otherwise(F.raise_error(error_message))


def get_valid_records(decoded_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the envelope and payload fields of valid messages.

    In strict mode, an invalid message fails the job.
    """
    excluded_columns = {
        "payload",
        "record",
        "reason",
        *decoded_df.schema["record"].dataType.names,
    }
    envelope_columns = [
        name for name in decoded_df.columns if name not in excluded_columns
    ]
    return decoded_df.filter(is_accepted(F.col("reason"), strict)).select(
        *envelope_columns, "record.*"
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the envelope, raw payload and rejection reason of invalid messages."""
    return decoded_df.filter(F.col("reason").isNotNull()).drop("record")


def deduplicate_messages(
    records_df: DataFrame, group_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate the messages of a stored topic by ``message_id``.

    Duplicates are identical in every column, so adding the string columns to the key does not
    change the result. It leaves only fixed-width values to aggregate, which lets Spark use hash
    aggregation instead of sort aggregation.

    Pass ``group_keys`` if the result will be grouped next, so that deduplication runs within those
    groups and both steps share one shuffle. All duplicates of a message must then belong to the
    same group, and each group must fit in a single task.
    """
    if group_keys:
        partitioned_df = records_df.repartition(*group_keys).sortWithinPartitions(
            *group_keys, "message_id"
        )
        window = Window.partitionBy(*group_keys).orderBy("message_id")
        is_first = F.row_number().over(window) == F.rank().over(window)
        return (
            partitioned_df.withColumn("_is_first", is_first)
            .filter("_is_first")
            .drop("_is_first")
        )
    string_columns = [name for name, dtype in records_df.dtypes if dtype == "string"]
    return records_df.dropDuplicates(["message_id", *string_columns])


@cache
def _build_decode_exprs(fields: tuple[Field, ...]) -> tuple[Column, Column, Column]:
    payload = F.col("payload")
    fast_record = F.col("_quick")
    schema = StructType([StructField(field.name, field.data_type) for field in fields])
    record = _parse_strict(payload, fields)
    type_names = " ".join(field.data_type.simpleString() for field in fields)
    if not re.search(_LENIENT_TYPES_PATTERN, type_names) and not any(
        field.typed for field in fields
    ):
        use_fast_path = ends_at_first_brace(payload) & _is_fast_parse_reliable(
            fast_record, fields
        )
        record = F.when(
            use_fast_path, fast_record.dropFields(CORRUPT_RECORD_COLUMN)
        ).otherwise(record)
    return (
        parse_leading_object(payload, schema),
        record,
        _get_rejection_reason(payload, F.col("record"), fields),
    )


def _is_fast_parse_reliable(record: Column, fields: Sequence[Field]) -> Column:
    is_reliable = record.isNotNull() & record[CORRUPT_RECORD_COLUMN].isNull()
    for field in fields:
        if isinstance(field.data_type, StringType):
            is_reliable &= ~F.coalesce(
                record[field.name].rlike(_MAYBE_NON_STRING_PATTERN), F.lit(False)
            )
        elif "string" in field.data_type.simpleString():
            is_reliable &= record[field.name].isNull()
    return is_reliable


def _parse_strict(payload: Column, fields: Sequence[Field]) -> Column:
    variant_schema = StructType(
        [StructField(field.name, VariantType()) for field in fields]
    )

    def cast_fields(parsed: Column) -> Column:
        values = [
            strict_cast(parsed[f.name], f.data_type).alias(f.name) for f in fields
        ]
        mismatches = [
            F.when(is_type_mismatch(parsed[f.name], f.data_type), f.name)
            for f in fields
            if f.typed
        ]
        if mismatches:
            values.append(F.array(*mismatches).alias(_CORRUPT_RECORD_COLUMN))
        return F.struct(*values)

    return parse_single_object(payload, variant_schema, cast_fields)


def _get_rejection_reason(
    payload: Column, record: Column, fields: Sequence[Field]
) -> Column:
    parse_error = (
        F.when(payload.isNull() | (F.length(payload) == 0), "empty")
        .when(try_decode_utf8(payload).isNull(), "bad_utf8")
        .otherwise("bad_json")
    )
    reason = F.when(record.isNull(), parse_error)
    for field in fields:
        if field.required:
            value = record[field.name]
            is_invalid = (
                value.isNull() | ~field.check(value) if field.check else value.isNull()
            )
            reason = reason.when(is_invalid, f"bad_{field.name}")
        if field.typed:
            reason = reason.when(
                F.array_contains(record[_CORRUPT_RECORD_COLUMN], field.name),
                f"bad_{field.name}",
            )
    return reason
