"""Payload serialization and parsing for batch and streaming: one flat UTF-8 JSON object per message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from rollcall.functions.json_numbers import unescape_numbers
from rollcall.functions.times import format_iso_time, parse_iso_time
from rollcall.layouts import EVENT_KEYS, TEXT_FIELDS, USER_FIELDS
from rollcall.operators.json_objects import (
    with_pushdown_barrier,
    with_text_fields,
    with_variant,
)

_PAYLOAD = "__payload"


def encode_event() -> Column:
    """Serialize a row's user fields to JSON, with all 13 keys in order and explicit nulls."""
    event = F.struct(*TEXT_FIELDS, format_iso_time("event_time").alias("timestamp"))
    return unescape_numbers(F.to_json(event, {"ignoreNullFields": "false"}))


def payload_text() -> Column:
    """Decode ``msg_value`` to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Parse each payload into one column per field, without dropping any messages.

    A field is either a top-level key read as a string, or ``event_time``, parsed from the
    ``timestamp`` key. It is null if the key is missing or the payload is not a JSON object.
    Request only the fields you need, as the parser skips the others.
    """
    keys = dict.fromkeys(
        "timestamp" if field == "event_time" else field for field in fields
    )
    parsed = with_text_fields(messages, _PAYLOAD, payload_text(), list(keys))
    return with_pushdown_barrier(
        parsed, {field: _extract_field(field) for field in fields}
    ).drop(_PAYLOAD)


def parse_declared(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each payload into a ``data`` struct with the given schema.

    Values that cannot be cast to their declared type become null; other fields are unaffected.
    """
    parsed = with_text_fields(messages, _PAYLOAD, payload_text(), schema.fieldNames())
    typed_fields = (
        _try_cast(unescape_numbers(F.col(_PAYLOAD)[f.name]), f.dataType).alias(f.name)
        for f in schema
    )
    return with_pushdown_barrier(parsed, {"data": F.struct(*typed_fields)}).drop(
        _PAYLOAD
    )


def parse_untyped(messages: DataFrame) -> DataFrame:
    """Parse each message into a ``payload`` variant, dropping those that are not JSON objects."""
    return (
        with_variant(messages, "payload", payload_text())
        .where("is_object")
        .drop("is_object")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the user fields, a validation ``status`` and ``missing_fields`` (missing or null keys).

    The status is the first failed check among ``empty``, ``not_utf8``, ``not_object``,
    ``missing_field`` and ``bad_time``, or ``accepted`` if all checks pass.
    """
    payload = F.col(_PAYLOAD)
    missing_fields = F.concat_ws(
        ",", *(F.when(payload[key].isNull(), key) for key in EVENT_KEYS)
    )
    is_incomplete = payload.isNotNull() & (missing_fields != "")
    status = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(payload_text().isNull(), "not_utf8")
        .when(payload.isNull(), "not_object")
        .when(is_incomplete, "missing_field")
        .when(_extract_field("event_time").isNull(), "bad_time")
        .otherwise("accepted")
    )
    columns = {field: _extract_field(field) for field in USER_FIELDS}
    columns |= {
        "status": status,
        "missing_fields": F.when(is_incomplete, missing_fields),
    }
    parsed = with_text_fields(messages, _PAYLOAD, payload_text(), EVENT_KEYS)
    return with_pushdown_barrier(parsed, columns).drop(_PAYLOAD)


def _extract_field(name: str) -> Column:
    payload = F.col(_PAYLOAD)
    return (
        parse_iso_time(payload["timestamp"])
        if name == "event_time"
        else unescape_numbers(payload[name])
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return parse_iso_time(text)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.from_json(text, data_type, {"timeZone": "UTC"})
    return text.try_cast(data_type)
