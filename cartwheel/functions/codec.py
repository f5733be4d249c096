"""Message encoding: canonical event <-> (key, value) bytes.

Values are UTF-8 JSON objects with every field present (NULL as ``null``),
prices as JSON numbers and timestamps as ISO-8601 text with six fraction
digits and an explicit offset. Decoding keeps partial objects: a field that
is missing or of the wrong JSON type is NULL on its own, while a value that
is not a JSON object leaves every field NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.timeparse import ISO_OUTPUT_PATTERN, parse_message_time

# Options for writing JSON: keep NULL fields, render timestamps in UTC.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_OUTPUT_PATTERN,
    "timeZone": "UTC",
}

# Options for reading JSON: a quoted "NaN" or "Infinity" is not a number.
JSON_READ_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_END = "end of message"


def message_key(user_id: Column) -> Column:
    """UTF-8 bytes of the user id; an empty id has no key."""
    return F.when(user_id != "", user_id.cast("binary"))


def message_value(event: Column) -> Column:
    """Canonical event struct -> UTF-8 JSON bytes with explicit nulls."""
    return F.to_json(event, JSON_WRITE_OPTIONS).cast("binary")


def event_struct() -> Column:
    """The eight canonical fields of a row as one struct, in schema order."""
    return F.struct(*[F.col(name) for name in schemas.EVENT_FIELDS])


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def parse_value(value: Column) -> Column:
    """Message value bytes -> struct as read from JSON (times still text).

    A JSON reader stops after the first complete value and ignores what
    follows. So the text is read as the first element of an array, and counts
    if the end mark that follows it there is the second and last one.
    """
    elements = F.from_json(F.concat(F.lit("["), value_text(value), F.lit(f',{{"event_id":"{_END}"}}]')),
                           T.ArrayType(schemas.MESSAGE_VALUE), JSON_READ_OPTIONS)
    single = F.transform(F.array(elements), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))["event_id"] == _END), F.get(found, F.lit(0))))
    return F.get(single, F.lit(0))


def typed_fields(parsed: Column) -> list[Column]:
    """The canonical fields from a parsed struct, with times parsed.

    Select these from a column that holds ``parse_value`` so the JSON is
    parsed once per message, not once per field.
    """
    return [
        parsed["event_id"].alias("event_id"),
        parse_message_time(parsed["timestamp"]).alias("timestamp"),
        parsed["event_type"].alias("event_type"),
        parsed["user_id"].alias("user_id"),
        parsed["user_session"].alias("user_session"),
        parsed["product"].alias("product"),
        parse_message_time(parsed["ingestion_timestamp"]).alias("ingestion_timestamp"),
        parsed["source"].alias("source"),
    ]



def is_json_object(value: Column) -> Column:
    """True when the bytes hold one well-formed JSON object."""
    return parse_value(value).isNotNull()
