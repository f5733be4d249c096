"""Time grammars as Column expressions.

Each grammar is a regular expression that decides what is accepted; the
accepted text is then read by Spark's own string-to-timestamp cast. Forms
that the cast does not read, or reads in the session's zone, are first
rebuilt as canonical UTC text. Impossible dates and times give NULL.
Nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Y-M-D h:m:s UTC': month, day and time fields of one or two digits.
_UTC_FORM = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} UTC\z"

# An offset below 24 hours: +02, +0200 or +02:00.
_ZONE = r"(Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?"

# ISO-8601 calendar date, extended or basic, optionally a time after 'T' or
# one blank (hours, optional minutes, optional seconds with an optional
# fraction, with or without colons), then optionally 'Z' or an offset.
_ISO_FORM = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
    r"(?:[T ]([0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?|[0-9]{2}(?:[0-9]{2}(?:\.[0-9]+)?)?)?)" + _ZONE + r")?\z"
)

# ISO-8601 date-time as written in messages: a time to the minute is required.
_MESSAGE_FORM = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)" + _ZONE + r"\z"

# The usual part of both, which Spark's cast reads directly.
_PLAIN_FORM = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])\z"
)


def _from_parts(text: Column, form: str) -> Column:
    """Read the date, time and offset that ``form`` finds in the text.

    The local time is cast as UTC and the offset taken off afterwards, since
    the cast knows no offsets beyond 18 hours. Fractions are cut to
    microseconds.
    """
    date, time, zone = (F.regexp_extract(text, form, group) for group in (1, 2, 3))
    day = F.regexp_replace(date, "-", "")
    clock = F.rpad(F.regexp_replace(F.substring_index(time, ".", 1), ":", ""), 6, "0")
    fraction = F.substring(F.regexp_extract(time, r"\.([0-9]+)$", 1), 1, 6)
    local = F.concat(
        F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2), F.lit("-"), F.substring(day, 7, 2), F.lit("T"),
        F.substring(clock, 1, 2), F.lit(":"), F.substring(clock, 3, 2), F.lit(":"), F.substring(clock, 5, 2),
        F.lit("."), F.rpad(fraction, 6, "0"), F.lit("Z")).try_cast("timestamp")
    offset = F.rpad(F.regexp_replace(F.substring(zone, 2, 5), ":", ""), 4, "0")
    minutes = F.substring(offset, 1, 2).try_cast("int") * 60 + F.substring(offset, 3, 2).try_cast("int")
    signed = F.when(zone.startswith("-"), -minutes).when(zone.startswith("+"), minutes).otherwise(0)
    return F.timestamp_micros(F.unix_micros(local) - signed.cast("bigint") * 60_000_000)


def parse_event_time(text: Column) -> Column:
    """Raw CSV ``event_time`` text -> TIMESTAMP, NULL where it does not parse.

    Text containing 'UTC' must be exactly ``Y-M-D h:m:s UTC``; anything else
    must be an ISO-8601 calendar date with an optional time and offset.
    """
    utc_form = F.concat(F.substring(text, 1, F.length(text) - 4), F.lit("Z")).try_cast("timestamp")
    return (
        F.when(text.contains("UTC"), F.when(text.rlike(_UTC_FORM), utc_form))
        .when(text.rlike(_PLAIN_FORM), text.try_cast("timestamp"))
        .when(text.rlike(_ISO_FORM), _from_parts(text, _ISO_FORM))
    )


def parse_message_time(text: Column) -> Column:
    """ISO-8601 date-time text from a message -> TIMESTAMP, else NULL.

    A fraction and 'Z' or an offset are optional; no offset means UTC.
    """
    # The rare forms are read inside a lambda, which stays out of the generated code. Inline they make
    # it so long that the JVM only interprets it, and every message takes longer.
    rare = F.get(F.transform(F.array(text), lambda t: F.when(t.rlike(_MESSAGE_FORM), _from_parts(t, _MESSAGE_FORM))), F.lit(0))
    return F.when(text.rlike(_PLAIN_FORM), text.try_cast("timestamp")).otherwise(rare)


# Rendering used in messages and documents: six fraction digits and an
# explicit offset, always in UTC ('2024-01-05T10:00:00.000000+00:00').
ISO_OUTPUT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def epoch_seconds_toward_zero(ts: Column) -> Column:
    """Whole seconds since the epoch, truncated toward zero (not floored)."""
    return F.call_function("div", F.unix_micros(ts), F.lit(1_000_000))
