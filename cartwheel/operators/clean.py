"""Decoding and cleaning of the message log.

A message is kept when ``user_id``, ``event_type`` and ``timestamp`` are
present (an empty user id counts as present), the type is one of the four
known types and ``product.price`` is NULL or finite with 0 <= price < 10^18.
Nothing is de-duplicated: retried messages and repeated event ids all stay.
Decoding and the filter are one projection and one filter over the scan,
so the log is read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.codec import is_json_object, parse_value, typed_fields, value_text
from cartwheel.functions.numbers import acceptable_magnitude
from cartwheel.operators.common import percent

LOG_KEY = ["partition", "offset"]


def decoded_with_log(log: DataFrame) -> DataFrame:
    """Decoded fields next to the log's own columns.

    Keeps ``partition``, ``offset``, ``value`` and the append time as
    ``appended_at``; later projections prune what they do not use.
    """
    # The parsed struct comes out of a one-element generator: it is computed
    # once per message and filters on its fields stay above it instead of
    # being pushed down as one more JSON parse per referenced field.
    parsed = log.select(
        "partition", "offset", "value", F.col("timestamp").alias("appended_at"),
        F.explode(F.array(parse_value(F.col("value")))).alias("_j"),
    )
    return parsed.select("partition", "offset", "value", "appended_at", *typed_fields(F.col("_j")))


def decode_messages(log: DataFrame) -> DataFrame:
    """One row per message: (partition, offset) and the canonical fields."""
    return decoded_with_log(log).select(*LOG_KEY, *schemas.EVENT_FIELDS)


def keep_condition() -> Column:
    """The cleaning rule over decoded columns."""
    price = F.col("product.price")
    return F.coalesce(
        F.col("user_id").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("event_type").isin(*schemas.EVENT_TYPES)
        & (price.isNull() | (acceptable_magnitude(price) & (price >= 0))),
        F.lit(False),
    )


def clean_decoded(decoded: DataFrame) -> DataFrame:
    return decoded.filter(keep_condition())


def clean_events(log: DataFrame) -> DataFrame:
    """Decoded messages that pass cleaning; columns as decode_messages."""
    return clean_decoded(decode_messages(log))


def clean_events_with_log(log: DataFrame) -> DataFrame:
    """Cleaned events that still carry value bytes and append time."""
    return clean_decoded(decoded_with_log(log))


def failure_reason() -> Column:
    """First cleaning rule a decoded message fails (NULL when it is kept)."""
    price = F.col("product.price")
    return (
        F.when(~is_json_object(F.col("value")), F.lit("malformed"))
        .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(~F.col("event_type").isin(*schemas.EVENT_TYPES), F.lit("unknown_event_type"))
        .when(price.isNotNull() & ~(acceptable_magnitude(price) & (price >= 0)), F.lit("invalid_price"))
    )


def message_decode_failures(log: DataFrame) -> DataFrame:
    """Messages cleaning drops, with the first rule each fails and its text."""
    return (
        decoded_with_log(log)
        .filter(~keep_condition())
        .select(*LOG_KEY, failure_reason().alias("reason"), value_text(F.col("value")).alias("value"))
    )


def quality_report(log: DataFrame) -> DataFrame:
    """One row: messages in, events kept, rows removed, retained percentage.

    One pass over the log; the keep rule is evaluated inside the aggregate.
    """
    counts = decoded_with_log(log).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(keep_condition()).alias("rows_out"),
    )
    return quality_from_counts(counts)


def quality_from_counts(counts: DataFrame) -> DataFrame:
    """Derive removed rows and retained percentage from (rows_in, rows_out)."""
    return counts.select(
        "rows_in", "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"),
        percent(F.col("rows_out"), F.col("rows_in"), 2).alias("retained_pct"),
    )


FLAT_FIELDS = ["user_id", "event_type", "timestamp", "user_session", "product_id",
               "category_code", "brand", "price", "event_id"]


def flatten_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested events -> the flat columns the profile aggregate needs.

    Rows without a user are dropped; product fields are NULL when the
    product is NULL.
    """
    return events.filter(F.col("user_id").isNotNull()).select(
        *[F.col(k) for k in keep],
        "user_id", "event_type", "timestamp", "user_session",
        F.col("product.id").alias("product_id"),
        F.col("product.category_code").alias("category_code"),
        F.col("product.brand").alias("brand"),
        F.col("product.price").alias("price"),
        "event_id",
    )
