"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine text fields of a raw CSV event line, in their usual header order.
RAW_FIELDS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

# Fields a raw row must carry, checked in this order.
REQUIRED_FIELDS = ["event_time", "event_type", "product_id", "user_id", "user_session"]

# The four event types of the shop.
EVENT_TYPES = ["view", "cart", "purchase", "remove_from_cart"]

PRODUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

# The canonical event carried by a message and kept in the archive.
EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("product", PRODUCT),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("source", T.StringType()),
])
EVENT_FIELDS = EVENT.fieldNames()

# How a message value is read: times stay text so that the job's own ISO
# grammar decides what parses.
MESSAGE_VALUE = T.StructType([
    T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
    for f in EVENT.fields
])

# One row of the message log (the layout of a Kafka batch read).
LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ARCHIVE_PARTITIONS = ["year", "month", "day"]
ARCHIVE = T.StructType(EVENT.fields + [T.StructField(c, T.StringType()) for c in ARCHIVE_PARTITIONS])

# The 24 columns of a customer profile, in output order.
PROFILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("unique_products_viewed", T.LongType()),
    T.StructField("unique_categories", T.LongType()),
    T.StructField("unique_brands", T.LongType()),
    T.StructField("total_views", T.LongType()),
    T.StructField("total_cart_additions", T.LongType()),
    T.StructField("total_purchases", T.LongType()),
    T.StructField("total_cart_removals", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("avg_purchase_value", T.DoubleType()),
    T.StructField("max_purchase_value", T.DoubleType()),
    T.StructField("min_purchase_value", T.DoubleType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("most_viewed_category", T.StringType()),
    T.StructField("most_viewed_brand", T.StringType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("cart_abandonment_rate", T.DoubleType()),
    T.StructField("avg_session_duration_events", T.DoubleType()),
    T.StructField("customer_lifetime_days", T.IntegerType()),
    T.StructField("profile_generated_at", T.TimestampType()),
    T.StructField("customer_segment", T.StringType()),
])
PROFILE_FIELDS = PROFILE.fieldNames()

PROBE = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("probe_type", T.StringType()),
    T.StructField("cluster_status", T.StringType()),
    T.StructField("connect_code", T.IntegerType()),
    T.StructField("response_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

SERVICE_TARGET = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("probe_type", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("path", T.StringType()),
])
