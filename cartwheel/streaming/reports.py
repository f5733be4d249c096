"""Running reports over the message stream.

* quality totals: one global aggregate (messages in, events kept);
* hourly event counts per type: an aggregate keyed by (hour, type) with
  no watermark, so a late event of any age updates its own hour;
* late arrivals per event day, likewise without a watermark;
* purchases, revenue and distinct buyers per brand or category code, the
  buyers counted from (key, user) pairs de-duplicated in state.

State is restored from the checkpoint after a restart, so no message is
counted twice. Each batch appends the rows it changed to a keyed table
(``quality_table``, ``hourly_table``...), whose readers see the newest ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import clean, reports
from cartwheel.operators.common import money_sum
from cartwheel.sinks.keyed import KeyedTable
from cartwheel.streaming import decoded_once, start

QUALITY_SCHEMA = T.StructType([
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("retained_pct", T.DoubleType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("events", T.LongType()),
])


def quality_table(path: str) -> KeyedTable:
    return KeyedTable(path, QUALITY_SCHEMA, [])


def hourly_table(path: str) -> KeyedTable:
    return KeyedTable(path, HOURLY_SCHEMA, ["hour_start", "event_type"])


def stream_quality_report(spark: SparkSession, log_stream: DataFrame, result_path: str, checkpoint: str,
                          name: str = "quality", available_now: bool = True,
                          interval: str | None = None) -> StreamingQuery:
    totals = clean.decoded_with_log(log_stream).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(clean.keep_condition()).alias("rows_out")
    )
    table = quality_table(result_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(spark, clean.quality_from_counts(batch), write_id=f"{name}-{batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now, interval, name)


def stream_event_type_counts(spark: SparkSession, log_stream: DataFrame, result_path: str, checkpoint: str,
                             name: str = "hourly", available_now: bool = True,
                             interval: str | None = None) -> StreamingQuery:
    counts = reports.hourly_event_volume(clean.clean_events(log_stream))
    table = hourly_table(result_path)

    def publish(changed: DataFrame, batch_id: int) -> None:
        table.upsert(spark, changed, write_id=f"{name}-{batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, available_now, interval, name)


LATE_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("late_events", T.LongType()),
    T.StructField("max_delay_seconds", T.LongType()),
])


def late_table(path: str) -> KeyedTable:
    return KeyedTable(path, LATE_SCHEMA, ["event_date"])


def stream_late_event_report(spark: SparkSession, log_stream: DataFrame, result_path: str, checkpoint: str,
                             threshold: timedelta = timedelta(hours=1), name: str = "late",
                             available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Per event day, events appended more than ``threshold`` after they
    happened and the worst delay, kept current over the stream. A day's row
    is updated whenever a late event of that day arrives, however old."""
    counts = reports.late_event_report(clean.clean_events_with_log(log_stream), threshold)
    table = late_table(result_path)

    def publish(changed: DataFrame, batch_id: int) -> None:
        table.upsert(spark, changed, write_id=f"{name}-{batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, available_now, interval, name)


def purchases_table(path: str, key: str) -> KeyedTable:
    """Purchases, revenue and buyers per ``brand`` or ``category_code``."""
    schema = T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("buyers", T.LongType()),
    ])
    return KeyedTable(path, schema, [key])


def purchases_state(events: DataFrame, key: str) -> DataFrame:
    """Running purchases, revenue and distinct buyers per ``product.<key>``.

    Distinct buyers come from (key, user) pairs passing ``dropDuplicates``
    (state keyed by the pair), so no key value keeps a set of its buyers.
    """
    purchases = decoded_once(events.filter(
        (F.col("event_type") == "purchase") & F.col(f"product.{key}").isNotNull()
    ).select(F.col(f"product.{key}").alias(key), "user_id", F.col("product.price").alias("price")))
    rows = purchases.select(key, F.lit(True).alias("_purchase"), "price").unionByName(
        purchases.dropDuplicates([key, "user_id"]).select(
            key, F.lit(False).alias("_purchase"), F.lit(None).cast("double").alias("price"))
    )
    return rows.groupBy(key).agg(
        F.count_if(F.col("_purchase")).alias("purchases"),
        money_sum(F.col("price")).alias("_revenue"),
        F.count_if(~F.col("_purchase")).alias("buyers"),
    )


def stream_purchases_by(spark: SparkSession, log_stream: DataFrame, key: str, result_path: str,
                        checkpoint: str, name: str, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Purchases, revenue and distinct buyers per product attribute, kept
    current over the stream (``key`` is ``brand`` or ``category_code``)."""
    state = purchases_state(clean.clean_events(log_stream), key)
    table = purchases_table(result_path, key)

    def publish(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(
            key, "purchases",
            F.coalesce("_revenue", F.lit(0.0)).alias("revenue"), "buyers",
        )
        table.upsert(spark, rows, write_id=f"{name}-{batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, available_now, interval, name)


def stream_brand_revenue(spark: SparkSession, log_stream: DataFrame, result_path: str, checkpoint: str,
                         name: str = "brands", available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Brand purchases, revenue and distinct buyers kept current over the stream."""
    return stream_purchases_by(spark, log_stream, "brand", result_path, checkpoint, name, available_now, interval)


def stream_category_revenue(spark: SparkSession, log_stream: DataFrame, result_path: str, checkpoint: str,
                            name: str = "categories", available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Category-code purchases, revenue and distinct buyers kept current over the stream."""
    return stream_purchases_by(spark, log_stream, "category_code", result_path, checkpoint, name,
                               available_now, interval)
