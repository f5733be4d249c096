"""Continuous health monitoring over a stream of probe results.

Probes fall into 30-second tumbling windows of probe time. Per window and
service the latest probe counts (``max_by`` over (checked_at, check_id)),
kept in state until the event-time watermark (probe time minus a lateness
allowance, default 2 hours) passes the window; later probes may be dropped.
Each batch appends its changed (window, service) rows to a keyed table, and
``health_windows`` rates the windows by the overall-health thresholds when
they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.health import HEALTHY, overall_status, probe_status
from cartwheel.sinks.keyed import KeyedTable
from cartwheel.streaming import start

LATEST_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("status", T.StringType()),
])


def latest_table(path: str) -> KeyedTable:
    return KeyedTable(path, LATEST_SCHEMA, ["window_start", "service"])


def window_latest(probe_stream: DataFrame, window: str, lateness: str) -> DataFrame:
    """Latest classified probe per (window, service) under a watermark."""
    return (
        probe_stream.withWatermark("checked_at", lateness)
        .groupBy(F.window("checked_at", window).alias("w"), "service")
        .agg(F.max_by(probe_status(), F.struct("checked_at", "check_id")).alias("status"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "service", "status")
    )


def rate_windows(latest: DataFrame) -> DataFrame:
    return (
        latest.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("services"), F.count_if(F.col("status") == HEALTHY).alias("healthy"))
        .withColumn("overall_status", overall_status(F.col("healthy"), F.col("services")))
    )


def health_windows(spark: SparkSession, path: str) -> DataFrame:
    """Services probed, those healthy and the overall status of every window seen so far."""
    return rate_windows(latest_table(path).read(spark))


def continuous_health(spark: SparkSession, probe_stream: DataFrame, path: str, checkpoint: str,
                      window: str = "30 seconds", lateness: str = "2 hours", name: str = "health",
                      available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the latest status per window and service at ``path`` (read it with ``health_windows``)."""
    table = latest_table(path)

    def publish(changed: DataFrame, batch_id: int) -> None:
        table.upsert(spark, changed, write_id=f"{name}-{batch_id}")

    writer = window_latest(probe_stream, window, lateness).writeStream.outputMode("update").foreachBatch(publish)
    return start(writer, checkpoint, available_now, interval, name)
