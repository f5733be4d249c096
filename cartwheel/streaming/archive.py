"""Streaming archive: cleaned nested events appended under the UTC date the
message reached the log (``year=/month=/day=``).

Spark's file sink records every committed micro-batch in the output's
``_spark_metadata`` log and batch readers read only committed files, so the
archive is exactly-once across stops, restarts and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel import schemas
from cartwheel.operators import clean
from cartwheel.streaming import start


def archive_rows(log_rows: DataFrame) -> DataFrame:
    """Cleaned events with the append date as zero-padded year/month/day."""
    cleaned = clean.clean_events_with_log(log_rows)
    day = F.to_date("appended_at")
    return cleaned.select(
        *schemas.EVENT_FIELDS,
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    )


def stream_archive(spark: SparkSession, log_stream: DataFrame, archive_path: str, checkpoint: str,
                   name: str = "archive", available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    writer = (
        archive_rows(log_stream).writeStream.format("parquet").outputMode("append")
        .partitionBy(*schemas.ARCHIVE_PARTITIONS).option("path", archive_path)
    )
    return start(writer, checkpoint, available_now, interval, name)
