"""Streaming ingest: raw CSV files -> validated, normalized messages.

Stateless: every micro-batch validates its rows, counts rejects, normalizes
the valid rows and appends them to the log under a write id derived from
the stream and batch id, so a replayed batch is skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import normalize, validate
from cartwheel.plans.ingest import encode_events
from cartwheel.sinks.keyed import KeyedTable
from cartwheel.sources.event_log import EventLog
from cartwheel.streaming import start

BATCH_REPORT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("processed", T.LongType()),
    T.StructField("valid", T.LongType()),
    T.StructField("invalid", T.LongType()),
])


def batch_report(path: str) -> KeyedTable:
    return KeyedTable(path, BATCH_REPORT_SCHEMA, ["batch_id"])


def stream_ingest(spark: SparkSession, raw_stream: DataFrame, log: EventLog, checkpoint: str,
                  report_path: str, as_of: datetime | str | None = None, name: str = "ingest",
                  available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start the ingest stream over ``raw_stream`` (see module doc).

    Per-batch counts of rows read, valid and rejected rows are merged into
    the table at ``report_path``.
    """
    report = batch_report(report_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        judged = validate.with_reason(batch).persist()
        counts = judged.agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("reason") == validate.VALID).alias("valid"),
        ).first()
        events = normalize.normalize_events(judged.filter(F.col("reason") == validate.VALID), as_of, keep=())
        log.append(spark, encode_events(events), appended_at=as_of, write_id=f"{name}-{batch_id:09d}")
        row = spark.createDataFrame(
            [(batch_id, counts["processed"], counts["valid"], counts["processed"] - counts["valid"])],
            BATCH_REPORT_SCHEMA,
        )
        report.upsert(spark, row, write_id=f"{name}-{batch_id}")
        judged.unpersist()

    return start(raw_stream.writeStream.foreachBatch(publish), checkpoint, available_now, interval, name)
