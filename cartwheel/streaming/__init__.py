"""Structured Streaming forms of the jobs.

Each stream shares its DataFrame logic with the batch job it mirrors and
keeps a checkpoint, so a stopped stream resumes where it left off. Sinks are
idempotent per micro-batch (a replayed batch rewrites the same output), so
restarts neither lose nor repeat results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def decoded_once(rows: DataFrame) -> DataFrame:
    """``rows``, to be used in two branches of a stream without being computed twice.

    A stream cannot cache a micro-batch, but Spark shuffles equal input once. Dealing the
    rows by all their columns keeps that input equal, whichever of them a branch uses.
    """
    return rows.repartition(*rows.columns)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream: drain what is available now, or run every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
