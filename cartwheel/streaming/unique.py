"""Every message once, although producers send some repeatedly.

Messages are equal when their bytes are, however far apart they arrive, so
the stream's state holds the digest of every message and no watermark ends it.
It is spread over the tasks by digest. The file sink commits each micro-batch
once, which keeps the table right across stops, restarts and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel import schemas
from cartwheel.operators import clean
from cartwheel.streaming import start


def unique_events(log_rows: DataFrame) -> DataFrame:
    """The cleaned event of each distinct message; events of different messages stay, even if they are equal."""
    cleaned = clean.clean_events_with_log(log_rows).withColumn("_digest", F.unhex(F.sha2("value", 256)))
    return cleaned.select("_digest", *schemas.EVENT_FIELDS).dropDuplicates(["_digest"]).select(*schemas.EVENT_FIELDS)


def stream_unique_events(spark: SparkSession, log_stream: DataFrame, path: str, checkpoint: str, name: str = "unique_events",
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append each distinct message's event to the table at ``path``."""
    writer = unique_events(log_stream).writeStream.format("parquet").outputMode("append").option("path", path)
    return start(writer, checkpoint, available_now, interval, name)
