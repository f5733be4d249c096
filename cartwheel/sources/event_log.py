"""The message log: keyed JSON messages in numbered partitions.

Two back ends share one row layout (``key, value, topic, partition,
offset, timestamp, timestampType``):

* a file-backed log - a folder of Parquet files that any Spark cluster can
  read, append to and stream from;
* Apache Kafka through Spark's Kafka connector (``kafka_*`` functions), for
  deployments that run a broker. The connector is not bundled here.

Appending assigns each message a log partition from its key and an offset
that increases in write order, without a shuffle: offsets are the log's
next free offset plus a per-row id that grows within every task.

Every append lands in its own folder ``write=<id>``. A write with an id
that is already committed is skipped, so a streaming micro-batch that is
replayed after a failure appends nothing twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.common import as_of_column
from cartwheel.sources.files import fs_and_path, path_exists

DEFAULT_TOPIC = "raw_events"
DEFAULT_PARTITIONS = 3


class EventLog:
    """A file-backed message log at ``path``."""

    def __init__(self, path: str, topic: str = DEFAULT_TOPIC, partitions: int = DEFAULT_PARTITIONS):
        self.path = path
        self.topic = topic
        self.partitions = partitions

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every message; the file listing is fixed when this is called."""
        return spark.read.schema(schemas.LOG).parquet(self.path).select(*schemas.LOG.fieldNames())

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """Messages as a stream of newly written log files."""
        return stream_log_folder(spark, self.path, max_files_per_trigger)

    def write_path(self, write_id: str) -> str:
        return f"{self.path}/write={write_id}"

    def _latest_write(self, spark: SparkSession, exclude: str) -> str | None:
        """The committed write folder whose commit is newest.

        Folders are visited from the most recently modified (a commit
        touches its folder) and the first committed one wins, so a log with
        many writes costs one listing and usually one marker check. Object
        stores report no folder times; there the commit markers' own times
        are compared.
        """
        fs, root = fs_and_path(spark, self.path)
        if not fs.exists(root):
            return None
        folders = [
            status for status in fs.listStatus(root)
            if status.isDirectory() and status.getPath().getName().startswith("write=")
            and status.getPath().getName() != f"write={exclude}"
        ]
        if any(status.getModificationTime() > 0 for status in folders):
            folders.sort(key=lambda status: status.getModificationTime(), reverse=True)
            for status in folders:
                if fs.exists(status.getPath().suffix("/_SUCCESS")):
                    return status.getPath().getName()
            return None
        latest, latest_time = None, -1
        for status in folders:
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                committed = fs.getFileStatus(marker).getModificationTime()
                if committed > latest_time:
                    latest, latest_time = status.getPath().getName(), committed
        return latest

    def _next_offset(self, spark: SparkSession, write_id: str):
        """One past the highest offset so far, as a scalar Column.

        Offsets grow with every write, so only the newest committed write is
        read; a log written by other tools (no write folders) is scanned.
        """
        if not self.exists(spark):
            return F.lit(0).cast("long")
        latest = self._latest_write(spark, exclude=write_id)
        existing = spark.read.schema(schemas.LOG).parquet(self.path)
        if "write" in existing.columns:
            if latest is None:
                return F.lit(0).cast("long")
            existing = existing.filter(F.col("write") == latest.split("=", 1)[1])
        return existing.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).scalar()

    def append(self, spark: SparkSession, messages: DataFrame,
               appended_at: datetime | str | None = None, write_id: str | None = None) -> bool:
        """Append ``(key, value)`` rows as one all-or-nothing write.

        Returns False (and writes nothing) when ``write_id`` was already
        committed.
        """
        if write_id is None:
            stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
            write_id = f"{stamp}-{uuid.uuid4().hex[:12]}"
        target = self.write_path(write_id)
        if path_exists(spark, f"{target}/_SUCCESS"):
            return False
        next_offset = self._next_offset(spark, write_id)
        row_id = F.monotonically_increasing_id()
        partition = F.when(
            F.col("key").isNotNull(), F.pmod(F.xxhash64(F.col("key")), F.lit(self.partitions))
        ).otherwise(F.pmod(row_id, F.lit(self.partitions)))
        rows = messages.select(
            "key", "value",
            F.lit(self.topic).alias("topic"),
            partition.cast("int").alias("partition"),
            (next_offset + row_id).alias("offset"),
            as_of_column(appended_at).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        rows.write.mode("overwrite").parquet(target)
        return True


def stream_log_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log files arriving under ``path`` as a stream of log rows."""
    reader = spark.readStream.schema(schemas.LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*schemas.LOG.fieldNames())


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The whole topic, earliest to latest offsets, as one batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def kafka_publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``(key, value)`` rows to a topic; waits for all replicas."""
    (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.compression.type", "gzip")
        .save()
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of log rows, from the earliest retained offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
