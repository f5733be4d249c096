"""The event archive: cleaned nested events under ``year=/month=/day=``.

A run replaces exactly its own run-date folder and leaves every other date
untouched; writing the same events twice gives the same archive. An empty
run still replaces its folder (with an empty file), so stale rows of that
date never survive.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.common import to_date


def partition_values(run_date: date | datetime | str) -> tuple[str, str, str]:
    d = to_date(run_date)
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"


def partition_path(archive_path: str, run_date: date | datetime | str) -> str:
    year, month, day = partition_values(run_date)
    return f"{archive_path.rstrip('/')}/year={year}/month={month}/day={day}"


def write_run_date(events: DataFrame, archive_path: str, run_date: date | datetime | str) -> str:
    """Replace the run-date folder with the canonical fields of ``events``.

    The new files are written aside and take the folder's place when all are
    complete, so a failed write leaves the old events where they are.
    """
    target = partition_path(archive_path, run_date)
    rows = events.select(*schemas.EVENT_FIELDS)
    if rows.isEmpty():
        rows.write.mode("overwrite").parquet(target)
        return target
    names = [field.name for field in schemas.ARCHIVE.fields if field.name not in schemas.EVENT_FIELDS]
    for name, value in zip(names, partition_values(run_date)):
        rows = rows.withColumn(name, F.lit(value))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(archive_path)
    return target


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The whole archive with ``year``, ``month``, ``day`` as zero-padded text."""
    return spark.read.schema(schemas.ARCHIVE).option("basePath", archive_path).parquet(archive_path)
