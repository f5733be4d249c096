"""Keyed tables kept current by appended changes.

A write adds the new and changed rows as plain Parquet in a folder of its
own, and readers take the newest row of every key. So a write costs what it
changes, however large the table is. A folder counts once its write has
committed (``_SUCCESS`` exists): a failed write changes nothing, and a write
that is repeated under the same id is skipped.

Reading merges all changes since the last complete copy. ``compact`` writes
such a copy; run it now and then, as often as reads should stay cheap. One
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.files import list_children, path_exists

CHANGES, COMPLETE = "changes", "complete"


class KeyedTable:
    """Rows of ``schema``, one per ``key`` (a table without key columns has one row).

    ``initial`` rows count as older than every write; they are read where they lie.
    """

    def __init__(self, path: str, schema: T.StructType, key: list[str], initial: DataFrame | None = None):
        self.path, self.schema, self.key, self.initial = path.rstrip("/"), schema, key, initial

    def _writes(self, spark: SparkSession) -> list[tuple[int, str, str]]:
        """Number, kind and folder of every write, newest first; some may have failed."""
        found = []
        for name in list_children(spark, self.path):
            number, _, rest = name.partition("-")
            if number.isdigit():
                found.append((int(number), rest.partition("-")[0], f"{self.path}/{name}"))
        return sorted(found, reverse=True)

    def exists(self, spark: SparkSession) -> bool:
        return any(path_exists(spark, f"{folder}/_SUCCESS") for _, _, folder in self._writes(spark))

    def _write(self, spark: SparkSession, rows: DataFrame, kind: str, write_id: str) -> str:
        writes = self._writes(spark)
        number = writes[0][0] + 1 if writes else 1
        folder = f"{self.path}/{number:09d}-{kind}-{write_id}"
        rows.select(*self.schema.fieldNames()).to(self.schema).withColumn("_write", F.lit(number)).write.parquet(folder)
        return folder

    def upsert(self, spark: SparkSession, rows: DataFrame, write_id: str | None = None) -> str:
        """Add rows, replacing those with the same key, and return the folder they are in.

        ``rows`` has one row per key. With a ``write_id`` that has committed before, nothing is written.
        """
        if write_id is not None:
            for _, _, folder in self._writes(spark):
                if folder.endswith(f"-{CHANGES}-{write_id}") and path_exists(spark, f"{folder}/_SUCCESS"):
                    return folder
        return self._write(spark, rows, CHANGES, write_id or uuid.uuid4().hex[:12])

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key."""
        folders, complete = [], False
        for _, kind, folder in self._writes(spark):
            if path_exists(spark, f"{folder}/_SUCCESS"):
                folders.append(folder)
                if complete := kind == COMPLETE:
                    break
        names = self.schema.fieldNames()
        stored = T.StructType([*self.schema.fields, T.StructField("_write", T.IntegerType())])
        parts = [spark.read.schema(stored).parquet(*folders)] if folders else []
        if self.initial is not None and not complete:
            parts.append(self.initial.select(*names).to(self.schema).withColumn("_write", F.lit(0)))
        if not parts:
            return spark.createDataFrame([], self.schema)
        if len(parts) == 1 and len(folders) < 2:
            return parts[0].select(*names)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*names), "_write").alias("_row"))
        return newest.filter("_row IS NOT NULL").select("_row.*")

    def compact(self, spark: SparkSession) -> str:
        """Write the current rows as a complete copy, from which later reads start.

        Older folders stay, since readers may be using them.
        """
        return self._write(spark, self.read(spark), COMPLETE, uuid.uuid4().hex[:12])
