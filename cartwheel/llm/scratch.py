"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import run_folder


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The table lies in the session's shared checkpoint folder, so a lost
    executor costs only its running tasks, and Spark knows the table's size
    when it chooses how to join it.
    """
    return Scratch(df.sparkSession, job).save(df, "rows")


class Scratch:
    """A folder for the intermediate tables of one computation."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.tables = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this folder and read it back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the folder, once nothing reads its tables any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
