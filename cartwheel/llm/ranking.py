"""Gapless row numbers at any group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_BITS = 10


def random_key(seed: int, *columns: str) -> Column:
    """A reproducible, uniformly spread 64-bit key of the named columns."""
    return F.xxhash64(F.lit(seed), *columns)


def rank_in_groups(rows: DataFrame, group: str, key: str, ties: list[str], rank: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in the order of ``key``.

    ``key`` is a 64-bit random key; its leading bits cut every group into
    1,024 chunks of about equal size. A window numbers the rows inside a
    chunk, and the chunk's offset comes from a running sum over the counts,
    so even a group with most of the rows is spread over many tasks. A NULL
    group is a group of its own. Equal keys are ordered by ``ties``.
    """
    chunk = F.shiftright(key, 64 - CHUNK_BITS)
    sizes = rows.groupBy(F.col(group).alias("_group"), chunk.alias("_of")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", "_of", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_chunk").orderBy(key, *ties)
    numbered = rows.withColumn("_chunk", chunk).withColumn("_number", F.row_number().over(inside))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_chunk") == F.col("_of"))
    return (
        numbered.join(offsets, same)
        .withColumn(rank, F.col("_offset") + F.col("_number") - 1)
        .drop("_group", "_of", "_offset", "_chunk", "_number")
    )
