"""Exact duplicates, told by an index of text digests that outlives the run.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's digest. A new load of documents is reduced to one row
per digest, loses those that the index holds by a sort-merge anti-join, and
the rest is appended. Only the load is shuffled for that; the index is read
bucket by bucket where it lies. Adding a load twice changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.files import list_children

#: A digest that more than this share of all rows have is joined by broadcast: there are fewer than 1,000 of them.
FREQUENT_SHARE = 0.001


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("").cast(pa.large_binary())
        # bytes.lower() changes A-Z and no other character
        digests = [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest``: SHA-256 of the text with A-Z lower-cased; NULL counts as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_digests, f"doc_id {id_type}, digest binary")


class DigestIndex:
    """The texts seen so far: ``digest`` and ``keep_id``, the document that stays.

    The table lies at ``path`` and is named ``name`` in the session's catalog.
    ``buckets`` counts only when the index is new; its folder's name keeps the
    number, so that later sessions read the index the way it was written.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, buckets: int = 256, id_type: str = "bigint"):
        found = [child for child in list_children(spark, path) if child.startswith("buckets=")]
        self.spark, self.name = spark, name
        self.buckets = int(found[0].split("=")[1]) if found else buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{path.rstrip('/')}/buckets={self.buckets}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append the texts of a load (``doc_id``, ``digest``) that the index doesn't hold yet.

        Of equal texts in one load, the largest id stays. A text that an
        earlier load brought keeps the document it has.
        """
        load = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")).repartition(self.buckets, "digest")
        unseen = load.join(self.read().hint("merge"), "digest", "left_anti")
        unseen.select("digest", "keep_id").write.insertInto(self.name)


def with_groups(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with the columns of their digest's group; ``groups`` has ``digest`` and ``group_size``.

    Copies of a very frequent text stay where they are instead of meeting in one task.
    """
    most = digests.count() * FREQUENT_SHARE
    frequent = F.broadcast(groups.filter(F.col("group_size") > most))
    others = digests.join(frequent.select("digest"), "digest", "left_anti")
    return digests.join(frequent, "digest").unionByName(
        others.join(groups.filter(F.col("group_size") <= most), "digest"))


def duplicates_in(index: DigestIndex, digests: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    ``digests`` (``doc_id``, ``digest``) must come from stored files and be in
    the index already. ``group_size`` counts its rows with the same text.
    Repeated rows of one id are the same document and share its verdict; an
    empty table gives no rows.
    """
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    return with_groups(digests, sizes.join(index.read(), "digest")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
