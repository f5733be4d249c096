"""From raw documents to training shards.

Each stage reads what the one before it kept, and is written out before the
next one starts: low-quality documents go, then near duplicates, then
documents that hold benchmark items; sources are mixed to their target
weights; and the mix is dealt into shards at random, in its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.decontamination import drop_leaks
from cartwheel.llm.mixing import in_mix_order
from cartwheel.llm.near_duplicates import keep_one_per_group
from cartwheel.llm.quality import keep_good_documents
from cartwheel.llm.scratch import materialize
from cartwheel.llm.sharding import deal_to_shards
from cartwheel.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the document and host rules."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in mixing order; those of sources below their target weight again in further epochs."""
    return in_mix_order(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it; every shard is mixed like the whole."""
    return deal_to_shards(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
