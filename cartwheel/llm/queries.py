"""The corpus operations applied to named tables.

Every function takes ``(spark, tables_dir)`` and works on all rows of
``documents``, ``pages`` and ``benchmark`` there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import find_leaks
from cartwheel.llm.exact_duplicates import DigestIndex, duplicates_in, text_digests
from cartwheel.llm.language import identify_languages
from cartwheel.llm.licenses import scan_licenses
from cartwheel.llm.main_text import extract_main_text
from cartwheel.llm.markov_model import score_documents
from cartwheel.llm.mixing import mix_sources
from cartwheel.llm.near_duplicates import near_duplicate_groups
from cartwheel.llm.quality import QualityRules, judge_documents
from cartwheel.llm.ranked_search import search_documents
from cartwheel.llm.scratch import materialize
from cartwheel.llm.sharding import shuffle_to_shards
from cartwheel.llm.warc import read_index, write_archive
from cartwheel.session import run_folder
from cartwheel.sources.tables import read_table


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold kept from training; the fold follows from its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document stands in the mix of all sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc.doc_id", "doc.source", "target_weight", "reached_weight", "epoch", "slot", "mix_key")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and signatures per document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    scored = score_documents(read_table(spark, tables_dir, "documents"), ~_held_out(7, 2))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("unigram_score").alias("base_score"), "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards with equal row counts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1)
                       .cast("bigint").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shuffle_to_shards(keys)
    return placed.select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"), QualityRules(spaceless_words=False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_failure_rate")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of an archive written from all pages and read back."""
    folder = f"{run_folder(spark, 'page-archive')}/warc"
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_index(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = _held_out(3, 1)
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_languages")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document's text.

    The newer half enters the index first, so the newest copy of a text is the one it keeps.
    """
    digests = materialize(text_digests(read_table(spark, tables_dir, "documents")), "text-digests")
    folder = run_folder(spark, "digest-index")
    index = DigestIndex(spark, folder, f"digest_index_{folder.rsplit('-', 1)[1]}", int(spark.conf.get("spark.sql.shuffle.partitions")))
    middle = F.lit(digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    index.add(digests.filter(F.col("doc_id") > middle))
    index.add(digests.filter(F.col("doc_id") <= middle))
    return duplicates_in(index, digests).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
