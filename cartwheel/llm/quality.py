"""Quality rules, per document and per host.

A document is rejected on its own when it is too short or repeats itself. All
rules together only say how good its host is (the site or feed that documents
come from): a host is judged by the share of its documents that break one.
Small hosts say little about themselves, so each share is shrunk towards the
rate of all hosts with a beta prior whose two parameters are estimated from
the hosts (method of moments). A host whose shrunk rate passes the limit is
rejected with all its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.scratch import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
POSITION = (1 << 26) - 1  # low bits that hold a word's position
#: Characters of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, kana, Chinese.
SPACELESS = r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the document rules and of the host rule.

    With ``spaceless_words``, each character of a script written without
    spaces counts as a word; otherwise only white space separates words.
    """

    min_words: int = 50
    max_repeated_share: float = 0.5
    min_word_length: float = 2.0
    max_word_length: float = 15.0
    max_symbols_per_word: float = 0.2
    max_duplicate_line_share: float = 0.3
    max_host_failure_rate: float = 0.8
    spaceless_words: bool = True


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: ``doc`` (all its columns), its host and its measures.

    * ``n_words``, ``word_chars``: words between white space and their characters
    * ``n_spaceless``: characters of scripts written without spaces
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one
    * ``n_repeat_words``: words inside three-word windows found at least twice

    A NULL or empty text has no words and 0 everywhere. Repeated words are
    found in texts of up to 67 million words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(host).alias("host"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.when(text.rlike(SPACELESS), F.length(text) - F.length(F.regexp_replace(text, SPACELESS, ""))).otherwise(0)
        .cast("long").alias("n_spaceless"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("_words"),
    )
    starts = F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(3)))))
    # Where a window repeats, hashes that carry their position in the low bits
    # are sorted, so that equal windows become neighbours.
    placed = F.transform("_windows", lambda h, i: h.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long")))
    rows = rows.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed)).otherwise(F.array().cast("array<bigint>")))
    hash_at = lambda entry: F.get("_windows", entry.bitwiseAND(F.lit(POSITION)).cast("int"))
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(0, POSITION) & (hash_at(a) == hash_at(b)), F.lit(False))
    repeated = F.filter("_placed", lambda entry, i: same(entry, F.get("_placed", i + 1)) | same(entry, F.get("_placed", i - 1)))
    rows = rows.withColumn("_repeats", F.sort_array(F.transform(
        repeated, lambda entry: entry.bitwiseAND(F.lit(POSITION)))))
    # A repeated window covers three words, or those up to the next repeated window.
    covered = F.transform("_repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeats", i + 1) - at, F.lit(3))))
    return rows.select(
        "doc", "host", "n_symbols", "n_spaceless",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def _words(rules: QualityRules) -> Column:
    return F.col("n_words") + F.col("n_spaceless") if rules.spaceless_words else F.col("n_words")


def _base_failed(rules: QualityRules) -> Column:
    return (_words(rules) < rules.min_words) | (
        100 * F.col("n_repeat_words") > F.lit(100 * rules.max_repeated_share) * F.col("n_words"))


def _failed(rules: QualityRules) -> Column:
    words = F.greatest(_words(rules), F.lit(1))
    shortest = F.when(F.col("n_spaceless") > 0, 1.0).otherwise(rules.min_word_length)
    return (
        _base_failed(rules)
        | ~(F.col("word_chars") / words).between(shortest, rules.max_word_length)
        | (F.col("n_symbols") > rules.max_symbols_per_word * words)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate under the common beta prior.

    With mean rate m and variance v between hosts, the prior weighs as much
    as m(1-m)/v - 1 documents; hosts that hardly differ get a heavy prior.
    """
    hosts = materialize(
        judged.filter("host IS NOT NULL").groupBy("host")
        .agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")),
        "host-failures")
    rate = F.col("failures") / F.col("documents")
    overall = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.var_pop(rate).alias("between"), F.avg(1 / F.col("documents")).alias("inverse_size")).first()
    mean = overall["mean"] or 0.0
    spread = mean * (1 - mean)
    # What chance alone adds to the variance of the observed rates is taken off.
    between = max((overall["between"] or 0.0) - spread * (overall["inverse_size"] or 0.0), 1e-6)
    weight = max(spread / between - 1, 1.0)
    return hosts.withColumn("host_failure_rate",
                            (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def _verdicts(judged: DataFrame, rates: DataFrame, rules: QualityRules) -> DataFrame:
    rates = rates.select(F.col("host").alias("_host"), "host_failure_rate")
    bad_host = F.coalesce(F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False))
    return (
        judged.join(rates, F.col("host") == F.col("_host"), "left").drop("_host")
        .withColumn("kept", ~F.col("base_failed") & ~bad_host)
    )


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source") -> DataFrame:
    """Every document's ``doc_id`` and measures, ``base_failed``, ``failed``, the rate of its host and ``kept``.

    ``base_failed`` marks documents that are too short or repeat themselves,
    and ``failed`` those that break any rule, which counts against their host
    only. A document without a host is judged by itself alone. Repeated rows
    stay and are judged alike; an empty table gives an empty result.
    """
    measured = measure(docs, host).withColumn("doc_id", F.col("doc.doc_id")).drop("doc")
    judged = materialize(
        measured.withColumns({"base_failed": _base_failed(rules), "failed": _failed(rules)}), "judged-documents")
    return _verdicts(judged, host_rates(judged), rules)


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns unchanged.

    NULL texts, hosts and repeated rows are treated as in ``judge_documents``.

    Texts are measured twice, for the hosts and for the verdicts, which costs
    less than storing them with their measures in between. The verdict comes
    out of a one-element array: a filter on it would otherwise be moved below
    the measures, each use of a measure repeating all that it is made of.
    """
    failures = F.struct(_base_failed(rules).alias("base_failed"), _failed(rules).alias("failed"))
    judged = measure(docs, host).select("doc", "host", F.explode(F.array(failures)).alias("_failures")).select("doc", "host", "_failures.*")
    return _verdicts(judged, host_rates(judged), rules).filter("kept").select("doc.*")
