"""Scan documents for licence statements.

A keyword search picks the texts that can hold a licence, and the rules whose
own keyword they hold. Those rules are then matched in full. A match that
lies inside a longer one is dropped ("MIT License" inside "released under the
MIT License"), and of rules that match the same text the first one counts.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.license_rules import GAP, PHRASES, signature_rules

PHRASE_CONFIDENCE = 0.6  # of texts that only hold phrases
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
#: The ASCII characters between words, listed one by one because the regex engine then looks them up in a table.
GAPS = "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum())
#: Every signature holds one of these, or "cc by". They are single words, since a line can break between two.
GATES = ["licen", "spdx", "permission", "redistribution", "gpl", "apache", "creative", "cc-by", "cc0", "wtfpl", "0bsd", "clause",
         "attribution", "cecill", "unencumbered", "domain", "warranty", "waived", "beer", "evil", ".org/"]


def _words(text: Column) -> Column:
    """The number of words: each one and the gap after it become one character."""
    marked = F.regexp_replace(F.concat(F.lit(" "), text), f"^[{GAPS}]++|([^{GAPS}])[^{GAPS}]*+[{GAPS}]*+", "$1")
    return F.length(marked).cast("bigint")


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of every match, from the texts between and in the matches."""
    between, found = F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("places"))
    both = F.arrays_zip(between.alias("gap"), found.alias("match"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        return F.struct(end.alias("at"), F.array_append(state["places"], F.struct(begin.alias("start"), end.alias("end"))).alias("places"))

    return F.aggregate(F.filter(both, lambda part: part["match"].isNotNull()), start, step, lambda state: state["places"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences that it states.

    * ``n_words``: words of letters, digits and non-ASCII characters
    * ``n_phrases``, ``first_word``, ``last_word``: places of the phrases in
      ``PHRASES`` and the smallest and largest word number where one starts
    * ``phrase_labels`` and ``labels`` (with those of all other rules), sorted
    * ``detections``: rule matches that stay, with their places in the text
    * ``score``: certainty of the surest detection, ``PHRASE_CONFIDENCE`` if there are only phrases, 0 without both

    NULL and empty texts hold none. Repeated rows give repeated results.
    """
    rules = signature_rules()
    # One constant in the plan; a text only meets the rules whose keyword it holds.
    table = F.from_json(F.lit(json.dumps([
        {"label": r.label, "keyword": r.keyword, "pattern": f"(?i){r.pattern}", "rank": i, "confidence": r.confidence}
        for i, r in enumerate(rules)])), "array<struct<label:string,keyword:string,pattern:string,rank:int,confidence:double>>")
    phrases = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(
        f"(?i)(?<!{WORD})" + f"(?:(?!{WORD})[\\s\\S])+".join(phrase.split()) + f"(?!{WORD})").alias("pattern"))
        for phrase, label in PHRASES.items()))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), _words(text).alias("n_words"), F.lower(text).alias("_lower"))
    near = reduce(Column.__or__, (F.contains(F.col("_lower"), F.lit(word)) for word in GATES))
    near |= F.col("_lower").rlike(rf"cc{GAP}by")
    rows = rows.withColumn("_near", F.when(near, F.regexp_replace("_lower", GAP, " "))).drop("_lower")
    located = lambda rule, *names: F.transform(
        _places(F.col("text"), rule["pattern"]),
        lambda place: F.struct(place["start"].alias("start"), place["end"].alias("end"), *(rule[n].alias(n) for n in names)))
    none = "array<struct<start:int,end:int,rank:int,label:string,confidence:double>>"
    hits = F.flatten(F.transform(F.filter(table, lambda r: F.contains(F.col("_near"), r["keyword"])),
                                 lambda r: located(r, "rank", "label", "confidence")))
    bases = F.flatten(F.transform(phrases, lambda r: located(r, "label")))
    rows = rows.withColumn("_hits", F.when(F.col("_near").isNotNull(), hits).otherwise(F.array().cast(none)))
    rows = rows.withColumn("_phrases", F.when(F.col("_near").isNotNull(), bases).otherwise(
        F.array().cast("array<struct<start:int,end:int,label:string>>")))
    # By start, longest first: a match is inside another one if it ends no later than any before it.
    ordered = F.array_sort(F.transform("_hits", lambda h: F.struct(
        h["start"].alias("start"), (-h["end"]).alias("end"), h["rank"].alias("rank"), h["label"].alias("label"),
        h["confidence"].alias("confidence"))))

    def keep(state: Column, hit: Column) -> Column:
        outside = -hit["end"] > state["reach"]
        return F.struct(F.greatest(state["reach"], -hit["end"]).alias("reach"), F.when(
            outside, F.array_append(state["kept"], F.struct(
                hit["start"].alias("start"), (-hit["end"]).alias("end"), hit["rank"].alias("rank"),
                hit["label"].alias("label"), hit["confidence"].alias("confidence")))).otherwise(state["kept"]).alias("kept"))

    rows = rows.withColumn("detections", F.aggregate(
        ordered, F.struct(F.lit(-1).alias("reach"), F.array().cast(none).alias("kept")), keep, lambda state: state["kept"]))
    starts = F.transform("_phrases", lambda p: p["start"])
    word_at = lambda position: F.when(position.isNotNull(), _words(F.substring(F.col("text"), F.lit(1), position)))
    names = lambda column: F.transform(column, lambda d: d["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id", "n_words", F.size("_phrases").cast("bigint").alias("n_phrases"),
        word_at(F.array_min(starts)).alias("first_word"), word_at(F.array_max(starts)).alias("last_word"),
        listed(names("_phrases")).alias("phrase_labels"), listed(F.concat(names("_phrases"), names("detections"))).alias("labels"),
        "detections", F.greatest(F.array_max(F.transform("detections", lambda d: d["confidence"])),
                                 F.when(F.size("_phrases") > 0, PHRASE_CONFIDENCE).otherwise(0.0)).alias("score"))
