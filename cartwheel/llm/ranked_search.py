"""Ranked lexical search: the best documents for every query text.

A document is a vector of impacts, one per term it shares with the queries,
and a query a vector of term weights; a score is their inner product.

1. One pass over the texts counts terms. Only terms of the queries are kept.
2. Documents are ordered by the length of their impact vectors and cut into
   buckets of similar length.
3. A bucket is skipped for a query when length times length, which no inner
   product exceeds (Cauchy-Schwarz), is below the query's current best
   scores. Inside a bucket, the query's heaviest terms are added up exactly
   and the rest is bounded in the same way.
4. Documents that may still be among the best are scored exactly in integers.

The longest vectors are searched first; the scores found there are the
thresholds that the others start with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.scratch import Scratch, materialize
from cartwheel.llm.word_arrays import slices, words_of

TOP = 20
#: Queries searched in one pass over the documents.
BLOCK_QUERIES = 10_000
#: Documents and their terms in one bucket, at most (a single document may have more terms).
BUCKET_ROWS, BUCKET_TERMS = 4096, 1 << 20
#: Share of the documents, those with the longest vectors, that gives the first thresholds.
LONGEST = 0.02
#: Slack for rounding where bounds are compared with scores.
ROUNDING = 1e-9


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def _count_terms(vocabulary: np.ndarray) -> Callable:
    """Texts -> the number of their terms, and those of the vocabulary with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = words_of(batch.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[place] == words.hashes
            pairs, counts = np.unique(words.owner[known] * len(vocabulary) + place[known], return_counts=True)
            found = np.bincount(pairs // len(vocabulary), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)),
                 _lists((pairs % len(vocabulary)).astype(np.int32), found), _lists(counts, found)],
                ["doc_id", "n_terms", "terms", "counts"])

    return count


def _impacts(documents: int, all_terms: int) -> Callable:
    """Term counts -> impact vectors and their lengths."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = (batch.column(c) for c in ("n_terms", "terms", "counts"))
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            tf = counts.flatten().to_numpy()
            dampening = 75 + 25 * n.to_numpy() * documents // max(all_terms, 1)
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(dampening, sizes))
            square = np.bincount(np.repeat(np.arange(len(sizes)), sizes), impact.astype(float) ** 2, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(square)), terms, _lists(impact, sizes)],
                ["doc_id", "length", "terms", "impacts"])

    return weigh


class _Query:
    """Terms by falling weight, and for every number of leading terms the length of the rest."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        self.rest = np.sqrt(np.append(np.cumsum((self.weights.astype(float) ** 2)[::-1])[::-1], 0.0))


class _Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, part: pa.RecordBatch, n_terms: int):
        self.ids, self.length = part.column("doc_id").to_numpy(), part.column("length").to_numpy()
        sizes = part.column("terms").value_lengths().to_numpy(zero_copy_only=False)
        self.first = np.append(0, np.cumsum(sizes))
        self.terms, self.impacts = (part.column(c).flatten().to_numpy() for c in ("terms", "impacts"))
        by_term = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(sizes)), sizes)[by_term]
        self.sorted_impacts = self.impacts[by_term].astype(float)
        self.term_start = np.searchsorted(self.terms[by_term], np.arange(n_terms + 1))

    def possible(self, query: _Query, threshold: float, top: int) -> np.ndarray:
        """Documents whose score may reach the threshold and be among the ``top`` of the bucket."""
        longest = self.length.max()
        if query.rest[0] * longest < threshold:
            return np.zeros(0, dtype=np.int64)
        # Add up terms until what is left can't bring a document more than half of the threshold.
        leading = int(np.argmax(query.rest * longest <= threshold / 2))
        starts, ends = self.term_start[query.terms[:leading]], self.term_start[query.terms[:leading] + 1]
        at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)]) if leading else np.zeros(0, dtype=np.int64)
        rows, impacts = self.rows[at], self.sorted_impacts[at]
        score = np.bincount(rows, impacts * np.repeat(query.weights[:leading], ends - starts), len(self.length))
        used = np.bincount(rows, impacts**2, len(self.length))
        bound = score + query.rest[leading] * np.sqrt(np.maximum(self.length**2 - used, 0))
        if len(score) > top:  # what is added up so far is reached for certain
            threshold = max(threshold, np.partition(score, -top)[-top] * (1 - ROUNDING))
        return np.flatnonzero(bound >= threshold)

    def scores(self, query: _Query, documents: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores; ``weight_of`` is a row of zeros, one per term, and is left so."""
        sizes = (self.first[1:] - self.first[:-1])[documents]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.first[documents] - ends + sizes, sizes)
        weight_of[query.terms] = query.weights
        sums = np.append(0, np.cumsum(weight_of[self.terms[at]] * self.impacts[at]))
        weight_of[query.terms] = 0
        return sums[ends] - sums[ends - sizes]


def _buckets(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[_Bucket]:
    for batch in batches:
        total = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
        part = np.maximum(np.arange(batch.num_rows) // BUCKET_ROWS, total // BUCKET_TERMS)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield _Bucket(batch.slice(a, b - a), n_terms)


def _search(queries: list[_Query], n_terms: int, start: np.ndarray, top: int) -> Callable:
    """Vectors by falling length -> the best documents of this part for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)
        threshold = np.maximum(start, 1)
        weight_of = np.zeros(n_terms, dtype=np.int64)
        for bucket in _buckets(batches, n_terms):
            for i, query in enumerate(queries):
                rows = bucket.possible(query, threshold[i] * (1 - ROUNDING), top)
                if not rows.size:
                    continue
                score = bucket.scores(query, rows, weight_of)
                good = score >= threshold[i]
                score, ids = (np.append(a, b) for a, b in zip(best[i], (score[good], bucket.ids[rows[good]])))
                order = np.lexsort((ids, -score))[:top]
                best[i] = score[order], ids[order]
                if len(order) == top:
                    threshold[i] = score[order[-1]]
        sizes = [len(score) for score, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries)), sizes)), pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([score for score, _ in best]))], ["query", "doc_id", "score"])

    return search


def _best(found: DataFrame, top: int) -> DataFrame:
    """The best rows of every query with their rank; parts of a query are cut down first."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = Window.partitionBy("query", F.pmod("doc_id", F.lit(64))).orderBy(*order)
    shortlist = found.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= top).drop("rank")
    return shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(
        F.col("rank") <= top)


def _search_block(texts: list[str | None], docs: DataFrame, top: int) -> DataFrame | None:
    words = words_of(pa.array(texts, pa.string()))
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    scratch = Scratch(docs.sparkSession, "ranked-search")
    counted = scratch.save(docs.mapInArrow(
        _count_terms(vocabulary), "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                       for t in range(len(vocabulary))], dtype=np.int64)
    queries = []
    for first, last in zip(words.first, words.first[1:]):
        own, repeats = np.unique(terms[first:last], return_counts=True)
        queries.append(_Query(own, weight[own] * repeats))
    vectors = scratch.save(
        counted.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
            _impacts(documents, all_terms), "doc_id bigint, length double, terms array<int>, impacts array<bigint>")
        .repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "impact-vectors")
    cut = vectors.agg(F.percentile_approx("length", F.lit(1 - LONGEST), F.lit(1000))).first()[0] or 0.0
    search = lambda part, start: part.mapInArrow(
        _search(queries, len(vocabulary), start, top), "query bigint, doc_id bigint, score bigint")
    longest = scratch.save(_best(search(vectors.filter(F.col("length") >= cut), np.zeros(len(queries), dtype=np.int64)), top), "longest")
    start = np.zeros(len(queries), dtype=np.int64)
    for query, score in longest.filter(F.col("rank") == top).select("query", "score").collect():
        start[query] = score
    others = search(vectors.filter(F.col("length") < cut), start)
    result = materialize(_best(longest.drop("rank").unionByName(others), top), "best-documents")
    scratch.clear()
    return result


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with a score above 0 for every item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased; equal scores are ranked by ascending ``doc_id``. Every row of
    ``items`` is a query of its own, also when ids repeat. Texts that are NULL
    or without terms find nothing and are never found. Repeated documents are
    each ranked; those without an id count in the statistics only.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    results = []
    for block in batched(items.select("item_id", "text").toLocalIterator(), BLOCK_QUERIES):
        found = _search_block([row.text for row in block], texts, top)
        if found is not None:
            names = docs.sparkSession.createDataFrame(
                [(n, row.item_id) for n, row in enumerate(block)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
            results.append(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"),
                            F.lit(0).cast("bigint").alias("score")).filter("false")
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole
