"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that are nearly as similar.

Similarity is the inner product of vectors rounded to integers. Every anchor
is compared with all rows, dimension by dimension: a block of rows lies in
columns, and an anchor reads those in which its own values are largest first.
After each step, the least and the most that the remaining columns can add
rule out rows, and the later columns are read for the others only. Rows that
remain are scored exactly in integers.

The first pass finds each anchor's positives, whose scores set the windows
for its negatives; the second finds the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartwheel.llm.scratch import Scratch

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
SCALE = 256
#: Anchors compared in one pass over the rows.
BLOCK_ANCHORS = 16_384
#: Columns read between two looks at the bounds.
STEP = 8


def integer_vectors(rows: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """Usable rows with their vector as integers: floor of ``scale`` times each component."""
    x = F.col(vector)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return rows.filter(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform(x, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))).alias("vector"))


@dataclass
class _Anchors:
    """Anchors with what is still wanted: scores from ``least`` to ``most``, one window per column."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray


class _Columns:
    """A block of rows, dimension by dimension, ordered by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.columns = np.ascontiguousarray(self.vectors.T, dtype=float)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def within(self, anchor: np.ndarray, start: int, stop: int, least: float, most: float) -> np.ndarray:
        """Rows from ``start`` to ``stop`` whose score may lie between ``least`` and ``most``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        q = anchor[order].astype(float)
        ends = np.sort([q * self.low[order], q * self.high[order]], axis=0)
        slack = 1e-9 * np.abs(ends).max(axis=0).sum() + 1e-6
        remaining = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0.0], [0.0]], axis=1)
        rows, score = np.arange(start, stop), np.zeros(stop - start)
        for done in range(0, len(q), STEP):
            dims = order[done:done + STEP]
            part = self.columns[dims, start:stop] if len(rows) == stop - start else self.columns[np.ix_(dims, rows)]
            score = score + q[done:done + STEP] @ part
            lowest, highest = remaining[:, min(done + STEP, len(q))]
            alive = (score + highest >= least - slack) & (score + lowest <= most + slack)
            if not alive.all():
                rows, score = rows[alive], score[alive]
                if not rows.size:
                    break
        return rows


def _nearest(anchors: _Anchors, same_label: bool, top: int) -> Callable:
    """Rows -> for every anchor and window, the ``top`` highest scores of this part."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, windows = anchors.least.shape
        none = np.zeros(0, dtype=np.int64)
        best = [[(none, none)] * windows for _ in range(count)]
        least = anchors.least.copy()  # rises to the last of the best scores once there are enough
        for batch in batches:
            block = _Columns(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(),
                             batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
            starts, stops = (np.searchsorted(block.labels, anchors.labels, side) for side in ("left", "right"))
            for i, vector in enumerate(anchors.vectors):
                wanted = np.flatnonzero(least[i] <= anchors.most[i])
                if not wanted.size:
                    continue
                spans = [(starts[i], stops[i])] if same_label else [(0, starts[i]), (stops[i], len(block.ids))]
                low, high = float(least[i, wanted].min()), float(anchors.most[i, wanted].max())
                rows = np.concatenate([block.within(vector, a, b, low, high) for a, b in spans if b > a] or [none])
                rows = rows[block.ids[rows] != anchors.ids[i]]
                score = block.vectors[rows] @ vector
                for w in wanted:
                    good = (score >= least[i, w]) & (score <= anchors.most[i, w])
                    if good.any():
                        scores, ids = np.append(best[i][w][0], score[good]), np.append(best[i][w][1], block.ids[rows[good]])
                        order = np.lexsort((ids, -scores))[:top]
                        best[i][w] = scores[order], ids[order]
                        if len(order) == top:
                            least[i, w] = scores[order[-1]]
        sizes = np.array([[len(scores) for scores, _ in found] for found in best])
        place = np.repeat(np.arange(count * windows), sizes.reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place // windows), pa.array(place % windows),
             *(pa.array(np.concatenate([window[k] for found in best for window in found])) for k in (1, 0))],
            ["anchor", "window", "vec_id", "score"])

    return search


def _highest(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _negatives_of(block: list[Row], rows: DataFrame, scratch: Scratch, positives: int, negatives: int) -> DataFrame:
    schema = "anchor bigint, window bigint, vec_id bigint, score bigint"
    ids, labels = (np.array([row[c] for row in block], dtype=np.int64) for c in ("vec_id", "label"))
    vectors = np.array([row.vector for row in block], dtype=np.int64).reshape(len(block), -1)
    any_score = np.full((len(block), 1), 2**62)
    anchors = _Anchors(ids, labels, vectors, -any_score, any_score)
    nearest = scratch.save(_highest(rows.mapInArrow(_nearest(anchors, True, positives), schema), positives), "positives")
    least, most = np.ones((len(block), positives), dtype=np.int64), np.zeros((len(block), positives), dtype=np.int64)
    for row in nearest.collect():
        least[row.anchor, row["rank"] - 1] = -(-LEAST_PERCENT * row.score // 100)
        most[row.anchor, row["rank"] - 1] = MOST_PERCENT * row.score // 100
    windows = replace(anchors, least=least, most=most)
    found = _highest(rows.mapInArrow(_nearest(windows, False, negatives), schema), negatives)
    named = rows.sparkSession.createDataFrame([(n, int(i)) for n, i in enumerate(ids)], "anchor bigint, anchor_id bigint")
    chosen = nearest.join(named, "anchor").select(
        "anchor", "anchor_id", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(rows: DataFrame, anchor: Column, vector: str = "embedding", positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and the vector. Higher scores come
    first, ties by smaller ``vec_id``. Rows without id, label or vector, or
    with a component that is NULL or not finite, take no part. Short vectors
    are filled up with zeros. Repeated rows are rows of their own, but none is
    the partner of an anchor with its id. Scores must fit 64-bit integers.
    """
    scratch = Scratch(rows.sparkSession, "hard-negatives")
    whole = scratch.save(integer_vectors(rows, vector), "integer-vectors")
    shortest, dims = whole.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != dims:
        whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), dims - F.size("vector"))))
    anchors = scratch.save(whole.filter(anchor), "anchors")
    found = None
    for block in batched(anchors.toLocalIterator(), BLOCK_ANCHORS):
        part = scratch.save(_negatives_of(list(block), whole, scratch, positives, negatives), "negatives")
        found = part if found is None else found.unionByName(part)
    if found is None:
        none = F.lit(0).cast("bigint")
        return whole.filter("false").select(
            none.alias("anchor_id"), none.alias("positive_id"), F.lit(0).alias("rank"), none.alias("negative_id"),
            none.alias("positive_score"), none.alias("negative_score"))
    return found
