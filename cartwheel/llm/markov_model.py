"""A hidden Markov language model for scoring documents.

A text is its words (split at white space, A-Z lower-cased) and one end
token. Each token belongs to a class: frequent words are classes of their
own, other words share one per ending. Hidden states emit classes, and a
class emits its words by their smoothed corpus counts. So the latent part
stays small whatever the vocabulary, while every word of the corpus counts.

Word counts, Baum-Welch counts and scores are all computed where the
documents are. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.scratch import materialize
from cartwheel.llm.word_arrays import NOT_SPACE, slices, words_of

STATES = 4
ROUNDS = 3
ENDINGS = 256
CLASS_SHARE = 4096  # words with at least this fraction of all tokens are classes of their own
COMMON_SHARE = 1 << 18  # counts of words above this fraction (so at most as many words) go to every task
END = -1
TRAINING_STEPS = 64


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their endings (a class number) and the number of words per text."""
    words = words_of(texts, NOT_SPACE)
    last = words.data[words.stops - 1].astype(np.int32)
    before = words.data[np.maximum(words.stops - 2, words.starts)].astype(np.int32)
    return words.hashes.view(np.int64), (last * 31 + before) % ENDINGS, np.diff(words.first)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per batch of documents, added up before they leave the task."""
    for batch in batches:
        parts = [(*_tokens(part.column("text"))[:2],) for part in slices(batch, "text")]
        words = np.concatenate([p[0] for p in parts])
        endings = np.concatenate([p[1] for p in parts])
        words, at, counts = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words, END)), pa.array(np.append(endings[at], 0).astype(np.int32)),
             pa.array(np.append(counts, batch.num_rows))], ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """What every task needs to know of the corpus counts."""

    tokens: int
    types: int
    words: np.ndarray  # common words, sorted
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray  # smoothed count of each class

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token (ends included): class, smoothed count (0: not common) and word; and tokens per text."""
        words, endings, sizes = _tokens(texts)
        ends = np.cumsum(sizes)
        words, endings = np.insert(words, ends, END), np.insert(endings, ends, 0)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        common = self.words[place] == words
        return (np.where(common, self.classes[place], endings), np.where(common, self.counts[place] + 1, 0), words, sizes + 1)


def _read_vocabulary(counts: DataFrame) -> Vocabulary | None:
    """Totals, common words (their number is bounded by ``COMMON_SHARE``) and class masses."""
    tokens, types = counts.agg(F.sum("n"), F.count("*")).first()
    if not tokens:
        return None
    common = sorted(counts.filter(F.col("n") * COMMON_SHARE >= tokens).select("word", "n", "ending").collect())
    words, seen, endings = (np.array(x, dtype=np.int64) for x in zip(*common))
    own = (seen * CLASS_SHARE >= tokens) | (words == END)
    classes = np.where(own, ENDINGS + np.cumsum(own) - 1, endings)
    mass = np.ones(ENDINGS + own.sum())  # an unseen word counts once in the class of its ending
    rest = counts.filter((F.col("n") * CLASS_SHARE < tokens) & (F.col("word") != END)).groupBy("ending").agg(F.sum(F.col("n") + 1))
    for ending, total in rest.collect():
        mass[ending] += total
    mass[classes[own]] = seen[own] + 1
    return Vocabulary(tokens, types, words, seen, classes, mass)


def _encoder(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            classes, counts, words, sizes = vocabulary.encode(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            rare = counts == 0
            common_log = np.bincount(owner, np.log10(np.maximum(counts, 1)), batch.num_rows)
            edges = np.append(0, np.cumsum(sizes))
            coded = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(2 * edges.astype(np.int64)),
                                                    pa.py_buffer(classes.astype(np.uint16))]).cast(pa.binary())
            unseen = np.bincount(owner[rare], minlength=batch.num_rows)
            rare_words = pa.ListArray.from_arrays(np.append(0, np.cumsum(unseen)).astype(np.int32), words[rare])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), batch.column("training"), pa.array(sizes), pa.array(sizes - unseen),
                 pa.array(common_log), coded, rare_words],
                ["doc_id", "row", "training", "n_tokens", "common", "common_log", "classes", "rare"])

    return encode


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # [state]
    move: np.ndarray  # [state, next state]
    emit: np.ndarray  # [class, state]

    @staticmethod
    def initial(mass: np.ndarray, states: int) -> HiddenMarkovModel:
        """States that prefer different classes and tend to stay, so that they can grow apart."""
        rng = np.random.default_rng(5)
        emit = mass[:, None] * (rng.gamma(0.3, 1, (len(mass), states)) + 0.05)
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return HiddenMarkovModel(np.full(states, 1 / states), move, emit / emit.sum(0))

    def log_likelihood(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each sequence, by the scaled forward recursion.

        All sequences advance together, longest first, and drop out at their end.
        """
        order = np.argsort(-sizes, kind="stable")
        at = (np.cumsum(sizes) - sizes)[order]
        running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
        total = np.zeros(len(sizes))
        state = np.broadcast_to(self.start, (len(sizes), len(self.start)))
        for step, n in enumerate(running):
            state = (state[:n] @ self.move if step else state[:n]) * self.emit[classes[at[:n] + step]]
            scale = state.sum(1)
            total[:n] += np.log(scale)
            state = state / scale[:, None]
        result = np.empty(len(sizes))
        result[order] = total
        return result

    def expected_counts(self, classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over stretches of up to 64 tokens (forward-backward)."""
        begins = np.concatenate([np.arange(a, a + n, TRAINING_STEPS) for a, n in zip(np.cumsum(sizes) - sizes, sizes)])
        lengths = np.minimum(TRAINING_STEPS, np.repeat(np.cumsum(sizes), -(-sizes // TRAINING_STEPS)) - begins)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        forward, scales = [], []
        for step, n in enumerate(running):
            state = (forward[-1][:n] @ self.move if step else np.broadcast_to(self.start, (n, len(self.start))))
            state = state * self.emit[classes[begins[:n] + step]]
            scales.append(state.sum(1))
            forward.append(state / scales[-1][:, None])
        moves, emissions = np.zeros_like(self.move), np.zeros_like(self.emit)
        backward = np.ones_like(forward[-1])
        for step in range(len(running) - 1, -1, -1):
            n = running[step]
            seen = classes[begins[:n] + step]
            both = forward[step] * backward
            for k in range(both.shape[1]):
                emissions[:, k] += np.bincount(seen, both[:, k], len(self.emit))
            if step:
                ahead = self.emit[seen] * backward / scales[step][:, None]
                moves += forward[step - 1][:n].T @ ahead * self.move
                backward = np.ones_like(forward[step - 1])
                backward[:n] = ahead @ self.move.T
        return (forward[0] * backward).sum(0), moves, emissions


def _coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("classes").cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1] // 2
    return np.frombuffer(column.buffers()[2], dtype=np.uint16)[edges[0]:edges[-1]].astype(np.int64), np.diff(edges)


def _baum_welch(encoded: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One round: tasks add up expected counts, Spark adds up the tasks."""
    shapes = [x.shape for x in (model.start, model.move, model.emit)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(int(np.prod(s)) for s in shapes))
        for batch in batches:
            if batch.num_rows:
                total += np.concatenate([x.ravel() for x in model.expected_counts(*_coded(batch))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    rows = encoded.filter("training").select("classes").mapInArrow(count, "cell bigint, n double")
    sums = rows.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    flat = np.zeros(sum(int(np.prod(s)) for s in shapes))
    flat[sums["cell"]] = sums["n"]
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    start, move, emit = (x.reshape(s) for x, s in zip(np.split(flat, cuts), shapes))
    start, move, emit = start + 1, move + 1, emit + 0.01  # no event is impossible
    return HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def score_documents(docs: DataFrame, training: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Every document with its log10 probability under a model of the ``training`` rows.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``unigram_score`` (add-one word frequencies)
    and ``score``. NULL and empty texts are one end token. Repeated rows are
    counted and scored each. Without training rows every token counts as
    unseen and the scores are those of a model that knows nothing (0).
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = materialize(
        rows.filter("training").select("text").mapInArrow(_partial_counts, "word bigint, ending int, n bigint")
        .groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")), "word-counts")
    vocabulary = _read_vocabulary(counts)
    if vocabulary is None:
        tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")) + 1
        zero = F.lit(0).cast("bigint")
        return rows.select("doc_id", "training", tokens.cast("bigint").alias("n_tokens"), zero.alias("n_known"),
                           zero.alias("train_tokens"), F.lit(0.0).alias("unigram_score"), F.lit(0.0).alias("score"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = materialize(rows.mapInArrow(
        _encoder(vocabulary), f"doc_id {id_type}, row bigint, training boolean, n_tokens bigint, common bigint, "
                        "common_log double, classes binary, rare array<bigint>"), "encoded-documents")
    model = HiddenMarkovModel.initial(vocabulary.mass, states)
    for _ in range(rounds):
        model = _baum_welch(encoded, model)
    log_mass = np.log10(vocabulary.mass)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                classes, sizes = _coded(batch)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                latent = model.log_likelihood(classes, sizes) / np.log(10) - np.bincount(owner, log_mass[classes], len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "row", "training", "n_tokens", "common", "common_log")),
                     pa.array(latent)], ["doc_id", "row", "training", "n_tokens", "common", "common_log", "latent"])

    scored = encoded.drop("rare").mapInArrow(
        score, f"doc_id {id_type}, row bigint, training boolean, n_tokens bigint, common bigint, common_log double, latent double")
    # Counts of the many rarer words are joined by word; unseen ones add log10(0 + 1) = 0.
    known = encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    word_log = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(known, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (word_log - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.types + 1))).alias("unigram_score"),
        (word_log + F.col("latent")).alias("score"))
