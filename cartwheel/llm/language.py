"""Language identification word by word, for text that may switch language.

A linear-chain conditional random field labels every word: a word's affixes,
letter trigrams and identity vote for languages, and learned transition
weights tie neighbouring words together. Forward-backward gives each word's
probabilities, and a document's are the mean over its words.

Training sentences are spliced from pieces of documents in different
languages, so that the model sees switches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.word_arrays import LETTERS, Words, mix, slices, words_of

TABLE_BITS = 16
STEPS = 32  # words of a chain that are worked through in one stretch
DOCUMENTS_PER_LANGUAGE = 200
PASSAGES = 5  # that a long training text is cut to
CHARACTERS_PER_DOCUMENT = 1000
UNKNOWN = "und"


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers per word [7, words], and those of trigrams with their words."""
    data, starts, stops = words.data, words.starts, words.stops
    shift = np.uint64(64 - TABLE_BITS)
    prefix = np.zeros(len(starts), dtype=np.uint64)
    suffix = prefix.copy()
    found = [(words.hashes >> shift).astype(np.int64)]
    for k in range(3):
        prefix = prefix * np.uint64(257) + np.where(starts + k < stops, data[np.minimum(starts + k, stops - 1)], 0) + np.uint64(1)
        suffix = suffix * np.uint64(257) + np.where(stops - 1 - k >= starts, data[np.maximum(stops - 1 - k, starts)], 0) + np.uint64(1)
        found.append((mix(prefix * np.uint64(8) + np.uint64(1 + k)) >> shift).astype(np.int64))
        found.append((mix(suffix * np.uint64(8) + np.uint64(4 + k)) >> shift).astype(np.int64))
    inner = np.maximum(stops - starts - 2, 0)
    owner = np.repeat(np.arange(len(starts)), inner)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner) + np.repeat(starts, inner)
    trigram = (data[at].astype(np.uint64) << np.uint64(16)) | (data[at + 1].astype(np.uint64) << np.uint64(8)) | data[at + 2]
    return np.stack(found), (mix(trigram * np.uint64(8)) >> shift).astype(np.int64), owner


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # [feature, language]
    transitions: np.ndarray  # [language, next language]

    def emissions(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        whole, trigrams, owner = features
        scores = self.weights[whole[0]].copy()
        for row in whole[1:]:
            scores += self.weights[row]
        for k in range(len(self.languages)):
            scores[:, k] += np.bincount(owner, self.weights[:, k][trigrams], len(scores))
        return scores

    def label_probabilities(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Label probabilities of every word, each text (of ``sizes`` words) being one chain.

        Texts are cut into stretches that are worked through side by side.
        What a stretch passes on to its neighbours is a matrix product over
        its words, so the cuts change no result.
        """
        begins, lengths = _stretches(sizes)
        pieces = -(-sizes // STEPS)
        first = np.cumsum(pieces) - pieces
        entry = np.ones((len(begins), len(self.languages)))
        leave = entry.copy()
        if pieces.max(initial=0) > 1:
            emit, move = np.exp(scores - scores.max(1, keepdims=True)), np.exp(self.transitions)
            passed = emit[begins][:, None, :] * np.eye(len(move))
            for step in range(1, STEPS):
                on = np.flatnonzero(lengths > step)
                passed[on] = (passed[on] @ move) * emit[begins[on] + step][:, None, :]
                passed[on] /= passed[on].sum((1, 2), keepdims=True)
            for k in range(1, pieces.max()):
                at = first[pieces > k] + k
                entry[at] = (entry[at - 1][:, None, :] @ passed[at - 1])[:, 0] @ move
                entry[at] /= entry[at].sum(1, keepdims=True)
                at = (first + pieces)[pieces > k] - k
                leave[at - 1] = (passed[at] @ leave[at][:, :, None])[:, :, 0] @ move.T
                leave[at - 1] /= leave[at - 1].sum(1, keepdims=True)
        return self.marginals(scores, begins, lengths, entry, leave)[0]

    def marginals(self, scores: np.ndarray, begins: np.ndarray, lengths: np.ndarray, entry: np.ndarray | None = None,
                  leave: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word, and the expected transitions, by forward-backward.

        Chains run from ``begins`` over ``lengths`` words and cover all words.
        ``entry`` and ``leave`` weigh the labels of their first and last words
        by what stands before and after them.
        """
        emit = np.exp(scores - scores.max(1, keepdims=True))
        move = np.exp(self.transitions)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        entry, leave = (np.ones((len(order), scores.shape[1])) if x is None else x[order] for x in (entry, leave))
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        forward = []
        for step, n in enumerate(running):
            state = emit[begins[:n] + step] * (forward[-1][:n] @ move if step else entry)
            forward.append(state / state.sum(1, keepdims=True))
        result, expected = np.empty_like(scores), np.zeros_like(move)
        backward = leave[:running[-1]].copy()
        for step in range(len(running) - 1, -1, -1):
            n = running[step]
            both = forward[step] * backward
            result[begins[:n] + step] = both / both.sum(1, keepdims=True)
            if step:
                ahead = emit[begins[:n] + step] * backward
                pair = forward[step - 1][:n] @ move
                expected += (forward[step - 1][:n] / (pair * ahead).sum(1, keepdims=True)).T @ ahead * move
                backward = leave[:running[step - 1]].copy()
                backward[:n] = ahead @ move.T
                backward[:n] /= backward[:n].sum(1, keepdims=True)
        return result, expected


def _stretches(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of ``sizes`` words into stretches of up to ``STEPS`` words."""
    pieces = -(-sizes // STEPS)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(np.cumsum(sizes) - sizes, pieces) + number * STEPS
    return begins, np.minimum(STEPS, np.repeat(np.cumsum(sizes), pieces) - begins)


def fit_language_model(texts: list[str], languages: list[str], epochs: int = 30) -> LanguageModel | None:
    """Train on texts with one language each; None if there is nothing to learn from."""
    rng = np.random.default_rng(3)
    pieces = []
    for text, language in zip(texts, languages):
        words = (text or "").split()
        while words:
            n = int(rng.integers(4, 40))
            pieces.append((" ".join(words[:n]), language))
            words = words[n:]
    names = sorted(set(languages))
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = words_of(pa.array([text for text, _ in pieces], pa.string()), LETTERS)
    if not len(words.hashes):
        return None
    label = np.array([names.index(language) for _, language in pieces])[words.owner]
    features = _features(words)
    whole, trigrams, owner = features
    truth = np.eye(len(names))[label]
    begins, lengths = _stretches(np.array([len(label)]))  # chains run across the spliced pieces
    inside = np.ones(len(label), dtype=bool)
    inside[begins] = False
    pairs = np.zeros((len(names), len(names)))
    np.add.at(pairs, (label[np.flatnonzero(inside) - 1], label[inside]), 1)
    size = 1 << TABLE_BITS
    model = LanguageModel(names, np.zeros((size, len(names))), np.zeros((len(names), len(names))))
    spread = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(epochs):
        found, expected = model.marginals(model.emissions(features), begins, lengths)
        error = truth - found
        gradient = np.empty_like(model.weights)
        for k in range(len(names)):
            gradient[:, k] = np.bincount(trigrams, error[owner, k], size)
            for row in whole:
                gradient[:, k] += np.bincount(row, error[:, k], size)
        steps = gradient / len(label) - 1e-6 * model.weights, (pairs - expected) / len(label)
        for value, step, seen in zip((model.weights, model.transitions), steps, spread):
            seen += step**2  # AdaGrad
            value += 0.3 * step / np.sqrt(seen)
    return model


def _excerpt(text: Column, characters: int) -> Column:
    """About ``characters`` of a longer text: one passage from each fifth of it, at a place chosen by a hash."""
    size = characters // PASSAGES
    part = F.floor(F.length(text) / PASSAGES)

    def passage(i: Column) -> Column:
        start = i * part + F.pmod(F.xxhash64(text, i), part - size + 1) + 1
        return F.regexp_replace(F.substring(text, start.cast("int"), F.lit(size)), r"^\S+\s+|\s+\S+$", "")  # cut words

    return F.when(F.length(text) <= characters, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), passage), " "))


def training_sample(docs: DataFrame, per_language: int, characters: int) -> tuple[list[str], list[str]]:
    """About ``per_language`` documents of each language, and about ``characters`` of each.

    Documents are picked by a hash of their text at a rate that follows from the language's count.
    """
    labelled = docs.filter("lang IS NOT NULL AND text <> ''")
    rates = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return [], []
    rate = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))[F.col("lang")]
    chance = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) / 1_000_000
    rows = labelled.filter(chance < rate).select(_excerpt(F.col("text"), characters).alias("text"), "lang").collect()
    rows = sorted((r.text, r.lang) for r in rows)
    return [text for text, _ in rows], [lang for _, lang in rows]


def identify_languages(docs: DataFrame, training: Column, per_language: int = DOCUMENTS_PER_LANGUAGE,
                       characters: int = CHARACTERS_PER_DOCUMENT) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``n_languages``.

    The model learns from a bounded sample of the ``training`` rows that have
    a ``lang``; predictions use the whole text and nothing else. ``score`` is
    the mean probability of the predicted language over all words and
    ``n_languages`` the number of languages with a tenth of the words or more.
    A text without letters, or any text when nothing could be learned, is
    ``und`` with score 0. Equal scores go to the first language in the alphabet.
    """
    model = fit_language_model(*training_sample(docs.filter(training), per_language, characters))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = words_of(batch.column("text"), LETTERS)
            sizes = np.diff(words.first)
            share = np.zeros((batch.num_rows, len(model.languages) if model else 1))
            if model and len(words.hashes):
                found = model.label_probabilities(model.emissions(_features(words)), sizes)
                for k in range(share.shape[1]):
                    share[:, k] = np.bincount(words.owner, found[:, k], batch.num_rows) / np.maximum(sizes, 1)
            best = share.argmax(1)
            known = sizes > 0
            for i in np.flatnonzero(known & ~_has_ascii_letter(words)):
                known[i] = any(map(str.isalpha, batch.column("text")[int(i)].as_py()))
            known &= model is not None
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            score = np.where(known, share[np.arange(len(best)), best], 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                 pa.array(((share >= 0.1).sum(1) * known).astype(np.int32))], ["doc_id", "lang_pred", "score", "n_languages"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {id_type}, lang_pred string, score double, n_languages int")


def _has_ascii_letter(words: Words) -> np.ndarray:
    """Texts with a word that starts with a-z; the others may hold only signs beyond ASCII."""
    plain = np.bincount(words.owner, words.data[words.starts] < 128, len(words.first) - 1)
    return plain > 0
