"""The two learned models, on text made up for the tests."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.language import LanguageModel, identify_languages, training_sample
from cartwheel.llm.markov_model import HiddenMarkovModel, score_documents


def test_likelihood_equals_the_sum_over_all_state_paths():
    model = HiddenMarkovModel.initial(np.arange(1.0, 6.0), 3)
    sequences = [[0, 4, 2, 1], [3], [1, 1]]
    found = model.log_likelihood(np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for value, seen in zip(found, sequences):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(seen)):
            p = model.start[path[0]]
            for i, (state, symbol) in enumerate(zip(path, seen)):
                p *= model.emit[symbol, state] * (model.move[path[i - 1], state] if i else 1)
            total += p
        assert math.isclose(value, math.log(total))


def test_word_frequencies_are_exact_and_the_model_beats_them(spark):
    rng = random.Random(4)
    topics = [[f"{t}{i}" for i in range(40)] for t in "ab"]
    texts = [" ".join(rng.choices(topics[i % 2], k=60)) for i in range(200)] + [None, "", "B1  b2\nÉ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 4 for w in words)
    for i, words in enumerate(tokens):
        expected = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words)
        assert math.isclose(rows[i].unigram_score, expected, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in seen for w in words))
    held_out = [rows[i] for i in range(0, 200, 4)]
    assert sum(r.score for r in held_out) > sum(r.unigram_score for r in held_out) + 100
    assert score_documents(docs, F.lit(False)).count() == len(texts)


def test_languages_are_told_apart_and_switches_noticed(spark):
    rng = random.Random(6)
    parts = {"de": ["ung", "sch", "ein", "keit"], "fr": ["eau", "tion", "é", "oux"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i in range(60) for lang in parts]
    rows += [(100, text("de", 40) + " " + text("fr", 30), None), (101, None, "de"), (102, "12 — !", "de"), (103, "", None), (104, "½ ² Ⅷ", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, F.col("doc_id") < 40).collect()
    truth = {t: lang for _, t, lang in rows[:120]}
    pairs = docs.join(spark.createDataFrame(found), "doc_id").filter("doc_id BETWEEN 40 AND 59").select("doc_id").count()
    assert pairs and all(r.lang_pred in ("de", "fr") and r.score > 0.9 for r in found if 40 <= r.doc_id < 60) and truth
    assert Counter(r.lang_pred for r in found if 40 <= r.doc_id < 60) == {"de": 20, "fr": 20}
    last = {r.doc_id: r for r in found if r.doc_id >= 100}
    assert (last[100].lang_pred, last[100].n_languages) == ("de", 2)
    assert all((last[i].lang_pred, last[i].score) == ("und", 0.0) for i in (101, 102, 103, 104))


def test_training_reads_all_parts_of_long_texts(spark):
    parts = [" ".join([name] * 400) for name in ("opening", "second", "third", "fourth", "closing")]
    docs = spark.createDataFrame([(1, " ".join(parts), "en"), (2, "short text", "en")], "doc_id long, text string, lang string")
    long, short = sorted(training_sample(docs, 2, 1000)[0], key=len, reverse=True)
    assert short == "short text" and len(long) <= 1004
    assert {"opening", "second", "third", "fourth", "closing"} == set(long.split())


def test_a_text_is_one_chain_however_it_is_cut():
    rng = np.random.default_rng(0)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    sizes = np.array([5, 0, 100, 64, 33, 1, 700])
    scores = rng.normal(size=(sizes.sum(), 3)) * 2
    whole, _ = model.marginals(scores, (np.cumsum(sizes) - sizes)[sizes > 0], sizes[sizes > 0])
    assert np.allclose(model.label_probabilities(scores, sizes), whole, atol=1e-12)
