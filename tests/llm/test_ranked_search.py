import math
import random
import re
from collections import Counter

from cartwheel.llm import ranked_search
from cartwheel.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    """The ranking stated term by term, over all documents."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            if c and doc_id is not None:
                m = 100 - 25 + 25 * c.total() * n // length
                scored.append((-sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), doc_id))
        best = sorted(s for s in scored if s[0] < 0)[:top]
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return result


def random_texts(rng, count, words):
    vocabulary = [f"w{i}" for i in range(words)]
    shares = [1 / (i + 1) for i in range(words)]
    return [" ".join(rng.choices(vocabulary, shares, k=rng.choice([1, 5, 40, 200]))) for _ in range(count)]


def test_results_equal_a_search_of_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 9)
    rng = random.Random(4)
    texts = random_texts(rng, 400, 300)
    # Odd rows: none, empty, signs only, repeated texts, other scripts, upper case, a long text.
    texts += [None, "", "?! --", texts[0], texts[0], "ÉTÉ été 北京 W1", "W1 W1 w1,w2", " ".join(texts[:200])]
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[3])]
    items = [(i, text) for i, text in enumerate(random_texts(rng, 20, 300))]
    items += [(50, None), (51, ""), (52, "unseen"), (53, "w1 w1 W2"), (None, "été"), (3, "w5 w6"), (54, "?")]
    found = search_documents(
        spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), top=6)
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, items, 6), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_short_vectors_are_pruned_and_heavy_terms_lead():
    import numpy as np
    import pyarrow as pa

    part = pa.RecordBatch.from_pydict({
        "doc_id": pa.array([1, 2, 3]), "length": pa.array([50.0, 40.0, 1.0]),
        "terms": pa.array([[0, 1], [1], [1]], pa.list_(pa.int32())), "impacts": pa.array([[30, 40], [40], [1]])})
    bucket = ranked_search._Bucket(part, 2)
    query = ranked_search._Query(np.array([0, 1]), np.array([9, 1]))
    assert bucket.possible(query, 600.0, 5).size == 0
    assert bucket.possible(query, 200.0, 5).tolist() == [0]
    assert bucket.scores(query, np.array([0, 2]), np.zeros(2, dtype=np.int64)).tolist() == [310, 1]
