import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartwheel.llm.near_duplicates import (
    _bitmaps,
    _in_different_groups,
    bag_minhash,
    keep_one_per_group,
    likely_texts,
    near_duplicate_groups,
    text_digest,
)


def overlap(a, b):
    count = lambda words: {w: 0 for w in words}
    shingles = []
    for text in (a, b):
        words = text.lower().split()
        found = count(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
        for i in range(max(1, len(words) - 4)):
            found[tuple(words[i:i + 5])] += 1
        shingles.append(found)
    x, y = shingles
    common = sum(min(n, y.get(s, 0)) for s, n in x.items())
    return common / (sum(x.values()) + sum(y.values()) - common)


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(1)
    size = 4000
    for _ in range(4):
        hashes = rng.integers(0, 2**48, 30, dtype=np.uint64)
        a, b = rng.integers(0, 9, 30), rng.integers(0, 9, 30)
        parts = [(hashes[w > 0], np.full((w > 0).sum(), i), w[w > 0]) for i, w in enumerate((a, b))]
        signature = bag_minhash(*(np.concatenate(x) for x in zip(*parts)), 2, size)
        expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((signature[0] == signature[1]).mean() - expected) < 4 * np.sqrt(expected * (1 - expected) / size)


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 150]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["one two", "One  two", "", "", None, None, "!!!", "!!!", "???"]
    expected = list(range(len(texts)))
    words = [i for i, t in enumerate(texts) if t and t[0].isalpha()]
    for i in words:
        for j in words:
            if i < j and expected[i] != expected[j] and overlap(texts[i], texts[j]) >= 0.8:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    expected[texts.index("!!!") + 1] = texts.index("!!!")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert [rows[i].group_id for i in range(len(texts))] == expected
    assert all(r.group_size == expected.count(r.group_id) for r in rows.values())


def test_one_large_group_of_changed_copies(spark):
    """Copies with few changes belong to the original, those with many to nothing."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)]
    for n in range(200):
        copy = list(base)
        for at in rng.sample(range(len(copy)), n % 9):
            copy[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    expected = {i: {i} for i in range(len(texts))}
    for i in range(len(texts)):
        for j in range(i):
            if expected[i] is not expected[j] and overlap(texts[i], texts[j]) >= 0.8:
                expected[i] |= expected[j]
                for k in expected[i]:
                    expected[k] = expected[i]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.group_id, r.group_size) for r in rows} == {i: (min(e), len(e)) for i, e in expected.items()}
    assert len({min(e) for e in expected.values()}) > 10


def test_open_buckets_are_found_without_joining_their_members(spark):
    members = spark.createDataFrame(
        [(bucket, (digest,)) for bucket, digests in enumerate(["ab", "abc", "c"]) for digest in digests],
        "bucket long, text struct<digest: string>")
    labels = spark.createDataFrame([("a", "a"), ("b", "a")], "digest string, label string")
    found = _in_different_groups(members, labels)
    assert sorted((r.bucket, r.text.digest, r.label) for r in found.collect()) == [(1, "a", "a"), (1, "b", "a"), (1, "c", "c")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # with the labels


def test_one_row_of_each_group_stays(spark, scratch):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "x"), (1, text, "x"), (2, text + ".", "y"), (None, "other words", "z"), (4, None, None), (5, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, digest string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect())[:3] == ["", "", "other words"] and kept.count() == 4
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_bitmaps_never_overstate_the_difference():
    rng = np.random.default_rng(2)
    sets = [rng.choice(2**31, n, replace=False).astype(np.int32) for n in (1, 30, 32, 33, 700)]
    sets += [np.append(s[len(s) // 10:], -s[:3]).astype(np.int32) for s in sets]
    batch = pa.RecordBatch.from_pydict({"digest": pa.array([bytes([i]) for i in range(len(sets))]),
                                        "shingles": pa.array([s.tolist() for s in sets], pa.list_(pa.int32()))})
    maps, = _bitmaps(iter([batch]))
    bits = lambda column, i: np.array(maps.column(column)[i].as_py()).view(np.uint64)
    for i, a in enumerate(sets):
        assert 64 * len(bits("bitmap", i)) >= 4 * len(a)
        for j, b in enumerate(sets):
            x, y = bits("bitmap", i), bits("bitmap", j)
            if len(x) == 2 * len(y):
                x = bits("halved", i)
            if len(x) == len(y):
                different = len(set(a.tolist()) ^ set(b.tolist()))
                found = int(np.bitwise_count(x ^ y).sum())
                assert found <= different and found >= 0.5 * different


def test_texts_without_spaces_are_compared_by_character(spark):
    rng = random.Random(6)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(900))
    texts = [text, text[:450] + "\u4e00" + text[451:], text[::-1]]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in rows} == {0: 0, 1: 0, 2: 2}


def test_texts_are_found_by_digest_without_moving_the_others(spark):
    texts = spark.range(20000).select("id", F.concat(F.lit("text "), "id").alias("text")).withColumn("digest", text_digest())
    wanted = texts.filter("id % 50 = 0").select("digest")
    found = likely_texts(texts, wanted)
    assert found.filter("id % 50 = 0").count() == 400 and found.count() < 400 + 20000 / 16
    assert likely_texts(texts, wanted.limit(0)).count() == 0
