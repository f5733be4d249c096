"""The corpus pipeline from documents to shards, on tables made up for the test."""

import random
from collections import Counter, defaultdict

import corpus_pipeline
from cartwheel.llm.sharding import deal_to_shards


def _prose(rng, words=120):
    return " ".join(rng.choice(["the", "of", "and", "to", "a", "in", "is", "it"]) if rng.random() < 0.4
                    else "".join(rng.choices("abcdefghijklmnoprstuvwy", k=rng.randint(3, 9))) for _ in range(words)) + "."


def test_documents_become_mixed_shards_of_equal_size(spark, scratch):
    rng = random.Random(9)
    item = _prose(rng, 30)
    rows = [(i, _prose(rng), "en", f"src{0 if i < 300 else i % 4}", 0) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " End.", "en", "src0", 0) for i in range(40)]  # near copies
    rows += [(2000 + i, f"{_prose(rng)} {item} {_prose(rng)}", "en", "src1", 0) for i in range(20)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "src1", 0), (3002, "buy " * 500, "en", "src2", 0), rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = Counter(r.doc_id for r in found)
    assert set(ids) <= set(range(400)) | set(range(1000, 1040)) and len(ids) == 400
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_keep_the_order_and_shares_of_the_mix(spark, scratch):
    spark.range(8000).selectExpr("id AS doc_id", "'same' AS text", "id % 2 AS source", "7 AS shard").coalesce(3).write.parquet(f"{scratch}/mix")
    mix = spark.read.parquet(f"{scratch}/mix")
    place = {r.doc_id: n for n, r in enumerate(mix.collect())}
    shards = defaultdict(list)
    for r in deal_to_shards(mix).collect():
        shards[r.shard].append((r.slot, place[r.doc_id], r.source))
    for rows in shards.values():
        rows.sort()
        assert [slot for slot, _, _ in rows] == list(range(1000))
        assert [at for _, at, _ in rows] == sorted(at for _, at, _ in rows)
        assert all(180 < sum(source for _, _, source in rows[n:n + 500]) < 320 for n in (0, 500))
    assert deal_to_shards(mix.limit(0)).count() == 0
