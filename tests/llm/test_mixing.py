from collections import Counter

from cartwheel.llm.mixing import in_mix_order, mix_sources


def docs(spark, sizes):
    rows = [(f"{s}{i}", f"text {i}", s, 7) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id string, text string, source string, slot int")


def test_every_prefix_is_within_one_block_of_the_targets(spark):
    mixed = mix_sources(docs(spark, {"a": 600, "b": 250, "c": 150, None: 40}), slots=100).collect()
    order = sorted((r.slot, r.doc["source"] or "") for r in mixed)
    slots = sorted(set(order))
    share = {r.doc["source"] or "": r.target_weight for r in mixed}
    assert len(slots) == len({slot for slot, _ in slots})  # one source owns each slot
    blocks = Counter(source for _, source in slots)
    seen = Counter()
    for n, (_, source) in enumerate(slots, 1):
        seen[source] += 1
        for s in share:
            assert abs(seen[s] - n * blocks[s] / len(slots)) < 1
    assert all(abs(blocks[s] / len(slots) - share[s]) < 0.01 for s in share)


def test_all_documents_appear_and_small_sources_repeat(spark):
    source = docs(spark, {"a": 300, "b": 30})
    mixed = mix_sources(source, weights={"a": 0.6, "b": 0.4}, max_epochs=3, slots=50)
    times = Counter(r.doc["doc_id"] for r in mixed.collect())
    assert {times[f"a{i}"] for i in range(300)} == {1}
    assert {times[f"b{i}"] for i in range(30)} == {3}


def test_mix_order_interleaves_stored_documents_and_keeps_copies_apart(spark, scratch):
    table = docs(spark, {"a": 900, "b": 30, None: 70})
    table.union(table.filter("doc_id = 'a1'")).write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    mixed = in_mix_order(stored, weights={"a": 0.6, "b": 0.33})
    assert mixed.columns == stored.columns
    rows = [r for r in mixed.collect()]
    assert {r.doc_id for r in rows} == {r.doc_id for r in table.collect()} and sum(r.doc_id == "a1" for r in rows) == 2
    share = sum(r.source == "b" for r in rows) / len(rows)
    assert 0.25 < share < 0.35
    for n in range(100, len(rows), 100):
        assert abs(sum(r.source == "b" for r in rows[:n]) - n * share) < 20
    last = {}
    for n, r in enumerate(rows):
        assert r.source != "b" or n - last.get(r.doc_id, -100) > 20
        last[r.doc_id] = n
    assert in_mix_order(stored.limit(0)).count() == 0


def test_empty_table_and_repeated_rows(spark):
    table = docs(spark, {"a": 5})
    assert mix_sources(table.limit(0)).count() == 0
    assert mix_sources(table.union(table), slots=4).count() == 10


def test_targets_are_reached_and_limits_show(spark):
    table = docs(spark, {"a": 300, "b": 10, "c": 100})
    weights = {"a": 0.5, "b": 0.5}
    mixed = mix_sources(table, weights=weights, slots=50).collect()
    rows = Counter(r.doc["source"] for r in mixed)
    natural = 100 / 410
    for source, target in {"a": (1 - natural) / 2, "b": (1 - natural) / 2, "c": natural}.items():
        found = {(r.target_weight, r.reached_weight) for r in mixed if r.doc["source"] == source}
        assert len(found) == 1 and all(abs(x - target) < 0.002 for x in found.pop())
        assert abs(rows[source] / len(mixed) - target) < 0.002
    limited = {r.doc["source"]: r for r in mix_sources(table, weights=weights, max_epochs=2, slots=50).collect()}
    assert abs(limited["b"].target_weight - (1 - natural) / 2) < 1e-9 and abs(limited["b"].reached_weight - 20 / 514) < 1e-9


def test_blocks_stay_small_in_a_long_mix(spark):
    mixed = mix_sources(docs(spark, {"a": 3000, "b": 1000}), weights={"a": 0.75, "b": 0.25}, slots=8).collect()
    size, owners = Counter(r.slot for r in mixed), {(r.slot, r.doc["source"]) for r in mixed}
    assert len(owners) == len(size) and max(size.values()) <= 17
    seen = Counter()
    for n, r in enumerate(sorted(mixed, key=lambda r: (r.slot, r.mix_key)), 1):
        seen[r.doc["source"]] += 1
        assert abs(seen["b"] - n / 4) <= 17
