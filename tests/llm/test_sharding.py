from collections import Counter

from pyspark.sql import functions as F

from cartwheel.llm.sharding import communication_matrix, shuffle_to_shards


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    docs = spark.range(1003).selectExpr("id AS doc_id", "if(id % 3 = 0, null, 'same') AS text", "1 AS shard")
    rows = shuffle_to_shards(docs).collect()
    assert sorted(r.doc["doc_id"] for r in rows) == list(range(1003))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in slots.values()} == {125, 126} and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_matrix_has_exact_sums_and_the_hypergeometric_variance(spark):
    sizes = [(i, 30) for i in range(200)] + [(200, 0), (201, 2000)]
    parts = spark.createDataFrame(sizes, "_part long, _rows long")
    matrix = {r._from: [b - a for a, b in zip([0, *r._cuts], r._cuts)] for r in communication_matrix(parts, 4, 1).collect()}
    assert all(sum(matrix[part]) == rows for part, rows in sizes)
    assert [sum(row[s] for row in matrix.values()) for s in range(4)] == [2000] * 4
    seen = [x for part in range(200) for x in matrix[part]]
    variance = sum((x - 7.5) ** 2 for x in seen) / len(seen)
    assert 4.8 < variance < 6.4  # 30 * 1/4 * 3/4 * 7970/7999 = 5.6


def test_repeated_rows_few_rows_and_no_rows(spark):
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert Counter(r.slot for r in shuffle_to_shards(few).collect()) == {0: 3}
    assert shuffle_to_shards(few.filter(F.lit(False))).count() == 0
