import hashlib
import re
from collections import defaultdict

from cartwheel.llm.exact_duplicates import DigestIndex, duplicates_in, text_digests


def digests(spark, rows, folder):
    docs = spark.createDataFrame([(i, t, "x", b"y") for i, t in rows], "doc_id long, text string, keep_id string, digest binary")
    text_digests(docs).write.parquet(folder)
    return spark.read.parquet(folder)


def plain_digest(text):
    return hashlib.sha256(re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()).digest()


ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "ÉTÉ"), (4, "été"), (5, None), (6, ""), (7, " "), (8, "same text "),
        *((i, "Copied a lot") for i in range(10, 60)), (60, "long " * 50_000), (61, "LONG " * 50_000)]


def test_largest_id_of_equal_texts_stays(spark, scratch):
    loaded = digests(spark, ROWS, f"{scratch}/digests")
    index = DigestIndex(spark, f"{scratch}/index", "texts_of_one_load", 4)
    index.add(loaded)
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[plain_digest(text)].append(doc_id)
    expected = {i: (max(g), len(g), i == max(g), d) for d, g in groups.items() for i in g}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in duplicates_in(index, loaded).collect()}
    assert found == expected
    spark.sql("DROP TABLE texts_of_one_load")


def test_later_loads_lose_to_the_index_which_outlives_the_session(spark, scratch):
    first = digests(spark, [(5, "a"), (6, "b")], f"{scratch}/first")
    second = digests(spark, [(7, "A"), (8, "c"), (8, "c"), (9, None)], f"{scratch}/second")
    index = DigestIndex(spark, f"{scratch}/index", "texts_seen", 4)
    index.add(first)
    spark.sql("DROP TABLE texts_seen")  # the files stay, as when a session ends
    index = DigestIndex(spark, f"{scratch}/index", "texts_seen", 16)
    assert index.buckets == 4
    for _ in range(2):  # the same load again changes nothing
        index.add(second)
        assert sorted(r.keep_id for r in index.read().collect()) == [5, 6, 8, 9]
    found = sorted((r.doc_id, r.keep_id, r.kept) for r in duplicates_in(index, second).collect())
    assert found == [(7, 5, False), (8, 8, True), (8, 8, True), (9, 9, True)]
    assert duplicates_in(index, second.filter("false")).count() == 0
    spark.sql("DROP TABLE texts_seen")


def test_index_is_not_shuffled(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", "texts_in_buckets", 4)
    index.add(digests(spark, ROWS, f"{scratch}/digests"))
    load = spark.read.parquet(f"{scratch}/digests").repartition(4, "digest")
    plan = load.join(index.read().hint("merge"), "digest", "left_anti")
    text = plan._jdf.queryExecution().toString()
    assert "SortMergeJoin" in text and text.split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1
    spark.sql("DROP TABLE texts_in_buckets")
