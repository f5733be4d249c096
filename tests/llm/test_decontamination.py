import random

from cartwheel.llm.decontamination import drop_leaks, edit_distance, find_leaks


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, n))] for n in (70, 90))
        assert edit_distance(item, text)[0] == plain_distance(item, text)


def test_edited_items_are_found_and_clean_documents_stay(spark):
    item = [f"w{i}" for i in range(40)]
    edited = list(item)
    edited[3], edited[17] = "x", "y"
    del edited[30]
    rewritten = [w if i % 3 else "z" for i, w in enumerate(item)]
    filler = " ".join(f"f{i}" for i in range(50))
    texts = [f"{filler} {' '.join(item).upper()}! {filler}", " ".join(["a", *edited]), f"{filler} {' '.join(rewritten)}",
             None, "", filler, " ".join(item[:15])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "f1 f2"), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.first_word) for r in find_leaks(docs, items).collect()}
    assert found == {(0, 7): (0, 50), (1, 7): (3, found[1, 7][1]), (0, 9): (0, 1), (2, 9): (0, 1), (5, 9): (0, 1)}
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [3, 4, 6]
    assert find_leaks(docs, items.limit(0)).count() == 0 and drop_leaks(docs, items.limit(0)).count() == 7


def test_short_items_and_scripts_without_spaces(spark):
    chinese, thai = "北京是中华人民共和国的首都和政治中心", "กรุงเทพเป็นเมืองหลวงของประเทศไทย"
    texts = [f"他说,{chinese}。对吗?", f"abc{chinese.replace('首', '省')}def", f"ก่อน{thai}หลัง", "Who wrote Faust? Goethe, who wrote Faust.",
             "who then wrote Faust", "北京的中心", "𠀀𠀁 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, chinese), (2, thai), (3, "Who wrote Faust?"), (4, "𠀁"), (5, "?")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits, r.first_word) for r in find_leaks(docs, items).collect())
    assert found == [(0, 1, 0, 2), (1, 1, 1, 1), (2, 2, 0, 4), (3, 3, 0, 0), (6, 4, 0, 1)]
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [4, 5]


def test_item_ids_can_be_text(spark):
    item = "how many apples does the farmer sell at the market on a sunny day"
    docs = spark.createDataFrame([("a", f"x {item} y"), ("a", f"x {item} y"), ("b", None), ("c", "")], "doc_id string, text string")
    items = spark.createDataFrame([("i1", item), ("i2", "an item that no document here holds at all")], "item_id string, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [("a", "i1", 0, 1)] * 2
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == ["b", "c"]
    assert find_leaks(docs.limit(0), items).count() == drop_leaks(docs.limit(0), items).count() == 0
