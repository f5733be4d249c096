import random
import re
from collections import Counter

from cartwheel.llm.quality import judge_documents, keep_good_documents, measure


def by_hand(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", "  \n ", "a b", "a b c a b c", "x x x x", "é ü b # $", "same\nsame\n\nother\nsame"]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) for n in (3, 10, 40, 3000)]
    texts += ["\n".join(rng.choice(["one two", "three #", " "]) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for row in measure(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == by_hand(texts[row.doc["doc_id"]]), texts[row.doc["doc_id"]]


def test_bad_hosts_take_their_documents_with_them(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, "good", 1) for i in range(40)] + [(100 + i, "junk", "bad", 1) for i in range(40)]
    rows += [(200, good, "bad", 1), (201, good, None, 1), (202, "junk", None, None), (201, good, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 201, 201]
    assert judge_documents(docs.limit(0)).count() == 0


def test_filter_on_the_verdict_does_not_repeat_the_measures(spark, scratch):
    spark.createDataFrame([(1, "a b c", "h")], "doc_id long, text string, source string").write.parquet(f"{scratch}/docs")
    kept = keep_good_documents(spark.read.parquet(f"{scratch}/docs"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "xxhash64" in line]


def test_the_host_decides_on_documents_that_break_only_its_rules(spark):
    odd = " ".join(f"word{i}" for i in range(60)) + " #" * 30  # too many symbols, but long enough and without repeats
    fine = " ".join(f"word{i}" for i in range(60))
    rows = [(i, fine, "good") for i in range(40)] + [(40, odd, "good")]
    rows += [(100 + i, odd.replace("word", f"w{i}x"), "bad") for i in range(60)] + [(200, odd, "bad"), (201, fine, "bad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = {r.doc_id: (r.base_failed, r.failed, r.kept) for r in judge_documents(docs).collect()}
    assert verdicts[40] == (False, True, True) and verdicts[200] == (False, True, False) and verdicts[201] == (False, False, False)
    assert sorted(r.doc_id for r in keep_good_documents(docs).collect()) == [*range(41)]


def test_texts_without_spaces_have_words(spark):
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(300)) + "。"
    docs = spark.createDataFrame([(1, chinese, "h"), (2, chinese[:30], "h"), (3, None, "h")], "doc_id long, text string, source string")
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [1]
