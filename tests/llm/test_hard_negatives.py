import math
import random
import struct

from pyspark.sql import functions as F

from cartwheel.llm import hard_negatives as module
from cartwheel.llm.hard_negatives import hard_negatives


def as_float(x):
    """The value as a FLOAT column holds it."""
    return struct.unpack("f", struct.pack("f", x))[0]


def plain_search(rows, step):
    """The definition, with every anchor compared to every row."""
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for anchor, label, q in (r for r in rows if r[0] % step == 0):
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, other, v in rows if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            good = [(s, i) for s, i, other in scored if other != label and -30 * positive <= -100 * s <= -90 * positive][:10]
            result += [(anchor, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(good, 1)]
    return sorted(result)


def test_results_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 11)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")  # several blocks in a task
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(900):
        label = min(rng.randrange(6), 3)  # half of the rows have one label
        rows.append((i, label, [as_float(c + rng.gauss(0, 0.15)) for c in centres[rng.choice([label, 0])]]))
    # Odd rows: copies that tie, zeros, a short vector, missing parts, no partner of the same label.
    rows += [(1000 + i, 3 - i % 4, rows[40][2]) for i in range(30)]
    rows += [(1040, 1, [0.0] * 20), (1060, 1, rows[3][2][:12]), (1041, None, rows[1][2]), (1042, 1, None),
             (1043, 2, [math.nan] * 20), (1044, 2, [math.inf] + [0.1] * 19), (1045, 2, [None] + [0.1] * 19),
             (None, 2, rows[5][2]), (1080, 9, rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    found = hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 20)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, 1, [0.5])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 2).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 1).count() == 0
