"""Failed writes leave old data readable, and a retry succeeds; malformed input is told apart."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.codec import parse_value
from cartwheel.functions.numbers import number_value
from cartwheel.functions.timeparse import epoch_seconds_toward_zero, parse_event_time, parse_message_time
from cartwheel.operators.common import money_sum
from cartwheel.sinks.archive import read_archive, write_run_date
from cartwheel.sinks.keyed import KeyedTable
from cartwheel.sources.csv_events import csv_event_scan


def _table(path, initial=None):
    return KeyedTable(path, T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.StringType())]), ["id"], initial)


def _rows(table, spark):
    return sorted((r.id, r.x) for r in table.read(spark).collect())


def test_keyed_table_takes_the_newest_row_and_survives_failed_and_repeated_writes(spark, scratch):
    rows = lambda ids, x: spark.createDataFrame([(i, x) for i in ids], "id long, x string")
    table = _table(f"{scratch}/t", rows([0, 1, 2], "initial"))
    assert _rows(table, spark) == [(0, "initial"), (1, "initial"), (2, "initial")] and not table.exists(spark)
    table.upsert(spark, rows([1, 3], "a"), write_id="batch-1")
    with pytest.raises(Exception):
        table.upsert(spark, rows([1], None).withColumn("x", F.raise_error(F.lit("made up for the test")).cast("string")), "batch-2")
    expected = [(0, "initial"), (1, "a"), (2, "initial"), (3, "a")]
    assert _rows(table, spark) == expected
    table.upsert(spark, rows([1], None), write_id="batch-2")  # a NULL replaces a value
    table.upsert(spark, rows([1, 3], "again"), write_id="batch-1")
    table.upsert(spark, rows([1], "again"), write_id="batch-2")
    expected[1] = (1, None)
    assert table.read(spark).count() == 4 and dict((r.id, r.x) for r in table.read(spark).collect()) == dict(expected)
    table.compact(spark)
    assert dict((r.id, r.x) for r in _table(f"{scratch}/t").read(spark).collect()) == dict(expected)
    table.upsert(spark, rows([2], "b"))
    assert table.read(spark).filter("id = 2").first().x == "b" and table.read(spark).count() == 4


def test_an_upsert_writes_only_its_own_rows(spark, scratch):
    table = _table(f"{scratch}/t")
    table.upsert(spark, spark.range(10_000).withColumn("x", F.lit("old")))
    written = table.upsert(spark, spark.range(3).withColumn("x", F.lit("new")))
    assert spark.read.parquet(written).count() == 3 and table.read(spark).count() == 10_000


def test_a_failed_archive_write_keeps_the_old_run_date(spark, scratch):
    row = spark.createDataFrame([("e", None, "view", "u", "s", None, None, "csv")], schemas.EVENT)
    write_run_date(row, scratch + "/a", "2024-01-31")
    broken = row.withColumn("source", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception):
        write_run_date(broken, scratch + "/a", "2024-01-31")
    assert read_archive(spark, scratch + "/a").select("event_id", "day").collect() == [("e", "31")]
    write_run_date(row.limit(0), scratch + "/a", "2024-01-31")
    assert read_archive(spark, scratch + "/a").count() == 0


def test_only_one_complete_json_object_is_a_message(spark):
    good = '{"event_id": "e", "product": {"price": 1.5}}'
    bad = [good + " x", good + good, good.replace('"', "'"), '{"event_id": NaN}', '{"event_id": "a\x01\n"}', "", "{oops", good + "," + good,
           good + "] x", good + "]", good + ",", "[" + good + "]", good + '],[{"event_id":"e"}']
    rows = spark.createDataFrame([(good,), (" " + good,), *((b,) for b in bad)], "v string")
    found = [r[0] for r in rows.select(parse_value(F.col("v").cast("binary"))["event_id"]).collect()]
    assert found == ["e", "e"] + [None] * len(bad)


def test_values_end_where_their_grammar_ends(spark):
    row = spark.range(1).select(
        parse_event_time(F.lit("2024-01-05 10:00:00 UTC\n")), number_value(F.lit("12.5\n")),
        epoch_seconds_toward_zero(F.expr("timestamp'9999-12-31 23:59:59.999999Z'")),
        epoch_seconds_toward_zero(F.expr("timestamp'1969-12-31 23:59:58.5Z'"))).first()
    assert list(row) == [None, None, 253402300799, -1]


def test_quoted_line_breaks_stay_in_their_row(spark, scratch):
    spark.createDataFrame([("event_time,brand\na,\"two\nlines\"\nb,c",)], "v string").coalesce(1).write.text(f"{scratch}/csv")
    rows = csv_event_scan(spark, f"{scratch}/csv").orderBy("line_no").select("line_no", "event_time", "brand").collect()
    assert rows == [(1, "a", "two\nlines"), (2, "b", "c")]


def test_times_with_short_offsets_missing_minutes_and_long_fractions(spark):
    ten = datetime(2024, 1, 5, 10, tzinfo=timezone.utc)
    event = {"2024-01-05T12:00:00+0200": ten, "2024-01-05 12:00+02": ten, "2024-01-05T10": ten, "20240105T10": ten,
             "2024-01-06T05:00:00+19:00": ten, "2024-01-05T10:00:00.1234567Z": ten + timedelta(microseconds=123456),
             "20240105T093000.5-0030": ten + timedelta(seconds=0.5), "2024-01-05T10:00+24:00": None, "2024-01-05T1": None}
    message = {"2024-01-05T10:00:00.1234567891234Z": ten + timedelta(microseconds=123456), "2024-01-05T12:00:00+0200": ten,
               "2024-01-05T10:00": ten, "2024-01-05": None, "20240105T100000": None}
    for parse, cases in ((parse_event_time, event), (parse_message_time, message)):
        rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.unix_micros(parse(F.col("t"))).alias("at"))
        assert {r.t: r["at"] for r in rows.collect()} == {
            t: None if at is None else round(at.timestamp() * 1e6) for t, at in cases.items()}


def test_revenue_keeps_small_and_large_digits(spark):
    rows = [(1, x) for x in (0.0000004, 0.0000004)] + [(2, x) for x in [99.99] * 10 + [0.1]] + [(3, x) for x in (9e17, 9e17, 0.25)]
    sums = spark.createDataFrame([*rows, (4, None)], "k long, x double").groupBy("k").agg(money_sum(F.col("x")).alias("s"))
    assert {r.k: r.s for r in sums.collect()} == {1: 0.0000008, 2: 1000.0, 3: 1.8e18, 4: None}
