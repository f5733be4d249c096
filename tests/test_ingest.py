"""Validation, time parsing, normalization, encoding and the CSV scan on
hand-built rows with known answers."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

from pyspark.sql import functions as F
from cartwheel.sources.csv_events import csv_event_scan

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)

# Shop events made up for the test: quoting, offsets, missing and malformed
# fields, exact repeats and a short line.
GOLDEN_CSV = '''event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-01-01 10:00:00 UTC,view,p1,c1,,acme,10.00,u1,s1
2024-01-01 10:00:00 UTC,cart,p1,c1,,acme,10.00,u1,s1
2024-01-02T01:30:00+02:00,purchase,p2,c2,audio.headphone,zeta,100.00,u1,s1
2024-01-02 00:10:00,purchase,p3,c2,audio.headphone,zeta,,u1,s2
2024-01-02 09:00:00 UTC,purchase,p2,c2,audio.headphone,zeta,-5,u1,s2
yesterday,purchase,p4,,,,20.50,u2,s3
2024-01-03 08:00:00 UTC,cart,p1,c1,,"a ""b"", c",0,u3,s4
2024-01-03 08:01:00 UTC,remove_from_cart,p1,c1,,"a ""b"", c",0,u3,s4
2024-01-03 08:01:00 UTC,remove_from_cart,p1,c1,,"a ""b"", c",0,u3,s4
,VIEW,p1,c1,,acme,abc,,s5
2024-01-04 08:00:00 UTC,VIEW,p1,c1,,acme,abc,u4,s5
2024-01-04 08:00:00 UTC,view,p1,c1,,acme,abc,u4,s5
2024-01-04 08:00:00 UTC,view,p1,c1,,acme,1f,u4,s5
2024-01-04 08:00:00 UTC,view,p1,c1,,acme,10.00,u4
'''


def _golden(spark, scratch):
    path = os.path.join(scratch, "golden.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    return path, csv_event_scan(spark, path)


def test_scan_binds_fields_and_numbers_lines(spark, scratch):
    _, raw = _golden(spark, scratch)
    rows = {r["line_no"]: r for r in raw.collect()}
    assert sorted(rows) == list(range(1, 15))
    assert rows[7]["brand"] == 'a "b", c'
    assert rows[1]["category_code"] is None
    assert rows[14]["user_session"] is None


def test_scan_binds_by_header_name_in_any_order(spark, scratch):
    path = os.path.join(scratch, "reordered.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("price,user_id,event_type,event_time,product_id,user_session\n"
                " 12.5 ,u9,view,2024-01-05 10:00:00 UTC,p9,s9\n")
    row = csv_event_scan(spark, path).first()
    assert row["price"] == " 12.5 " and row["user_id"] == "u9" and row["brand"] is None


def test_scan_missing_file_fails(spark, scratch):
    import pytest

    with pytest.raises(Exception):
        csv_event_scan(spark, os.path.join(scratch, "absent.csv")).collect()


def test_price_grammar(spark):
    texts = ["12.5", " 12.50 ", "+7.25", "-0.01", "3.", ".5", "2E2", "1e3", "0", "abc", "1f", "1.5d", "0x1p3",
             "nan", "inf", "-Infinity", "1_000", "1e400", "12,50", "$19.99", ".", "--3", "", "1e18", "9.99e17"]
    from cartwheel.functions.numbers import number_value

    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = {r["price"]: r["v"] for r in df.select("price", number_value(F.col("price")).alias("v")).collect()}
    ok = {"12.5": 12.5, " 12.50 ": 12.5, "+7.25": 7.25, "-0.01": -0.01, "3.": 3.0, ".5": 0.5, "2E2": 200.0,
          "1e3": 1000.0, "0": 0.0, "9.99e17": 9.99e17}
    for text, value in got.items():
        assert value == ok.get(text), text


def test_event_time_grammar(spark):
    cases = {
        "2024-01-05 10:00:00 UTC": datetime(2024, 1, 5, 10, tzinfo=timezone.utc),
        "2024-1-5 9:0:0 UTC": datetime(2024, 1, 5, 9, tzinfo=timezone.utc),
        "2024-01-05T12:00:00+02:00": datetime(2024, 1, 5, 10, tzinfo=timezone.utc),
        "2024-01-05T10:00:00.123456Z": datetime(2024, 1, 5, 10, 0, 0, 123456, tzinfo=timezone.utc),
        "2024-01-05 10:00:00": datetime(2024, 1, 5, 10, tzinfo=timezone.utc),
        "20240105T100000": datetime(2024, 1, 5, 10, tzinfo=timezone.utc),
        "2024-01-05": datetime(2024, 1, 5, tzinfo=timezone.utc),
        "2024-01-05T10:00": datetime(2024, 1, 5, 10, tzinfo=timezone.utc),
        "2024-01-05 10:00:00 UTC ": None,
        "yesterday": None,
        "31/01/2024 10:00": None,
        "2024-W03-4": None,
        "2024-13-45 10:00:00 UTC": None,
        "2024-02-30T10:00:00": None,
        "0": None,
    }
    from cartwheel.functions.timeparse import parse_event_time

    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_event_time(F.col("t")).alias("p")).collect()}
    for text, expected in cases.items():
        value = got[text]
        if expected is None:
            assert value is None, text
        else:
            assert value.replace(tzinfo=timezone.utc) == expected, text


def test_quoted_line_breaks_need_multiline(spark, scratch):
    path = os.path.join(scratch, "multi.csv")
    with open(path, "w", encoding="utf-8") as f:
        # A made-up brand name with a line break inside quotes.
        f.write('event_time,event_type,product_id,brand,user_id,user_session\n'
                '2024-01-05 10:00:00 UTC,view,p1,"first\nsecond",u1,s1\n'
                '2024-01-05 10:01:00 UTC,view,p2,plain,u1,s1\n')
    rows = csv_event_scan(spark, path, multiline=True).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2]
    assert rows[0]["brand"] == "first\nsecond" and rows[1]["product_id"] == "p2"
