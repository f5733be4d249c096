"""Decoding, cleaning, segments, the archive, the store and the job."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import clean
from cartwheel.sinks.archive import read_archive, write_run_date

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)

GOOD = {
    "event_id": "u1_p1_1704103200", "timestamp": "2024-01-01T10:00:00+00:00", "event_type": "purchase",
    "user_id": "u1", "user_session": "s1",
    "product": {"id": "p1", "category_id": "c1", "category_code": "audio", "brand": "acme", "price": 10.0},
    "ingestion_timestamp": "2024-01-01T10:00:05.000000+00:00", "source": "csv_ingestion",
}


def _with(**changes):
    event = json.loads(json.dumps(GOOD))
    for key, value in changes.items():
        if value is KeyError:
            event.pop(key, None)
        else:
            event[key] = value
    return json.dumps(event)


def _log(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset long").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.lit(AS_OF).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


# Messages from other producers, made up for the test.
CASES = [
    (json.dumps(GOOD), None),
    ("{oops", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("[1, 2]", "malformed"),
    (_with(user_id=KeyError), "missing_user_id"),
    (_with(event_type=KeyError), "missing_event_type"),
    (_with(timestamp="31/01/2024 10:00"), "missing_timestamp"),
    (_with(timestamp=None), "missing_timestamp"),
    (_with(event_type="wishlist"), "unknown_event_type"),
    (_with(product={**GOOD["product"], "price": -0.01}), "invalid_price"),
    (_with(product={**GOOD["product"], "price": 1e300}), "invalid_price"),
    (_with(product={**GOOD["product"], "price": "9.5"}), None),
    (_with(product=KeyError), None),
    (_with(user_session=KeyError, referrer="x"), None),
    (_with(user_id=""), None),
]


def test_decode_and_clean_rules(spark):
    log = _log(spark, [v for v, _ in CASES])
    failures = {r["offset"]: r["reason"] for r in clean.message_decode_failures(log).collect()}
    kept = {r["offset"]: r for r in clean.clean_events(log).collect()}
    for offset, (_, reason) in enumerate(CASES):
        if reason is None:
            assert offset in kept and offset not in failures, offset
        else:
            assert failures.get(offset) == reason and offset not in kept, offset
    assert kept[12]["product"]["price"] is None and kept[12]["product"]["id"] == "p1"
    assert kept[13]["product"] is None
    assert kept[15]["user_id"] == ""
    assert kept[0]["timestamp"].replace(tzinfo=timezone.utc) == datetime(2024, 1, 1, 10, tzinfo=timezone.utc)


def _profiles(spark, ids, segment):
    rows = [{f: None for f in schemas.PROFILE_FIELDS} | {"user_id": i, "customer_segment": segment,
            "total_events": 1} for i in ids]
    return spark.createDataFrame(rows, schemas.PROFILE)


def test_archive_overwrites_only_its_date(spark, scratch):
    path = os.path.join(scratch, "archive")
    events = clean.clean_events(_log(spark, [json.dumps(GOOD)] * 2))
    write_run_date(events, path, date(2024, 1, 30))
    write_run_date(events, path, date(2024, 1, 31))
    write_run_date(events, path, date(2024, 1, 31))
    counts = {(r["day"]): r["count"] for r in read_archive(spark, path).groupBy("day").count().collect()}
    assert counts == {"30": 2, "31": 2}
    write_run_date(events.limit(0), path, date(2024, 1, 31))
    counts = {(r["day"]): r["count"] for r in read_archive(spark, path).groupBy("day").count().collect()}
    assert counts == {"30": 2}
