"""Streams equal their batch forms across several micro-batches, a stop
and restart from the checkpoint, and out-of-order (late) events."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone


from cartwheel import schemas
from cartwheel.operators import clean, reports
from cartwheel.sources.event_log import stream_log_folder
from cartwheel.streaming import reports as report_stream
from cartwheel.streaming.archive import stream_archive
from cartwheel.streaming.health import continuous_health, health_windows
from cartwheel.streaming.unique import stream_unique_events

T0 = datetime(2024, 1, 10, tzinfo=timezone.utc)


def _message(i, user, kind, minutes, product, price, session):
    # Shop events made up for the test.
    event = {
        "event_id": f"{user}_{product}_{i}", "timestamp": (T0 + timedelta(minutes=minutes)).isoformat(),
        "event_type": kind, "user_id": user, "user_session": session,
        "product": {"id": product, "category_id": "c", "category_code": f"cat{product[-1]}",
                    "brand": f"b{i % 3}", "price": price},
        "ingestion_timestamp": T0.isoformat(), "source": "csv_ingestion",
    }
    return json.dumps(event)


def _batch(spark, folder, start, values, appended):
    rows = [(f"u{i}".encode(), v.encode(), "t", 0, start + i, appended, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.LOG).coalesce(1).write.mode("append").parquet(folder)


def _files(spark, folder):
    # Three arrivals; the third carries events older than the first (late).
    one = [_message(i, f"u{i % 2}", "view", i, f"p{i % 4}", 10.0 + i, f"s{i % 3}") for i in range(8)]
    two = [_message(i, f"u{i % 3}", "purchase", 100 + i, f"p{i % 5}", 300.0, f"s{i}") for i in range(8, 14)]
    three = [_message(i, "u0", "cart", -600 - i, "p9", None, "s0") for i in range(14, 18)] + ["{oops"]
    _batch(spark, folder, 0, one, T0 + timedelta(hours=1))
    _batch(spark, folder, 100, two, T0 + timedelta(hours=3))
    return three


def test_report_streams_and_archive_equal_batch(spark, scratch):
    source = os.path.join(scratch, "log")
    late = _files(spark, source)
    runs = []
    for step in range(2):
        if step == 1:
            _batch(spark, source, 200, late, T0 + timedelta(days=2))
        stream = stream_log_folder(spark, source, max_files_per_trigger=1)
        runs.append(report_stream.stream_quality_report(
            spark, stream, os.path.join(scratch, "quality"), os.path.join(scratch, "ck-q")))
        runs[-1].awaitTermination()
        stream = stream_log_folder(spark, source, max_files_per_trigger=1)
        report_stream.stream_event_type_counts(
            spark, stream, os.path.join(scratch, "hourly"), os.path.join(scratch, "ck-h")).awaitTermination()
        stream = stream_log_folder(spark, source, max_files_per_trigger=1)
        stream_archive(spark, stream, os.path.join(scratch, "archive"), os.path.join(scratch, "ck-a")).awaitTermination()
        stream = stream_log_folder(spark, source, max_files_per_trigger=1)
        report_stream.stream_late_event_report(
            spark, stream, os.path.join(scratch, "late"), os.path.join(scratch, "ck-l")).awaitTermination()
        stream = stream_log_folder(spark, source, max_files_per_trigger=1)
        report_stream.stream_brand_revenue(
            spark, stream, os.path.join(scratch, "brands"), os.path.join(scratch, "ck-b")).awaitTermination()
        stream = stream_log_folder(spark, source, max_files_per_trigger=1)
        report_stream.stream_category_revenue(
            spark, stream, os.path.join(scratch, "categories"), os.path.join(scratch, "ck-c")).awaitTermination()
    log = spark.read.parquet(source)
    quality = report_stream.quality_table(os.path.join(scratch, "quality")).read(spark)
    assert quality.collect() == clean.quality_report(log).collect()
    hourly = report_stream.hourly_table(os.path.join(scratch, "hourly")).read(spark)
    assert sorted(map(tuple, hourly.collect())) == \
        sorted(map(tuple, reports.hourly_event_volume(clean.clean_events(log)).collect()))
    brands = report_stream.purchases_table(os.path.join(scratch, "brands"), "brand").read(spark)
    expected_brands = reports.brand_revenue(clean.clean_events(log))
    assert sorted(map(tuple, brands.collect())) == sorted(map(tuple, expected_brands.collect()))
    assert brands.count() > 0
    categories = report_stream.purchases_table(os.path.join(scratch, "categories"), "category_code").read(spark)
    expected_categories = reports.category_revenue(clean.clean_events(log))
    assert sorted(map(tuple, categories.collect())) == sorted(map(tuple, expected_categories.collect()))
    late = report_stream.late_table(os.path.join(scratch, "late")).read(spark)
    expected_late = reports.late_event_report(clean.clean_events_with_log(log))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, expected_late.collect()))
    assert late.count() > 0
    archived = spark.read.parquet(os.path.join(scratch, "archive"))
    assert archived.count() == clean.clean_events(log).count()
    assert sorted(r["day"] for r in archived.select("day").distinct().collect()) == [10, 12]


def test_continuous_health_windows(spark, scratch):
    folder = os.path.join(scratch, "probes")
    rows = []
    for check in range(6):
        at = T0 + timedelta(seconds=20 * check)
        for s in range(3):
            code = 1 if (check == 2 and s == 0) else 0
            rows.append((check, at + timedelta(seconds=s), f"s{s}", "tcp", None, code, None, None))
    for part in (rows[:9], rows[9:]):
        # Each part arrives after the previous run stopped; the second run
        # resumes from the checkpoint.
        spark.createDataFrame(part, schemas.PROBE).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schemas.PROBE).option("maxFilesPerTrigger", "1").parquet(folder)
        continuous_health(spark, stream, os.path.join(scratch, "latest"), os.path.join(scratch, "ck")).awaitTermination()
    got = health_windows(spark, os.path.join(scratch, "latest")).orderBy("window_start").collect()
    # Rounds start every 20 s, so the 30 s windows hold rounds {0, 1}, {2},
    # {3, 4} and {5}; the latest probe per service counts, and round 2 has
    # one failed service.
    assert [(r["services"], r["healthy"]) for r in got] == [(3, 3), (3, 2), (3, 3), (3, 3)]
    assert [r["overall_status"] for r in got] == [
        "All Systems Operational", "Partial System Outage", "All Systems Operational", "All Systems Operational"]


def test_repeated_messages_are_forwarded_once_across_a_restart(spark, scratch):
    source, target, checkpoint = (os.path.join(scratch, name) for name in ("log", "events", "ck"))
    late = _files(spark, source)
    stream_unique_events(spark, stream_log_folder(spark, source, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    once = spark.read.parquet(source).distinct()
    _batch(spark, source, 200, late + late, T0 + timedelta(days=2))
    first = [_message(i, f"u{i % 2}", "view", i, f"p{i % 4}", 10.0 + i, f"s{i % 3}") for i in range(8)]
    _batch(spark, source, 300, first, T0 + timedelta(days=3))
    stream_unique_events(spark, stream_log_folder(spark, source, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    found = spark.read.parquet(target)
    assert found.count() == 18 and once.count() == 14
    log = spark.read.parquet(source).dropDuplicates(["value"])
    expected = clean.clean_events(log).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
