"""Probe classification and round roll-up thresholds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from cartwheel import schemas
from cartwheel.operators import health

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _probe(check, service, kind, cluster=None, code=None, response=None, error=None, minute=0):
    return (check, T0 + timedelta(minutes=minute), service, kind, cluster, code, response, error)


def test_probe_rules(spark):
    rows = [
        _probe(1, "a", "cluster", cluster="green"), _probe(1, "b", "cluster", cluster="yellow"),
        _probe(1, "c", "cluster", cluster="red"), _probe(1, "d", "cluster"),
        _probe(1, "e", "tcp", code=0), _probe(1, "f", "tcp", code=111), _probe(1, "g", "tcp"),
        _probe(1, "h", "http", response=200), _probe(1, "i", "http", response=503), _probe(1, "j", "http"),
        _probe(1, "k", "http", response=200, error="timeout"), _probe(1, "l", "ping"),
        _probe(1, "l", "ping"),
    ]
    got = {r["service"]: r["status"] for r in
           health.classify_service_health(spark.createDataFrame(rows, schemas.PROBE)).collect()}
    assert got == {"a": "Healthy", "b": "Healthy", "c": "Unhealthy", "d": "Unhealthy", "e": "Healthy",
                   "f": "Down", "g": "Down", "h": "Healthy", "i": "Degraded", "j": "Degraded", "k": "Down",
                   "l": "Unknown"}


@pytest.mark.parametrize("healthy,status", [
    (6, "All Systems Operational"), (5, "Most Systems Operational"), (4, "Partial System Outage"),
    (3, "Partial System Outage"), (2, "Major System Outage"), (0, "Major System Outage"),
])
def test_overall_thresholds(spark, healthy, status):
    rows = [_probe(7, f"s{i}", "tcp", code=0 if i < healthy else 1) for i in range(6)]
    classified = health.classify_service_health(spark.createDataFrame(rows, schemas.PROBE))
    row = health.overall_health(classified).first()
    assert (row["services"], row["healthy"], row["overall_status"]) == (6, healthy, status)


def test_outages_and_latest(spark):
    statuses = ["ok", "down", "down", "ok", "down"]
    rows = [_probe(i, "svc", "tcp", code=0 if s == "ok" else 1, minute=i) for i, s in enumerate(statuses)]
    classified = health.classify_service_health(spark.createDataFrame(rows, schemas.PROBE))
    outages = sorted(map(tuple, health.service_outage_intervals(classified).collect()), key=lambda r: r[1])
    assert [(r[3], r[4]) for r in outages] == [(2, "Down"), (1, "Down")]
    assert outages[0][2].replace(tzinfo=timezone.utc) == T0 + timedelta(minutes=3)
    assert outages[1][2] is None
    targets = spark.createDataFrame([("svc", "tcp", "h", 1, None), ("idle", "http", "h", 2, "/")],
                                    schemas.SERVICE_TARGET)
    latest = {r["service"]: r for r in health.service_latest_status(classified, targets).collect()}
    assert latest["svc"]["status"] == "Down" and latest["idle"]["status"] is None
    missing = health.incomplete_checks(spark.createDataFrame(rows, schemas.PROBE), targets)
    assert missing.count() == 5


@pytest.mark.parametrize("bucket", ["minute", "hour", "year"])
def test_outages_across_bucket_edges_match_brute_force(spark, bucket):
    import random

    rng = random.Random(5)
    rows = []
    for service in ["a", "b", "c"]:
        for check in range(400):
            if rng.random() < 0.1:
                continue  # a missing probe
            healthy = rng.random() < (0.3 if (check // 37) % 2 else 0.9)
            code = 0 if healthy else rng.choice([1, 2])
            error = "timeout" if (not healthy and rng.random() < 0.3) else None
            at = T0 + timedelta(seconds=23 * check)
            rows.append((check, at, service, "tcp", None, code, None, error))
    classified = health.classify_service_health(spark.createDataFrame(rows, schemas.PROBE))
    got = sorted(
        (r["service"], r["started_at"], r["ended_at"], r["failed_probes"], r["worst_status"])
        for r in health.service_outage_intervals(classified, bucket=bucket).collect()
    )
    expected = []
    for service in ["a", "b", "c"]:
        probes = sorted((r for r in classified.collect() if r["service"] == service),
                        key=lambda r: (r["checked_at"], r["check_id"]))
        run = None
        for p in probes:
            if p["status"] != "Healthy":
                if run is None:
                    run = [p["checked_at"], 0, set()]
                run[1] += 1
                run[2].add(p["status"])
            elif run is not None:
                expected.append((service, run[0], p["checked_at"], run[1],
                                 "Down" if "Down" in run[2] else "Unhealthy"))
                run = None
        if run is not None:
            expected.append((service, run[0], None, run[1], "Down" if "Down" in run[2] else "Unhealthy"))
    assert got == sorted(expected, key=lambda r: (r[0], r[1]))
