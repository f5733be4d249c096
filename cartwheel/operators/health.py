"""Service health analytics over logged probe results.

A probe's status: ``Down`` if it carries an error; otherwise by probe type:
a cluster probe is ``Healthy`` on green or yellow, else ``Unhealthy``; a TCP
probe is ``Healthy`` on connect code 0, else ``Down``; an HTTP probe is
``Healthy`` on response 200, else ``Degraded``; other types are
``Unknown``. A monitoring round is then rated by its share of healthy
services.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.common import percent

HEALTHY = "Healthy"

# Overall status of a round by its share of healthy services:
# (status, minimum healthy share as numerator / denominator).
OVERALL_RULES = [
    ("Most Systems Operational", 8, 10),
    ("Partial System Outage", 1, 2),
]
ALL_OPERATIONAL = "All Systems Operational"
MAJOR_OUTAGE = "Major System Outage"

# Severity order used for the worst status of an outage.
SEVERITY = ["Down", "Unhealthy", "Degraded", "Unknown"]


def probe_status() -> Column:
    probe_type = F.col("probe_type")
    return (
        F.when(F.col("error").isNotNull(), F.lit("Down"))
        .when(probe_type == "cluster",
              F.when(F.col("cluster_status").isin("green", "yellow"), F.lit(HEALTHY)).otherwise(F.lit("Unhealthy")))
        .when(probe_type == "tcp",
              F.when(F.col("connect_code") == 0, F.lit(HEALTHY)).otherwise(F.lit("Down")))
        .when(probe_type == "http",
              F.when(F.col("response_code") == 200, F.lit(HEALTHY)).otherwise(F.lit("Degraded")))
        .otherwise(F.lit("Unknown"))
    )


def classify_service_health(probes: DataFrame) -> DataFrame:
    """One row per (check_id, service) with its status.

    Rows logged twice are identical copies, so classifying first and keeping
    distinct classified rows leaves one per (check_id, service); the
    de-duplication is a hash aggregate over five short columns (long error
    texts never become keys).
    """
    return probes.select(
        "check_id", "service", "checked_at", "probe_type", probe_status().alias("status")
    ).distinct()


def overall_status(healthy: Column, services: Column) -> Column:
    out = F.when(healthy == services, F.lit(ALL_OPERATIONAL))
    for name, num, den in OVERALL_RULES:
        out = out.when(healthy * den >= services * num, F.lit(name))
    return out.otherwise(F.lit(MAJOR_OUTAGE))


def overall_health(classified: DataFrame) -> DataFrame:
    """One row per round: earliest probe time, services, healthy, status.

    ``classified`` holds one row per (round, service), so plain counts give
    the distinct services; incomplete rounds are judged on what they logged.
    """
    return (
        classified.groupBy("check_id")
        .agg(
            F.min("checked_at").alias("checked_at"),
            F.count(F.lit(1)).alias("services"),
            F.count_if(F.col("status") == HEALTHY).alias("healthy"),
        )
        .withColumn("overall_status", overall_status(F.col("healthy"), F.col("services")))
    )


def health_status_counts(overall: DataFrame) -> DataFrame:
    """Rounds per overall status."""
    return overall.groupBy("overall_status").agg(F.count(F.lit(1)).alias("checks"))


def service_availability(classified: DataFrame) -> DataFrame:
    """Probes, healthy probes and availability percentage per service."""
    return (
        classified.groupBy("service")
        .agg(F.count(F.lit(1)).alias("probes"), F.count_if(F.col("status") == HEALTHY).alias("healthy_probes"))
        .withColumn("availability_pct", percent(F.col("healthy_probes"), F.col("probes"), 2))
    )


def incomplete_checks(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """(check_id, service) for configured services a round did not log.

    The configured services form one small array (a scalar subquery over
    the service configuration); each round keeps the set of services it
    logged, bounded by the number of services, and the difference is
    exploded. No cross product of rounds and services is built.
    """
    configured = targets.agg(F.collect_set("service")).scalar()
    logged = probes.groupBy("check_id").agg(F.collect_set("service").alias("_logged"))
    return logged.select(
        "check_id", F.explode(F.array_except(configured, F.col("_logged"))).alias("service")
    )


def _severity() -> Column:
    return (F.when(F.col("status") == "Down", 4).when(F.col("status") == "Unhealthy", 3)
            .when(F.col("status") == "Degraded", 2).otherwise(1))


def _worst(rank: Column) -> Column:
    return (F.when(rank == 4, "Down").when(rank == 3, "Unhealthy")
            .when(rank == 2, "Degraded").otherwise("Unknown"))


def service_outage_intervals(classified: DataFrame, bucket: str = "day") -> DataFrame:
    """Maximal runs of consecutive non-healthy probes per service.

    Probes of a service are ordered by (checked_at, check_id). Runs are
    found inside (service, time bucket) windows - a running count of
    healthy probes numbers the runs and the next probe's time closes one -
    so no task holds a whole service's history. Runs that cross bucket
    edges are then stitched with a window over one summary row per
    (service, bucket): a bucket whose first probe is not healthy continues
    the previous bucket's open run when that bucket ended not healthy.
    """
    position = F.struct("checked_at", "check_id")
    healthy = F.col("status") == HEALTHY
    in_bucket = Window.partitionBy("service", "_bucket").orderBy("checked_at", "check_id")
    local = classified.select(
        "service", "check_id", "checked_at", "status",
        F.date_trunc(bucket, "checked_at").alias("_bucket"),
    ).select(
        "*",
        F.sum(healthy.cast("int")).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_run"),
        F.lead("checked_at").over(in_bucket).alias("_next_at"),
    )

    pieces = local.filter(~healthy).groupBy("service", "_bucket", "_run").agg(
        F.min("checked_at").alias("_started_at"),
        F.max(position).alias("_last"),
        F.max_by("_next_at", position).alias("_next_at"),
        F.count(F.lit(1)).alias("_failed"),
        F.max(_severity()).alias("_worst"),
    )

    by_bucket = Window.partitionBy("service").orderBy("_bucket")
    buckets = local.groupBy("service", "_bucket").agg(
        F.min_by(healthy, position).alias("_first_healthy"),
        F.max_by(healthy, position).alias("_last_healthy"),
        F.sum(healthy.cast("int")).alias("_healthy_count"),
        F.min("checked_at").alias("_first_at"),
    ).select(
        "*",
        (~F.col("_first_healthy") & ~F.coalesce(F.lag("_last_healthy").over(by_bucket), F.lit(True)))
        .alias("_continues"),
        F.lead("_first_at").over(by_bucket).alias("_next_bucket_at"),
    )
    # The run open at a bucket's end is carried by the chain of buckets back
    # to the last one that is not wholly a continuation of its predecessor.
    passes_through = F.col("_continues") & (F.col("_healthy_count") == 0)
    buckets = buckets.withColumn(
        "_chain", F.sum((~passes_through).cast("int")).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chain = Window.partitionBy("service", "_chain")
    buckets = buckets.select(
        "*",
        F.min("_bucket").over(chain).alias("_origin"),
        F.min_by("_healthy_count", F.col("_bucket")).over(chain).alias("_origin_run"),
    ).select(
        "service", "_bucket", "_continues", "_next_bucket_at",
        F.lag("_origin").over(by_bucket).alias("_prev_origin"),
        F.lag("_origin_run").over(by_bucket).alias("_prev_origin_run"),
    )

    continued = (F.col("_run") == 0) & F.col("_continues")
    keyed = pieces.join(buckets, ["service", "_bucket"]).select(
        "*",
        F.when(continued, F.col("_prev_origin")).otherwise(F.col("_bucket")).alias("_key_bucket"),
        F.when(continued, F.col("_prev_origin_run")).otherwise(F.col("_run")).alias("_key_run"),
        F.coalesce(F.col("_next_at"), F.col("_next_bucket_at")).alias("_ends"),
    )
    runs = keyed.groupBy("service", "_key_bucket", "_key_run").agg(
        F.min("_started_at").alias("started_at"),
        F.max_by("_ends", F.col("_last")).alias("ended_at"),
        F.sum("_failed").alias("failed_probes"),
        F.max("_worst").alias("_worst"),
    )
    return runs.select("service", "started_at", "ended_at", "failed_probes", _worst(F.col("_worst")).alias("worst_status"))


def service_latest_status(classified: DataFrame, targets: DataFrame) -> DataFrame:
    """Each configured service with its latest probe time and status.

    The latest probe per service is a partial aggregate (``max_by``), so a
    long probe history is combined map-side; the result holds one row per
    logged service and is joined to the configured services.
    """
    latest = classified.groupBy("service").agg(
        F.max_by(F.struct(F.col("checked_at").alias("last_checked_at"), "status"),
                 F.struct("checked_at", "check_id")).alias("_latest")
    )
    return (
        targets.select("service", "probe_type")
        .join(latest, "service", "left")
        .select("service", "probe_type", "_latest.last_checked_at", "_latest.status")
    )


def outage_impact(outages: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per outage, the events that fell into it and those of them that reached the log only after it.

    ``arrivals`` has the event's ``timestamp`` and ``appended_at`` and is read
    twice. Outages are joined by the hours they touch, so an event meets only
    the outages of its own hour: at most a few for each service.
    """
    hour = lambda at: F.floor(F.unix_micros(at) / 3_600_000_000)
    latest = arrivals.agg(F.max("timestamp")).scalar()
    until = F.coalesce("ended_at", latest)
    outages = outages.select("service", "started_at", "ended_at")
    hours = outages.withColumn("_until", until).filter("_until >= started_at").withColumn(
        "_hour", F.explode(F.sequence(hour(F.col("started_at")), hour(F.col("_until")))))
    inside = (F.col("timestamp") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("timestamp") < F.col("ended_at")))
    events = arrivals.select("timestamp", "appended_at", hour(F.col("timestamp")).alias("_hour"))
    hit = events.join(hours, "_hour").filter(inside).groupBy("service", "started_at").agg(
        F.count("*").alias("events"), F.count_if(F.col("appended_at") >= F.col("ended_at")).alias("delayed_events"))
    none = F.lit(0).cast("bigint")
    return outages.join(hit, ["service", "started_at"], "left").select(
        "service", "started_at", "ended_at", F.coalesce("events", none).alias("events"),
        F.coalesce("delayed_events", none).alias("delayed_events"))
