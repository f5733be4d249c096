"""Service health queries over the probe log and the service configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import health
from cartwheel.session import use_utc
from cartwheel.sources.tables import read_table


def _probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "probe_log")


def _targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service_targets")


def classify_service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged probe (one per round and service) with its health status."""
    return health.classify_service_health(_probes(spark, tables_dir))


def overall_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monitoring round rated by its share of healthy services."""
    return health.overall_health(classify_service_health(spark, tables_dir))


def health_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring rounds per overall status."""
    return health.health_status_counts(overall_health(spark, tables_dir))


def incomplete_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured services a monitoring round has no probe for."""
    return health.incomplete_checks(_probes(spark, tables_dir), _targets(spark, tables_dir))


def service_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes, healthy probes and availability percentage per service."""
    return health.service_availability(classify_service_health(spark, tables_dir))


def service_outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive non-healthy probes per service."""
    return health.service_outage_intervals(classify_service_health(spark, tables_dir))


def service_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured service with its latest probe time and status."""
    return health.service_latest_status(classify_service_health(spark, tables_dir), _targets(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the views ``probe_log`` and
# ``service_targets``.

CLASSIFY_SERVICE_HEALTH_SQL = """
SELECT DISTINCT ON (check_id, service) check_id, service, checked_at, probe_type,
  CASE WHEN error IS NOT NULL THEN 'Down'
       WHEN probe_type = 'cluster' THEN CASE WHEN cluster_status IN ('green', 'yellow') THEN 'Healthy' ELSE 'Unhealthy' END
       WHEN probe_type = 'tcp' THEN CASE WHEN connect_code = 0 THEN 'Healthy' ELSE 'Down' END
       WHEN probe_type = 'http' THEN CASE WHEN response_code = 200 THEN 'Healthy' ELSE 'Degraded' END
       ELSE 'Unknown' END AS status
FROM probe_log
"""

OVERALL_HEALTH_SQL = f"""
WITH c AS ({CLASSIFY_SERVICE_HEALTH_SQL}),
r AS (SELECT check_id, min(checked_at) AS checked_at, count(DISTINCT service)::BIGINT AS services,
             count(DISTINCT service) FILTER (WHERE status = 'Healthy')::BIGINT AS healthy
      FROM c GROUP BY check_id)
SELECT check_id, checked_at, services, healthy,
  CASE WHEN healthy = services THEN 'All Systems Operational'
       WHEN healthy * 10 >= services * 8 THEN 'Most Systems Operational'
       WHEN healthy * 2 >= services THEN 'Partial System Outage'
       ELSE 'Major System Outage' END AS overall_status
FROM r
"""

HEALTH_STATUS_COUNTS_SQL = f"""
SELECT overall_status, count(*)::BIGINT AS checks FROM ({OVERALL_HEALTH_SQL}) o GROUP BY overall_status
"""

INCOMPLETE_CHECKS_SQL = """
SELECT c.check_id, t.service
FROM (SELECT DISTINCT check_id FROM probe_log) c, service_targets t
WHERE NOT EXISTS (SELECT 1 FROM probe_log p WHERE p.check_id = c.check_id AND p.service = t.service)
"""

SERVICE_AVAILABILITY_SQL = f"""
SELECT service, count(*)::BIGINT AS probes, count(*) FILTER (WHERE status = 'Healthy')::BIGINT AS healthy_probes,
       round(100.0 * count(*) FILTER (WHERE status = 'Healthy') / count(*), 2) AS availability_pct
FROM ({CLASSIFY_SERVICE_HEALTH_SQL}) c GROUP BY service
"""

SERVICE_OUTAGE_INTERVALS_SQL = f"""
WITH c AS ({CLASSIFY_SERVICE_HEALTH_SQL}),
m AS (SELECT *, sum(CASE WHEN status = 'Healthy' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY service ORDER BY checked_at, check_id ROWS UNBOUNDED PRECEDING) AS run,
             lead(checked_at) OVER (PARTITION BY service ORDER BY checked_at, check_id) AS next_at
      FROM c)
SELECT service, min(checked_at) AS started_at, arg_max_null(next_at, (checked_at, check_id)) AS ended_at,
       count(*)::BIGINT AS failed_probes,
       CASE WHEN bool_or(status = 'Down') THEN 'Down' WHEN bool_or(status = 'Unhealthy') THEN 'Unhealthy'
            WHEN bool_or(status = 'Degraded') THEN 'Degraded' ELSE 'Unknown' END AS worst_status
FROM m WHERE status <> 'Healthy' GROUP BY service, run
"""

SERVICE_LATEST_STATUS_SQL = f"""
WITH c AS ({CLASSIFY_SERVICE_HEALTH_SQL}),
l AS (SELECT service, arg_max_null(checked_at, (checked_at, check_id)) AS last_checked_at,
             arg_max_null(status, (checked_at, check_id)) AS status FROM c GROUP BY service)
SELECT t.service, t.probe_type, l.last_checked_at, l.status FROM service_targets t LEFT JOIN l ON l.service = t.service
"""
