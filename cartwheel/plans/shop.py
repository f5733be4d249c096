"""Shop queries: baskets, carts, the product catalogue, funnels, retention and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators import clean, demand, health, history, recommend, shopping
from cartwheel.plans.health import SERVICE_OUTAGE_INTERVALS_SQL, service_outage_intervals
from cartwheel.plans.processing import CLEANED_EVENTS_CTE as _CLEANED
from cartwheel.plans.processing import EVENT_COLUMNS_SQL as _EVENT
from cartwheel.plans.processing import cleaned_log, log_events
from cartwheel.session import run_folder, use_utc
from cartwheel.sinks.quarantine import write_table
from cartwheel.sources.tables import read_table


def _stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows that are read several times, and read them back."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(write_table(rows, f"{run_folder(spark, job)}/rows"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same session, and how much more often than by chance."""
    return shopping.bought_together(_stored(shopping.basket_items(cleaned_log(spark, tables_dir)), "baskets"))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products each customer is most likely to want next."""
    interest = recommend.interest(cleaned_log(spark, tables_dir))
    return recommend.recommend_products(_stored(interest, "customer_interest"), lambda rows: _stored(rows, "numbers"))


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers left in their carts."""
    return shopping.open_carts(cleaned_log(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's latest known attributes."""
    return shopping.product_catalog(cleaned_log(spark, tables_dir))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deepest step of every session and the time between steps."""
    return shopping.session_funnel(cleaned_log(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers still active in the weeks after their first one."""
    return shopping.cohort_retention(cleaned_log(spark, tables_dir))


def archive_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive's events as one history without repeats across run dates, and return it."""
    use_utc(spark)
    return _stored(history.event_history(read_table(spark, tables_dir, "event_archive")), "event_history")


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that each processing run moved between segments."""
    use_utc(spark)
    return history.segment_transitions(read_table(spark, tables_dir, "profile_store_versions"))


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each state of every profile with its period of validity, and return it."""
    use_utc(spark)
    return _stored(history.profile_history(read_table(spark, tables_dir, "profile_store_versions")), "profile_history")

def segment_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers bought after each processing run, by the segment they had then."""
    return history.segment_performance(read_table(spark, tables_dir, "profile_store_versions"), cleaned_log(spark, tables_dir))


def crawler_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts to leave out of conversion rates, recommendations and top lists."""
    return shopping.crawler_accounts(cleaned_log(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-25") -> DataFrame:
    """Expected purchases of every product on each of the seven days from ``cutoff`` on."""
    events = clean.clean_events_with_log(log_events(spark, tables_dir)).filter("event_type = 'purchase'")
    return demand.demand_forecast(_stored(events.select("event_type", "product", "timestamp", "appended_at"), "purchases"), cutoff)


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer events that fell into each service outage, and those that arrived only after it."""
    arrivals = clean.clean_events_with_log(log_events(spark, tables_dir)).select("timestamp", "appended_at")
    return health.outage_impact(service_outage_intervals(spark, tables_dir), _stored(arrivals, "arrivals"))



# Reference SQL (DuckDB dialect) over views named after the tables.

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_CLEANED},
items AS (SELECT DISTINCT user_id, user_session, product.id AS p FROM cleaned
          WHERE event_type = 'purchase' AND product.id IS NOT NULL AND user_session IS NOT NULL),
sold AS (SELECT p, count(*) AS n FROM items GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*)::BIGINT AS baskets,
  count(*)::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT user_id, user_session FROM items))
    / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM items a JOIN items b ON a.user_id = b.user_id AND a.user_session = b.user_session AND a.p < b.p
JOIN sold sa ON sa.p = a.p JOIN sold sb ON sb.p = b.p
GROUP BY 1, 2
"""

OPEN_CARTS_SQL = f"""
WITH {_CLEANED},
e AS (SELECT user_id, product.id AS p, event_type, "timestamp" AS ts, product.price AS price FROM cleaned WHERE product.id IS NOT NULL),
last_cart AS (SELECT user_id, p, max(ts) AS ts FROM e WHERE event_type = 'cart' GROUP BY ALL)
SELECT c.user_id, c.p AS product_id, c.ts AS added_at,
  (SELECT max(price) FROM e WHERE e.user_id = c.user_id AND e.p = c.p AND e.ts = c.ts AND e.event_type = 'cart') AS price
FROM last_cart c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.p = c.p AND e.ts >= c.ts
                  AND e.event_type IN ('remove_from_cart', 'purchase'))
"""


def _latest_sql(value: str, known: str) -> str:
    return f'first({value} ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) FILTER (WHERE {known})'


PRODUCT_CATALOG_SQL = f"""
WITH {_CLEANED}
SELECT product.id AS product_id,
  {_latest_sql("product.category_id", "product.category_id <> 'None'")} AS category_id,
  {_latest_sql("product.category_code", "product.category_code IS NOT NULL")} AS category_code,
  {_latest_sql("product.brand", "product.brand IS NOT NULL")} AS brand,
  {_latest_sql("product.price", "product.price <> 0")} AS price,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM cleaned WHERE product.id IS NOT NULL GROUP BY product.id
"""

SESSION_FUNNEL_SQL = f"""
WITH {_CLEANED},
s AS (SELECT user_id, user_session, min("timestamp") FILTER (WHERE event_type = 'view') AS v,
        min("timestamp") FILTER (WHERE event_type = 'cart') AS c,
        min("timestamp") FILTER (WHERE event_type = 'purchase') AS p
      FROM cleaned WHERE user_session IS NOT NULL GROUP BY ALL)
SELECT user_id, user_session,
  CASE WHEN p IS NOT NULL THEN 'purchase' WHEN c IS NOT NULL THEN 'cart' WHEN v IS NOT NULL THEN 'view' END AS deepest_step,
  (epoch_us(c) - epoch_us(v)) / 1e6 AS view_to_cart_seconds, (epoch_us(p) - epoch_us(c)) / 1e6 AS cart_to_purchase_seconds
FROM s
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEANED},
e AS (SELECT user_id, date_trunc('week', timezone('UTC', "timestamp"))::DATE AS w FROM cleaned),
f AS (SELECT user_id, min(w) AS cohort FROM e GROUP BY user_id),
sizes AS (SELECT cohort, count(*)::BIGINT AS size FROM f GROUP BY cohort)
SELECT f.cohort AS cohort_week, ((e.w - f.cohort) // 7)::INTEGER AS weeks_later,
  count(DISTINCT e.user_id)::BIGINT AS active_customers, any_value(size) AS cohort_size,
  count(DISTINCT e.user_id) / any_value(size) AS retention_rate
FROM e JOIN f USING (user_id) JOIN sizes ON sizes.cohort = f.cohort GROUP BY 1, 2
"""

ARCHIVE_EVENT_HISTORY_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_EVENT}, year, month, day) AS copy FROM event_archive)
SELECT {_EVENT} FROM (SELECT DISTINCT {_EVENT}, copy FROM numbered)
"""

SEGMENT_TRANSITIONS_SQL = """
WITH runs AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS before FROM (SELECT DISTINCT run_at FROM profile_store_versions)),
old AS (SELECT r.run_at, v.user_id, v.customer_segment FROM runs r JOIN profile_store_versions v ON v.run_at = r.before),
new AS (SELECT r.run_at, v.user_id, v.customer_segment FROM runs r JOIN profile_store_versions v ON v.run_at = r.run_at
        WHERE r.before IS NOT NULL)
SELECT run_at, old.customer_segment AS old_segment, new.customer_segment AS new_segment, count(*)::BIGINT AS customers
FROM old FULL JOIN new USING (run_at, user_id)
WHERE old.customer_segment IS DISTINCT FROM new.customer_segment GROUP BY ALL
"""

_PROFILE = ", ".join(schemas.PROFILE_FIELDS)

# Runs of equal states: their run number and their place among equal states grow together.
PROFILE_HISTORY_SQL = f"""
WITH runs AS (SELECT run_at, row_number() OVER (ORDER BY run_at) AS run, lead(run_at) OVER (ORDER BY run_at) AS next_run
              FROM (SELECT DISTINCT run_at FROM profile_store_versions)),
islands AS (SELECT v.*, run, next_run, run - row_number() OVER (PARTITION BY {_PROFILE} ORDER BY run) AS island
            FROM profile_store_versions v JOIN runs USING (run_at))
SELECT user_id, min(run_at) AS valid_from, CASE WHEN bool_or(next_run IS NULL) THEN NULL ELSE max(next_run) END AS valid_to,
  {_PROFILE.removeprefix("user_id, ")}
FROM islands GROUP BY {_PROFILE}, island
"""

SEGMENT_PERFORMANCE_SQL = f"""
WITH {_CLEANED},
runs AS (SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run FROM (SELECT DISTINCT run_at FROM profile_store_versions)),
stored AS (SELECT DISTINCT run_at, user_id, customer_segment FROM profile_store_versions),
bought AS (SELECT run_at, user_id, customer_segment, product.price AS price
           FROM cleaned c JOIN runs r ON c."timestamp" >= r.run_at AND (r.next_run IS NULL OR c."timestamp" < r.next_run)
           LEFT JOIN stored USING (run_at, user_id) WHERE event_type = 'purchase'),
sales AS (SELECT run_at, customer_segment, count(DISTINCT user_id) AS buyers, count(*) AS purchases, coalesce(sum(price), 0.0) AS revenue
          FROM bought GROUP BY ALL),
sizes AS (SELECT run_at, customer_segment, count(*) AS customers FROM stored WHERE customer_segment IS NOT NULL GROUP BY ALL)
SELECT coalesce(z.run_at, s.run_at) AS run_at, coalesce(z.customer_segment, s.customer_segment) AS customer_segment,
  coalesce(customers, 0)::BIGINT AS customers, coalesce(buyers, 0)::BIGINT AS buyers,
  coalesce(purchases, 0)::BIGINT AS purchases, coalesce(revenue, 0.0)::DOUBLE AS revenue
FROM sizes z FULL JOIN sales s ON z.run_at = s.run_at AND z.customer_segment = s.customer_segment
"""

OUTAGE_IMPACT_SQL = f"""
WITH {_CLEANED},
outages AS ({SERVICE_OUTAGE_INTERVALS_SQL})
SELECT service, started_at, ended_at, count(c."timestamp")::BIGINT AS events,
  count(*) FILTER (WHERE appended_at >= ended_at)::BIGINT AS delayed_events
FROM outages o LEFT JOIN cleaned c ON c."timestamp" >= started_at AND (ended_at IS NULL OR c."timestamp" < ended_at)
GROUP BY service, started_at, ended_at
"""
