"""Report queries over cleaned log events, profiles, the store and the archive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import clean, reports
from cartwheel.operators.common import DEFAULT_AS_OF
from cartwheel.plans.processing import CLEANED_EVENTS_CTE as _CLEANED
from cartwheel.plans.processing import NEW_PROFILES_SQL as _PROFILES
from cartwheel.plans.processing import cleaned_log, log_events, new_profiles
from cartwheel.session import use_utc
from cartwheel.sources.tables import read_table


def event_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned log events per event type."""
    return reports.event_type_distribution(cleaned_log(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per segment among the profiles a processing run builds from the log."""
    return reports.segment_distribution(new_profiles(spark, tables_dir, as_of))


def revenue_summary(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Total and mean revenue per customer and mean conversion of a processing run."""
    return reports.revenue_summary(new_profiles(spark, tables_dir, as_of))


def store_segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per stored segment text across the whole profile store."""
    use_utc(spark)
    return reports.share_by(read_table(spark, tables_dir, "profile_store"), "customer_segment")


def segment_changes(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Users whose new profile enters the store or changes their stored segment."""
    return reports.segment_changes(new_profiles(spark, tables_dir, as_of),
                                   read_table(spark, tables_dir, "profile_store"))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str,
                             as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The 100 customers with the highest positive revenue in a processing run."""
    return reports.top_customers_by_revenue(new_profiles(spark, tables_dir, as_of))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, time span, purchases, revenue and products of every customer session."""
    return reports.session_summary(cleaned_log(spark, tables_dir))


def brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, revenue and distinct buyers per brand."""
    return reports.brand_revenue(cleaned_log(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, revenue and distinct buyers per category code."""
    return reports.category_revenue(cleaned_log(spark, tables_dir))


def product_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts, removals, purchases and distinct users per product."""
    return reports.product_event_counts(cleaned_log(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, events and purchasers per UTC day of event time."""
    return reports.daily_active_users(cleaned_log(spark, tables_dir))


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of event time and event type."""
    return reports.hourly_event_volume(cleaned_log(spark, tables_dir))


def top_products_by_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most purchased products with their revenue."""
    return reports.top_products_by_purchases(cleaned_log(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids carried by two or more cleaned events (retries or collisions)."""
    return reports.duplicate_event_ids(clean.clean_events_with_log(log_events(spark, tables_dir)))


def late_event_report(spark: SparkSession, tables_dir: str, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per event day, events appended more than ``threshold`` after they happened."""
    return reports.late_event_report(clean.clean_events_with_log(log_events(spark, tables_dir)), threshold)


def category_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, purchases and purchases per view for each category code."""
    return reports.category_conversion(cleaned_log(spark, tables_dir))


def archive_daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per archived run date and event type."""
    use_utc(spark)
    return reports.archive_daily_event_counts(read_table(spark, tables_dir, "event_archive"))


# Reference SQL (DuckDB dialect) over views named after the tables.

EVENT_TYPE_DISTRIBUTION_SQL = f"""
WITH {_CLEANED} SELECT event_type, count(*)::BIGINT AS events FROM cleaned GROUP BY event_type
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH p AS ({_PROFILES})
SELECT customer_segment, count(*)::BIGINT AS customers, (SELECT count(*) FROM p)::BIGINT AS total_customers,
       round(100.0 * count(*) / (SELECT count(*) FROM p), 1) AS pct
FROM p GROUP BY customer_segment
"""

REVENUE_SUMMARY_SQL = f"""
WITH p AS ({_PROFILES})
SELECT round(sum(total_revenue), 2) AS total_revenue, round(avg(total_revenue), 2) AS avg_revenue,
       round(100 * avg(conversion_rate), 2) AS avg_conversion_pct
FROM p
"""

STORE_SEGMENT_DISTRIBUTION_SQL = """
SELECT customer_segment, count(*)::BIGINT AS customers, (SELECT count(*) FROM profile_store)::BIGINT AS total_customers,
       round(100.0 * count(*) / (SELECT count(*) FROM profile_store), 1) AS pct
FROM profile_store GROUP BY customer_segment
"""

SEGMENT_CHANGES_SQL = f"""
WITH p AS ({_PROFILES})
SELECT p.user_id, s.customer_segment AS old_segment, p.customer_segment AS new_segment
FROM p LEFT JOIN profile_store s ON s.user_id = p.user_id
WHERE s.customer_segment IS DISTINCT FROM p.customer_segment
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH p AS ({_PROFILES})
SELECT (row_number() OVER (ORDER BY total_revenue DESC, user_id ASC))::INTEGER AS rank,
       user_id, total_revenue, total_purchases
FROM p WHERE total_revenue > 0 ORDER BY rank LIMIT 100
"""

SESSION_SUMMARY_SQL = f"""
WITH {_CLEANED}
SELECT user_id, user_session, count(*)::BIGINT AS events, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(product.price) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue,
       count(DISTINCT product.id)::BIGINT AS products
FROM cleaned WHERE user_session IS NOT NULL GROUP BY user_id, user_session
"""

BRAND_REVENUE_SQL = f"""
WITH {_CLEANED}
SELECT product.brand AS brand, count(*)::BIGINT AS purchases, coalesce(sum(product.price), 0.0) AS revenue,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM cleaned WHERE event_type = 'purchase' AND product.brand IS NOT NULL GROUP BY product.brand
"""

CATEGORY_REVENUE_SQL = f"""
WITH {_CLEANED}
SELECT product.category_code AS category_code, count(*)::BIGINT AS purchases,
       coalesce(sum(product.price), 0.0) AS revenue, count(DISTINCT user_id)::BIGINT AS buyers
FROM cleaned WHERE event_type = 'purchase' AND product.category_code IS NOT NULL GROUP BY product.category_code
"""

PRODUCT_EVENT_COUNTS_SQL = f"""
WITH {_CLEANED}
SELECT product.id AS product_id,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart')::BIGINT AS removals,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(DISTINCT user_id)::BIGINT AS users
FROM cleaned WHERE product.id IS NOT NULL GROUP BY product.id
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_CLEANED}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(DISTINCT user_id)::BIGINT AS users,
       count(*)::BIGINT AS events,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchasers
FROM cleaned GROUP BY 1
"""

HOURLY_EVENT_VOLUME_SQL = f"""
WITH {_CLEANED}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour_start, event_type,
       count(*)::BIGINT AS events
FROM cleaned GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_PURCHASES_SQL = f"""
WITH {_CLEANED},
per AS (SELECT product.id AS product_id, count(*)::BIGINT AS purchases, coalesce(sum(product.price), 0.0) AS revenue
        FROM cleaned WHERE event_type = 'purchase' AND product.id IS NOT NULL GROUP BY product.id)
SELECT (row_number() OVER (ORDER BY purchases DESC, product_id ASC))::INTEGER AS rank, product_id, purchases, revenue
FROM per ORDER BY rank LIMIT 20
"""

DUPLICATE_EVENT_IDS_SQL = f"""
WITH {_CLEANED}
SELECT event_id, count(*)::BIGINT AS rows, count(DISTINCT event_type)::BIGINT AS distinct_types,
       count(DISTINCT value)::BIGINT AS distinct_values
FROM cleaned WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_CLEANED},
d AS (SELECT "timestamp", epoch_us(appended_at) - epoch_us("timestamp") AS delay_us FROM cleaned)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(*)::BIGINT AS late_events,
       (max(delay_us) // 1000000)::BIGINT AS max_delay_seconds
FROM d WHERE delay_us > 3600000000 GROUP BY 1
"""

CATEGORY_CONVERSION_SQL = f"""
WITH {_CLEANED}
SELECT product.category_code AS category_code,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE event_type = 'purchase') / count(*) FILTER (WHERE event_type = 'view') END
         AS conversion_rate
FROM cleaned WHERE product.category_code IS NOT NULL GROUP BY product.category_code
"""

ARCHIVE_DAILY_EVENT_COUNTS_SQL = """
SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS run_date, event_type,
       count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM event_archive GROUP BY 1, 2
"""


def daily_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, cart adders and buyers per UTC day with step conversion rates."""
    return reports.daily_conversion_funnel(cleaned_log(spark, tables_dir))


def store_segment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored segments against the current segment rules, with customer counts."""
    use_utc(spark)
    return reports.store_segment_drift(read_table(spark, tables_dir, "profile_store"))


DAILY_CONVERSION_FUNNEL_SQL = f"""
WITH {_CLEANED},
d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'view')::BIGINT AS viewers,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_adders,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers
      FROM cleaned GROUP BY 1)
SELECT event_date, viewers, cart_adders, buyers,
       CASE WHEN viewers = 0 THEN 0.0 ELSE cart_adders / viewers END AS view_to_cart,
       CASE WHEN cart_adders = 0 THEN 0.0 ELSE buyers / cart_adders END AS cart_to_purchase
FROM d
"""

STORE_SEGMENT_DRIFT_SQL = """
WITH r AS (
  SELECT customer_segment AS stored_segment,
    CASE WHEN total_purchases >= 5 AND total_revenue >= 1000 THEN 'High Value'
         WHEN total_purchases >= 2 AND total_revenue >= 100 THEN 'Regular'
         WHEN total_purchases >= 1 THEN 'Occasional'
         WHEN total_views >= 10 AND total_cart_additions >= 1 THEN 'Browser'
         ELSE 'New/Inactive' END AS rule_segment
  FROM profile_store)
SELECT stored_segment, rule_segment, count(*)::BIGINT AS customers,
       stored_segment IS NOT DISTINCT FROM rule_segment AS matches
FROM r GROUP BY 1, 2
"""
