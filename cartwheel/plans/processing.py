"""Queries over the message log, the archive and the profile store."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import clean, profiles
from cartwheel.operators.common import DEFAULT_AS_OF, to_date
from cartwheel.session import run_folder, use_utc
from cartwheel.sinks.documents import DEFAULT_INDEX
from cartwheel.sinks.documents import profile_documents as render_documents
from cartwheel.sinks.quarantine import write_table
from cartwheel.sources.tables import read_table

# Run date whose archived events the default profile run reads.
DEFAULT_PROFILE_RUN_DATE = date(2024, 1, 31)


def archive_partition(archive: DataFrame, run_date: date | datetime | str) -> DataFrame:
    """Rows of one run date; the equality filters reach the Parquet scan."""
    d = to_date(run_date)
    return archive.filter(
        (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
    )


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "log_messages")


def cleaned_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_events(log_events(spark, tables_dir))


def customer_profiles(spark: SparkSession, tables_dir: str,
                      run_date: date | datetime | str = DEFAULT_PROFILE_RUN_DATE,
                      as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles from the cleaned events archived under one run date."""
    use_utc(spark)
    archived = archive_partition(read_table(spark, tables_dir, "event_archive"), run_date)
    return profiles.customer_profiles(clean.flatten_events(archived), as_of)


def new_profiles(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles a processing run builds from every cleaned log message."""
    return profiles.customer_profiles(clean.flatten_events(cleaned_log(spark, tables_dir)), as_of)


# Queries over cleaned log events --------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log message decoded into the canonical fields."""
    return clean.decode_messages(log_events(spark, tables_dir))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages that pass cleaning."""
    return cleaned_log(spark, tables_dir)


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events as the flat columns of the profile aggregate."""
    return clean.flatten_events(cleaned_log(spark, tables_dir), keep=("partition", "offset"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in, events kept, rows removed and retained percentage."""
    return clean.quality_report(log_events(spark, tables_dir))


def message_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of dropped messages and return it."""
    failures = clean.message_decode_failures(log_events(spark, tables_dir))
    path = write_table(failures, f"{run_folder(spark, 'message_decode_failures')}/quarantine")
    return spark.read.parquet(path)


def profile_documents(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """The default profile run rendered as store documents."""
    return render_documents(customer_profiles(spark, tables_dir), index or DEFAULT_INDEX)


def resegment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored customer's segment recomputed from stored counts."""
    use_utc(spark)
    return profiles.resegment(read_table(spark, tables_dir, "profile_store"))


# Reference SQL (DuckDB dialect) over views named after the tables. It
# restates the decoding, cleaning and profile rules independently of the
# DataFrame code and is used to test it.

# Message value -> canonical fields; a value that is not one JSON object
# leaves every field NULL.
DECODED_MESSAGES_SQL = r"""
SELECT "partition", "offset", "timestamp" AS appended_at, value,
  json_extract_string(obj, '$.event_id') AS event_id,
  CASE WHEN regexp_full_match(json_extract_string(obj, '$.timestamp'),
         '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
       THEN try_cast(json_extract_string(obj, '$.timestamp') AS TIMESTAMPTZ) END AS "timestamp",
  json_extract_string(obj, '$.event_type') AS event_type,
  json_extract_string(obj, '$.user_id') AS user_id,
  json_extract_string(obj, '$.user_session') AS user_session,
  CASE WHEN json_type(obj, '$.product') = 'OBJECT' THEN struct_pack(
    id := json_extract_string(obj, '$.product.id'),
    category_id := json_extract_string(obj, '$.product.category_id'),
    category_code := json_extract_string(obj, '$.product.category_code'),
    brand := json_extract_string(obj, '$.product.brand'),
    price := CASE WHEN json_type(obj, '$.product.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(obj, '$.product.price') AS DOUBLE) END) END AS product,
  CASE WHEN regexp_full_match(json_extract_string(obj, '$.ingestion_timestamp'),
         '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
       THEN try_cast(json_extract_string(obj, '$.ingestion_timestamp') AS TIMESTAMPTZ) END AS ingestion_timestamp,
  json_extract_string(obj, '$.source') AS source,
  obj IS NOT NULL AS is_object
FROM (SELECT *, CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS obj
      FROM log_messages) m
"""

# The keep rule of cleaning over decoded rows.
KEEP_RULE_SQL = """
user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
AND event_type IN ('view', 'cart', 'purchase', 'remove_from_cart')
AND (product.price IS NULL OR (isfinite(product.price) AND product.price >= 0 AND product.price < 1e18))
"""

CLEANED_EVENTS_CTE = f"""
decoded AS ({DECODED_MESSAGES_SQL}),
cleaned AS (SELECT * FROM decoded WHERE {KEEP_RULE_SQL})
"""

EVENT_COLUMNS_SQL = 'event_id, "timestamp", event_type, user_id, user_session, product, ingestion_timestamp, source'

DECODE_MESSAGES_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT "partition", "offset", {EVENT_COLUMNS_SQL} FROM decoded
"""

CLEAN_EVENTS_SQL = f"""
WITH {CLEANED_EVENTS_CTE}
SELECT "partition", "offset", {EVENT_COLUMNS_SQL} FROM cleaned
"""

FLATTEN_EVENTS_SQL = f"""
WITH {CLEANED_EVENTS_CTE}
SELECT "partition", "offset", user_id, event_type, "timestamp", user_session, product.id AS product_id,
       product.category_code AS category_code, product.brand AS brand, product.price AS price, event_id
FROM cleaned WHERE user_id IS NOT NULL
"""

QUALITY_REPORT_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE coalesce({KEEP_RULE_SQL}, false))::BIGINT AS rows_out,
       (count(*) - count(*) FILTER (WHERE coalesce({KEEP_RULE_SQL}, false)))::BIGINT AS rows_removed,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round(100.0 * count(*) FILTER (WHERE coalesce({KEEP_RULE_SQL}, false)) / count(*), 2) END
         AS retained_pct
FROM decoded
"""

# Profile rules over flat events in a relation named ``flat`` with
# (user_id, event_type, ts, user_session, product_id, category_code, brand,
# price, event_id); {as_of} is the run's clock.
PROFILE_RULES_SQL = """
agg AS (
  SELECT user_id,
    count(*)::BIGINT AS total_events,
    count(DISTINCT user_session)::BIGINT AS total_sessions,
    count(DISTINCT product_id)::BIGINT AS unique_products_viewed,
    count(DISTINCT category_code)::BIGINT AS unique_categories,
    count(DISTINCT brand)::BIGINT AS unique_brands,
    count(*) FILTER (WHERE event_type = 'view')::BIGINT AS total_views,
    count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS total_cart_additions,
    count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases,
    count(*) FILTER (WHERE event_type = 'remove_from_cart')::BIGINT AS total_cart_removals,
    sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS total_revenue,
    avg(CASE WHEN event_type = 'purchase' THEN price END) AS avg_purchase_value,
    max(CASE WHEN event_type = 'purchase' THEN price END) AS max_purchase_value,
    min(CASE WHEN event_type = 'purchase' THEN price END) AS min_purchase_value,
    min(ts) AS first_seen, max(ts) AS last_seen,
    first(category_code ORDER BY ts NULLS FIRST, event_id NULLS FIRST, category_code NULLS FIRST) AS most_viewed_category,
    first(brand ORDER BY ts NULLS FIRST, event_id NULLS FIRST, brand NULLS FIRST) AS most_viewed_brand
  FROM flat GROUP BY user_id
)
SELECT user_id, total_events, total_sessions, unique_products_viewed, unique_categories, unique_brands,
  total_views, total_cart_additions, total_purchases, total_cart_removals,
  total_revenue, avg_purchase_value, max_purchase_value, min_purchase_value, first_seen, last_seen,
  most_viewed_category, most_viewed_brand,
  CASE WHEN total_views > 0 THEN total_purchases / total_views ELSE 0.0 END AS conversion_rate,
  CASE WHEN total_cart_additions > 0 THEN total_cart_removals / total_cart_additions ELSE 0.0 END
    AS cart_abandonment_rate,
  CASE WHEN total_sessions > 0 THEN total_events / total_sessions END AS avg_session_duration_events,
  (date_diff('day', CAST(timezone('UTC', first_seen) AS DATE), CAST(timezone('UTC', last_seen) AS DATE)) + 1)::INTEGER
    AS customer_lifetime_days,
  TIMESTAMPTZ '{as_of}' AS profile_generated_at,
  CASE WHEN total_purchases >= 5 AND total_revenue >= 1000 THEN 'High Value'
       WHEN total_purchases >= 2 AND total_revenue >= 100 THEN 'Regular'
       WHEN total_purchases >= 1 THEN 'Occasional'
       WHEN total_views >= 10 AND total_cart_additions >= 1 THEN 'Browser'
       ELSE 'New/Inactive' END AS customer_segment
FROM agg
"""

CUSTOMER_PROFILES_SQL = """
WITH flat AS (
  SELECT user_id, event_type, "timestamp" AS ts, user_session, product.id AS product_id,
         product.category_code AS category_code, product.brand AS brand, product.price AS price, event_id
  FROM event_archive WHERE year = '2024' AND month = '01' AND day = '31' AND user_id IS NOT NULL
),
""" + PROFILE_RULES_SQL.replace("{as_of}", "2024-02-01 00:00:00+00")

NEW_PROFILES_SQL = f"""
WITH {CLEANED_EVENTS_CTE},
flat AS (
  SELECT user_id, event_type, "timestamp" AS ts, user_session, product.id AS product_id,
         product.category_code AS category_code, product.brand AS brand, product.price AS price, event_id
  FROM cleaned WHERE user_id IS NOT NULL
),
""" + PROFILE_RULES_SQL.replace("{as_of}", "2024-02-01 00:00:00+00")

RESEGMENT_STORE_SQL = """
SELECT user_id,
  CASE WHEN total_purchases >= 5 AND total_revenue >= 1000 THEN 'High Value'
       WHEN total_purchases >= 2 AND total_revenue >= 100 THEN 'Regular'
       WHEN total_purchases >= 1 THEN 'Occasional'
       WHEN total_views >= 10 AND total_cart_additions >= 1 THEN 'Browser'
       ELSE 'New/Inactive' END AS customer_segment
FROM profile_store
"""

MESSAGE_DECODE_FAILURES_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT "partition", "offset",
  CASE WHEN NOT is_object THEN 'malformed'
       WHEN user_id IS NULL THEN 'missing_user_id'
       WHEN event_type IS NULL THEN 'missing_event_type'
       WHEN "timestamp" IS NULL THEN 'missing_timestamp'
       WHEN event_type NOT IN ('view', 'cart', 'purchase', 'remove_from_cart') THEN 'unknown_event_type'
       ELSE 'invalid_price' END AS reason,
  CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM decoded WHERE NOT coalesce({KEEP_RULE_SQL}, false)
"""
