"""Approximate analytics with bounded error.

* Distinct users per day: HyperLogLog++ sketches. There are few groups
  with large cardinalities, which is where a fixed-size sketch pays off.
* Distinct values per user: there are many groups, most with few values,
  so a dense sketch per user (about 13 KB at 1% error) would outweigh the
  data. Instead each value is replaced by its 64-bit hash and the distinct
  hashes are counted: the aggregate over (user, hash) pairs is spread over
  tasks by hash (a crawler-sized user is no problem), spills instead of
  holding sets, and shuffles fixed-width keys. Its only error is hash
  collisions, about n^2 / 2^65 for n values of one user. A HyperLogLog++
  variant is kept as ``method="sketch"``.
* Quantiles: Greenwald-Khanna summaries whose size depends on the
  requested accuracy only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation requested from HyperLogLog++; 5% bounds are
# then about five standard deviations wide.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most n / accuracy, a tenth of
# the 1% rank error the quantiles promise; the summary per group stays small.
QUANTILE_ACCURACY = 1_000
QUANTILES = [0.5, 0.9, 0.99]


def _approx_distinct(c: Column) -> Column:
    return F.approx_count_distinct(c, DISTINCT_RSD).cast("double")


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users and exact events per UTC event day."""
    return events.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        _approx_distinct(F.col("user_id")).alias("approx_users"),
        F.count(F.lit(1)).alias("events"),
    )


def _hashed_distinct(c: Column) -> Column:
    return F.count_distinct(F.when(c.isNotNull(), F.xxhash64(c))).cast("double")


def approx_profile_distinct_counts(events: DataFrame, method: str = "hash") -> DataFrame:
    """Estimated distinct sessions, products, categories and brands per user.

    ``method="hash"`` counts distinct 64-bit value hashes; ``"sketch"`` uses
    HyperLogLog++ at the module's relative standard deviation.
    """
    if method not in ("hash", "sketch"):
        raise ValueError(f"method must be 'hash' or 'sketch', not {method!r}")
    estimate = _hashed_distinct if method == "hash" else _approx_distinct
    return events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        estimate(F.col("user_session")).alias("approx_sessions"),
        estimate(F.col("product.id")).alias("approx_products"),
        estimate(F.col("product.category_code")).alias("approx_categories"),
        estimate(F.col("product.brand")).alias("approx_brands"),
    )


def approx_purchase_value_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile purchase price per category code."""
    priced = events.filter(
        (F.col("event_type") == "purchase")
        & F.col("product.price").isNotNull()
        & F.col("product.category_code").isNotNull()
    )
    per_category = priced.groupBy(F.col("product.category_code").alias("category_code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("product.price"), QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return per_category.select(
        "category_code", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_products(events: DataFrame, n: int = 20) -> DataFrame:
    """The most viewed products with their view counts.

    Counting views per product is a map-side combined aggregate whose output
    has one row per product, so the counts are exact at the cost of one
    shuffle of per-product partial counts; exact counts are within any
    stated error. The top n are then taken per task and merged.
    """
    views = (
        events.filter((F.col("event_type") == "view") & F.col("product.id").isNotNull())
        .groupBy(F.col("product.id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("approx_views"))
    )
    return views.orderBy(F.col("approx_views").desc(), F.col("product_id").asc()).limit(n)
