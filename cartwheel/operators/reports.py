"""Reports over cleaned events and profiles.

Every report is one aggregate. Distinct counts use Spark's own
distinct-aggregate rewrite (aggregate over (key, value) pairs first), so a
hot key such as one popular brand or the crawler account is spread over
many tasks by its values, and plain counts and sums are combined map-side
before any shuffle. Percentages over all rows divide by a scalar subquery
instead of a global window, so no step moves all rows into one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.common import money_sum, percent
from cartwheel.operators.profiles import segment_column


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _price() -> Column:
    return F.col("product.price")


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Cleaned events per event type."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def share_by(df: DataFrame, key: str, places: int = 1) -> DataFrame:
    """Rows per value of ``key`` with the total and a rounded percentage."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())  # over the few counted values
    return counts.select(
        key, "customers", total.alias("total_customers"),
        percent(F.col("customers"), total, places).alias("pct"),
    )


def segment_distribution(profiles: DataFrame) -> DataFrame:
    """Customers per segment with the total and percentage (1 place)."""
    return share_by(profiles, "customer_segment")


def revenue_summary(profiles: DataFrame) -> DataFrame:
    """Total revenue, mean revenue per customer and mean conversion, 2 places."""
    return profiles.agg(
        F.round(F.sum(F.col("total_revenue").cast("decimal(38,6)")).cast("double"), 2).alias("total_revenue"),
        F.round(F.avg("total_revenue"), 2).alias("avg_revenue"),
        F.round(F.avg("conversion_rate") * 100.0, 2).alias("avg_conversion_pct"),
    )


def _purchases_by(events: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        events.filter(_is("purchase") & key.isNotNull())
        .groupBy(key.alias(name))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(money_sum(_price()), F.lit(0.0)).alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def brand_revenue(events: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per brand (exact text)."""
    return _purchases_by(events, F.col("product.brand"), "brand")


def category_revenue(events: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per category code."""
    return _purchases_by(events, F.col("product.category_code"), "category_code")


def product_event_counts(events: DataFrame) -> DataFrame:
    """Views, carts, removals, purchases and distinct users per product."""
    return (
        events.filter(F.col("product.id").isNotNull())
        .groupBy(F.col("product.id").alias("product_id"))
        .agg(
            F.count_if(_is("view")).alias("views"),
            F.count_if(_is("cart")).alias("carts"),
            F.count_if(_is("remove_from_cart")).alias("removals"),
            F.count_if(_is("purchase")).alias("purchases"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users, events and distinct purchasers per UTC event day."""
    return events.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(_is("purchase"), F.col("user_id"))).alias("purchasers"),
    )


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Events per UTC hour of event time and event type."""
    return events.groupBy(
        F.date_trunc("hour", "timestamp").alias("hour_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"))


def top_by(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-task top-n merged once, so
    only n rows per task cross the network; the rank window then runs over
    those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_customers_by_revenue(profiles: DataFrame, n: int = 100) -> DataFrame:
    """Customers with the highest positive revenue, ties by user id."""
    return top_by(
        profiles.filter(F.col("total_revenue") > 0),
        n,
        [F.col("total_revenue").desc(), F.col("user_id").asc()],
        ["user_id", "total_revenue", "total_purchases"],
    )


def top_products_by_purchases(events: DataFrame, n: int = 20) -> DataFrame:
    """Most purchased products with revenue, ties by product id."""
    per_product = (
        events.filter(_is("purchase") & F.col("product.id").isNotNull())
        .groupBy(F.col("product.id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(money_sum(_price()), F.lit(0.0)).alias("revenue"))
    )
    return top_by(per_product, n, [F.col("purchases").desc(), F.col("product_id").asc()],
                  ["product_id", "purchases", "revenue"])


def duplicate_event_ids(events_with_value: DataFrame) -> DataFrame:
    """Event ids on two or more cleaned events, with distinct types and values.

    ``distinct_values`` = 1 means pure retries of one message. Nothing is
    removed from the events themselves.
    """
    return (
        events_with_value.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("event_type").alias("distinct_types"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
        )
        .filter(F.col("rows") >= 2)
    )


def late_event_report(events_with_log: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per event day: events appended more than ``threshold`` after they
    happened, and the worst delay in whole seconds."""
    limit_micros = int(threshold.total_seconds() * 1_000_000)
    delay = F.unix_micros("appended_at") - F.unix_micros("timestamp")
    return (
        events_with_log.withColumn("_delay", delay)
        .filter(F.col("_delay") > F.lit(limit_micros))
        .groupBy(F.to_date("timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("late_events"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def category_conversion(events: DataFrame) -> DataFrame:
    """Views, purchases and purchases per view for each category code."""
    return (
        events.filter(F.col("product.category_code").isNotNull())
        .groupBy(F.col("product.category_code").alias("category_code"))
        .agg(F.count_if(_is("view")).alias("views"), F.count_if(_is("purchase")).alias("purchases"))
        .withColumn("conversion_rate",
                    F.coalesce(F.try_divide(F.col("purchases"), F.col("views")), F.lit(0.0)))
    )


def archive_daily_event_counts(archive: DataFrame) -> DataFrame:
    """Events and distinct users per archived run date and event type."""
    run_date = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return archive.groupBy(run_date.alias("run_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Size, time span, purchases, revenue and products of each session."""
    purchase_price = F.when(_is("purchase"), _price())
    return (
        events.filter(F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_if(_is("purchase")).alias("purchases"),
            F.coalesce(money_sum(purchase_price), F.lit(0.0)).alias("revenue"),
            F.count_distinct(F.col("product.id")).alias("products"),
        )
    )


def segment_changes(new_profiles: DataFrame, store: DataFrame) -> DataFrame:
    """Users whose new profile changes their stored segment or who are new."""
    stored = store.select("user_id", F.col("customer_segment").alias("old_segment"))
    return (
        new_profiles.select("user_id", F.col("customer_segment").alias("new_segment"))
        .join(stored, "user_id", "left")
        .filter(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
        .select("user_id", "old_segment", "new_segment")
    )


def daily_conversion_funnel(events: DataFrame) -> DataFrame:
    """Per UTC event day: distinct users who viewed, added to cart and
    purchased, with view-to-cart and cart-to-purchase rates (0.0 on zero
    denominators). A user counts at every step they reached that day."""
    def users_with(kind: str) -> Column:
        return F.count_distinct(F.when(_is(kind), F.col("user_id")))

    return (
        events.groupBy(F.to_date("timestamp").alias("event_date"))
        .agg(users_with("view").alias("viewers"), users_with("cart").alias("cart_adders"),
             users_with("purchase").alias("buyers"))
        .withColumn("view_to_cart", F.coalesce(F.try_divide(F.col("cart_adders"), F.col("viewers")), F.lit(0.0)))
        .withColumn("cart_to_purchase", F.coalesce(F.try_divide(F.col("buyers"), F.col("cart_adders")), F.lit(0.0)))
    )


def store_segment_drift(store: DataFrame) -> DataFrame:
    """Stored segment against the segment the current rules give each stored
    row, with the number of customers per pair."""
    recomputed = segment_column(F.col("total_purchases"), F.col("total_revenue"),
                                F.col("total_views"), F.col("total_cart_additions"))
    return (
        store.groupBy(F.col("customer_segment").alias("stored_segment"), recomputed.alias("rule_segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("matches", F.col("stored_segment").eqNullSafe(F.col("rule_segment")))
    )
