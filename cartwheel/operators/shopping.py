"""What customers do with products: baskets, open carts, the catalogue, funnels and retention.

All take cleaned events. Repeated messages change none of these results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Products of one basket that meet in one join key; larger baskets are cut into parts.
BASKET_PART = 500


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def basket_items(events: DataFrame) -> DataFrame:
    """Distinct products bought in each session: (user_id, user_session, product_id)."""
    bought = events.filter(_is("purchase") & F.col("product.id").isNotNull() & F.col("user_session").isNotNull())
    return bought.select("user_id", "user_session", F.col("product.id").alias("product_id")).distinct()


def bought_together(items: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of products that share a basket, with the number of those baskets and the lift.

    ``items`` (see ``basket_items``) is read several times and should be
    stored. A basket of more than ``part`` products is cut into parts, and
    each pair of parts is joined on its own, so no task gets all pairs of a
    very large basket.
    """
    basket = ["user_id", "user_session"]
    large = items.groupBy(*basket).agg(F.ceil(F.count("*") / part).cast("int").alias("_parts")).filter("_parts > 1")
    cut = items.join(large, basket, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1))).withColumn(
        "_part", F.pmod(F.hash("product_id"), "_parts"))
    others = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    first = cut.select(*basket, F.col("product_id").alias("product_a"), F.col("_part").alias("_i"), others.alias("_j"))
    second = cut.select(*basket, F.col("product_id").alias("product_b"), others.alias("_i"), F.col("_part").alias("_j"))
    pairs = (
        first.join(second, [*basket, "_i", "_j"]).filter("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    )
    sold = items.groupBy("product_id").agg(F.count("*").alias("_n"))
    all_baskets = items.select(*basket).distinct().agg(F.count("*")).scalar()
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_b")), "product_b")
        .select("product_a", "product_b", "baskets",
                (F.col("baskets").cast("double") * all_baskets / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))
    )


def open_carts(events: DataFrame) -> DataFrame:
    """Products put in a cart and neither removed nor bought at that time or later.

    ``price`` is the highest one of the latest cart events. The maxima are
    combined before the shuffle, whatever order the events came in.
    """
    latest = events.filter(F.col("product.id").isNotNull() & ~_is("view")).groupBy(
        "user_id", F.col("product.id").alias("product_id")
    ).agg(
        F.max(F.when(_is("cart"), F.struct("timestamp", F.col("product.price").alias("price")))).alias("_cart"),
        F.max(F.when(~_is("cart"), F.col("timestamp"))).alias("_left"),
    )
    still_there = F.col("_cart").isNotNull() & (F.col("_left").isNull() | (F.col("_cart.timestamp") > F.col("_left")))
    return latest.filter(still_there).select(
        "user_id", "product_id", F.col("_cart.timestamp").alias("added_at"), F.col("_cart.price").alias("price"))


def product_catalog(events: DataFrame) -> DataFrame:
    """Each product's latest known category, brand and price, and when it was first and last seen.

    ``events`` carry their log ``partition`` and ``offset``, which decide
    between equal times. A category id 'None' and a price of 0 stand for
    missing values in the log, so they are not known ones.
    """
    def latest(field: str, unknown: str | float | None = None) -> Column:
        value = F.col(f"product.{field}")
        known = value.isNotNull() if unknown is None else value.isNotNull() & (value != unknown)
        return F.max_by(value, F.when(known, F.struct("timestamp", "partition", "offset"))).alias(field)

    return events.filter(F.col("product.id").isNotNull()).groupBy(F.col("product.id").alias("product_id")).agg(
        latest("category_id", "None"), latest("category_code"), latest("brand"), latest("price", 0.0),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session, the deepest step reached and the seconds between the first events of each step."""
    times = events.filter(F.col("user_session").isNotNull()).groupBy("user_id", "user_session").agg(
        *[F.min(F.when(_is(step), F.col("timestamp"))).alias(f"_{step}") for step in ("view", "cart", "purchase")])
    deepest = F.coalesce(*[F.when(F.col(f"_{step}").isNotNull(), F.lit(step)) for step in ("purchase", "cart", "view")])

    def seconds(start: str, end: str) -> Column:
        return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)

    return times.select("user_id", "user_session", deepest.alias("deepest_step"),
                        seconds("_view", "_cart").alias("view_to_cart_seconds"),
                        seconds("_cart", "_purchase").alias("cart_to_purchase_seconds"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Customers by week of first activity, and the share of them active in each later week.

    Events are reduced to one row per customer and week before anything
    else, so the windows hold a customer's weeks, not their events.
    """
    week = F.to_date(F.date_trunc("week", "timestamp"))
    active = events.select("user_id", week.alias("_week")).distinct()
    first = F.min("_week").over(Window.partitionBy("user_id"))
    counts = active.select(first.alias("cohort_week"), "_week").groupBy(
        "cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count("*").alias("active_customers"))
    # Everyone is active in the cohort's own week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_rate", F.col("active_customers") / F.col("cohort_size"))


def crawler_accounts(events: DataFrame, times_typical: float = 20.0, purchase_share: float = 0.25) -> DataFrame:
    """Accounts that browse like programs: far more events an active day than customers have, and hardly a purchase.

    An account is listed if its events per active day pass ``times_typical``
    times the median of all accounts while its purchases per event stay below
    ``purchase_share`` of the shop's. Its measures come with it, so that a
    reader can judge. Nobody is listed where all accounts behave alike.
    """
    daily = events.groupBy("user_id", F.to_date("timestamp").alias("_day")).agg(
        F.count("*").alias("_events"), F.count_if(F.col("event_type") == "purchase").alias("_purchases"))
    accounts = daily.groupBy("user_id").agg(
        F.sum("_events").alias("events"), F.count("*").alias("active_days"), F.sum("_purchases").alias("purchases"),
        F.max("_events").alias("busiest_day_events")).withColumn("events_per_day", F.col("events") / F.col("active_days"))
    typical = accounts.agg(F.struct(
        F.percentile_approx("events_per_day", 0.5, F.lit(1000)).alias("pace"), (F.sum("purchases") / F.sum("events")).alias("share"))).scalar()
    return accounts.filter(
        (F.col("events_per_day") > times_typical * typical["pace"])
        & (F.col("purchases") <= purchase_share * typical["share"] * F.col("events")))
