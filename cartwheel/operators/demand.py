"""Daily demand per product, forecast from its purchase history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.common import to_datetime

HISTORY_DAYS = 28
HORIZON_DAYS = 7


def demand_forecast(events: DataFrame, cutoff: datetime | str, history_days: int = HISTORY_DAYS,
                    horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Expected purchases of every product on each day from ``cutoff`` (a UTC midnight) on.

    ``events`` are cleaned events with their append time as ``appended_at``;
    only those appended before the cutoff count. A product's mean purchases a
    day over the last weeks are shrunk towards the mean of all products, as
    most sell too rarely to say much about themselves; how much follows from
    how far products differ beyond chance. All products share the pattern of
    the week. The purchases are counted per product and day first, so a best
    seller is no larger than any other product from there on.
    """
    start = F.lit(to_datetime(cutoff))
    first_day = F.to_date(start)
    sold = events.filter((F.col("event_type") == "purchase") & (F.col("appended_at") < start)).select(
        F.col("product.id").alias("product_id"), F.to_date("timestamp").alias("day")).filter("product_id IS NOT NULL")
    recent = F.col("day").between(F.date_sub(first_day, history_days), F.date_sub(first_day, 1))
    daily = sold.groupBy("product_id", "day").agg(F.count("*").alias("n")).withColumn("n", F.when(recent, F.col("n")).otherwise(0))
    products = daily.groupBy("product_id").agg(F.sum("n").alias("n"))
    days = daily.filter("n > 0").groupBy("day").agg(F.sum("n").alias("n"))
    weekdays = days.groupBy(F.weekday("day").alias("weekday")).agg(F.avg("n").alias("n"))

    # Purchases of one product over d days vary by their mean, and by d² times the variance between products.
    spread = products.agg(F.struct(F.avg("n").alias("mean"), F.var_pop("n").alias("variance"))).scalar()
    observed = F.greatest(days.agg(F.count("*")).scalar(), F.lit(1))
    prior_days = spread["mean"] * observed / F.greatest(spread["variance"] - spread["mean"], F.lit(1e-6))
    average = F.when(spread["mean"] > 0, spread["mean"] / observed).otherwise(0.0)
    rate = (F.col("n") + prior_days * average) / (observed + prior_days)

    dates = products.select("product_id", rate.alias("rate"), F.explode(
        F.sequence(first_day, F.date_add(first_day, horizon_days - 1))).alias("forecast_date"))
    typical = weekdays.agg(F.avg("n")).scalar()
    pattern = weekdays.select("weekday", (F.col("n") / typical).alias("factor"))
    return dates.join(pattern, F.weekday("forecast_date") == pattern["weekday"], "left").select(
        "product_id", "forecast_date", (F.col("rate") * F.coalesce("factor", F.lit(1.0))).alias("expected_purchases"))
