"""Product recommendations from what customers view, put in their carts and buy.

Views, carts and purchases say how much a customer is interested in a
product, without a rating. Alternating least squares for such implicit
feedback (Spark MLlib) gives customers and products a few shared factors;
customers are then offered the products that fit theirs best. Factors are
computed by blocks of customers and products, and only the best products of
each customer are ever put out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How much one event of a type says about interest, compared with a view.
EVENT_WEIGHTS = {"view": 1.0, "cart": 4.0, "purchase": 8.0}
RECOMMENDATIONS = 10


def interest(events: DataFrame) -> DataFrame:
    """(user_id, product_id, weight) from cleaned events; weights grow slower than the number of events."""
    weight = F.coalesce(*[F.when(F.col("event_type") == kind, F.lit(w)) for kind, w in EVENT_WEIGHTS.items()])
    return (
        events.filter(F.col("event_type").isin(*EVENT_WEIGHTS) & F.col("product.id").isNotNull())
        .groupBy("user_id", F.col("product.id").alias("product_id")).agg(F.log1p(F.sum(weight)).alias("weight"))
    )


def numbered(values: DataFrame, number: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Distinct rows with an integer from 0, without a sort or a pass through one task.

    Spark's own growing ids are unique but far apart; they are moved together
    by the number of rows in the partitions before.
    """
    wide = store(values.distinct().withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = wide.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit(2**33 - 1))
    return wide.join(offsets, part == F.col("_part")).select(*values.columns, place.cast("int").alias(number))


def recommend_products(interest: DataFrame, store: Callable[[DataFrame], DataFrame], count: int = RECOMMENDATIONS,
                       rank: int = 8, iterations: int = 10, regularization: float = 1.0, alpha: float = 1.0,
                       seed: int = 7) -> DataFrame:
    """(user_id, rank, product_id, score) with up to ``count`` products per customer, best first.

    ``interest`` comes from stored rows. ``store`` writes intermediate rows
    and reads them back, so that numbers stay the same however often they are
    read. Products that a customer knows can be among the recommendations.
    """
    users = store(numbered(interest.select("user_id"), "_user", store))
    products = store(numbered(interest.select("product_id"), "_product", store))
    ratings = interest.join(users, "user_id").join(products, "product_id").select(
        "_user", "_product", F.col("weight").cast("float").alias("weight"))
    if ratings.isEmpty():
        return interest.select("user_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    model = ALS(userCol="_user", itemCol="_product", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=iterations,
                regParam=regularization, alpha=alpha, seed=seed).fit(ratings)
    best = model.recommendForAllUsers(count).select("_user", F.posexplode("recommendations").alias("_place", "_best"))
    return (
        best.select("_user", (F.col("_place") + 1).alias("rank"), F.col("_best._product").alias("_product"),
                    F.col("_best.rating").cast("double").alias("score"))
        .join(users, "_user").join(products, "_product").select("user_id", "rank", "product_id", "score")
    )
