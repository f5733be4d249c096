"""Streaming customer profiles, exact and incremental.

State is split so that no state row grows with a user's history:

* distinct (user, kind, value) pairs - sessions, products, categories,
  brands - pass ``dropDuplicates``, whose state is keyed by the pair and so
  spread over all tasks; only a pair's first appearance flows on;
* per-event rows and first appearances of pairs meet in one
  ``groupBy("user_id")`` whose buffers are fixed-size counters, decimal
  sums, minima and maxima.

Late events always count (no watermark) and nothing expires, as lifetime
profiles require. Each micro-batch emits the users it changed; they are
turned into full profiles and upserted into the store by ``user_id``, so
replaying a batch changes nothing. A batch writes its changed users only,
whatever the size of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import clean, profiles
from cartwheel.operators.common import money_sum
from cartwheel.sinks.profile_store import ProfileStore
from cartwheel.streaming import decoded_once, start

# Distinct-count kinds and the flat column each one counts.
DISTINCT_KINDS = [
    ("session", "user_session", "total_sessions"),
    ("product", "product_id", "unique_products_viewed"),
    ("category", "category_code", "unique_categories"),
    ("brand", "brand", "unique_brands"),
]
EVENT = "event"


def _rows_for_state(flat: DataFrame) -> DataFrame:
    """Per-event rows plus the first appearance of each (user, kind, value).

    Both come from the same decoded events: the pairs are exploded from
    every event at once, then de-duplicated against the state.
    """
    flat = decoded_once(flat)

    def carry(name: str, dtype: str, is_event: bool) -> Column:
        return F.col(name) if is_event else F.lit(None).cast(dtype).alias(name)

    carried = [("event_type", "string"), ("timestamp", "timestamp"), ("event_id", "string"),
               ("category_code", "string"), ("brand", "string"), ("price", "double")]
    events = flat.select(
        "user_id", F.lit(EVENT).alias("_kind"), F.lit(None).cast("string").alias("_value"),
        *[carry(name, dtype, True) for name, dtype in carried],
    )
    pairs = flat.select(
        "user_id",
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("_kind"), F.col(column).cast("string").alias("_value"))
            for kind, column, _ in DISTINCT_KINDS
        ])).alias("_pair"),
    ).select("user_id", "_pair._kind", "_pair._value").filter(F.col("_value").isNotNull())
    first_pairs = pairs.dropDuplicates(["user_id", "_kind", "_value"]).select(
        "user_id", "_kind", "_value", *[carry(name, dtype, False) for name, dtype in carried]
    )
    return events.unionByName(first_pairs)


def profile_state(flat: DataFrame) -> DataFrame:
    """Running per-user aggregates in the layout ``derive_profiles`` reads."""
    rows = _rows_for_state(flat)
    is_event = F.col("_kind") == EVENT

    def of_type(t: str) -> Column:
        return is_event & (F.col("event_type") == t)

    purchase_price = F.when(of_type("purchase"), F.col("price"))
    order = F.when(is_event, F.struct("timestamp", "event_id", "category_code"))
    brand_order = F.when(is_event, F.struct("timestamp", "event_id", "brand"))
    return rows.groupBy("user_id").agg(
        F.count_if(is_event).alias("total_events"),
        *[F.count_if(F.col("_kind") == kind).alias(out) for kind, _, out in DISTINCT_KINDS],
        F.count_if(of_type("view")).alias("total_views"),
        F.count_if(of_type("cart")).alias("total_cart_additions"),
        F.count_if(of_type("purchase")).alias("total_purchases"),
        F.count_if(of_type("remove_from_cart")).alias("total_cart_removals"),
        money_sum(purchase_price).alias("_priced_sum"),
        F.count(purchase_price).alias("_priced"),
        F.max(purchase_price).alias("max_purchase_value"),
        F.min(purchase_price).alias("min_purchase_value"),
        F.min(F.when(is_event, F.col("timestamp"))).alias("first_seen"),
        F.max(F.when(is_event, F.col("timestamp"))).alias("last_seen"),
        F.min_by(F.col("category_code"), order).alias("most_viewed_category"),
        F.min_by(F.col("brand"), brand_order).alias("most_viewed_brand"),
    )


def stream_profiles(spark: SparkSession, log_stream: DataFrame, store: ProfileStore, checkpoint: str,
                    name: str = "profiles", available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
    """Keep ``store`` current from a stream of log rows.

    Reports over the store, such as ``reports.segment_distribution``, are
    current whenever they are run.
    """
    flat = clean.flatten_events(clean.clean_events(log_stream))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        store.upsert(spark, profiles.derive_profiles(changed, as_of=None), write_id=f"{name}-{batch_id}")

    writer = profile_state(flat).writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, available_now, interval, name)
