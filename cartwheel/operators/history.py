"""Histories from repeated full copies: the archive's daily snapshots and the store's versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.common import money_sum


def event_history(archive: DataFrame) -> DataFrame:
    """Every event once for all run dates that hold it.

    Equal rows of one run date are separate events, so an event has as many
    rows as on the date that holds it most often.
    """
    daily = archive.groupBy(*schemas.EVENT_FIELDS, *schemas.ARCHIVE_PARTITIONS).agg(F.count("*").alias("_copies"))
    most = daily.groupBy(*schemas.EVENT_FIELDS).agg(F.max("_copies").alias("_copies"))
    return most.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).select(*schemas.EVENT_FIELDS)


def runs_of(versions: DataFrame) -> DataFrame:
    """The runs in ``versions`` with their number, the next run and the one before: one row per run."""
    order = Window.orderBy("run_at")
    return versions.select("run_at").distinct().select(
        "run_at", F.row_number().over(order).alias("run"), F.lead("run_at").over(order).alias("next_run"),
        F.lag("run_at").over(order).alias("previous_run"))


def segment_transitions(versions: DataFrame) -> DataFrame:
    """Customers that each run moved from one segment to another, into the store or out of it.

    Each stored row speaks for its own run and, as the old state, for the
    next one. One grouping by customer and run then shows both sides, without
    a join of versions.
    """
    stored = versions.select("run_at", "user_id", "customer_segment").join(runs_of(versions), "run_at")
    side = lambda run, old, new: F.struct(run.alias("run_at"), old.alias("old"), new.alias("new"))
    none = F.lit(None).cast("string")
    new = F.when(F.col("previous_run").isNotNull(), side(F.col("run_at"), none, F.col("customer_segment")))
    old = F.when(F.col("next_run").isNotNull(), side(F.col("next_run"), F.col("customer_segment"), none))
    sides = stored.select("user_id", F.explode(F.array(new, old)).alias("_side")).filter("_side IS NOT NULL")
    moved = sides.groupBy("user_id", F.col("_side.run_at").alias("run_at")).agg(
        F.max("_side.old").alias("old_segment"), F.max("_side.new").alias("new_segment"))
    return moved.filter(~F.col("old_segment").eqNullSafe(F.col("new_segment"))).groupBy(
        "run_at", "old_segment", "new_segment").agg(F.count("*").alias("customers"))


def profile_history(versions: DataFrame) -> DataFrame:
    """Each state of a customer's profile once, with the runs from which and until which it was stored.

    ``valid_to`` is NULL for states that the newest version still holds. The
    windows hold one customer's versions.
    """
    runs = runs_of(versions)
    state = F.struct(*schemas.PROFILE_FIELDS)
    stored = versions.withColumn("_state", state).select("user_id", "run_at", "_state").join(runs, "run_at")
    order = Window.partitionBy("user_id").orderBy("run")

    def before(column: str) -> Column:
        return F.lag(column).over(order)

    same = F.coalesce((before("run") == F.col("run") - 1) & before("_state").eqNullSafe(F.col("_state")), F.lit(False))
    periods = stored.withColumn("_starts", (~same).cast("int")).withColumn("_period", F.sum("_starts").over(order))
    return periods.groupBy("user_id", "_period").agg(
        F.min("run_at").alias("valid_from"), F.max_by("next_run", "run").alias("valid_to"),
        F.min_by("_state", "run").alias("_state"),
    ).select("user_id", "valid_from", "valid_to", *[F.col(f"_state.{c}") for c in schemas.PROFILE_FIELDS if c != "user_id"])


def segment_performance(versions: DataFrame, events: DataFrame) -> DataFrame:
    """What each segment's customers bought while a version of the store was in force.

    A purchase counts for the newest run at or before it, and there for the
    customer's stored segment (NULL if that version lacks the customer).
    Purchases before the first run are left out. Purchases are summed per
    customer before they meet the store, so busy customers weigh no more than others.
    """
    runs = versions.agg(F.collect_set("run_at")).scalar()
    in_force = F.array_max(F.filter("_runs", lambda run: run <= F.col("timestamp")))
    bought = events.filter("event_type = 'purchase'").withColumn("_runs", runs).select(in_force.alias("run_at"), "user_id", "product.price").filter(
        "run_at IS NOT NULL").groupBy("run_at", "user_id").agg(F.count("*").alias("_purchases"), money_sum(F.col("price")).alias("_revenue"))
    stored = versions.select("run_at", "user_id", "customer_segment").distinct().withColumn(
        "_stored", F.when(F.col("customer_segment").isNotNull(), 1))
    return stored.join(bought, ["run_at", "user_id"], "full").groupBy("run_at", "customer_segment").agg(
        F.count("_stored").alias("customers"), F.count("_purchases").alias("buyers"),
        F.coalesce(F.sum("_purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(money_sum(F.col("_revenue")), F.lit(0.0)).alias("revenue"),
    ).filter("customers > 0 OR purchases > 0")
