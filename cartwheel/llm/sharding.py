"""A uniform random shuffle into shards of exact size.

Rows lie in partitions. First the number of rows that each partition sends
to each shard is drawn: this communication matrix follows the multivariate
hypergeometric law that a uniform shuffle has, with exact row and column
sums. Each partition then orders its rows at random and deals them out by
its row of the matrix, and every shard orders what it received at random
again. No task needs to see more than one partition or a slice of a shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.ranking import random_key, rank_in_groups
from cartwheel.llm.scratch import materialize


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hypergeometric(drawn: Column, marked: Column, total: Column, uniform: Column) -> Column:
    """Marked items among ``drawn`` of ``total`` items, by inversion.

    Probabilities follow from their ratio at neighbouring values, over eight
    standard deviations around the mean; what lies outside is below 1e-14.
    """
    mean = drawn * marked / total
    width = 8 * F.sqrt(mean * (1 - marked / total) * (total - drawn) / F.greatest(total - 1, F.lit(1))) + 1
    span = F.struct(
        F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - width)).cast("long").alias("low"),
        F.least(drawn, marked, F.ceil(mean + width)).cast("long").alias("high"),
        drawn.alias("n"), marked.alias("k"), total.alias("all"), uniform.alias("u"))

    def ratio(s: Column, x: Column) -> Column:
        return (s["k"] - x) * (s["n"] - x) / ((x + 1) * (s["all"] - s["k"] - s["n"] + x + 1))

    def draw(s: Column) -> Column:
        values = F.sequence(s["low"], s["high"])
        mass = F.aggregate(
            values, F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")),
            lambda a, x: F.struct((a["p"] * F.when(x < s["high"], ratio(s, x)).otherwise(0.0)).alias("p"),
                                  (a["sum"] + a["p"]).alias("sum")), lambda a: a["sum"])
        return F.aggregate(
            values, F.struct(F.lit(1.0).alias("p"), (s["u"] * mass).alias("left"), s["low"].alias("value")),
            lambda a, x: F.struct(
                (a["p"] * F.when(x < s["high"], ratio(s, x)).otherwise(0.0)).alias("p"),
                (a["left"] - a["p"]).alias("left"),
                F.when(a["left"] > 0, x).otherwise(a["value"]).alias("value")), lambda a: a["value"])

    return _let(span, draw)


def communication_matrix(partitions: DataFrame, shards: int, seed: int) -> DataFrame:
    """Per partition, the shards' running row counts (``_cuts``).

    ``partitions`` has one row per partition with its number of rows. Shard
    sizes differ by at most one row. Partitions draw one after another from
    what the shards still have free, which is a walk over counts only.
    """
    listed = partitions.agg(F.array_sort(F.collect_list(F.struct("_part", "_rows"))).alias("_all"))
    rows = F.aggregate("_all", F.lit(0).cast("long"), lambda a, p: a + p["_rows"])
    free = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                       lambda s: F.floor((F.col("_total") + s) / shards).cast("long"))

    def send(state: Column, part: Column) -> Column:
        def to_shard(a: Column, shard: Column) -> Column:
            here = F.get(state["free"], shard)
            uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), part["_part"], shard), 11) / F.lit(2.0 ** 53)
            count = F.when(a["left"] == 0, F.lit(0).cast("long")).otherwise(
                _hypergeometric(a["left"], here, a["open"], uniform))
            return _let(count, lambda n: F.struct(
                (a["left"] - n).alias("left"), (a["open"] - here).alias("open"),
                F.array_append(a["sent"], n).alias("sent")))

        open_rows = F.aggregate(state["free"], F.lit(0).cast("long"), lambda a, n: a + n)
        sent = F.aggregate(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            F.struct(part["_rows"].alias("left"), open_rows.alias("open"), F.array().cast("array<bigint>").alias("sent")),
            to_shard, lambda a: a["sent"])
        return _let(sent, lambda n: F.struct(
            F.zip_with(state["free"], n, lambda a, b: a - b).alias("free"),
            F.array_append(state["matrix"], F.struct(part["_part"].alias("_part"), n.alias("_sent"))).alias("matrix")))

    start = F.struct(F.col("_free").alias("free"),
                     F.array().cast("array<struct<_part:bigint,_sent:array<bigint>>>").alias("matrix"))
    matrix = (
        listed.withColumn("_total", rows).withColumn("_free", free)
        .select(F.inline(F.aggregate("_all", start, send, lambda a: a["matrix"])))
    )
    running = F.transform("_sent", lambda n, i: F.aggregate(F.slice("_sent", F.lit(1), i + 1), F.lit(0).cast("long"),
                                                            lambda a, b: a + b))
    return matrix.select(F.col("_part").alias("_from"), running.alias("_cuts"))


def shuffle_to_shards(docs: DataFrame, shards: int = 8, rows_per_partition: int = 250_000, seed: int = 1) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, both uniformly random.

    ``doc`` holds the row's own columns. Slots run from 0 without gaps and
    shard sizes differ by at most one. The same rows always get the same
    places. Repeated rows are separate rows; NULL ids and texts are allowed;
    an empty table gives an empty result.
    """
    keyed = docs.select(F.struct("*").alias("doc"), random_key(seed, "doc_id", "text").alias("_first"),
                        random_key(seed + 1, "doc_id", "text").alias("_second"), F.col("doc_id").alias("_id"))
    partitions = min(4096, max(16, docs.count() // rows_per_partition))
    keyed = keyed.withColumn("_part", F.pmod(random_key(seed + 2, "_first"), F.lit(partitions)))
    sizes = keyed.groupBy("_part").agg(F.count("*").alias("_rows"))
    matrix = materialize(communication_matrix(sizes, shards, seed), "communication-matrix")
    local = Window.partitionBy("_part").orderBy("_first", "_id")
    dealt = (
        keyed.withColumn("_number", F.row_number().over(local))
        .join(matrix, F.col("_part") == F.col("_from"))
        .withColumn("shard", F.size(F.filter("_cuts", lambda cut: cut < F.col("_number"))))
        .select("doc", "shard", "_second", "_id")
    )
    return rank_in_groups(materialize(dealt, "dealt-rows"), "shard", "_second", ["_id"], "slot").drop("_second", "_id")


def deal_to_shards(docs: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """Documents with their random ``shard``, and their ``slot`` there in the order that ``docs`` has.

    Every shard is a random sample of the whole in its order, so a mix stays
    mixed along each shard, and copies stay as far apart as they were. Slots
    run from 0 without gaps and shard sizes differ by at most one. ``docs``
    must come from stored files, so that rows keep their numbers; the texts are
    moved once at most. Repeated rows, NULLs and an empty table are allowed;
    columns named ``shard`` and ``slot`` are replaced.
    """
    numbered = docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id())
    rows = numbered.select("_row", F.col("_row").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    dealt = materialize(shuffle_to_shards(rows, shards, seed=seed).select("doc._row", "shard"), "shards")
    # The row's place in the whole, stretched over all 64-bit integers.
    last = dealt.agg(F.max("_row")).first()[0] or 0
    place = (F.col("_row") / F.lit(float(last + 1)) * F.lit(2.0**64) - F.lit(2.0**63)).cast("bigint")
    slots = rank_in_groups(dealt.withColumn("_place", place), "shard", "_place", ["_row"], "slot")
    return numbered.join(slots.select("_row", "shard", "slot"), "_row").drop("_row")
