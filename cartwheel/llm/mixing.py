"""Mix sources to target weights, evenly all the way through.

The mix is cut into blocks of a few rows. A source with weight w owns a
share w of the blocks, and its k-th block may run from slot floor(k/w) and
must run before slot ceil((k+1)/w) (the windows of proportionate-fair
scheduling). Taking, for each slot, the released block with the earliest
deadline meets every deadline, so after any number of slots each source is
less than one block away from its target. A long mix repeats this schedule
in cycles, so blocks don't grow with it.

Every document is in the mix. A source whose target exceeds its size is
read again from its start (further epochs) as often as the target needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.ranking import random_key, rank_in_groups
from cartwheel.llm.scratch import materialize

SLOTS = 2048  # of one cycle
BLOCK_ROWS = 16  # at most, on average


def _schedule(blocks: Column, slots: Column) -> Column:
    """Owners of the slots in order, from the number of blocks of each source.

    ``slots`` is the sum of ``blocks``. The result is an array of source
    indexes, one per slot.
    """

    def next_slot(state: Column, slot: Column) -> Column:
        def window(n: Column, source: Column) -> Column:
            done = F.get(state["done"], source)
            released = F.floor(done * slots / n) <= slot
            return F.when((done < n) & released, F.struct(F.ceil((done + 1) * slots / n).alias("deadline"),
                                                          source.alias("source")))

        chosen = F.array_min(F.transform(blocks, window))["source"]
        return F.struct(
            F.transform(state["done"], lambda n, source: n + (source == chosen).cast("int")).alias("done"),
            F.array_append(state["order"], chosen).alias("order"))

    start = F.struct(F.transform(blocks, lambda n: F.lit(0)).alias("done"),
                     F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), slots - 1), start, next_slot, lambda state: state["order"])


def mixing_plan(docs: DataFrame, source: str, weights: dict[str, float] | None, smoothing: float,
                max_epochs: float | None, slots: int) -> DataFrame:
    """Per source: its documents, its rows in the mix, its target and reached share, and the slots of its blocks in a cycle.

    Without ``weights``, targets follow document counts to the power of
    ``smoothing``, which lifts small sources. The plan has one row per source
    and is built from their counts alone.
    """
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_documents"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow("_documents", F.lit(smoothing)))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        # 0 stands for the natural share.
        sizes = sizes.withColumn("_weight", F.coalesce(named[F.col("_source").cast("string")].cast("double"), F.lit(0.0)))
    listed = sizes.agg(F.array_sort(F.collect_list(F.struct(
        "_source", F.col("_documents").cast("double").alias("n"), F.col("_weight").alias("w")))).alias("_all"))
    add = lambda value: F.aggregate("_all", F.lit(0.0), lambda total, s: total + value(s))
    natural = add(lambda s: F.when(s["w"] > 0, 0.0).otherwise(s["n"])) / F.col("_count")
    targets = F.transform("_all", lambda s: F.when(s["w"] > 0, s["w"] / F.col("_weights") * (1 - F.col("_natural")))
                          .otherwise(s["n"] / F.col("_count")))
    # The mix is as long as the source that is largest for its target needs to appear once.
    scale = F.array_max(F.zip_with("_all", "_targets", lambda s, target: s["n"] / target))

    def length(s: Column, target: Column) -> Column:
        wanted = target * F.col("_scale")
        return F.round(F.greatest(s["n"], wanted if max_epochs is None else F.least(s["n"] * max_epochs, wanted)))

    rows = F.zip_with("_all", "_targets", length)
    total = F.aggregate("_rows", F.lit(0.0), lambda a, b: a + b)
    blocks = F.transform("_rows", lambda n: F.greatest(F.lit(1), F.round(n * slots / F.col("_total")).cast("int")))
    planned = (
        listed.filter(F.size("_all") > 0).withColumn("_count", add(lambda s: s["n"]))
        .withColumn("_weights", add(lambda s: s["w"])).withColumn("_natural", natural)
        .withColumn("_targets", targets).withColumn("_scale", scale).withColumn("_rows", rows)
        .withColumn("_total", total).withColumn("_blocks", blocks)
        .withColumn("_slot_count", F.aggregate("_blocks", F.lit(0), lambda a, b: a + b))
        .withColumn("_order", _schedule(F.col("_blocks"), F.col("_slot_count")))
        .withColumn("_cycles", F.ceil(F.col("_total") / (F.col("_slot_count") * BLOCK_ROWS)))
    )
    slots_of = lambda i: F.filter(F.transform("_order", lambda owner, slot: F.when(owner == i, slot)),
                                  lambda slot: slot.isNotNull())
    return planned.select(F.posexplode("_all").alias("_i", "_s"), "_rows", "_targets", "_order", "_total", "_cycles").select(
        F.col("_s")["_source"].alias("_source"), F.col("_s")["n"].cast("long").alias("_documents"),
        F.get("_rows", F.col("_i")).cast("long").alias("_length"),
        F.get("_targets", F.col("_i")).alias("_target"), (F.get("_rows", F.col("_i")) / F.col("_total")).alias("_share"),
        "_cycles", F.size("_order").alias("_cycle_slots"), slots_of(F.col("_i")).alias("_slots"))


def mix_sources(docs: DataFrame, source: str = "source", weights: dict[str, float] | None = None,
                smoothing: float = 0.85, max_epochs: float | None = None, slots: int = SLOTS, seed: int = 1) -> DataFrame:
    """Every document with its place in the mix.

    Returns ``doc`` (all columns), ``target_weight``, ``reached_weight``,
    ``epoch`` (from 0), ``slot`` and ``mix_key``; reading by (slot, mix_key)
    gives the mix. ``max_epochs`` limits how often a source is read, which can
    keep its reached share below the target. With ``weights``, sources that
    have none keep their natural share.
    Documents enter their source's blocks in random order. NULL is a source
    like any other, repeated rows are separate documents, and an empty table
    gives an empty mix. The plan's cost grows with sources times slots, so
    sources should number in the hundreds.
    """
    plan = materialize(mixing_plan(docs, source, weights, smoothing, max_epochs, slots), "mixing-plan")
    keyed = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"),
                        random_key(seed, "doc_id", "text").alias("mix_key"), F.col("doc_id").alias("_id"))
    ranked = rank_in_groups(keyed, "source", "mix_key", ["_id"], "_rank").drop("_id")
    planned = ranked.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    last = F.floor((F.col("_length") - 1 - F.col("_rank")) / F.col("_documents")).cast("int")
    placed = planned.withColumn("epoch", F.explode(F.sequence(F.lit(0), last)))
    place = F.col("_rank") + F.col("epoch") * F.col("_documents")
    blocks = F.size("_slots")
    block = F.floor(place * (blocks * F.col("_cycles")) / F.col("_length"))
    slot = F.floor(block / blocks) * F.col("_cycle_slots") + F.get("_slots", (block % blocks).cast("int"))
    return placed.select("doc", F.col("_target").alias("target_weight"), F.col("_share").alias("reached_weight"), "epoch",
                         slot.alias("slot"), "mix_key")


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The mix of ``docs`` (see ``mix_sources`` for the options), laid out so that files in order give it.

    Places are worked out without the texts, which join them once. ``docs``
    must come from stored files, so that rows keep their numbers. NULL texts
    and ids, repeated rows and an empty table are handled as by ``mix_sources``.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    source = options.get("source", "source")
    rows = numbered.select("_row", F.col("_row").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                           F.col(source).alias("source"))
    places = materialize(mix_sources(rows, **{**options, "source": "source"}).select("doc._row", "slot", "mix_key", "epoch"), "places")
    order = [F.col(f"_place.{c}") for c in ("slot", "epoch", "mix_key")]
    return (
        numbered.join(places.select("_row", F.struct("slot", "mix_key", "epoch").alias("_place")), "_row")
        .repartitionByRange(*order).sortWithinPartitions(*order).select(*(F.col(f"`{c}`") for c in docs.columns))
    )
