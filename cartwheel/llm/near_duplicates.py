"""Groups of near-duplicate documents by weighted MinHash.

A text is the multiset of its five-word shingles. Two texts are linked when
their multisets overlap (weighted Jaccard) by at least 0.8; a group is what
links connect.

1. Texts that are equal are one text from here on.
2. BagMinHash gives each text a signature whose components agree between two
   texts with probability equal to their overlap. Bands of components put
   similar texts into common buckets.
3. Members with too many shingles that no other text has can't be similar to any
   and leave. The one with the fewest is the hub of its bucket, which all others
   are compared with: first by one bit per signature component, which rules out
   chance meetings, then by their full shingle multisets.
4. Buckets whose members are not all connected yet go on with random hubs, 64
   times as many each time, until every pair in a bucket is connected, compared
   or ruled out. Bitmaps of the shingles bound the difference of two texts from
   below, so that hardly any pair but similar ones leaves the join, and a pair
   that meets in many buckets leaves it once. Large groups so cost about one
   comparison of texts per member, and no link inside a bucket is lost; the
   cheap bounds are checked for all pairs of such a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.ranking import rank_in_groups
from cartwheel.llm.scratch import Scratch, materialize
from cartwheel.llm.word_arrays import Words, mix, slices, words_of

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 4
SIMILARITY = 0.8
#: Texts with overlap J differ in (1 - J) / 2 of the bits: at J = 0.8 in 8 of 80 on average, and in more than 22 once in a million pairs.
MAX_DIFFERENT_BITS = 22
#: Slack for rounding where counts are compared with multiples of the similarity.
ROUNDING = 1e-6
#: Bits per shingle in a text's bitmap, at least.
BITMAP_BITS = 4
#: Bits per digest in the bitmap that finds texts by digest, and its largest size. One other text in so many passes it.
FILTER_BITS, MAX_FILTER_BITS = 32, 2**27


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (48-bit hashes) per text in order, their texts and how often each occurs."""
    hashes, at = words.windows(SHINGLE_WORDS, short=True)
    owner = words.owner[at]
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    key = key[starts]
    return key & np.uint64(2**48 - 1), (key >> np.uint64(48)).astype(np.int64), np.diff(np.append(starts, len(hashes)))


def bag_minhash(hashes: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of weighted sets, one row of ``size`` numbers per text.

    Each element owns one Poisson process per weight level: points in time,
    each falling on a random component. An element of weight w brings the
    points of its first w levels, and every component keeps its earliest
    point. Levels are held in dyadic blocks (1, 1, 2, 4, ...) whose points are
    assigned to a level when drawn; those above the weight do not count. A
    process ends once its time is later than all components of its text.
    """
    signature = np.full((texts, size), np.inf)
    blocks = []
    start = 0
    while (has := np.flatnonzero(weight > start)).size:
        width = max(start, 1)
        blocks.append((mix(hashes[has] + np.uint64(start + 1)), owner[has], weight[has] - start,
                       np.full(has.size, width)))
        start += width
    if not blocks:
        return signature
    seed, text, covered, width = (np.concatenate(x) for x in zip(*blocks))
    time = np.zeros(len(seed))
    flat = signature.reshape(-1)
    step = np.uint64(0x9E3779B97F4A7C15)
    drawn = 0
    while seed.size:
        # The last processes belong to short texts and need many points each: draw those together.
        ahead = max(1, 16384 // len(seed))
        numbers = np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64)[:, None]
        drawn += ahead
        point = mix(seed + numbers * step)
        waits = np.log(((point >> np.uint64(11)) + 0.5) * 2.0**-53) / -width
        waits[0] += time
        times = np.cumsum(waits, axis=0)
        spot = mix(point)
        place = (((spot >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64) + text * size
        if wide := width.max() > 1:
            counts = (spot & np.uint64(2**32 - 1)).astype(np.int64) % width < covered
            np.minimum.at(flat, place[counts], times[counts])
        else:
            np.minimum.at(flat, place.reshape(-1), times.reshape(-1))
        time = times[-1]
        active = np.flatnonzero(time < signature.max(axis=1)[text])
        seed, text, width, time = seed[active], text[active], width[active], time[active]
        if wide:
            covered = covered[active]
    return signature


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = words_of(batch.column("text"), single=True)
        hashes, owner, weight = _shingles(words)
        signature = bag_minhash(hashes, owner, weight, batch.num_rows, BANDS * BAND_ROWS)
        bits = signature.view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
        keys = mix((mix(bits) * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
        known = np.diff(words.first) > 0
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(known * BANDS)).astype(np.int32), keys[known].reshape(-1))
        single = (mix(bits) & np.uint64(1)).reshape(-1, 2, BANDS * BAND_ROWS // 2)
        packed = (single << np.arange(single.shape[2], dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("digest"), lists, pa.array(packed[:, 0]), pa.array(packed[:, 1])], ["digest", "keys", "bits0", "bits1"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multisets as plain sets: the k-th copy of a shingle is an element of its own."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = words_of(batch.column("text"), single=True)
        hashes, owner, weight = _shingles(words)
        copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        elements = (mix(np.repeat(hashes, weight) + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        sizes = np.bincount(np.repeat(owner, weight), minlength=batch.num_rows)
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), elements)
        yield pa.RecordBatch.from_arrays([batch.column("digest"), lists], ["digest", "shingles"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets as bitmaps: one bit per shingle, in a power of two of 64-bit numbers, and those halved.

    Halving joins both halves, which gives the bitmap of half the size.
    """
    for batch in batches:
        shingles = batch.column("shingles")
        sizes = shingles.value_lengths().to_numpy(zero_copy_only=False)
        numbers = 2 << np.ceil(np.log2(np.maximum(sizes * BITMAP_BITS / 128, 1))).astype(np.int64)
        ends = np.cumsum(numbers)
        place = shingles.flatten().to_numpy().view(np.uint32).astype(np.int64) & np.repeat(64 * numbers - 1, sizes)
        bits = np.zeros(numbers.sum(), dtype=np.uint64)
        np.bitwise_or.at(bits, np.repeat(ends - numbers, sizes) + place // 64, np.uint64(1) << (place % 64).astype(np.uint64))
        half = np.repeat(ends - numbers, numbers // 2) + np.arange(numbers.sum() // 2) - np.repeat((ends - numbers) // 2, numbers // 2)
        halved = bits[half] | bits[half + np.repeat(numbers // 2, numbers // 2)]
        lists = [pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), values.view(np.int64))
                 for n, values in ((numbers, bits), (numbers // 2, halved))]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), *lists], ["digest", "bitmap", "halved"])


def _connect(scratch: Scratch, labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Labels (``digest``, ``label``) of the connected parts after adding ``links``.

    Every node moves to the smallest node next to it, and links are redrawn
    between the nodes moved to, until none is left. Digests are random, so
    each step removes a constant share of the nodes.
    """
    links = scratch.save(links.filter("a <> b").distinct(), "links")
    if labels is not None and links.isEmpty():
        return labels
    if labels is None:
        labels = links.select(F.explode(F.array("a", "b")).alias("digest")).distinct().withColumn("label", F.col("digest"))
    else:
        known = links.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(labels, "digest", "left_anti")
        labels = labels.unionByName(known.withColumn("label", F.col("digest")))
        name = lambda side: labels.select(F.col("digest").alias(side), F.col("label").alias(f"_{side}"))
        links = scratch.save(
            links.join(name("a"), "a").join(name("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
            .filter("a <> b").distinct(), "links")
    if links.isEmpty():
        return labels
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = scratch.save(both.groupBy("a").agg(F.min("b").alias("to")).filter("to < a"), "moves")
        moved = lambda df, column: df.join(moves.withColumnRenamed("a", column), column, "left").withColumn(
            column, F.coalesce("to", column)).drop("to")
        labels = moved(labels, "label").select("digest", "label")
        links = scratch.save(moved(moved(links, "a"), "b").select("a", "b").filter("a <> b").distinct(), "links")
    return scratch.save(labels, "labels")


def _overlap(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose multisets overlap enough."""
    side = lambda name: shingles.select(F.col("digest").alias(name), F.col("shingles").alias(f"_{name}"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter(common >= similarity * (F.size("_a") + F.size("_b") - common)).select("a", "b")
    )


def text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _alike(left: str, right: str) -> Column:
    """Whether the one-bit signatures of two structs leave the pair possible."""
    different = sum(F.bit_count(F.col(f"{left}.{bits}").bitwiseXOR(F.col(f"{right}.{bits}"))) for bits in ("bits0", "bits1"))
    return different <= MAX_DIFFERENT_BITS


def _in_different_groups(members: DataFrame, labels: DataFrame, more_than: int = 1) -> DataFrame:
    """Members, with their group as ``label``, of the buckets that hold several groups and ``more_than`` members."""
    bucket = Window.partitionBy("bucket")
    return (
        members.join(labels, F.col("text.digest") == labels["digest"], "left")
        .select("bucket", "text", F.coalesce("label", "text.digest").alias("label"))
        .withColumn("_low", F.min("label").over(bucket)).withColumn("_high", F.max("label").over(bucket))
        .withColumn("_n", F.count("*").over(bucket)).filter(f"_low <> _high AND _n > {more_than}").drop("_low", "_high", "_n")
    )


def _comparable(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Members that may have a similar text in their bucket, with ``size`` and ``shared`` added to ``text``, and its ``hub``.

    ``shared`` counts the shingles that any other member of any bucket has
    too. Two texts have at most the smaller of their ``shared`` in common,
    which rules out texts with many changes of their own without comparing
    them with each other. The member with the fewest shingles of its own is
    most like what the others were copied from: it is the hub.
    """
    own = (
        shingles.select(F.xxhash64("digest").alias("_text"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("_texts"), F.min("_text").alias("_text")).filter("_texts = 1")
        .groupBy("_text").agg(F.count("*").alias("_own"))
    )
    sizes = shingles.select("digest", F.size("shingles").cast("long").alias("size")).join(
        own, F.xxhash64("digest") == F.col("_text"), "left"
    ).select("digest", "size", (F.col("size") - F.coalesce("_own", F.lit(0))).alias("shared"))
    bucket = Window.partitionBy("bucket")
    # The largest partner that what is shared allows for, against the smallest there can be.
    largest = F.col("text.shared") * (1 + similarity) - similarity * F.col("text.size")
    return (
        members.join(sizes, F.col("text.digest") == sizes["digest"])
        .select("bucket", F.struct("text.*", "size", "shared").alias("text"))
        .withColumn("_smallest", F.min("text.size").over(bucket))
        .filter(largest >= similarity * F.greatest("_smallest", similarity * F.col("text.size")) - ROUNDING).drop("_smallest")
        .withColumn("hub", F.min(F.struct((F.col("text.size") - F.col("text.shared")).alias("own"), "text")).over(bucket)["text"])
    )


def _with_bitmaps(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Members with their bitmaps and all their ``buckets`` added to ``text``."""
    texts = members.groupBy("text.digest").agg(F.collect_list("bucket").alias("buckets"))
    maps = shingles.join(texts.select("digest"), "digest", "left_semi").mapInArrow(
        _bitmaps, "digest binary, bitmap array<bigint>, halved array<bigint>")
    known = texts.join(maps, "digest")
    return members.join(known, F.col("text.digest") == known["digest"]).select(
        "bucket", F.struct("text.*", "buckets", "bitmap", "halved").alias("text"))


def _difference(left: str, right: str) -> Column:
    """Shingles that only one of two texts has, at least: bits that only one of their bitmaps has.

    Texts of similar size have bitmaps of the same size or of half of it.
    """
    def different(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)

    a, b = F.col(f"{left}.bitmap"), F.col(f"{right}.bitmap")
    return (
        F.when(F.size(a) == F.size(b), different(a, b))
        .when(F.size(a) == 2 * F.size(b), different(F.col(f"{left}.halved"), b))
        .when(2 * F.size(a) == F.size(b), different(a, F.col(f"{right}.halved")))
    )


def _may_overlap(left: str, right: str, similarity: float) -> Column:
    """Whether signatures and shared shingles of two structs leave the pair possible."""
    common = F.least(f"{left}.shared", f"{right}.shared")
    both = F.col(f"{left}.size") + F.col(f"{right}.size")
    return _alike(left, right) & (common * (1 + similarity) >= similarity * both - ROUNDING)


def _possible_pairs(members: DataFrame, hubs: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a member and a hub of its bucket, in different groups, that signatures, shared shingles and bitmaps leave possible.

    Of the buckets that two texts have in common, the first one yields the pair.
    """
    both = F.col("text.size") + F.col("hub.size")
    possible = (
        (F.col("bucket") == F.col("_bucket")) & (F.col("label") != F.col("_label")) & _may_overlap("text", "hub", similarity)
        & (_difference("text", "hub") * (1 + similarity) <= (1 - similarity) * both + ROUNDING)
        & (F.col("bucket") == F.array_min(F.array_intersect("text.buckets", "hub.buckets")))
    )
    return members.join(hubs, possible).select(
        F.least("hub.digest", "text.digest").alias("a"), F.greatest("hub.digest", "text.digest").alias("b")).distinct()


def likely_texts(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """All rows of ``texts`` that have one of the ``digests``, and a few others.

    A bitmap of hashed digests, 16 MB at most, goes to every task, so that the
    other texts are ruled out where they lie and a join afterwards moves few.
    """
    bits = min(max(digests.count(), 1) * FILTER_BITS, MAX_FILTER_BITS)
    place = F.pmod(F.xxhash64("digest"), F.lit(bits))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = digests.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(bitmaps), (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def similar_texts(scratch: Scratch, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of similar texts: ``digest`` and ``label``, equal within a group.

    ``texts`` has ``digest`` and ``text``; copies may repeat. Texts that are
    similar to no other may have no row.
    """
    keys = scratch.save(
        texts.mapInArrow(_bucket_keys, "digest binary, keys array<bigint>, bits0 bigint, bits1 bigint")
        .groupBy("digest").agg(*(F.first(c).alias(c) for c in ("keys", "bits0", "bits1"))), "bucket-keys")
    entries = keys.select(F.struct("digest", "bits0", "bits1").alias("text"), F.explode("keys").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    members = scratch.save(
        entries.withColumn("n", F.count("*").over(bucket)).filter("n > 1").drop("n"), "buckets")
    involved = scratch.save(members.select("text.digest").distinct(), "involved-texts")
    shingles = scratch.save(
        likely_texts(texts, involved).join(involved, "digest", "left_semi").mapInArrow(_shingle_sets, "digest binary, shingles array<int>")
        .groupBy("digest").agg(F.first("shingles").alias("shingles")), "shingles")
    comparable = scratch.save(_comparable(members, shingles, similarity), "comparable-texts")
    pairs = comparable.filter((F.col("text.digest") != F.col("hub.digest")) & _may_overlap("text", "hub", similarity)).select(
        F.least("hub.digest", "text.digest").alias("a"), F.greatest("hub.digest", "text.digest").alias("b")).distinct()
    labels = _connect(scratch, None, _overlap(pairs, shingles, similarity))
    undecided = scratch.save(_in_different_groups(comparable.select("bucket", "text"), labels, 2), "undecided")
    if undecided.isEmpty():
        return labels
    open_members = scratch.save(_with_bitmaps(undecided, shingles), "open-texts")
    first, last = 1, 64
    while True:
        # Buckets with members in different groups, their members numbered from the first hub on.
        labelled = _in_different_groups(open_members.select("bucket", "text"), labels, first)
        ranked = scratch.save(rank_in_groups(
            labelled.withColumn("order", F.xxhash64("text.digest")).withColumn("digest", F.col("text.digest")),
            "bucket", "order", ["digest"], "rank"), "open-buckets")
        if ranked.isEmpty():
            return labels
        hubs = ranked.filter(F.col("rank").between(first - 1, last - 1)).select(
            F.col("bucket").alias("_bucket"), F.col("text").alias("hub"), F.col("label").alias("_label"))
        pairs = _possible_pairs(ranked, hubs, similarity)
        labels = _connect(scratch, labels, _overlap(pairs, shingles, similarity))
        open_members = ranked.select("bucket", "text")
        first, last = last + 1, 64 * last


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, ``group_id`` and ``group_size``.

    ``group_id`` is the smallest document id of the group. Documents without
    text (NULL or empty) are never duplicates. Texts without any word are
    duplicates only when equal. Repeated rows are documents of one group.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), "text", text_digest().alias("digest"))
    scratch = Scratch(docs.sparkSession, "similar-texts")
    labels = similar_texts(scratch, rows.filter("text <> ''").select("digest", "text"), similarity)
    lone = F.coalesce(F.col("text") == "", F.lit(True))
    named = materialize(
        rows.select("doc_id", "digest", lone.alias("lone")).join(labels, "digest", "left")
        .select("doc_id", F.when(~F.col("lone"), F.coalesce("label", "digest")).alias("label")), "labelled-documents")
    scratch.clear()
    groups = named.filter("label IS NOT NULL").groupBy("label").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    return named.join(groups, "label", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))


def keep_one_per_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without their near duplicates; one of each group stays, unchanged.

    Rows are told apart by their place in ``docs``, which must therefore come
    from stored files, so that each reading finds the same rows in the same order.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicate_groups(numbered, "_row", similarity)
    surplus = materialize(groups.filter("doc_id <> group_id").select(F.col("doc_id").alias("_row")), "surplus-documents")
    return numbered.join(surplus, "_row", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
