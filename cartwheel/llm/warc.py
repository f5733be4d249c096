"""Write pages to WARC archives and read them back.

Writing: every page becomes one record. A payload that occurs again is
stored once; the other pages get ``revisit`` records that name the first.

Reading: archives are split at the text that starts a record. That text can
also stand inside a payload, so each find is only a candidate, whose header
says where its successor starts. Following these links by pointer jumping
from the start of each file leaves the true records; what is not reached is
payload and goes back to the record around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.scratch import materialize

MAGIC = "WARC/1.1\r\n"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers carry it: 5 hex digits make 4 base32 digits."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), *BASE32_DIGITS)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) under ``path``.

    Among pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response and the others revisit it. A NULL
    payload is empty. Each part file is a valid archive of its own, and Spark
    commits only complete ones.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                        F.octet_length(html).alias("bytes"), payload_digest(html).alias("digest"))
    # Stored first, so that Spark knows how few digests repeat before it plans to shuffle the payloads.
    first = materialize(rows.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "repeated-payloads")
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    identifier = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", identifier(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, header("WARC-Refers-To", identifier(F.col("first")))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")),
        F.lit("\r\n\r"))  # the writer's line end completes the closing blank line
    rows.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The text after each ``MAGIC`` and its digest, by which later scans find it again."""
    return spark.read.option("lineSep", MAGIC).text(path).withColumn("content", F.unhex(F.md5("value")))


def _starts(segments: DataFrame) -> DataFrame:
    """Segments with the byte where their record would start, from ``bytes``, their lengths with the ``MAGIC``.

    A reader knows only the file block it reads, so starts are running sums
    of lengths: inside each block, and over the blocks of a file.
    """
    before = lambda w: F.coalesce(F.sum("bytes").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = segments.groupBy("file", "block").agg(F.sum("bytes").alias("bytes"))
    blocks = blocks.select("file", "block", before(Window.partitionBy("file").orderBy("block")).alias("_base"))
    inside = before(Window.partitionBy("file", "block").orderBy("place"))
    return segments.withColumn("_inside", inside).join(blocks, ["file", "block"]).withColumn(
        "start", F.col("_base") + F.col("_inside") - len(MAGIC)).drop("_base", "_inside", "block", "place", "bytes")


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``start``, ``next``) on the chain from the start of each file.

    Most candidates stand right before their successor. Such a stretch has one
    link onward, to the place where the chain enters another stretch. Each
    step doubles the distance that links span, so a file with n stretches
    takes about log2(n) steps.
    """
    in_order = Window.partitionBy("file").orderBy("start")
    follows = F.coalesce(F.lag("next").over(in_order) == F.col("start"), F.lit(False))
    nodes = materialize(
        candidates.withColumn("_follows", follows)
        .withColumn("stretch", F.max(F.when(~F.col("_follows"), F.col("start"))).over(in_order)).drop("_follows"), "record-links")
    ends = nodes.groupBy("file", "stretch").agg(F.max_by("next", "start").alias("to_entry"))
    targets = nodes.select("file", F.col("start").alias("to_entry"), F.col("stretch").alias("to"))
    stretches = materialize(
        ends.join(targets, ["file", "to_entry"], "left").select(
            "file", "stretch", F.when(F.col("stretch") == 0, F.col("stretch")).alias("entry"), "to", "to_entry"), "stretches")
    while not (leaving := stretches.filter("entry IS NOT NULL AND to IS NOT NULL")).isEmpty():
        hit = leaving.select("file", F.col("to").alias("stretch"), F.col("to_entry").alias("_entry"))
        onward = stretches.select("file", F.col("stretch").alias("to"), F.col("to").alias("_to"), F.col("to_entry").alias("_to_entry"))
        stretches = materialize(
            stretches.join(hit, ["file", "stretch"], "left").join(onward, ["file", "to"], "left").select(
                "file", "stretch", F.coalesce("entry", "_entry").alias("entry"), F.col("_to").alias("to"),
                F.col("_to_entry").alias("to_entry")), "stretches")
    entered = stretches.filter("entry IS NOT NULL").select("file", "stretch", "entry")
    return nodes.join(entered, ["file", "stretch"]).filter("start >= entry").select("file", "start")


def _header(name: str, value: str = ".*?") -> Column:
    """A header field of ``head``, or empty text."""
    return F.regexp_extract("head", rf"(?imd)^{name}: *({value})\r$", 1)


def _page(name: str) -> Column:
    return F.regexp_extract(_header(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _payload(value: Column) -> Column:
    """What stands between the header and the blank line that ends a record."""
    begin = F.length(F.substring_index(value, "\r\n\r\n", 1)) + 5
    return F.substring(value, begin, F.greatest(F.length(value) - begin - 3, F.lit(0)))


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """What records need to be linked and measured, for every text that could be one."""
    head = F.concat(F.substring_index("value", "\r\n\r\n", 1), F.lit("\r\n"))
    return _segments(spark, path).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), head.alias("head"), _payload(F.col("value")).alias("_payload"),
    ).select(
        "file", "block", "place", "content", (F.octet_length("value") + len(MAGIC)).cast("long").alias("bytes"),
        F.octet_length("head").alias("head_bytes"), _header("Content-Length", r"\d+").try_cast("bigint").alias("length"),
        _page("WARC-Record-ID").alias("page_id"), _header("WARC-Target-URI").alias("url"),
        _header("WARC-Type").alias("record_type"), _page("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "").alias("named_digest"),
        F.octet_length("_payload").cast("long").alias("payload_bytes"), payload_digest(F.col("_payload")).alias("payload_digest"))


def _cut_payloads(segments: DataFrame, parts: DataFrame) -> DataFrame:
    """The whole ``payload`` of records that false record starts cut into ``parts`` (``file``, ``owner``, ``start``, ``content``)."""
    wanted = segments.join(parts.select("content"), "content", "left_semi")
    texts = wanted.groupBy("content").agg(F.first("value").alias("value"))
    records = parts.join(texts, "content").groupBy("file", F.col("owner").alias("start")).agg(
        F.array_sort(F.collect_list(F.struct("start", "value"))).alias("_parts"))
    value = F.array_join(F.transform("_parts", lambda part: part["value"]), MAGIC)
    return records.select("file", "start", _payload(value).alias("payload"))


def _read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records with their measures, and the payloads that had to be put together again."""
    headers = materialize(_read_headers(spark, path), "archive-headers")
    located = _starts(headers).filter("start >= 0")
    following = F.col("start") + len(MAGIC) + F.col("head_bytes") + 2 + F.col("length") + 4
    reached = _reachable(located.filter("length IS NOT NULL").select("file", "start", following.alias("next")))
    marked = located.join(reached.withColumn("record", F.lit(True)), ["file", "start"], "left")
    # What was not reached belongs to the last record before it.
    order = Window.partitionBy("file").orderBy("start")
    marked = materialize(marked.withColumn(
        "owner", F.last(F.when(F.col("record"), F.col("start")), ignorenulls=True).over(order)), "archive-records")
    cut = marked.filter("record IS NULL").select("file", F.col("owner").alias("start")).distinct()
    # Stored first, so that Spark knows how few texts have to be found again before it plans to shuffle them all.
    parts = materialize(marked.select("file", "owner", "start", "content").join(
        cut.withColumnRenamed("start", "owner"), ["file", "owner"], "left_semi"), "cut-parts")
    whole = materialize(_cut_payloads(_segments(spark, path), parts), "cut-payloads")
    measured = whole.select("file", "start", F.octet_length("payload").cast("long").alias("_bytes"),
                            payload_digest(F.col("payload")).alias("_digest"))
    records = marked.filter("record").join(measured, ["file", "start"], "left").withColumns({
        "payload_bytes": F.coalesce("_bytes", "payload_bytes"), "payload_digest": F.coalesce("_digest", "payload_digest")})
    originals = records.filter("record_type <> 'revisit'").groupBy(
        F.col("page_id").alias("refers_to"), "named_digest").agg(F.min(F.struct("payload_bytes", "payload_digest")).alias("_original"))
    measure = lambda name: F.when(F.col("record_type") == "revisit", F.col(f"_original.{name}")).otherwise(F.col(name)).alias(name)
    return records.join(originals, ["refers_to", "named_digest"], "left").select(
        "file", "start", "content", "page_id", "url", "record_type", "refers_to",
        measure("payload_bytes"), measure("payload_digest")), whole


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: its headers of interest, and size and digest of its payload.

    Size and digest are measured on what was read. A revisit has those of the
    record it refers to, or NULL if the archive lacks that record. One scan
    yields all headers and measures, and only these are stored and linked;
    texts are read again only where a false record start cut a payload.
    """
    return _read_records(spark, path)[0].drop("file", "start", "content")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of ``read_index`` with their ``payload``, which is empty for revisits."""
    records, whole = _read_records(spark, path)
    texts = _segments(spark, path).groupBy("content").agg(F.first("value").alias("_value"))
    return records.join(texts, "content").join(whole.withColumnRenamed("payload", "_whole"), ["file", "start"], "left").withColumn(
        "payload", F.coalesce("_whole", _payload(F.col("_value")))).drop("file", "start", "content", "_value", "_whole")
