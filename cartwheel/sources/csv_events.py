"""Raw event CSV files.

Files carry a header naming the fields in any order; fields bind by name,
every value is text, values are taken exactly as written after unquoting
(no trimming) and an empty field is NULL. Quoted values may contain commas,
doubled quotes and line breaks. Since a line break may be part of a value,
each file is read by one task; ``multiline=False`` splits large files whose
values are known to hold none.

Each row gets ``line_no``, its 1-based record number across the files in
path order. The numbering is computed without a global sort: rows are
counted per file split, a running total over the (few) splits gives each
split's offset, and the offset is joined back by split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.common import column_or_null

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "false",
}

# File names that tell nothing about the number of records by their size.
COMPRESSED = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")


def read_event_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The nine raw fields of every record; a missing path is an error."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    return raw.select(*[column_or_null(raw, name).alias(name) for name in schemas.RAW_FIELDS])


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``: the record's position across files in path order.

    ``df`` must come straight from a file scan, so that each split's rows
    stay contiguous and in file order within one task.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(offsets, ["_file", "_block"])
    return numbered.select(
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("line_no"),
        *df.columns,
    )


def csv_event_scan(spark: SparkSession, path: str | list[str], multiline: bool = True) -> DataFrame:
    """Raw event CSV -> (line_no, nine text fields)."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    numbered = number_lines(raw)
    return numbered.select("line_no", *[column_or_null(numbered, name).alias(name) for name in schemas.RAW_FIELDS])


def read_until(spark: SparkSession, path: str, position: int, stops: Callable[[DataFrame], Column],
               multiline: bool = True) -> tuple[DataFrame, int]:
    """Numbered records up to the first one at or after ``position`` that ``stops``, and their number.

    Files are read in path order, and none after the one with that record is
    opened. Without such a record, all are read.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", "length").orderBy("path").collect()
    read, before, last = 0, 0, None
    while read < len(listed) and last is None:
        # A record takes two bytes or more, so these files end before the position: count them in one go.
        more, size = 1, listed[read].length
        while read + more < len(listed) and size + listed[read + more].length < 2 * (position - before) \
                and not listed[read + more].path.endswith(COMPRESSED):
            size += listed[read + more].length
            more += 1
        part = csv_event_scan(spark, [file.path for file in listed[read:read + more]], multiline)
        place = F.col("line_no") + before
        rows, last = part.agg(F.count("*"), F.min(F.when((place >= position) & stops(part), place))).first()
        read, before = read + more, before + rows
    records = csv_event_scan(spark, [file.path for file in listed[:read]], multiline)
    return (records, before) if last is None else (records.filter(F.col("line_no") <= last), last)


def stream_event_csv(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw event CSV files arriving in ``folder`` as a stream.

    The schema comes from the header of the files already present (all
    fields text), and every file's header is checked against it by name.
    """
    sample = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(folder)
    reader = spark.readStream.options(**CSV_OPTIONS).option("multiLine", "true").schema(sample.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(folder)
    return raw.select(*[column_or_null(raw, name).alias(name) for name in schemas.RAW_FIELDS])
