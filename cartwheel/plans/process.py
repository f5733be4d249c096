"""Processing job: message log -> cleaned events -> archive, profiles, store.

Steps, each a distributed Spark job:

1. fix the log's input once (the file listing, or Kafka offsets) and fail
   on an empty log, leaving the store untouched;
2. decode and clean; the quality report counts come from the log and the
   written archive folder (Parquet footers, no data read);
3. overwrite the run-date archive folder with the cleaned events; the
   written folder then feeds the profile aggregate, which cuts the lineage
   back to JSON decoding;
4. build profiles and write them once to the run folder, since both the
   store merge and the reports read them;
5. upsert into the profile store (fatal on failure);
6. small reports (event types, segments, revenue).

Failure policy: an empty log or a failed store write raises; a failed
archive write or report is recorded in the result and the run goes on.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators import clean, profiles, reports
from cartwheel.operators.common import DEFAULT_AS_OF, to_date
from cartwheel.plans.processing import CUSTOMER_PROFILES_SQL as _RUN_DATE_PROFILES
from cartwheel.plans.processing import NEW_PROFILES_SQL as _NEW_PROFILES
from cartwheel.plans.processing import customer_profiles
from cartwheel.session import run_folder, use_utc
from cartwheel.sinks.archive import write_run_date
from cartwheel.sinks.profile_store import ProfileStore
from cartwheel.sources.tables import read_table


class EmptyLogError(RuntimeError):
    """The log held no messages; nothing was written."""


@dataclass
class ProcessResult:
    store_path: str
    archive_path: str | None
    quality: dict | None
    event_types: dict = field(default_factory=dict)
    segments: list = field(default_factory=list)
    revenue: dict | None = None
    errors: list = field(default_factory=list)


def run_processing(spark: SparkSession, log: DataFrame, store: ProfileStore, archive_path: str,
                   work_dir: str, run_date: date | datetime | str | None = None,
                   as_of: datetime | str = DEFAULT_AS_OF) -> ProcessResult:
    """Run the processing job over ``log`` (see module doc)."""
    use_utc(spark)
    run_date = to_date(run_date if run_date is not None else as_of)
    if log.isEmpty():
        raise EmptyLogError("the message log is empty")
    errors: list[str] = []

    cleaned = clean.clean_events(log).select(*schemas.EVENT_FIELDS)

    quality = None
    try:
        written = write_run_date(cleaned, archive_path, run_date)
        events = spark.read.schema(schemas.EVENT).parquet(written)
        quality = {"rows_in": log.count(), "rows_out": events.count()}
    except Exception as exc:
        errors.append(f"archive write failed: {exc}")
        written = None
        events = cleaned

    built = profiles.customer_profiles(clean.flatten_events(events), as_of)
    profiles_path = f"{work_dir}/new_profiles"
    built.write.mode("overwrite").parquet(profiles_path)
    new = spark.read.schema(schemas.PROFILE).parquet(profiles_path)

    store_path = store.upsert(spark, new)

    result = ProcessResult(store_path=store_path, archive_path=written, quality=quality, errors=errors)
    try:
        if result.quality is None:
            result.quality = clean.quality_report(log).first().asDict()
        else:
            rows_in, rows_out = result.quality["rows_in"], result.quality["rows_out"]
            result.quality.update(
                rows_removed=rows_in - rows_out,
                retained_pct=round(100.0 * rows_out / rows_in, 2) if rows_in else 0.0,
            )
        result.event_types = {r["event_type"]: r["events"] for r in reports.event_type_distribution(events).collect()}
        result.segments = [r.asDict() for r in reports.segment_distribution(new).collect()]
        result.revenue = reports.revenue_summary(new).first().asDict()
    except Exception as exc:
        errors.append(f"report failed: {exc}")
    return result


def process_events(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF,
                   run_date: date | datetime | str | None = None, archive: str | None = None) -> DataFrame:
    """Run the processing job over the log table and return the new store.

    The store starts from the ``profile_store`` table; its new profiles are
    written under the run folder. The run date's events replace those in
    ``archive``, an archive folder (by default a new one).
    """
    use_utc(spark)
    work = run_folder(spark, "process_events")
    store = ProfileStore(f"{work}/store", initial=read_table(spark, tables_dir, "profile_store"))
    run_processing(spark, read_table(spark, tables_dir, "log_messages"), store, archive or f"{work}/archive", work,
                   run_date=run_date, as_of=as_of)
    return store.read(spark)


def profile_upsert(spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Merge the default profile run into the stored profiles."""
    use_utc(spark)
    store = ProfileStore(f"{run_folder(spark, 'profile_upsert')}/store", read_table(spark, tables_dir, "profile_store"))
    store.upsert(spark, customer_profiles(spark, tables_dir, as_of=as_of))
    return store.read(spark)


# Reference SQL (DuckDB dialect): the store after a run is every stored row
# of a user without a new profile plus every new profile.

PROCESS_EVENTS_SQL = f"""
WITH p AS ({_NEW_PROFILES})
SELECT * FROM profile_store s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = s.user_id)
UNION ALL SELECT * FROM p
"""

PROFILE_UPSERT_SQL = f"""
WITH p AS ({_RUN_DATE_PROFILES})
SELECT * FROM profile_store s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = s.user_id)
UNION ALL SELECT * FROM p
"""
