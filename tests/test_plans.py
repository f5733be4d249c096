"""Physical plan checks: no Python evaluation, pushdown and pruning at the
scan, one JSON parse per message and map-side partial aggregation."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from cartwheel.plans import approx, health, processing, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    
    
    processing.decode_messages, processing.clean_events, processing.flatten_events, processing.quality_report,
    processing.customer_profiles, processing.profile_documents, processing.resegment_store,
    reports.event_type_distribution, reports.segment_distribution, reports.revenue_summary,
    reports.session_summary, reports.brand_revenue, reports.product_event_counts, reports.daily_active_users,
    reports.hourly_event_volume, reports.top_products_by_purchases, reports.duplicate_event_ids,
    reports.late_event_report, reports.top_customers_by_revenue, reports.segment_changes,
    approx.approx_daily_active_users, approx.approx_profile_distinct_counts,
    approx.approx_purchase_value_quantiles, approx.approx_top_products,
    health.overall_health, health.incomplete_checks, health.service_outage_intervals,
    health.service_latest_status,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_profile_scan_prunes_and_pushes_down(spark, data_root):
    df = processing.customer_profiles(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "EqualTo(year,2024)" in plan and "EqualTo(day,31)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "category_id" not in read_schema and "ingestion_timestamp" not in read_schema


def test_message_json_is_parsed_once(spark, data_root):
    for query in (processing.clean_events, reports.brand_revenue, processing.quality_report):
        plan = _plan(query(spark, os.path.join(data_root, "sf0.01")))
        assert plan.count("from_json(") == 1, query.__name__


def test_aggregates_combine_before_the_shuffle(spark, data_root):
    plan = _plan(reports.event_type_distribution(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_count" in plan


def test_profile_aggregate_shuffles_twice(spark, data_root):
    plan = _plan(processing.customer_profiles(spark, os.path.join(data_root, "sf0.01")))
    physical = plan.split("== Physical Plan ==")[1].split("\n\n(")[0]
    assert physical.count("Exchange") == 2
    assert "Expand" in physical


def test_streaming_plans_stay_in_the_jvm(spark, scratch):
    from cartwheel import schemas
    from cartwheel.operators import clean
    from cartwheel.sources.event_log import stream_log_folder
    from cartwheel.streaming.archive import archive_rows
    from cartwheel.streaming.health import window_latest
    from cartwheel.streaming.profiles import profile_state
    from cartwheel.streaming.reports import purchases_state

    folder = os.path.join(scratch, "log")
    spark.createDataFrame([], schemas.LOG).write.parquet(folder)
    log = stream_log_folder(spark, folder)
    probes_folder = os.path.join(scratch, "probes")
    spark.createDataFrame([], schemas.PROBE).write.parquet(probes_folder)
    probes = spark.readStream.schema(schemas.PROBE).parquet(probes_folder)
    # (plan, JSON parses per message): the profile and purchase states union
    # a per-event branch with a pair branch, which share the decoded batch.
    plans = [
        (profile_state(clean.flatten_events(clean.clean_events(log))), 1),
        (archive_rows(log), 1),
        (purchases_state(clean.clean_events(log), "brand"), 1),
        (window_latest(probes, "30 seconds", "2 hours"), 0),
    ]
    for df, parses in plans:
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
            assert node not in plan
        assert plan.split("== Physical Plan ==")[1].count("from_json(") == parses
