"""Approximate queries against brute-force exact answers from DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from cartwheel.plans import approx
from cartwheel.plans.processing import CLEANED_EVENTS_CTE
from tests.compare import duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_users_within_five_percent(spark, tables):
    exact = dict(duck(tables).execute(
        f"WITH {CLEANED_EVENTS_CTE} SELECT CAST(timezone('UTC', \"timestamp\") AS DATE), count(DISTINCT user_id) "
        "FROM cleaned GROUP BY 1").fetchall())
    got = approx.approx_daily_active_users(spark, tables).collect()
    assert {r["event_date"] for r in got} == set(exact)
    for r in got:
        assert abs(r["approx_users"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]


@pytest.mark.parametrize("method", ["hash", "sketch"])
def test_profile_distinct_counts_within_five_percent(spark, tables, method):
    rows = duck(tables).execute(
        f"WITH {CLEANED_EVENTS_CTE} SELECT user_id, count(DISTINCT user_session), count(DISTINCT product.id), "
        "count(DISTINCT product.category_code), count(DISTINCT product.brand) FROM cleaned GROUP BY user_id"
    ).fetchall()
    exact = {r[0]: r[1:] for r in rows}
    from cartwheel.operators import approx as estimators
    from cartwheel.plans.processing import cleaned_log

    got = estimators.approx_profile_distinct_counts(cleaned_log(spark, tables), method=method).collect()
    assert {r["user_id"] for r in got} == set(exact)
    for r in got:
        for estimate, truth in zip(r[1:], exact[r["user_id"]]):
            assert (estimate == 0) if truth == 0 else abs(estimate - truth) <= 0.05 * truth


def test_quantiles_within_rank_bound(spark, tables):
    rows = duck(tables).execute(
        f"WITH {CLEANED_EVENTS_CTE} SELECT product.category_code, list(product.price ORDER BY product.price) "
        "FROM cleaned WHERE event_type = 'purchase' AND product.price IS NOT NULL "
        "AND product.category_code IS NOT NULL GROUP BY 1").fetchall()
    prices = dict(rows)
    got = approx.approx_purchase_value_quantiles(spark, tables).collect()
    assert {r["category_code"] for r in got} == set(prices)
    for r in got:
        values = prices[r["category_code"]]
        n = len(values)
        assert r["n"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[column]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r, column)


def test_top_products_rules(spark, tables):
    counts = dict(duck(tables).execute(
        f"WITH {CLEANED_EVENTS_CTE} SELECT product.id, count(*) FROM cleaned "
        "WHERE event_type = 'view' AND product.id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    got = approx.approx_top_products(spark, tables).collect()
    assert len(got) <= 20
    listed = {r["product_id"] for r in got}
    for r in got:
        assert abs(r["approx_views"] - counts[r["product_id"]]) <= 0.001 * total
        assert counts[r["product_id"]] >= twentieth - 0.002 * total
    for product, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert product in listed
