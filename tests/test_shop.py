"""Baskets, histories and recommendations on small rows; the queries over tables are compared with SQL elsewhere."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import demand, history, recommend, shopping

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _events(spark, rows):
    """Cleaned events made up from (user, session, type, minutes, product, price)."""
    return spark.createDataFrame(
        [("e", T0 + timedelta(minutes=m), kind, user, session, None if p is None else (p, None, None, None, price), T0, "x")
         for user, session, kind, m, p, price in rows], schemas.EVENT)


def test_large_baskets_are_cut_without_losing_a_pair(spark):
    rng = random.Random(5)
    baskets = {("u", "large"): [f"p{i}" for i in range(60)], ("u", "one"): ["p1"],
               **{(f"u{b}", "s"): sorted({f"p{rng.randrange(70)}" for _ in range(6)}) for b in range(40)}}
    rows = [(u, s, "purchase", 0, p, 1.0) for (u, s), products in baskets.items() for p in products for _ in range(2)]
    rows += [("u9", None, "purchase", 0, "p1", 1.0), ("u9", "s9", "purchase", 0, None, 1.0), ("u9", "s9", "view", 0, "p1", 1.0)]
    pairs = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    sold = Counter(p for products in baskets.values() for p in products)
    expected = {(a, b): (n, n * len(baskets) / (sold[a] * sold[b])) for (a, b), n in pairs.items()}
    items = shopping.basket_items(_events(spark, rows)).cache()
    for part in (7, 500):
        found = {(r.product_a, r.product_b): (r.baskets, r.lift) for r in shopping.bought_together(items, part).collect()}
        assert found.keys() == expected.keys()
        assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 1e-9 for k in expected)


def test_open_carts_end_with_a_removal_or_purchase_at_the_same_time(spark):
    rows = [("a", "s", "cart", 5, "p", 2.0), ("a", "s", "cart", 5, "p", None), ("a", "t", "remove_from_cart", 4, "p", None),
            ("b", "s", "cart", 5, "p", 2.0), ("b", "t", "purchase", 5, "p", 2.0),
            ("c", "s", "view", 9, "p", 2.0), ("", "s", "cart", 1, "q", None), ("d", "s", "cart", 1, None, 3.0)]
    found = shopping.open_carts(_events(spark, rows)).select("user_id", "product_id", "price").collect()
    assert sorted(map(tuple, found)) == [("", "q", None), ("a", "p", 2.0)]


def test_event_history_keeps_the_highest_count_of_each_event(spark):
    events = _events(spark, [("a", "s", "view", 0, "p", None), ("b", "s", "view", 0, None, None), ("c", None, "view", 0, "p", 1.0)])
    no_fields = events.filter("user_id = 'b'").withColumn("product", F.struct(*[
        F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PRODUCT.fields]))

    def day(rows, number):
        return rows.withColumn("year", F.lit("2024")).withColumn("month", F.lit("01")).withColumn("day", F.lit(number))

    once, twice = day(events, "01"), day(events.filter("user_id <> 'c'").union(events.filter("user_id = 'a'")), "02")
    archive = once.union(twice).union(day(no_fields, "02"))
    found = history.event_history(archive)
    assert Counter(r.user_id for r in found.collect()) == {"a": 2, "b": 2, "c": 1}
    assert found.filter("product IS NULL").count() == 1
    assert history.event_history(archive.union(day(archive.filter("day = '02'").select(*schemas.EVENT_FIELDS), "03"))).count() == 5


def _versions(spark, states):
    """Store versions made up from {day: {user: segment}}."""
    rows = [{f: None for f in schemas.PROFILE_FIELDS} | {"run_at": T0 + timedelta(days=d), "user_id": u, "customer_segment": s}
            for d, users in states.items() for u, s in users.items()]
    return spark.createDataFrame(rows, "run_at timestamp, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.PROFILE.fields))


def test_customers_who_leave_and_return_start_anew(spark):
    versions = _versions(spark, {0: {"a": "x", "b": "x", "c": "x"}, 1: {"a": "y", "c": "x"}, 5: {"a": "x", "b": "x", "c": "x"}})
    day = lambda t: None if t is None else (t.replace(tzinfo=timezone.utc) - T0).days
    moved = [(day(r.run_at), r.old_segment, r.new_segment, r.customers) for r in history.segment_transitions(versions).collect()]
    assert sorted(moved, key=str) == sorted([(1, "x", "y", 1), (1, "x", None, 1), (5, "y", "x", 1), (5, None, "x", 1)], key=str)
    periods = [(r.user_id, day(r.valid_from), day(r.valid_to)) for r in history.profile_history(versions).collect()]
    assert sorted(periods, key=str) == sorted(
        [("a", 0, 1), ("a", 1, 5), ("a", 5, None), ("b", 0, 1), ("b", 5, None), ("c", 0, None)], key=str)


def test_recommendations_beat_the_most_popular_products(spark, scratch):
    rng = random.Random(8)
    # Shoppers made up for the test: four tastes with 25 products each; some products of each taste sell more.
    draw = lambda taste: f"t{taste}-{min(rng.randrange(25), rng.randrange(25))}"
    past = [(f"u{u}", "s", "purchase" if rng.random() < 0.3 else "view", 0, draw(u % 4), 1.0) for u in range(200) for _ in range(12)]
    later = {(f"u{u}", draw(u % 4)) for u in range(200) for _ in range(3)}
    count = iter(range(100))

    def store(rows):
        path = f"{scratch}/{next(count)}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    found = recommend.recommend_products(store(recommend.interest(_events(spark, past))), store, count=10).collect()
    assert len(found) == 2000 and {r["rank"] for r in found} == set(range(1, 11))
    popular = [p for p, _ in Counter(row[4] for row in past).most_common(10)]
    hits = len(later & {(r.user_id, r.product_id) for r in found})
    assert hits > 1.5 * sum(p in popular for _, p in later)
    assert recommend.recommend_products(store(recommend.interest(_events(spark, []))), store).count() == 0


def test_crawlers_are_busy_accounts_that_do_not_buy(spark):
    rows = [(f"{u}", f"2024-01-0{d} 10:00:00", "purchase" if i == 3 else "view") for u in range(30) for d in (1, 2) for i in range(4)]
    rows += [("crawler", "2024-01-01 10:00:00", "view")] * 500 + [("reseller", "2024-01-01 10:00:00", "purchase")] * 200
    events = spark.createDataFrame(rows, "user_id string, timestamp string, event_type string").withColumn(
        "timestamp", F.to_timestamp("timestamp"))
    found = shopping.crawler_accounts(events).collect()
    assert [(r.user_id, r.events, r.active_days, r.purchases) for r in found] == [("crawler", 500, 1, 0)]
    assert shopping.crawler_accounts(events.limit(0)).count() == 0


def test_forecast_beats_last_week_and_ignores_what_came_later(spark):
    rng = random.Random(8)
    rates = [rng.gammavariate(0.5, 2) for _ in range(60)]
    sales = [(p, day) for p, rate in enumerate(rates) for day in range(35) for _ in range(200) if rng.random() < rate / 200]
    rows = [("purchase", (f"p{p}",), T0 + timedelta(days=d, hours=3), T0 + timedelta(days=d, hours=4)) for p, d in sales]
    rows += [("purchase", (None,), T0, T0), ("view", ("p1",), T0, T0), ("purchase", ("old",), T0 - timedelta(days=90), T0)]
    events = spark.createDataFrame(rows, "event_type string, product struct<id: string>, timestamp timestamp, appended_at timestamp")
    cutoff = T0 + timedelta(days=28)
    found = {(r.product_id, (r.forecast_date - cutoff.date()).days): r.expected_purchases
             for r in demand.demand_forecast(events, cutoff).collect()}
    known = {f"p{p}" for p, day in sales if day < 28} | {"old"}
    assert set(found) == {(p, day) for p in known for day in range(7)} and min(found.values()) >= 0
    count = Counter((f"p{p}", day) for p, day in sales)
    error = lambda guess: sum((guess(p, day) - count[p, day + 28]) ** 2 for p, day in found)
    assert error(lambda p, day: found[p, day]) < 0.7 * error(lambda p, day: count[p, day + 21])
    before = {(r.product_id, (r.forecast_date - cutoff.date()).days): r.expected_purchases
              for r in demand.demand_forecast(events.filter(F.col("appended_at") < F.lit(cutoff)), cutoff).collect()}
    assert before == found
    assert demand.demand_forecast(events.limit(0), cutoff).count() == 0
