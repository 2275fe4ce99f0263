"""Repurchases, order audits, restated departments and discovery, against plain-Python readings."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile
from collections import Counter, defaultdict

from basketlab.operators import feeds, returning, segments
from basketlab.operators.sources_audit import order_load_status
from basketlab.plans import jobs
from basketlab.sources.tables import read_table
from basketlab.sources.warehouse import Warehouse
from basketlab.streaming.segments import stream_user_segments


def _restocks(rows):
    gaps, bought = defaultdict(dict), defaultdict(set)
    for user, number, gap, product in rows:
        if user is None or number is None or not number.strip().lstrip("-").isdigit():
            continue
        n = int(number)
        known = [g for g in (gaps[user].get(n), gap) if g is not None]
        gaps[user][n] = max(known) if known else None
        if product is not None:
            bought[user, product.strip().upper()].add(n)
    days = defaultdict(list)
    for (user, product), numbers in bought.items():
        numbers = sorted(numbers)
        for a, b in zip(numbers, numbers[1:]):
            between = [gaps[user].get(k) for k in range(a + 1, b + 1)]
            if None not in between:
                days[product].append(sum(between))
    return {p: (len(d), round(statistics.mean(d), 6), statistics.median(d)) for p, d in days.items()}


def test_restock_intervals(spark, small_dir, monkeypatch):
    monkeypatch.setattr(returning, "ORDERS_PER_BLOCK", 3)
    columns = ["user_id", "order_number", "days_since_prior_order", "product"]
    odd = [("u", "1", None, "Milk"), ("u", "2", 5, "milk "), ("u", "2", 4, "milk"), ("u", "4", 3, "MILK"),
           ("u", "5", None, "milk"), ("u", "6", 2, "bread"), ("u", "7", 0, "milk"), ("u", "8", 9, "bread"),
           ("v", "x", 3, "milk"), (None, "1", 3, "milk"), ("v", None, 3, "milk"), ("v", "1", 3, None)]
    made_up = spark.createDataFrame(odd, "user_id string, order_number string, days_since_prior_order int, "
                                         "product string")
    for facts in (made_up, read_table(spark, small_dir, "order_history").select(*columns)):
        got = {r.product_key: (r.repurchases, round(r.mean_days, 6), r.median_days)
               for r in returning.restock_intervals(facts).collect()}
        assert got == _restocks(map(tuple, facts.collect())) and got


def test_order_status_compares_sets_of_items(spark):
    newest = spark.createDataFrame([("1", "a"), (" 2", "a"), ("3", "b"), ("4", "b"), ("5", "b")],
                                   "order_id string, source string")
    items = "order_id string, product string, add_to_cart_order double"
    staged = spark.createDataFrame([("1", "Milk", 1.0), ("1", "milk", 1.0), ("1", "tea", None), ("2", "tea", 1.0),
                                    ("3", "tea", 2.0), ("3", "rice", 2.0)], items)
    facts = spark.createDataFrame([("1 ", "MILK", 1.0), ("1", "tea", None), ("3", "tea", 1.0), ("3", "rice", 2.0),
                                   ("4", "tea", 1.0), ("9", "tea", 1.0), (None, "tea", 1.0)], items)
    assert {tuple(r) for r in order_load_status(newest, staged, facts).collect()} == {
        ("1", "a", "current", 0, 0), ("2", "a", "missing", 1, 0), ("3", "b", "outdated", 1, 1),
        ("4", "b", "unloadable", 0, 1), ("5", "b", "unloadable", 0, 0)}


def test_merged_orders_are_current(spark, small_dir):
    store, exports, catalog, facts = (read_table(spark, small_dir, t) for t in
                                      ("store_orders", "order_exports", "product_catalog", "order_history"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="audit-"))
    before = jobs.audit_orders_step(wh, facts, store, exports, catalog)
    assert {"missing", "current"} <= {r.status for r in before.select("status").distinct().collect()}
    merged = jobs.replace_orders_step(wh, facts, store, exports, catalog)
    after = jobs.audit_orders_step(wh, merged, store, exports, catalog)
    assert after.count() == before.count()
    assert {r.status for r in after.select("status").distinct().collect()} <= {"current", "unloadable"}


def test_departments_follow_the_newest_document(spark, small_dir):
    def doc(feed_id, day, *items):
        return (feed_id, dt.datetime(2026, 1, day), [(list(items),)])

    documents = spark.createDataFrame(
        [doc(1, 1, ("Milk", "dairy", "Fridge"), ("Tea", "drinks", "Hot"), ("Soap", "bath", "Home")),
         doc(2, 8, (" milk", "dairy", "COLD"), ("Tea", "drinks", "hot"), ("Tea", "drinks", "bulk"),
             ("Soap", "bath", None))],
        "feed_id long, fetched_at timestamp_ntz, "
        "results array<struct<items array<struct<product_name string, aisle string, department string>>>>")
    facts = spark.createDataFrame(
        [(1, "MILK", "Dairy", "old"), (2, "Milk", "dairy", None), (3, "tea", "drinks", "Hot"),
         (4, "soap", "bath", "Home"), (5, None, "dairy", "old"), (6, "milk", None, "old"), (7, "rice", "dry", "Dry")],
        "prod_order_details_key long, product string, aisle string, department string")
    once = feeds.restate_departments(facts, documents)
    assert {r.prod_order_details_key: r.department for r in once.collect()} == {
        1: "cold", 2: "cold", 3: "Hot", 4: "Home", 5: "old", 6: "old", 7: "Dry"}
    stored = read_table(spark, small_dir, "order_history")
    feed = read_table(spark, small_dir, "catalog_feed")
    moved = feeds.restate_departments(stored, feed)
    rows = Counter(map(tuple, moved.collect()))
    assert moved.columns == stored.columns and sum(rows.values()) == stored.count()
    assert Counter(map(tuple, feeds.restate_departments(moved, feed).collect())) == rows


def test_a_full_run_discovers_what_its_orders_name(spark, small_dir):
    state = jobs.initial_state(spark, small_dir)
    tables = [read_table(spark, small_dir, t) for t in ("catalog_feed", "store_orders", "order_exports")]
    runs = [jobs.incremental_load_run(spark, Warehouse(spark, tempfile.mkdtemp(prefix="found-")), state, *tables,
                                      discover=on) for on in (False, True)]
    plain, found = ({(r.product_name, r.aisle, r.department) for r in run["catalog"].collect()} for run in runs)
    feed = tables[0].orderBy("fetched_at", "feed_id").collect()[-1].results[0]["items"]
    known = {(i.product_name.strip().upper(), i.aisle.strip().upper()) for i in feed
             if i.product_name is not None and i.aisle is not None}
    pairs = {(r.product, r.aisle, None) for r in runs[0]["staged"].collect()
             if r.aisle is None or (r.product.upper(), r.aisle.upper()) not in known}
    assert found == plain | pairs and pairs - plain
    keys = [r[0] for r in runs[1]["catalog"].select("prod_product_details_key").collect()]
    assert len(set(keys)) == len(keys)
    for table in ("labels", "segmentation"):
        ours, theirs = (Counter(tuple(r)[-2:] for r in run[table].collect()) for run in runs)
        assert ours == theirs


def test_segments_follow_appended_lines(spark, odd_dir):
    facts = read_table(spark, odd_dir, "order_history")
    root = tempfile.mkdtemp(prefix="stream-segments-")
    wh = Warehouse(spark, f"{root}/tables")
    for part in facts.randomSplit([0.6, 0.4], seed=5):
        part.repartition(2).write.mode("append").parquet(f"{root}/landing")
        out = stream_user_segments(spark, f"{root}/landing", facts.schema, wh, f"{root}/checkpoint",
                                   max_files_per_trigger=1)
    assert (Counter(map(tuple, out.collect()))
            == Counter(map(tuple, segments.segment_users(facts).collect())))
