"""Stateful jobs: keys, upserts, replay safety and a hand-worked two-run case."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlab.operators import categories, segments
from basketlab.operators.categories import category_upsert
from basketlab.operators.keys import assign_keys, assign_ordered_keys
from basketlab.plans import jobs
from basketlab.sources.tables import read_table
from basketlab.sources.warehouse import Warehouse

FEED_SCHEMA = ("feed_id long, fetched_at timestamp_ntz, results array<struct<items:"
               "array<struct<product_name:string,aisle:string,department:string>>>>")
STORE_SCHEMA = ("order_id long, user_id long, order_number int, order_dow int, "
                "order_hour_of_day int, days_since_prior_order double, order_detail string, "
                "modified_at timestamp_ntz")
EXPORT_SCHEMA = "file_name string, landed_at timestamp_ntz, line_no int, line binary"
CAT_SCHEMA = "prod_product_details_key long, product_name string, aisle string, department string"
FACT_SCHEMA = ("prod_order_details_key long, order_id string, user_id string, order_number string, "
               "order_dow string, order_hour_of_day int, days_since_prior_order int, product string, "
               "aisle string, department string, add_to_cart_order decimal(6,2), "
               "loaded_at timestamp_ntz")
LABEL_SCHEMA = "user_category_key long, user_id string, user_category string"


def test_keys_are_unique_and_above_start(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("x", F.col("id") % 3)
    out = assign_keys(df, "k", 41).collect()
    keys = [r.k for r in out]
    assert len(out) == 5000 and len(set(keys)) == 5000 and min(keys) == 42


def test_ordered_keys_follow_the_order_even_with_one_hot_value(spark):
    # Two thirds of the rows share one leading value; positions arrive shuffled.
    rows = [(0 if i % 3 else 1 + i % 5, (i * 7919) % 6000) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc int, pos int").repartition(9)
    out = assign_ordered_keys(df, "k", 100, ["doc", "pos"]).collect()
    got = sorted((r.doc, r.pos, r.k) for r in out)
    assert [k for _, _, k in got] == list(range(101, 101 + len(rows)))


def test_upsert_keeps_keys_and_null_users(spark):
    stored = spark.createDataFrame(
        [(1, "a", "Mom"), (2, None, "Single"), (3, "b", "Single")], LABEL_SCHEMA)
    updates = spark.createDataFrame(
        [("a", "Pet Friendly"), ("c", "Mom"), (None, "A complete mystery")],
        "user_id string, user_category string")
    out = sorted((tuple(r) for r in category_upsert(stored, updates, 3).collect()),
                 key=lambda r: r[0])
    assert out[:3] == [(1, "a", "Pet Friendly"), (2, None, "Single"), (3, "b", "Single")]
    assert sorted((r[1] or "", r[2]) for r in out[3:]) == [("", "A complete mystery"),
                                                          ("c", "Mom")]
    assert all(r[0] > 3 for r in out[3:]) and len({r[0] for r in out}) == 5


def test_replay_is_a_no_op(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="replay-"))
    state = jobs.initial_state(spark, small_dir)
    store = read_table(spark, small_dir, "store_orders")
    exports = read_table(spark, small_dir, "order_exports")
    first = jobs.replay_safe_run(spark, wh, state.facts, store, exports, state.catalog)
    facts_once = wh.facts().count()
    second = jobs.replay_safe_run(spark, wh, state.facts, store, exports, state.catalog)
    assert first > 0 and second == 0 and wh.facts().count() == facts_once
    per_batch = {r.batch_id: r.lines for r in jobs.loaded_batches(wh).collect()}
    assert len(per_batch) == first
    keys = wh.facts().select("prod_order_details_key")
    assert keys.distinct().count() == facts_once


# The hand-worked case: a made-up feed, one windows-1252 export file and five
# store orders, loaded into an empty warehouse.
FEED_ITEMS = [
    ("Whole Milk", "milk", "dairy eggs"), ("WHOLE MILK", "Milk", "Dairy Eggs"),
    (" Sourdough Loaf ", "bread", "bakery"), ("Tomato Soup", "soup", "canned goods"),
    ("Dog Biscuits", "dog food", "pets"), ("Pale Ale", "beer", "alcohol"),
    ("Bananas", "fresh fruits", "produce"), ("Trail Mix", "nuts", "snacks"),
    ("Trail Mix", "nuts", "bulk"), ("Café Crème", "coffee", "beverages"),
]
CSV_LINES = [
    "ORDER_ID,USER_ID,ORDER_NUMBER,ORDER_DOW,ORDER_HOUR_OF_DAY,DAYS_SINCE_PRIOR_ORDER,ORDER_DETAIL",
    "101,1,2,0,-9,7.0,whole milk|MILK|6~ Bananas |fresh fruits|-2",
    "102,2,2,0,10,7,Pale Ale|beer|3~Café Crème|coffee|1",
    "103,3,2,0,11,-7,Dog Biscits|dog food|1~Bananas|fresh fruits|1",
    "104,1,3,0,24,7,Sourdough Loaf|bread|1",
    "105,4,1,1,8,,Whole Milk|milk|1~Bananas|fresh fruits|1",
]
STORE_ROWS = [
    (201, 5, 4, 2, 12, 10.0, "Tomato Soup|soup|3~Bananas|fresh fruits|2"),
    (202, 6, 4, 2, 13, 10.0, "Trail Mix|nuts|1"),
    (203, 7, 2, 3, 14, 8.0, "Whole Milk|cheese|4"),
    (204, 8, 5, 4, 15, 20.0, "Bananas|fresh fruits|5"),
    (205, 9, 5, 4, 16, 20.0, "Bananas|fresh fruits|1"),
]
WANT_LABELS = {"1": "Mom", "2": "Single", "3": "Pet Friendly", "4": "A complete mystery",
               "5": "Pet Friendly", "6": "A complete mystery", "7": "A complete mystery",
               "8": "A complete mystery", "9": "A complete mystery"}
WANT_SEGMENTS = sorted([("1", "You've Got a Friend in Me"), ("2", ""), ("3", ""),
                        ("5", "Baby come Back"), ("6", ""), ("8", "Special Offers"), ("9", "")])


@pytest.fixture()
def golden(spark):
    t0 = dt.datetime(2026, 1, 1)
    items = [dict(zip(["product_name", "aisle", "department"], i)) for i in FEED_ITEMS]
    feed = spark.createDataFrame(
        [(1, t0, [{"items": items}, {"items": [
            {"product_name": "Never Read", "aisle": "none", "department": "none"}]}])],
        FEED_SCHEMA)
    exports = spark.createDataFrame(
        [("00.csv", t0, i, bytearray(line.encode("cp1252"))) for i, line in enumerate(CSV_LINES)],
        EXPORT_SCHEMA)
    store = spark.createDataFrame([(*r, t0) for r in STORE_ROWS], STORE_SCHEMA)
    empty = jobs.State(spark.createDataFrame([], CAT_SCHEMA), spark.createDataFrame([], FACT_SCHEMA),
                       spark.createDataFrame([], LABEL_SCHEMA))
    return feed, store, exports, empty


def test_golden_first_run(spark, golden):
    feed, store, exports, empty = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-"))
    out = jobs.incremental_load_run(spark, wh, empty, feed, store, exports)
    assert out["catalog"].count() == 9
    assert out["rejects"].count() == 0
    staged = out["staged"].collect()
    assert len(staged) == 16
    first = [r for r in staged if r.order_id == "101" and r.product == "whole milk"][0]
    assert (first.aisle, first.order_hour_of_day, first.add_to_cart_order) == (
        "milk", 9, decimal.Decimal("6.00"))
    assert any(r.product == "Dog Biscuits" for r in staged)
    labels = {r.user_id: r.user_category for r in out["labels"].collect()}
    assert labels == WANT_LABELS
    assert sorted(tuple(r) for r in out["segmentation"].collect()) == WANT_SEGMENTS


def test_golden_second_run(spark, golden):
    feed, store, exports, empty = golden
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden2-"))
    jobs.incremental_load_run(spark, wh, empty, feed, store, exports)
    keys_before = {r.user_id: r.user_category_key for r in wh.snapshot(jobs.LABELS).collect()}
    cat_keys = {r.prod_product_details_key for r in wh.snapshot(jobs.CATALOG_TABLE).collect()}
    state = jobs.state_after(wh, empty)
    new_store = spark.createDataFrame(
        [(301, 1, 4, 5, 9, 19.0, "Pale Ale|beer|5", dt.datetime(2026, 1, 2))], STORE_SCHEMA)
    no_files = exports.limit(0)
    out = jobs.incremental_load_run(spark, wh, state, feed, new_store, no_files)
    catalog = out["catalog"].collect()
    assert len(catalog) == 9 and not cat_keys & {r.prod_product_details_key for r in catalog}
    assert out["facts"].count() == 17
    labels = {r.user_id: (r.user_category_key, r.user_category) for r in out["labels"].collect()}
    assert labels["1"] == (keys_before["1"], "A complete mystery")
    seg = sorted(r.user_segmentation for r in out["segmentation"].collect() if r.user_id == "1")
    assert seg == ["", "You've Got a Friend in Me"]


def test_later_runs_segment_and_label_from_stored_totals(spark, small_dir):
    facts = read_table(spark, small_dir, "order_history").select(*jobs.FACT_COLUMNS)
    # Batches cut through orders, so later ones change the totals of stored orders.
    parts = [facts.filter(F.pmod(F.col(jobs.FACT_KEY), F.lit(50)).isin(*part))
             for part in ([*range(48)], [48], [49])]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="segments-"))
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    gone = facts.limit(0)   # later runs must not need the old lines
    done = parts[1].limit(0)
    for i, part in enumerate(parts):
        run_id = wh.new_run_id()
        got = jobs.resegment_step(wh, run_id, gone, part)
        labelled = jobs.categorize_step(wh, run_id, gone, part, labels)
        wh.commit(run_id, [(t, None) for t in (jobs.SEGMENTS, jobs.BASKET_TOTALS, jobs.BASKET_HISTOGRAM,
                                               jobs.CUSTOMER_TOTALS, jobs.BUCKET_HISTORY, jobs.LABELS)])
        done = done.unionByName(part)
        want = segments.segment_users(done)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())), i
        want = categories.category_labels(categories.user_bucket_totals(done))
        assert (Counter(map(tuple, labelled.select("user_id", "user_category").collect()))
                == Counter(map(tuple, want.collect()))), i


def test_a_small_batch_reads_few_stored_baskets(spark, small_dir):
    facts = read_table(spark, small_dir, "order_history").select(*jobs.FACT_COLUMNS)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="baskets-"))
    run_id = wh.new_run_id()
    jobs.resegment_step(wh, run_id, facts, facts.limit(0))
    wh.commit(run_id, [(jobs.BASKET_TOTALS, None)])
    changed = wh.written(jobs.BASKET_TOTALS, run_id).filter("order_dow is not null").limit(1)
    before = jobs.stored_totals(wh, changed)
    assert before.count() == 1
    plan = before._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*share#\d+ = \d+", plan)
