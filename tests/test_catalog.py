"""Feed staging, merging and history against step-by-step Python versions."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketlab.operators import catalog as cat, feeds
from basketlab.plans import catalog as plans
from basketlab.sources.feed import catalog_feed_scan
from tests.bruteforce import WS

FEED_SCHEMA = ("feed_id long, fetched_at timestamp_ntz, results array<struct<items:"
               "array<struct<product_name:string,aisle:string,department:string>>>>")
CAT_SCHEMA = "prod_product_details_key long, product_name string, aisle string, department string"


def _up(x):
    return None if x is None else x.upper()


def py_dedupe(items):
    """items: list of (pos, name, aisle, dept) of one document."""
    first = {}
    for pos, *t in sorted(items, key=lambda r: r[0]):
        first.setdefault(tuple(_up(x) for x in t), (pos, *t))
    stripped = {}
    for pos, *t in sorted(first.values()):
        key = tuple(None if x is None else x.strip(WS) for x in t)
        stripped.setdefault(key, pos)
    return sorted((pos, *k) for k, pos in stripped.items())


def py_refresh(catalog, docs):
    """catalog: list of (key, n, a, d); docs: list of staged rows per doc, in order."""
    rows = list(catalog)
    next_key = max([r[0] for r in rows], default=0)
    for staged in docs:
        staged = [s for s in staged if not (len(s[1] or "") > 200 or len(s[2] or "") > 100
                                            or len(s[3] or "") > 100)]
        triples = {tuple(s[1:]) for s in staged}
        rows = [r for r in rows if tuple(r[1:]) not in triples]
        for s in sorted(staged):
            next_key += 1
            rows.append((next_key, *s[1:]))
    return rows


def test_dedupe_feed_keeps_first_then_strips(spark):
    # A made-up feed document with case and padding variants of one product.
    items = [("Milk", "dairy", "x"), (" Milk", "dairy", "x"), ("milk", "dairy", "x"),
             ("MILK", "DAIRY", "X"), (None, None, None), (None, None, None)]
    feed = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), [{"items": [dict(zip(
            ["product_name", "aisle", "department"], i)) for i in items]}])], FEED_SCHEMA)
    got = sorted((tuple(r)[1:] for r in cat.dedupe_feed(catalog_feed_scan(feed)).collect()),
                 key=repr)
    want = sorted(py_dedupe([(p, *t) for p, t in enumerate(items)]), key=repr)
    assert got == want
    assert [r[1] for r in got].count("Milk") == 1


def test_refresh_equals_sequential_merges(spark, odd_dir):
    feed_rows = pq.read_table(os.path.join(odd_dir, "catalog_feed.parquet")).to_pylist()
    catalog_rows = [tuple(r.values()) for r in
                    pq.read_table(os.path.join(odd_dir, "product_catalog.parquet")).to_pylist()]
    docs = []
    for doc in sorted(feed_rows, key=lambda d: (d["fetched_at"], d["feed_id"])):
        first = doc["results"][0]["items"] if doc["results"] else []
        items = [(p, *((None, None, None) if it is None else
                       (it["product_name"], it["aisle"], it["department"])))
                 for p, it in enumerate(first or [])]
        docs.append(py_dedupe(items))
    want = py_refresh(catalog_rows, docs)
    got = plans.refresh_catalog_result(spark, odd_dir)["catalog"].select(*cat.CATALOG_COLUMNS)
    got = [tuple(r) for r in got.collect()]
    assert sorted((r[1:] for r in got), key=repr) == sorted((r[1:] for r in want), key=repr)
    keys = [r[0] for r in got]
    assert len(keys) == len(set(keys))
    stored = {r[0] for r in catalog_rows}
    assert min(k for k in keys if k not in stored) > max(stored)


def test_merge_is_null_safe_and_keeps_retired_rows(spark):
    catalog = spark.createDataFrame(
        [(1, "Milk", "dairy", None), (2, "Old", "gone", "x"), (5, "Milk", "dairy", "dairy eggs")],
        CAT_SCHEMA)
    feed = spark.createDataFrame(
        [(9, dt.datetime(2026, 1, 1), [{"items": [
            {"product_name": "Milk", "aisle": "dairy", "department": None},
            {"product_name": "Milk", "aisle": "dairy", "department": "frozen"}]}])], FEED_SCHEMA)
    out = feeds.refresh(catalog, feed)["catalog"].orderBy("prod_product_details_key").collect()
    assert [(r.prod_product_details_key, r.department, r.is_new) for r in out] == [
        (2, "x", False), (5, "dairy eggs", False), (6, None, True), (7, "frozen", True)]


def test_catalog_versions_runs(spark):
    rows = []
    for i, present in enumerate([True, True, False, True]):
        items = [{"product_name": "A", "aisle": "x", "department": None}] if present else []
        items.append({"product_name": "B", "aisle": "y", "department": f"d{i % 2}"})
        rows.append((100 + i, dt.datetime(2026, 1, 1 + 7 * i), [{"items": items}]))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    v = sorted((r.product_key, r.department_key, r.valid_from.day,
                r.valid_to.day if r.valid_to else None, r.fetches)
               for r in feeds.catalog_versions(feed).collect())
    assert ("A", None, 1, 15, 2) in v and ("A", None, 22, None, 1) in v
    changes = {r.feed_id: (r.listings, r.added, r.dropped, r.moved)
               for r in feeds.catalog_changes_by_fetch(feed).collect()}
    assert changes[100] == (2, 2, 0, 0)
    assert changes[101] == (2, 1, 1, 1)
    assert changes[102] == (1, 1, 2, 1)


def test_merge_catalog_keys_new_rows_in_feed_order(spark):
    catalog = spark.createDataFrame(
        [(3, "Milk", "dairy", None), (4, "Tea", "drinks", "beverages")], CAT_SCHEMA)
    staged = spark.createDataFrame(
        [(2, 0, "Milk", "dairy", None), (1, 5, "Bread", "bakery", "bakery"),
         (1, 2, "Tea", "drinks", "pantry")],
        "feed_id long, pos int, product_name string, aisle string, department string")
    out = cat.merge_catalog(catalog, staged, 10).collect()
    assert sorted((r.prod_product_details_key, r.product_name, r.department, r.is_new)
                  for r in out) == [
        (4, "Tea", "beverages", False), (11, "Tea", "pantry", True),
        (12, "Bread", "bakery", True), (13, "Milk", None, True)]


def test_items_of_one_document_are_dealt_to_several_tasks(spark, capsys):
    items = [{"product_name": f"P{i}", "aisle": "x", "department": None} for i in range(9)]
    feed = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), [{"items": items}])], FEED_SCHEMA)
    staged = cat.dedupe_feed(catalog_feed_scan(feed))
    staged.explain()
    assert "hashpartitioning(pos" in capsys.readouterr().out
    assert staged.count() == len(items)
