"""Jobs that repair, replace or follow the facts, against plain-Python readings of small rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

from basketlab.operators import categories, quality, segments
from basketlab.plans import ingest, jobs, store
from basketlab.sources import exports as ex, feed
from basketlab.sources.tables import read_table
from basketlab.sources.warehouse import Warehouse

FACTS = ("prod_order_details_key long, order_id string, user_id string, order_number string, "
         "order_dow string, order_hour_of_day int, days_since_prior_order int, product string, "
         "aisle string, department string, add_to_cart_order decimal(6,2), loaded_at timestamp_ntz")


def _fact(key, order, user, department, day, gap=3, hour=9):
    return (key, order, user, "1", "2", hour, gap, "Milk", "milk", department, 1,
            dt.datetime(2026, 1, day, hour))


def _facts(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([r[:10] + (Decimal(r[10]),) + r[11:] for r in rows], FACTS)


def test_first_loads_keep_equal_lines_of_one_day(spark):
    facts = _facts(spark, [_fact(1, "a", "u", None, 1), _fact(2, "a", "u", None, 1),
                           _fact(3, "a", "u", None, 8), _fact(4, "a", "u", "pets", 8),
                           _fact(5, None, "u", None, 8)])
    kept = quality.first_loads(facts)
    assert sorted(r.prod_order_details_key for r in kept.collect()) == [1, 2, 4, 5]
    assert quality.first_loads(kept).count() == 4


def test_category_history_follows_labels_day_by_day(spark, small_dir):
    facts = read_table(spark, small_dir, "order_history")
    days = sorted(r[0] for r in facts.selectExpr("to_date(loaded_at)").distinct().collect())
    active = defaultdict(set)
    for r in facts.selectExpr("user_id", "to_date(loaded_at) AS day").distinct().collect():
        active[r.day].add(r.user_id)
    runs = defaultdict(list)
    for day in days[:6]:
        so_far = facts.filter(f"to_date(loaded_at) <= '{day}'")
        for r in categories.category_labels(categories.user_bucket_totals(so_far)).collect():
            if r.user_id in active[day] and (not runs[r.user_id]
                                             or runs[r.user_id][-1][0] != r.user_category):
                runs[r.user_id].append((r.user_category, day))
    want = Counter((user, label, start, held[i + 1][1] if i + 1 < len(held) else None)
                   for user, held in runs.items() for i, (label, start) in enumerate(held))
    got = categories.category_history(facts.filter(f"to_date(loaded_at) <= '{days[:6][-1]}'"))
    assert Counter(map(tuple, got.collect())) == want


def test_segment_changes_and_campaign_list(spark, small_dir):
    facts = read_table(spark, small_dir, "order_history")
    when = dt.datetime(2026, 5, 1)
    before = Counter(map(tuple, segments.segment_users(
        facts.filter("loaded_at < timestamp_ntz'2026-05-01 00:00:00'")).collect()))
    after = Counter(map(tuple, segments.segment_users(facts).collect()))
    want = {(*k, before[k], after[k]) for k in before | after if before[k] != after[k]}
    assert set(map(tuple, segments.segment_changes(facts, when).collect())) == want

    labels = categories.category_labels(categories.user_bucket_totals(facts))
    names = defaultdict(set)
    for user, label in after:
        if label:
            names[user].add(label)
    got = segments.campaign_list(labels, segments.segment_users(facts)).collect()
    assert {(r.user_id, r.user_category, tuple(r.segments)) for r in got} == {
        (r.user_id, r.user_category, tuple(sorted(names[r.user_id])))
        for r in labels.collect() if r.user_id is not None}


def test_new_orders_replace_their_earlier_lines(spark):
    facts = _facts(spark, [_fact(1, "10", "u", None, 1), _fact(2, " 11 ", "u", None, 1),
                           _fact(3, "12", "u", None, 1), _fact(4, None, "u", None, 1)])
    orders = spark.createDataFrame(
        [(10, 1, 1, 2, 9, 3.0, dt.datetime(2026, 1, 2), "Milk|milk|1~Milk|milk|2"),
         (10, 1, 1, 2, 9, 3.0, dt.datetime(2026, 1, 3), "Milk|milk|5"),
         (11, 1, 1, 2, 9, 3.0, dt.datetime(2026, 1, 3), "Milk|milk|6"),
         (12, 1, 1, 2, 9, 3.0, dt.datetime(2026, 1, 2), "Milk|milk|7"),
         (12, 1, 1, 2, 9, 3.0, dt.datetime(2026, 1, 3), None)],
        "order_id long, user_id long, order_number int, order_dow int, order_hour_of_day int, "
        "days_since_prior_order double, modified_at timestamp_ntz, order_detail string")
    header = b"ORDER_ID,USER_ID,ORDER_NUMBER,ORDER_DOW,ORDER_HOUR_OF_DAY,DAYS_SINCE_PRIOR_ORDER,ORDER_DETAIL"
    files = spark.createDataFrame(
        [(name, dt.datetime(2026, 1, day), n, line)
         for name, day in (("first.csv", 2), ("again.csv", 9))
         for n, line in enumerate([header, b"10,1,1,2,9,3,Milk|milk|8", b"13,1,1,2,9,3,Milk|milk|9"])],
        "file_name string, landed_at timestamp_ntz, line_no int, line binary")
    catalog = spark.createDataFrame([(1, "Milk", "milk", "dairy")],
                                    "prod_product_details_key long, product_name string, "
                                    "aisle string, department string")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="replace-"))
    once = jobs.replace_orders_step(wh, facts, orders, files, catalog)
    rows = once.collect()
    # Order 12's newest version is empty, so its stored line stays; the second file repeats the first.
    assert sorted((str(r.order_id), int(r.add_to_cart_order)) for r in rows) == [
        ("10", 5), ("11", 6), ("12", 1), ("13", 9), ("None", 1)]
    keys = [r.prod_order_details_key for r in rows]
    assert len(set(keys)) == 5 and {3, 4} < set(keys) and min(set(keys) - {3, 4}) > 4
    again = jobs.replace_orders_step(wh, once, orders, files, catalog)
    assert Counter(tuple(r)[1:] for r in again.collect()) == Counter(tuple(r)[1:] for r in rows)


def test_discovered_products_join_the_catalog_when_asked(spark, small_dir):
    catalog, documents = (read_table(spark, small_dir, t) for t in ("product_catalog", "catalog_feed"))
    ordered = spark.createDataFrame([("Zebra cake", "cakes"), ("ZEBRA CAKE", "cakes")],
                                    "product string, aisle string")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="discover-"))
    plain = jobs.merge_step(wh, "run-1", catalog, documents)
    more = jobs.merge_step(wh, "run-2", catalog, documents, ordered)
    found = more.filter("upper(product_name) = 'ZEBRA CAKE'").collect()
    assert [(r.department, r.is_new) for r in found] == [(None, True)] * 2
    assert more.count() == plain.count() + 2
    third = jobs.merge_step(wh, "run-3", more.drop("is_new"), documents, ordered)
    triple = ["product_name", "aisle", "department", "is_new"]
    assert (Counter(map(tuple, third.select(*triple).collect()))
            == Counter(map(tuple, more.select(*triple).collect())))


def test_a_refresh_adds_products_that_only_orders_name(spark, small_dir):
    catalog, documents = (read_table(spark, small_dir, t) for t in ("product_catalog", "catalog_feed"))
    ordered = spark.createDataFrame([("Zebra cake", "cakes"), ("ZEBRA CAKE", "cakes"), (None, "cakes")],
                                    "product string, aisle string")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-"))
    plain = jobs.refresh_step(wh, "run-1", catalog, documents)
    more = jobs.refresh_step(wh, "run-2", catalog, documents, ordered)
    triple = ["product_name", "aisle", "department"]
    extra = Counter(map(tuple, more.select(*triple).collect())) - Counter(map(tuple, plain.select(*triple).collect()))
    assert extra == Counter([("Zebra cake", "cakes", None), ("ZEBRA CAKE", "cakes", None), (None, "cakes", None)])
    assert more.select("prod_product_details_key").distinct().count() == more.count() == plain.count() + 3


def test_every_item_is_staged_or_rejected(spark, small_dir):
    rejects = jobs.staged_order_rejects(spark, small_dir)
    missed = rejects.filter("reason = 'no_match'")
    lines = ingest.unmatched_product_report(spark, small_dir).groupBy().sum("lines").first()[0]
    assert missed.count() == lines > 0
    assert missed.filter("size(split(raw, '[|]')) < 2").count() == 0
    assert (rejects.count() - missed.count()) == jobs.order_line_rejects(spark, small_dir).count()


def test_an_extract_starts_where_the_last_one_ended(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="extract-"))
    orders = read_table(spark, small_dir, "store_orders")
    early = orders.filter("modified_at < timestamp_ntz'2026-05-01 00:00:00'")
    first = store.extract_changes(wh, early)
    mark = first.agg({"modified_at": "max"}).first()[0]
    second = store.extract_changes(wh, orders)
    assert second.agg({"modified_at": "min"}).first()[0] > mark
    assert store.extract_changes(wh, orders).count() == 0
    assert store.extract_changes(wh, orders).count() == 0


def test_documents_read_alike_however_written(spark, tmp_path):
    texts = {
        "feed_1.json": '{"results": [{"items": [{"PRODUCT_NAME": "Caf\\u00e9", "Aisle": null, "x": {"y": 1}}, null]},'
                       ' {"items": [{"product_name": "sample"}]}]}',
        "feed_2.json": '{\n "results": [\n {"items": [{"aisle": "a|b", "product_name": " Café "}]}]}',
        "feed_3.json": '{"results": []}', "feed_4.json": '{"results": [{"items": [{"product_name": "cut',
        "feed_5.json": "\n",
        "feed_6.json": '{"results": [{"items": [{"product_name": "a"}]}]} more'}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    documents = feed.read_feed_folder(spark, str(tmp_path))
    rows = {(r.feed_id, r.pos, r.product_name, r.aisle, r.department)
            for r in feed.feed_document_scan(documents).collect()}
    assert rows == {(1, 0, "Café", None, None), (1, 1, None, None, None), (2, 0, " Café ", "a|b", None)}
    assert {r.feed_id for r in feed.unreadable_documents(documents).collect()} == {4, 5, 6}


def test_lines_keep_their_numbers_when_files_are_split(spark, tmp_path):
    lines = {"a +b.csv": [f"{i},{'é' * (i % 7)}".encode("cp1252") for i in range(500)],
             "orders_1.csv": [b"x", b"", b"y"]}
    (tmp_path / "a +b.csv").write_bytes(b"\n".join(lines["a +b.csv"]) + b"\n")
    (tmp_path / "orders_1.csv").write_bytes(b"\r\n".join(lines["orders_1.csv"]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = ex.read_export_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter((r.file_name, r.line_no, bytes(r.line)) for r in rows) == Counter(
        (name, i, line) for name, own in lines.items() for i, line in enumerate(own))
