"""Order sources and basket unpacking against a plain-Python version of the rules."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlab.functions.measures import round_quantity, stripped_number
from basketlab.functions.text import has_padding
from basketlab.operators import baskets, catalog as cat
from basketlab.plans import ingest, jobs
from basketlab.sources.exports import decode_cp1252, export_records, split_csv_line
from basketlab.sources.tables import read_table
from tests import bruteforce as bf


def _rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _norm(t):
    return tuple(x.quantize(decimal.Decimal("0.01")) if isinstance(x, decimal.Decimal) else x
                 for x in t)


@pytest.fixture(params=["odd_dir", "small_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_export_scan_matches_python_csv(spark, base):
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in _rows(base, "order_exports")]
    records, _ = bf.export_records(rows)
    want = Counter((f, n, *[rec[k] for k in bf.FIELDS]) for f, n, rec, _ in records)
    got = Counter(tuple(r) for r in ingest.export_csv_scan(spark, base).collect())
    assert got == want


def test_unpacking_matches_python_rules(spark, base):
    raw = (bf.store_raw(_rows(base, "store_orders"))
           + bf.export_raw([(r["file_name"], r["line_no"], r["line"])
                            for r in _rows(base, "order_exports")]))
    want_lines, want_rejects = bf.unpack(raw)
    got_lines = [_norm(tuple(r)) for r in ingest.unpack_order_lines(spark, base).collect()]
    got_rejects = [tuple(r) for r in jobs.order_line_rejects(spark, base).collect()]
    assert Counter(got_lines) == Counter(_norm(t) for t in want_lines)
    assert Counter(got_rejects) == Counter(want_rejects)


def test_every_item_is_staged_or_rejected_once(spark, odd_dir):
    classified = baskets.classify_items(baskets.raw_orders(
        read_table(spark, odd_dir, "store_orders"), read_table(spark, odd_dir, "order_exports")))
    lines = baskets.order_lines(classified).count()
    rejects = baskets.order_line_rejects(classified).count()
    assert lines + rejects == classified.count()


def test_catalog_split_is_a_partition(spark, odd_dir):
    lines = ingest.unpack_order_lines(spark, odd_dir)
    inside = ingest.lines_in_catalog(spark, odd_dir)
    outside = ingest.lines_not_in_catalog(spark, odd_dir)
    assert inside.count() + outside.count() == lines.count()


def test_edge_rows(spark):
    # Made-up orders that exercise each cleaning rule.
    rows = [
        (1, 1, 2, 0, -9, 7.0, "whole milk|MILK|6~ Bananas |fresh fruits|-2"),
        (2, 1, 1, 0, 10, 7.5, "A|b|1~C|d"),
        (3, 1, 1, 0, 10, None, "A|b|1|extra~"),
        (4, 1, 1, 0, 10, 1.0, None),
        (5, 1, 1, 0, 10, 1.0, "A|b|10000~A|b|9999.994~A|b|abc~" + "x" * 201 + "|b|1"),
    ]
    store = spark.createDataFrame(rows, "order_id long, user_id long, order_number int, "
                                  "order_dow int, order_hour_of_day int, "
                                  "days_since_prior_order double, order_detail string") \
        .withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    c = baskets.classify_items(baskets.raw_orders(store, None))
    got = {(r.order_id, r.item_pos): (r.reason, r.product, r.aisle, r.add_to_cart_order,
                                      r.order_hour_of_day, r.days_since_prior_order)
           for r in c.collect()}
    assert got[("1", 0)] == (None, "whole milk", "MILK", decimal.Decimal("6.00"), 9, 7)
    assert got[("1", 1)][1:4] == ("Bananas", "fresh fruits", decimal.Decimal("2.00"))
    assert got[("2", 0)][5] == 8  # 7.5 rounds half up
    assert got[("2", 1)][:4] == (None, "C", "d", None)  # missing quantity is NULL
    assert got[("3", 0)][0] is None and got[("3", 1)][0] == "empty_product"
    assert got[("4", None)][0] == "null_basket"
    assert [got[("5", i)][0] for i in range(4)] == ["too_large", None, "bad_number", "too_long"]
    assert got[("5", 1)][3] == decimal.Decimal("9999.99")


def test_csv_fields_and_decoding(spark):
    df = spark.createDataFrame(
        [(bytearray(b'1,"a,""b""",,\x80\x99'),), (bytearray(b',x'),)], "line binary")
    out = df.select(split_csv_line(decode_cp1252(F.col("line"))).alias("f")).collect()
    assert out[0].f == ["1", 'a,"b"', "", "€™"]
    assert out[1].f == ["", "x"]


def test_header_binding_ignores_order_and_case(spark):
    # Two made-up export files whose headers order and case their columns differently.
    lines = [
        ("a.csv", 0, b"ORDER_ID,USER_ID,ORDER_NUMBER,ORDER_DOW,ORDER_HOUR_OF_DAY,"
                     b"DAYS_SINCE_PRIOR_ORDER,ORDER_DETAIL"),
        ("a.csv", 1, b"10,20,1,2,3,4,P|a|1"),
        ("b.csv", 0, b" user_id ,order_id,order_number,order_dow,order_hour_of_day,"
                     b"days_since_prior_order,order_detail"),
        ("b.csv", 1, b"21,11,1,2,3,NA,P|a|1"),
        ("b.csv", 2, b"21,11,1"),
        ("b.csv", 3, b""),
    ]
    df = spark.createDataFrame([(f, n, bytearray(b)) for f, n, b in lines],
                               "file_name string, line_no int, line binary") \
        .withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    recs = {(r.source, r.line_no): r for r in export_records(df).collect()}
    assert recs[("a.csv", 1)].order_id == "10" and recs[("b.csv", 1)].order_id == "11"
    assert recs[("b.csv", 1)].user_id == "21" and recs[("b.csv", 2)].malformed
    assert ("b.csv", 3) not in recs


def test_exact_enrichment_multiplies_by_catalog_rows(spark):
    lines = spark.createDataFrame(
        [("s", "1", "u", "1", "0", 1, 1, 0, "Trail Mix", "NUTS", decimal.Decimal("2.00"))],
        "source string, order_id string, user_id string, order_number string, order_dow string, "
        "order_hour_of_day int, days_since_prior_order int, item_pos int, product string, "
        "aisle string, add_to_cart_order decimal(6,2)")
    catalog = spark.createDataFrame(
        [(1, "Trail Mix", "nuts", "snacks"), (2, "Trail Mix", "nuts", "bulk"),
         (3, None, "nuts", "x")],
        "prod_product_details_key long, product_name string, aisle string, department string")
    out = sorted((r.aisle, r.department) for r in cat.enrich_exact(lines, catalog).collect())
    assert out == [("nuts", "bulk"), ("nuts", "snacks")]


def test_items_are_parsed_once_not_again_by_filters(spark):
    raw = spark.createDataFrame([("f", "1", "2", "3", "4", "5", "6", "a|b|1~c|d|x", False, None, None)],
                                "source string, order_id string, user_id string, order_number string, "
                                "order_dow string, hour string, gap string, order_detail string, "
                                "malformed boolean, line_text string, landed_at timestamp_ntz")
    lines = baskets.order_lines(baskets.classify_items(raw))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
    assert plan.count("RLIKE") == 3     # the hour, the day gap and the quantity
    assert [r["product"] for r in lines.collect()] == ["a"]


def test_padding_is_found_at_every_border_and_only_there(spark):
    plain = ["Milk 1 l|dairy|1~Dark Bread|bakery|2", "a"]
    padded = [text for ws in bf.WS for text in (f"{ws}a|b", f"a{ws}|b", f"a|{ws}b", f"a{ws}~b", f"a~{ws}b", f"a|b{ws}")]
    rows = spark.createDataFrame([(t,) for t in plain + padded], "t string")
    found = [r.p for r in rows.select(has_padding("t", r"\~", r"\|").alias("p")).collect()]
    assert found == [False] * len(plain) + [True] * len(padded)


@pytest.mark.parametrize("quantity, want", [("3", "3.00"), ("-2", "2.00"), ("1.005", "1.01"), ("0", "0.00"), ("2.5e1", "25.00")])
def test_whole_and_broken_quantities_are_rounded_alike(spark, quantity, want):
    row = spark.createDataFrame([(quantity,)], "q string").select(round_quantity(stripped_number("q")).alias("q")).first()
    assert str(row.q) == want
