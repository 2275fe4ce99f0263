"""Odd but ordinary input: long fields, huge numbers, empty batches, number-like names."""

from __future__ import annotations

import datetime as dt

import pytest

from basketlab.operators import baskets
from basketlab.operators.quality import check_constraints
from basketlab.plans import jobs
from basketlab.session import scratch_path
from basketlab.sources.exports import export_csv_scan
from basketlab.sources.warehouse import Warehouse

HEADER = "ORDER_ID,USER_ID,ORDER_NUMBER,ORDER_DOW,ORDER_HOUR_OF_DAY,DAYS_SINCE_PRIOR_ORDER,ORDER_DETAIL"
LANDED = dt.datetime(2026, 3, 1)


def exports(spark, files: dict[str, list[str]]):
    """Export files made up for the test, one row per line, each with a header."""
    rows = [(name, LANDED, n, bytearray(line, "cp1252")) for name, lines in files.items()
            for n, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no int, line binary")


def store(spark, rows=()):
    return spark.createDataFrame(
        list(rows), "order_id long, user_id long, order_number int, order_dow int, order_hour_of_day int, "
                    "days_since_prior_order double, order_detail string, modified_at timestamp_ntz")


def catalog(spark):
    return spark.createDataFrame([(1, "Milk", "dairy", "dairy eggs")],
                                 "prod_product_details_key long, product_name string, aisle string, department string")


def facts(spark):
    return spark.createDataFrame([], jobs_schema())


def jobs_schema():
    from basketlab.sources.warehouse import FACT_SCHEMA
    return FACT_SCHEMA.removesuffix(", run_id string, batch_id string")


def test_long_quoted_basket_is_one_field(spark):
    basket = "~".join(['a ""b"", c|dairy|1'] * 11_000)
    assert len(basket) > 200_000
    row = export_csv_scan(exports(spark, {"f": [f'1,2,3,4,5,6,"{basket}"']})).first()
    assert row.order_detail == basket.replace('""', '"')


@pytest.mark.parametrize("hour, gap, quantity, reason", [
    ("5", "6", "1e50", "too_large"), ("5", "6", "9" * 41, "too_large"), ("5", "6", "9999.99", None),
    ("5", "6", "9999.996", "too_large"), ("99999999999", "6", "1", "bad_number"),
    ("5", "1e30", "1", "bad_number")])
def test_numbers_that_do_not_fit_are_rejected(spark, hour, gap, quantity, reason):
    raw = baskets.raw_orders(None, exports(spark, {"f": [f"1,2,3,4,{hour},{gap},Milk|dairy|{quantity}"]}))
    row = baskets.classify_items(raw).first()
    assert row.reason == reason
    assert reason or row.add_to_cart_order is not None


def test_different_products_with_bars_are_no_duplicates(spark):
    rows = spark.createDataFrame([(1, "a|b", "c", "d"), (2, "a", "b|c", "d")], catalog(spark).schema)
    labels = spark.createDataFrame([], "user_category_key long, user_id string, user_category string")
    assert check_constraints(rows, facts(spark), labels).count() == 0


def test_keys_go_on_from_the_last_run(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-keys"))
    orders = store(spark, [(1, 1, 1, 1, 1, 1.0, "Milk|dairy|1~Eggs|dairy|2", LANDED)])
    first, second = ({r[jobs.FACT_KEY] for r in jobs.key_lines(wh, facts(spark), orders).collect()}
                     for _ in range(2))
    assert len(first) == len(second) == 2 and min(second) > max(first)


def test_replay_survives_empty_batches_stops_and_number_like_names(spark, monkeypatch):
    wh = Warehouse(spark, scratch_path(spark, "test-replay"))
    landed = exports(spark, {"0012": ["1,2,3,4,5,6,Milk|dairy|1"], "0013": ["broken,line"]})

    def load(files):
        return jobs.replay_safe_run(spark, wh, facts(spark), store(spark), files, catalog(spark))

    # only rejected lines: recorded as loaded, with nothing in the facts
    assert load(landed.filter("file_name = '0013'")) == 2
    # a run that stops after its facts are written, but before it is recorded
    whole = jobs.promote_step

    def stop(*args, **kwargs):
        whole(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "promote_step", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        load(landed)
    monkeypatch.undo()
    assert load(landed) == 1
    assert load(landed) == 0
    lines = {r.batch_id: r.lines for r in jobs.loaded_batches(wh).collect()}
    assert lines["0012"] == 1 and lines["0013"] == 0
    assert wh.facts().count() == 1
