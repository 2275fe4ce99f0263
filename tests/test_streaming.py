"""Streaming jobs equal their batch queries, across small triggers and a restart."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from basketlab.operators import baskets, categories, reports, versions
from basketlab.operators.ingest import ingest
from basketlab.sources.tables import read_table
from basketlab.sources.warehouse import Warehouse
from basketlab.streaming import jobs as sj


def _land(df, folder, files, by=None):
    (df.repartition(files, by) if by else df.repartition(files)).write.mode("append") \
        .parquet(folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_heatmap_survives_a_restart(spark, small_dir):
    facts = read_table(spark, small_dir, "order_history")
    root = tempfile.mkdtemp(prefix="stream-heat-")
    landing, wh, ckpt = f"{root}/landing", Warehouse(spark, f"{root}/wh"), f"{root}/ckpt"
    first, second = facts.randomSplit([0.5, 0.5], seed=3)
    _land(first, landing, 3)
    sj.stream_weekday_hour_counts(spark, landing, facts.schema, wh, ckpt, max_files_per_trigger=1)
    _land(second, landing, 3)
    out = sj.stream_weekday_hour_counts(spark, landing, facts.schema, wh, ckpt,
                                        max_files_per_trigger=2)
    assert _rows(out) == _rows(reports.weekday_hour_heatmap(facts))


def test_cdc_keeps_the_newest_version(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sj, "MERGE_EVERY", 2)
    store = read_table(spark, odd_dir, "store_orders")
    root = tempfile.mkdtemp(prefix="stream-cdc-")
    # Land newer versions first, so older ones arrive late.
    late = store.filter(F.col("modified_at") < F.lit("2026-03-01").cast("timestamp_ntz"))
    early = store.subtract(late)
    _land(early, f"{root}/landing", 2)
    _land(late, f"{root}/landing", 3)
    wh = Warehouse(spark, f"{root}/wh")
    out = sj.stream_store_orders_cdc(spark, f"{root}/landing", store.schema, wh, f"{root}/ckpt",
                                     max_files_per_trigger=1)
    assert _rows(out) == _rows(versions.latest_store_orders(store))
    # Of five batches the first four are merged, and only the last one's own rows are read.
    merged = f"{sj.LATEST}_merged"
    assert wh.last_run(merged) == sj.run_id(3)
    assert sj.kept_rows(wh, sj.LATEST).count() == wh.snapshot(merged).count() + wh.written(sj.LATEST, sj.run_id(4)).count()


def test_export_stream_equals_batch_ingest(spark, small_dir):
    exports = read_table(spark, small_dir, "order_exports")
    catalog = read_table(spark, small_dir, "product_catalog")
    # One file never gets its header; its lines are rejects.
    headless = exports.agg(F.min("file_name")).first()[0]
    exports = exports.filter((F.col("file_name") != headless) | (F.col("line_no") != 0))
    root = tempfile.mkdtemp(prefix="stream-exp-")
    # Lines of one file land in several parts, some before their header.
    _land(exports, f"{root}/landing", 4)
    wh = Warehouse(spark, f"{root}/wh")
    staged = sj.stream_export_ingest(spark, f"{root}/landing", exports.schema, catalog, wh,
                                     f"{root}/ckpt", max_files_per_trigger=1)
    c = baskets.classify_items(baskets.raw_orders(None, exports))
    batch = ingest(c, catalog)
    assert _rows(staged) == _rows(batch.staged)
    assert _rows(sj.export_rejects(wh)) == _rows(batch.rejects)


def test_reject_counts_equal_batch(spark, odd_dir):
    exports = read_table(spark, odd_dir, "order_exports")
    root = tempfile.mkdtemp(prefix="stream-rej-")
    _land(exports, f"{root}/landing", 3)
    out = sj.stream_reject_monitor(spark, f"{root}/landing", exports.schema,
                                   Warehouse(spark, f"{root}/wh"), f"{root}/ckpt",
                                   max_files_per_trigger=1)
    c = baskets.classify_items(baskets.raw_orders(None, exports))
    want = (c.filter(F.col("reason").isNotNull())
            .groupBy(F.to_date("landed_at").alias("landed_date"), "reason").count())
    assert _rows(out) == _rows(want)


def test_label_stream_equals_batch_and_keeps_its_start(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sj, "MERGE_EVERY", 3)
    facts = read_table(spark, small_dir, "order_history")
    labels = read_table(spark, small_dir, "user_categories")
    early = facts.filter(F.col("prod_order_details_key") % 2 == 0)
    late = facts.filter(F.col("prod_order_details_key") % 2 == 1)
    root = tempfile.mkdtemp(prefix="stream-labels-")
    wh = Warehouse(spark, f"{root}/wh")
    first, second = late.randomSplit([0.5, 0.5], seed=3)
    _land(first, f"{root}/landing", 2)
    sj.stream_user_categories(spark, f"{root}/landing", facts.schema, early, labels, wh,
                              f"{root}/ckpt", max_files_per_trigger=1)
    _land(second, f"{root}/landing", 2)
    # By now the stored history holds the streamed lines too; they must not count twice.
    out = sj.stream_user_categories(spark, f"{root}/landing", facts.schema, facts, labels, wh,
                                    f"{root}/ckpt", max_files_per_trigger=1)
    want = categories.category_upsert(
        labels, categories.category_labels(categories.user_bucket_totals(facts)), 10**6)
    assert _rows(out.select("user_id", "user_category")) == _rows(want.select("user_id", "user_category"))
    assert out.select("user_category_key").distinct().count() == out.count()
