"""Physical plans: pruned scans, pushed filters, no cartesian products, Python only where needed."""

from __future__ import annotations

import pytest

from basketlab.operators import versions
from basketlab.plans import categories, ingest, jobs, mining, reports, segments, store
from basketlab.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    jobs.segment_users, segments.segment_label_counts, categories.category_labels,
    categories.category_distribution, categories.user_category_changes,
    reports.weekday_hour_heatmap, reports.top_products_by_department, reports.top_users_by_volume,
    reports.user_order_profile, reports.heavy_hitter_products, reports.data_quality_profile,
    ingest.unpack_order_lines, jobs.order_line_rejects, ingest.lines_in_catalog,
    ingest.enrich_exact, ingest.export_file_summary, store.latest_store_orders,
    store.orders_in_multiple_sources, store.resent_export_files, mining.reorder_rate_by_product,
]


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_and_no_pairs(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    assert not any(n in text for n in PYTHON_NODES)
    assert not any(n in text for n in PAIR_NODES)


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(reports.weekday_hour_heatmap(spark, small_dir))
    assert ("ReadSchema: struct<order_id:string,order_dow:string,order_hour_of_day:int,"
            "add_to_cart_order:decimal(6,2)>") in text


def test_watermark_filter_reaches_the_scan(spark, small_dir):
    orders = read_table(spark, small_dir, "store_orders")
    text = plan(versions.store_orders_changed_since(orders, store.DEFAULT_WATERMARK))
    assert "PushedFilters: [IsNotNull(modified_at), GreaterThan(modified_at," in text


def test_catalog_side_is_broadcast(spark, small_dir):
    text = plan(ingest.lines_in_catalog(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
