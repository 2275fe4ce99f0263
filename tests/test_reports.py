"""Fact-table reports, segments and categories against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from basketlab.operators import reports as report_operators
from basketlab.plans import categories, jobs, reports, segments
from tests.oracle import assert_same

CASES = [
    (segments.recency_bands, segments.RECENCY_BANDS_SQL),
    (segments.order_totals_by_band, segments.ORDER_TOTALS_BY_BAND_SQL),
    (segments.user_totals_by_band, segments.USER_TOTALS_BY_BAND_SQL),
    (segments.basket_quartiles, segments.BASKET_QUARTILES_SQL),
    (segments.attach_thresholds, segments.ATTACH_THRESHOLDS_SQL),
    (jobs.segment_users, segments.SEGMENT_USERS_SQL),
    (segments.segment_label_counts, segments.SEGMENT_LABEL_COUNTS_SQL),
    (categories.department_buckets, categories.DEPARTMENT_BUCKETS_SQL),
    (categories.user_department_totals, categories.USER_DEPARTMENT_TOTALS_SQL),
    (categories.user_bucket_totals, categories.USER_BUCKET_TOTALS_SQL),
    (categories.user_bucket_shares, categories.USER_BUCKET_SHARES_SQL),
    (categories.category_labels, categories.CATEGORY_LABELS_SQL),
    (categories.category_distribution, categories.CATEGORY_DISTRIBUTION_SQL),
    (categories.user_category_changes, categories.USER_CATEGORY_CHANGES_SQL),
    (reports.weekday_hour_heatmap, reports.WEEKDAY_HOUR_HEATMAP_SQL),
    (reports.top_products_by_department, reports.TOP_PRODUCTS_BY_DEPARTMENT_SQL),
    (reports.top_users_by_volume, reports.TOP_USERS_BY_VOLUME_SQL),
    (reports.user_order_profile, reports.USER_ORDER_PROFILE_SQL),
    (reports.order_number_progression, reports.ORDER_NUMBER_PROGRESSION_SQL),
    (reports.basket_size_distribution, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.days_gap_histogram, reports.DAYS_GAP_HISTOGRAM_SQL),
    (reports.department_quantity_totals, reports.DEPARTMENT_QUANTITY_TOTALS_SQL),
    (reports.customer_retention, reports.CUSTOMER_RETENTION_SQL),
    (reports.duplicate_fact_lines, reports.DUPLICATE_FACT_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[q.__name__ for q, _ in CASES[:3]])
def test_matches_sql_on_small_tables(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)



from basketlab.plans import catalog as catalog_plans, ingest as ingest_plans, store

STATE_CASES = [
    (ingest_plans.catalog_name_collisions, catalog_plans.CATALOG_NAME_COLLISIONS_SQL),
    (catalog_plans.check_constraints, catalog_plans.CHECK_CONSTRAINTS_SQL),
    (store.latest_store_orders, store.LATEST_STORE_ORDERS_SQL),
    (store.store_orders_changed_since, store.STORE_ORDERS_CHANGED_SINCE_SQL),
    (store.order_version_conflicts, store.ORDER_VERSION_CONFLICTS_SQL),
    (store.late_export_files, store.LATE_EXPORT_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", STATE_CASES, ids=[q.__name__ for q, _ in STATE_CASES])
def test_store_and_catalog_match_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


from basketlab.plans import mining

MINING_CASES = [
    (mining.product_pair_cooccurrence, mining.PRODUCT_PAIR_COOCCURRENCE_SQL),
    (mining.association_rules, mining.ASSOCIATION_RULES_SQL),
    (mining.reorder_rate_by_product, mining.REORDER_RATE_BY_PRODUCT_SQL),
]


@pytest.mark.parametrize("query,sql", MINING_CASES, ids=[q.__name__ for q, _ in MINING_CASES])
def test_mining_matches_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_users_is_exact_when_small_and_close_otherwise(spark, odd_dir):
    from basketlab.operators import reports as rep
    from basketlab.sources.tables import read_table
    from pyspark.sql import functions as F

    facts = read_table(spark, odd_dir, "order_history")
    got = {r.department_key: r.users
           for r in reports.approx_distinct_users_by_department(spark, odd_dir).collect()}
    exact = {r[0]: r[1] for r in facts.filter(F.col("user_id").isNotNull())
             .groupBy(rep.department_key("department")).agg(F.countDistinct("user_id"))
             .collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
    small = {r.department_key: r.users for r in rep.approx_distinct_users_by_department(
        facts, log_entries=10).collect()}
    assert all(small[k] == n if n < 1_000 else abs(small[k] - n) <= 0.15 * n for k, n in exact.items())


def test_heavy_hitters_are_exact_sums(spark, odd_dir):
    from basketlab.sources.tables import read_table
    from pyspark.sql import functions as F

    facts = read_table(spark, odd_dir, "order_history")
    total = float(facts.agg(F.sum("add_to_cart_order")).first()[0])
    per = {r[0]: float(r[1]) for r in facts.groupBy(
        F.upper(reports.strip_ws("product"))).agg(F.sum("add_to_cart_order")).collect()
        if r[0] is not None and r[1] is not None}
    got = {r.product_key: r.quantity for r in reports.heavy_hitter_products(spark, odd_dir)
           .collect()}
    assert set(got) == {k for k, q in per.items() if q >= 0.01 * total}


def test_grouping_of_duplicates_gets_tasks_by_the_number_of_lines(spark, small_dir, monkeypatch):
    facts = spark.read.parquet(f"{small_dir}/order_history.parquet")
    lines = facts.count()
    monkeypatch.setattr(report_operators, "GROUPED_LINES", lines // 40, raising=False)
    found = report_operators.duplicate_fact_lines(facts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # No line is grouped before it is dealt, and one exchange deals them all.
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert f", {-(-lines // (lines // 40))}), REPARTITION_BY_NUM" in plan
