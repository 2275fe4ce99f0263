"""Catalog queries: feed staging, merge, refresh, history and discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import feeds
from basketlab.operators.quality import check_constraints as check
from basketlab.sources.tables import (CATALOG_FEED, ORDER_HISTORY, PRODUCT_CATALOG,
                                      USER_CATEGORIES, read_table)


def refresh_catalog_result(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Final catalog, staged rows and rejects after applying every feed document."""
    return feeds.refresh(read_table(spark, base, PRODUCT_CATALOG),
                         read_table(spark, base, CATALOG_FEED))


def catalog_changes_by_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Listings added, dropped and moved per fetch."""
    return feeds.catalog_changes_by_fetch(read_table(spark, base, CATALOG_FEED))


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rows breaking key, uniqueness or not-null constraints."""
    return check(read_table(spark, base, PRODUCT_CATALOG), read_table(spark, base, ORDER_HISTORY),
                 read_table(spark, base, USER_CATEGORIES))


CATALOG_NAME_COLLISIONS_SQL = """
SELECT upper(product_name) AS product_key, upper(aisle) AS aisle_key, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(department))), []) AS departments
FROM product_catalog WHERE product_name IS NOT NULL AND aisle IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'product_catalog' AS table_name, 'pk' AS constraint_name,
       CAST(prod_product_details_key AS VARCHAR) AS key_value, count(*) AS rows
FROM product_catalog GROUP BY 3 HAVING count(*) > 1 OR key_value IS NULL
UNION ALL
SELECT 'order_history', 'pk', CAST(prod_order_details_key AS VARCHAR), count(*)
FROM order_history GROUP BY 3 HAVING count(*) > 1 OR CAST(prod_order_details_key AS VARCHAR) IS NULL
UNION ALL
SELECT 'user_categories', 'pk', CAST(user_category_key AS VARCHAR), count(*)
FROM user_categories GROUP BY 3 HAVING count(*) > 1 OR CAST(user_category_key AS VARCHAR) IS NULL
UNION ALL
SELECT 'product_catalog', 'unique_product', product_name || '|' || aisle || '|' || department,
       count(*)
FROM product_catalog
WHERE product_name IS NOT NULL AND aisle IS NOT NULL AND department IS NOT NULL
GROUP BY product_name, aisle, department HAVING count(*) > 1
UNION ALL
SELECT 'user_categories', 'unique_user', user_id, count(*)
FROM user_categories WHERE user_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
"""
