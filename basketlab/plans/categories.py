"""Customer category queries over the fact table and the stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import categories as cat
from basketlab.sources.tables import ORDER_HISTORY, USER_CATEGORIES, read_table


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ORDER_HISTORY)


def department_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Bucket flags of every department value in the facts."""
    return cat.department_buckets(_facts(spark, base))


def user_department_totals(spark: SparkSession, base: str) -> DataFrame:
    """Quantity per customer and department."""
    return cat.user_department_totals(_facts(spark, base))


def user_bucket_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bucket sums and total per customer."""
    return cat.user_bucket_totals(_facts(spark, base))


def user_bucket_shares(spark: SparkSession, base: str) -> DataFrame:
    """Bucket shares per customer over every loaded batch."""
    return cat.user_bucket_shares(cat.user_bucket_totals(_facts(spark, base)))


def category_labels(spark: SparkSession, base: str) -> DataFrame:
    """One category label per customer."""
    return cat.category_labels(cat.user_bucket_totals(_facts(spark, base)))


def customer_category_history(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's labels over the fact loads, and when each held."""
    return cat.category_history(_facts(spark, base))


def category_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customers per category label."""
    return cat.category_distribution(category_labels(spark, base))


def user_category_changes(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose stored label differs from their current one."""
    return cat.user_category_changes(read_table(spark, base, USER_CATEGORIES),
                                     category_labels(spark, base))


_FLAGS = """
  lower(department) IN ('dairy eggs','bakery','household','babies') AS mom,
  lower(department) IN ('canned goods','meat seafood','alcohol','snacks','beverages') AS single,
  lower(department) IN ('canned goods','pets','frozen') AS pet
"""

DEPARTMENT_BUCKETS_SQL = f"""
SELECT department, mom, single, pet, NOT (mom OR single OR pet) AS mystery
FROM (SELECT department, {_FLAGS} FROM (SELECT DISTINCT department FROM order_history))
"""

USER_DEPARTMENT_TOTALS_SQL = """
SELECT user_id, department, CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity,
       count(*) AS lines
FROM order_history GROUP BY ALL
"""

USER_BUCKET_TOTALS_SQL = f"""
SELECT user_id,
  CAST(sum(CASE WHEN mom THEN add_to_cart_order END) AS DECIMAL(38,2)) AS mom_qty,
  CAST(sum(CASE WHEN single THEN add_to_cart_order END) AS DECIMAL(38,2)) AS single_qty,
  CAST(sum(CASE WHEN pet THEN add_to_cart_order END) AS DECIMAL(38,2)) AS pet_qty,
  CAST(sum(CASE WHEN NOT (mom OR single OR pet) THEN add_to_cart_order END)
       AS DECIMAL(38,2)) AS mystery_qty,
  CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS total
FROM (SELECT user_id, add_to_cart_order, {_FLAGS} FROM order_history)
GROUP BY user_id
"""

USER_BUCKET_SHARES_SQL = f"""
SELECT *,
  CASE WHEN total <> 0 THEN CAST(mom_qty AS DOUBLE) / CAST(total AS DOUBLE) END AS mom_share,
  CASE WHEN total <> 0 THEN CAST(single_qty AS DOUBLE) / CAST(total AS DOUBLE) END AS single_share,
  CASE WHEN total <> 0 THEN CAST(pet_qty AS DOUBLE) / CAST(total AS DOUBLE) END AS pet_share
FROM ({USER_BUCKET_TOTALS_SQL})
"""

CATEGORY_LABELS_SQL = f"""
SELECT user_id, CASE
  WHEN total > 0 AND mom_qty * 2 > total THEN 'Mom'
  WHEN total > 0 AND single_qty * 5 > total * 3 THEN 'Single'
  WHEN total > 0 AND pet_qty * 10 > total * 3 THEN 'Pet Friendly'
  ELSE 'A complete mystery' END AS user_category
FROM ({USER_BUCKET_TOTALS_SQL})
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT user_category, count(*) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM ({CATEGORY_LABELS_SQL}) GROUP BY user_category
"""

USER_CATEGORY_CHANGES_SQL = f"""
SELECT coalesce(o.user_id, n.user_id) AS user_id, o.user_category AS old_category,
       n.user_category AS new_category,
       o.user_category IS DISTINCT FROM n.user_category AS changed
FROM (SELECT * FROM user_categories WHERE user_id IS NOT NULL) o
FULL OUTER JOIN (SELECT * FROM ({CATEGORY_LABELS_SQL}) WHERE user_id IS NOT NULL) n
  ON o.user_id = n.user_id
"""
