"""Market-basket queries over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import mining
from basketlab.plans.sqltext import BAND, strip
from basketlab.sources.tables import ORDER_HISTORY, read_table


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ORDER_HISTORY)


def product_pair_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought together in at least 20 orders."""
    return mining.product_pair_cooccurrence(_facts(spark, base))


def association_rules(spark: SparkSession, base: str) -> DataFrame:
    """One-to-one purchase rules with confidence and lift."""
    return mining.association_rules(_facts(spark, base))


def frequent_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Product sets bought together in at least 0.2% of orders."""
    return mining.frequent_itemsets(_facts(spark, base))


def reorder_rate_by_product(spark: SparkSession, base: str) -> DataFrame:
    """How often each product is bought again by the same customer."""
    return mining.reorder_rate_by_product(_facts(spark, base))


def stratified_order_sample(spark: SparkSession, base: str) -> DataFrame:
    """About one (order, band) pair in ten from each recency band."""
    return mining.stratified_order_sample(_facts(spark, base))


_PK = f"upper({strip('product')})"
_BASKET_ITEMS = f"""
  SELECT DISTINCT order_id, {_PK} AS item FROM order_history
  WHERE order_id IS NOT NULL AND product IS NOT NULL
"""
_N = "(SELECT count(DISTINCT order_id) FROM order_history WHERE order_id IS NOT NULL)"
_PAIRS = f"""
  SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders
  FROM ({_BASKET_ITEMS}) a JOIN ({_BASKET_ITEMS}) b ON a.order_id = b.order_id AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 20
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
SELECT product_a, product_b, orders, orders / {_N} AS support FROM ({_PAIRS})
"""

ASSOCIATION_RULES_SQL = f"""
WITH pairs AS ({_PAIRS}),
single AS (SELECT item, count(*) AS f FROM ({_BASKET_ITEMS}) GROUP BY item),
rules AS (SELECT product_a AS x, product_b AS y, orders FROM pairs
          UNION ALL SELECT product_b, product_a, orders FROM pairs)
SELECT x AS antecedent, y AS consequent, orders, orders / sx.f AS confidence,
       (orders / sx.f) / (sy.f / {_N}) AS lift
FROM rules JOIN single sx ON sx.item = x JOIN single sy ON sy.item = y
WHERE orders / sx.f >= 0.1
"""

REORDER_RATE_BY_PRODUCT_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, order_id, {_PK} AS product_key,
                  TRY_CAST(order_number AS BIGINT) AS order_number
           FROM order_history),
q AS (SELECT * FROM p WHERE user_id IS NOT NULL AND order_id IS NOT NULL
      AND product_key IS NOT NULL AND order_number IS NOT NULL),
m AS (SELECT *, min(order_number) OVER (PARTITION BY user_id, product_key) AS first_number FROM q)
SELECT product_key, count(*) AS purchases,
       sum(CASE WHEN order_number > first_number THEN 1 ELSE 0 END) AS reorders,
       sum(CASE WHEN order_number > first_number THEN 1 ELSE 0 END) / count(*) AS reorder_rate
FROM m GROUP BY product_key
"""
