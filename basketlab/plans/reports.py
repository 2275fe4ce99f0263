"""Reports over the fact table ``order_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import reports as rep, returning
from basketlab.functions.text import strip_ws
from basketlab.plans.sqltext import BAND, strip
from basketlab.sources.tables import ORDER_HISTORY, STORE_ORDERS, read_table


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ORDER_HISTORY)


def weekday_hour_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines and quantity per weekday and hour."""
    return rep.weekday_hour_heatmap(_facts(spark, base))


def top_products_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Ten best-selling products per department."""
    return rep.top_products_by_department(_facts(spark, base))


def top_users_by_volume(spark: SparkSession, base: str) -> DataFrame:
    """The hundred customers with the most quantity."""
    return rep.top_users_by_volume(_facts(spark, base))


def user_order_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer order profile."""
    return rep.user_order_profile(_facts(spark, base))


def order_number_progression(spark: SparkSession, base: str) -> DataFrame:
    """Basket size by the customer's order number."""
    return rep.order_number_progression(_facts(spark, base))


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Orders by number of loaded lines."""
    return rep.basket_size_distribution(_facts(spark, base))


def days_gap_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Orders by day gap, with the band."""
    return rep.days_gap_histogram(_facts(spark, base))


def department_quantity_totals(spark: SparkSession, base: str) -> DataFrame:
    """Volume per normalized department."""
    return rep.department_quantity_totals(_facts(spark, base))


def duplicate_fact_lines(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines loaded more than once."""
    return rep.duplicate_fact_lines(_facts(spark, base))


def approx_distinct_users_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct customers per department."""
    return rep.approx_distinct_users_by_department(_facts(spark, base))


def heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    """Products holding at least one percent of all quantity."""
    return rep.heavy_hitter_products(_facts(spark, base))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of each week's new customers, how many order again in each later week."""
    return returning.customer_retention(_facts(spark, base))


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null, blank and distinct counts per column of the order sources and facts."""
    return rep.data_quality_profile({
        STORE_ORDERS: read_table(spark, base, STORE_ORDERS),
        ORDER_HISTORY: read_table(spark, base, ORDER_HISTORY),
    })


_DK = f"lower({strip('department')})"
_PK = f"upper({strip('product')})"

WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity
FROM order_history GROUP BY ALL
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = f"""
SELECT department_key, CAST(rank AS INTEGER) AS rank, product_key, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY department_key
                               ORDER BY quantity DESC NULLS LAST, product_key) AS rank
  FROM (SELECT {_DK} AS department_key, {_PK} AS product_key,
               CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity
        FROM order_history WHERE department IS NOT NULL AND product IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 10
"""

TOP_USERS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, quantity, orders, lines
FROM (SELECT user_id, CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity,
             count(DISTINCT order_id) AS orders, count(*) AS lines
      FROM order_history WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY rank LIMIT 100
"""

USER_ORDER_PROFILE_SQL = f"""
WITH u AS (SELECT * FROM order_history WHERE user_id IS NOT NULL),
base AS (SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
                CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity,
                max(TRY_CAST(order_number AS BIGINT)) AS max_order_number
         FROM u GROUP BY user_id),
gaps AS (SELECT user_id, avg(days_since_prior_order) AS mean_days_gap
         FROM (SELECT DISTINCT user_id, order_id, days_since_prior_order FROM u
               WHERE days_since_prior_order IS NOT NULL) GROUP BY user_id),
dq AS (SELECT user_id, {_DK} AS dk, sum(add_to_cart_order) AS q FROM u
       WHERE department IS NOT NULL GROUP BY ALL),
top AS (SELECT user_id, arg_min(dk, (q IS NULL, -q, dk)) AS top_department FROM dq GROUP BY user_id)
SELECT base.*, gaps.mean_days_gap, top.top_department
FROM base LEFT JOIN gaps USING (user_id) LEFT JOIN top USING (user_id)
"""

ORDER_NUMBER_PROGRESSION_SQL = """
SELECT order_number, count(*) AS orders, avg(CAST(quantity AS DOUBLE)) AS mean_quantity,
       count(DISTINCT user_id) AS users
FROM (SELECT user_id, order_id, max(TRY_CAST(order_number AS BIGINT)) AS order_number,
             sum(add_to_cart_order) AS quantity
      FROM order_history WHERE order_id IS NOT NULL GROUP BY user_id, order_id)
GROUP BY order_number
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT lines, count(*) AS orders, avg(CAST(quantity AS DOUBLE)) AS mean_quantity
FROM (SELECT order_id, count(*) AS lines, sum(add_to_cart_order) AS quantity
      FROM order_history WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY lines
"""

DAYS_GAP_HISTOGRAM_SQL = f"""
SELECT days_since_prior_order, count(*) AS orders, {BAND} AS band
FROM (SELECT DISTINCT order_id, days_since_prior_order FROM order_history
      WHERE order_id IS NOT NULL)
GROUP BY days_since_prior_order
"""

DEPARTMENT_QUANTITY_TOTALS_SQL = f"""
SELECT {_DK} AS department_key, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS users, CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity
FROM order_history GROUP BY 1
"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', first_load) AS DATE) AS week
  FROM (SELECT user_id, order_id, min(loaded_at) AS first_load FROM order_history
        WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL)),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS customers,
       count(*) / any_value(size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""

DUPLICATE_FACT_LINES_SQL = """
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       product, aisle, department, add_to_cart_order, count(*) AS copies,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM order_history
GROUP BY order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
         product, aisle, department, add_to_cart_order
HAVING count(*) >= 2
"""
