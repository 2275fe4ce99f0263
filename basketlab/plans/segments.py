"""Segmentation queries over the fact table ``order_history``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import segments as seg
from basketlab.operators.categories import category_labels, user_bucket_totals
from basketlab.plans.sqltext import BAND
from basketlab.sources.tables import ORDER_HISTORY, read_table


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ORDER_HISTORY)


def recency_bands(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines tagged with their recency band."""
    return seg.recency_bands(_facts(spark, base))


def order_totals_by_band(spark: SparkSession, base: str) -> DataFrame:
    """Basket size per order, weekday, exact day gap and band."""
    return seg.order_totals_by_band(seg.recency_bands(_facts(spark, base)))


def user_totals_by_band(spark: SparkSession, base: str) -> DataFrame:
    """Customer quantity per weekday, exact day gap and band."""
    return seg.user_totals_by_band(seg.recency_bands(_facts(spark, base)))


def basket_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact interpolated basket-size quartiles per group."""
    return seg.basket_quartiles(order_totals_by_band(spark, base))


def approx_basket_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Basket-size quartiles from a quantile sketch."""
    return seg.approx_basket_quartiles(order_totals_by_band(spark, base))


def attach_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Customer totals with the quartiles of their group."""
    banded = seg.recency_bands(_facts(spark, base))
    return seg.attach_thresholds(seg.user_totals_by_band(banded),
                                 seg.basket_quartiles(seg.order_totals_by_band(banded)))


def segment_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Segmentation rows and customers per band and label."""
    return seg.segment_label_counts(_facts(spark, base))


def segment_changes(spark: SparkSession, base: str,
                    earlier: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    """Customers whose segmentation changed since the run at an earlier time."""
    return seg.segment_changes(_facts(spark, base), earlier)


def customer_campaign_list(spark: SparkSession, base: str) -> DataFrame:
    """Every customer once, with their category and the segments they qualify for."""
    facts = _facts(spark, base)
    return seg.campaign_list(category_labels(user_bucket_totals(facts)), seg.segment_users(facts))


RECENCY_BANDS_SQL = f"""
SELECT prod_order_details_key, user_id, order_id, order_dow, days_since_prior_order,
       add_to_cart_order, {BAND} AS band
FROM order_history WHERE ({BAND}) IS NOT NULL
"""

ORDER_TOTALS_BY_BAND_SQL = f"""
SELECT order_id, order_dow, days_since_prior_order, band,
       CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS quantity,
       0 AS out_q1, 0 AS out_q2, 0 AS out_q3
FROM ({RECENCY_BANDS_SQL}) GROUP BY ALL
"""

USER_TOTALS_BY_BAND_SQL = f"""
SELECT user_id, order_dow, days_since_prior_order, band,
       CAST(sum(add_to_cart_order) AS DECIMAL(38,2)) AS total_products
FROM ({RECENCY_BANDS_SQL}) GROUP BY ALL
"""

BASKET_QUARTILES_SQL = f"""
SELECT order_dow, days_since_prior_order, band,
       quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS q2,
       quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3
FROM ({ORDER_TOTALS_BY_BAND_SQL})
WHERE order_dow IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""

ATTACH_THRESHOLDS_SQL = f"""
SELECT u.user_id, u.order_dow, u.days_since_prior_order, u.band, u.total_products,
       q.q1, q.q2, q.q3
FROM ({USER_TOTALS_BY_BAND_SQL}) u
LEFT JOIN ({BASKET_QUARTILES_SQL}) q
  ON u.order_dow = q.order_dow AND u.days_since_prior_order = q.days_since_prior_order
 AND u.band = q.band
"""

_LABELLED_SQL = f"""
SELECT *, CASE
  WHEN band = 'YGAFIM' AND CAST(total_products AS DOUBLE) > q3 THEN 'You''ve Got a Friend in Me'
  WHEN band = 'BCB' AND CAST(total_products AS DOUBLE) > q2 THEN 'Baby come Back'
  WHEN band = 'SO' AND CAST(total_products AS DOUBLE) > q1 THEN 'Special Offers'
  ELSE '' END AS user_segmentation
FROM ({ATTACH_THRESHOLDS_SQL})
"""

SEGMENT_USERS_SQL = f"SELECT user_id, user_segmentation FROM ({_LABELLED_SQL})"

SEGMENT_LABEL_COUNTS_SQL = f"""
SELECT band, user_segmentation, count(*) AS rows, count(DISTINCT user_id) AS users
FROM ({_LABELLED_SQL}) GROUP BY ALL
"""
