"""Store-table version queries and cross-source audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import sources_audit as audit, versions
from basketlab.session import scratch_path
from basketlab.sources.tables import ORDER_EXPORTS, ORDER_HISTORY, STORE_ORDERS, read_table
from basketlab.sources.warehouse import Warehouse

# Default watermark of the incremental store extract.
DEFAULT_WATERMARK = dt.datetime(2026, 4, 1, 0, 0, 0)
EXTRACT = "changed_store_orders"
WATERMARK = "_store_watermark"


def latest_store_orders(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of each store order."""
    return versions.latest_store_orders(read_table(spark, base, STORE_ORDERS))


def store_orders_changed_since(spark: SparkSession, base: str,
                               watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Store order versions written after the watermark, newest per order."""
    wh = Warehouse(spark, scratch_path(spark, "extract"))
    return extract_changes(wh, read_table(spark, base, STORE_ORDERS), watermark)


def extract_changes(wh: Warehouse, store: DataFrame,
                    first_watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Orders changed since the last extract; its watermark is stored for the next one."""
    kept = wh.snapshot(WATERMARK)
    watermark = first_watermark if kept is None else kept.first()["watermark"]
    run_id = wh.new_run_id()
    wh.write_snapshot(versions.store_orders_changed_since(store, watermark), EXTRACT, run_id)
    changed = wh.written(EXTRACT, run_id)
    reached = changed.agg(F.max("new_watermark")).first()[0] or watermark
    wh.write_snapshot(wh.spark.createDataFrame([(reached,)], "watermark timestamp_ntz"), WATERMARK, run_id)
    wh.commit(run_id, [(EXTRACT, None), (WATERMARK, None)])
    return changed


def order_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Store orders with several versions and what changed between them."""
    return versions.order_version_conflicts(read_table(spark, base, STORE_ORDERS))


def _three(spark: SparkSession, base: str):
    return (read_table(spark, base, ORDER_HISTORY), read_table(spark, base, STORE_ORDERS),
            read_table(spark, base, ORDER_EXPORTS))


def orders_in_multiple_sources(spark: SparkSession, base: str) -> DataFrame:
    """Order ids found in more than one order source."""
    return audit.orders_in_multiple_sources(*_three(spark, base))


def user_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Order ids with several customer ids."""
    return audit.user_id_conflicts(*_three(spark, base))


def late_export_files(spark: SparkSession, base: str) -> DataFrame:
    """Export files that landed more than three days late."""
    return audit.late_export_files(read_table(spark, base, ORDER_EXPORTS))


def resent_export_files(spark: SparkSession, base: str) -> DataFrame:
    """Export files repeating the content of an earlier file."""
    return audit.resent_export_files(read_table(spark, base, ORDER_EXPORTS))


_STORE_COLS = ("order_id, user_id, order_number, order_dow, order_hour_of_day, "
               "days_since_prior_order, order_detail, modified_at")

LATEST_STORE_ORDERS_SQL = f"""
SELECT {_STORE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
  FROM store_orders) WHERE rn = 1
"""

STORE_ORDERS_CHANGED_SINCE_SQL = f"""
SELECT {_STORE_COLS}, max(modified_at) OVER () AS new_watermark FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
  FROM store_orders WHERE modified_at > TIMESTAMP '2026-04-01 00:00:00') WHERE rn = 1
"""

ORDER_VERSION_CONFLICTS_SQL = f"""
SELECT order_id, count(*) AS versions, min(modified_at) AS first_modified,
       max(modified_at) AS last_modified,
       first(order_detail ORDER BY modified_at) IS DISTINCT FROM
         last(order_detail ORDER BY modified_at) AS basket_changed,
       first(user_id ORDER BY modified_at) IS DISTINCT FROM
         last(user_id ORDER BY modified_at) AS user_changed
FROM (SELECT DISTINCT {_STORE_COLS} FROM store_orders)
GROUP BY order_id HAVING count(*) >= 2
"""

LATE_EXPORT_FILES_SQL = """
SELECT file_name, file_day, landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(file_day AS TIMESTAMP))) / 3.6e9 AS delay_hours
FROM (SELECT file_name, max(landed_at) AS landed_at,
             try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})', 1), '%Y%m%d')::DATE
               AS file_day
      FROM order_exports GROUP BY file_name)
WHERE file_day IS NOT NULL
  AND (epoch_us(landed_at) - epoch_us(CAST(file_day AS TIMESTAMP))) / 3.6e9 > 72
"""
