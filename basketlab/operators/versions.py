"""Versions of store orders: latest version, incremental extracts, conflicts.

The store table has no key and keeps every version of an edited order. The
newest version per order is an aggregation (``max`` of a struct led by
``modified_at``), which combines map-side, so an order with many versions
never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.measures import wall_time

STORE_COLUMNS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
                 "days_since_prior_order", "order_detail", "modified_at"]


def latest_store_orders(store: DataFrame) -> DataFrame:
    """The row with the greatest modified_at per order_id."""
    rest = [c for c in STORE_COLUMNS if c not in ("order_id", "modified_at")]
    return (store.groupBy("order_id")
            .agg(F.max(F.struct("modified_at", *rest)).alias("v"))
            .select("order_id", *[F.col(f"v.{c}").alias(c) for c in rest],
                    F.col("v.modified_at").alias("modified_at"))
            .select(*STORE_COLUMNS))


def store_orders_changed_since(store: DataFrame, watermark) -> DataFrame:
    """Newest version per order among versions written after the watermark.

    ``new_watermark`` is the greatest selected modified_at; it is one scalar,
    computed by its own small aggregation and attached as a literal.
    """
    changed = latest_store_orders(store.filter(F.col("modified_at") > wall_time(watermark)))
    new_mark = changed.agg(F.max("modified_at")).first()[0]
    return changed.withColumn("new_watermark", wall_time(new_mark))


def order_version_conflicts(store: DataFrame) -> DataFrame:
    """Orders with two or more distinct versions, and whether basket or user changed."""
    versions = store.select(*STORE_COLUMNS).distinct()
    agg = versions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("modified_at", "order_detail", "user_id")).alias("first"),
        F.max(F.struct("modified_at", "order_detail", "user_id")).alias("last"))
    return (agg.filter(F.col("versions") >= 2)
            .select("order_id", "versions",
                    F.col("first.modified_at").alias("first_modified"),
                    F.col("last.modified_at").alias("last_modified"),
                    (~F.col("first.order_detail").eqNullSafe(F.col("last.order_detail")))
                    .alias("basket_changed"),
                    (~F.col("first.user_id").eqNullSafe(F.col("last.user_id")))
                    .alias("user_changed")))
