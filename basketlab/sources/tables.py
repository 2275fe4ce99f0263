"""Warehouse and landing tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, by name.
CATALOG_FEED = "catalog_feed"
FEED_DOCUMENTS = "feed_documents"
PRODUCT_CATALOG = "product_catalog"
ORDER_HISTORY = "order_history"
STORE_ORDERS = "store_orders"
ORDER_EXPORTS = "order_exports"
USER_CATEGORIES = "user_categories"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when it arrives in too few partitions.

    A file with one Parquet row group is read by one task, and the CPU-heavy
    parsing that follows would run in that task alone. When the scan has fewer
    partitions than the cluster has cores, a round-robin repartition spreads
    it; large inputs already have many splits and are left as they are.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def table_glob(base: str, name: str) -> str:
    """A glob naming exactly one table, usable as a streaming file source path."""
    return f"{base.rstrip('/')}/{name}.parque[t]"
