"""The store database's order table, read whole on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.rules import STORE_SOURCE


def store_orders_scan(store: DataFrame, source: str = STORE_SOURCE) -> DataFrame:
    """Raw order records of the store table, every version and copy kept.

    Ids and the weekday become plain integer text; hour and day gap stay
    numbers (as doubles), negatives included, for the cleaning step.
    """
    return store.select(
        F.lit(source).alias("source"),
        F.col("order_id").cast("string").alias("order_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("order_number").cast("string").alias("order_number"),
        F.col("order_dow").cast("string").alias("order_dow"),
        F.col("order_hour_of_day").cast("double").alias("order_hour_of_day"),
        F.col("days_since_prior_order").cast("double").alias("days_since_prior_order"),
        "order_detail", "modified_at")


def read_store_orders_jdbc(spark: SparkSession, url: str, table: str,
                           partition_column: str = "order_id", num_partitions: int = 64,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Read the whole store table over JDBC in parallel key ranges.

    The key bounds come from one small query, so each of ``num_partitions``
    tasks reads its own range of ``partition_column``.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
             f"FROM {table}) bounds", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                         upperBound=hi + 1, numPartitions=max(1, num_partitions),
                         properties=props)
    # Headers may come in any case; the rest of the job expects lower case.
    return df.toDF(*[c.lower() for c in df.columns])
