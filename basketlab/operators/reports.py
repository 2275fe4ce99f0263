"""Reports over the fact table of loaded order lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.functions.labels import recency_band
from basketlab.functions.text import department_key, product_key, strip_ws
from basketlab.session import materialize

QTY = "add_to_cart_order"
DEC = "decimal(38,2)"


def weekday_hour_heatmap(facts: DataFrame) -> DataFrame:
    """Orders, lines and quantity per (weekday, hour) as stored."""
    return facts.groupBy("order_dow", "order_hour_of_day").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(QTY).cast(DEC).alias("quantity"))


def top_products_by_department(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most quantity per normalized department.

    Lines are first summed per (department, product), so the ranking window
    only sees one row per product.
    """
    per_product = (
        facts.filter(F.col("department").isNotNull() & F.col("product").isNotNull())
        .groupBy(department_key("department").alias("department_key"),
                 product_key("product").alias("product_key"))
        .agg(F.sum(QTY).cast(DEC).alias("quantity"))
    )
    w = Window.partitionBy("department_key").orderBy(
        F.col("quantity").desc_nulls_last(), F.col("product_key").asc())
    return (per_product.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("department_key", F.col("rank").cast("int"), "product_key", "quantity"))


def top_users_by_volume(facts: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the most quantity; a top-k sort, not a global one."""
    per_user = facts.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(QTY).cast(DEC).alias("quantity"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))
    order = [F.col("quantity").desc_nulls_last(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "user_id", "quantity", "orders", "lines")


def user_order_profile(facts: DataFrame) -> DataFrame:
    """Per customer: volume, greatest order number, mean day gap and top department."""
    users = facts.filter(F.col("user_id").isNotNull())
    base = users.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(QTY).cast(DEC).alias("quantity"),
        F.max(F.col("order_number").try_cast("bigint")).alias("max_order_number"))
    gaps = (users.filter(F.col("days_since_prior_order").isNotNull())
            .select("user_id", "order_id", "days_since_prior_order").distinct()
            .groupBy("user_id").agg(F.avg("days_since_prior_order").alias("mean_days_gap")))
    depts = (users.filter(F.col("department").isNotNull())
             .groupBy("user_id", department_key("department").alias("dk"))
             .agg(F.sum(QTY).alias("q"))
             .groupBy("user_id")
             .agg(F.min(F.struct(F.col("q").isNull().alias("missing"), (-F.col("q")).alias("neg"),
                                 F.col("dk").alias("dk"))).alias("best"))
             .select("user_id", F.col("best.dk").alias("top_department")))
    return (base.join(gaps, "user_id", "left").join(depts, "user_id", "left")
            .select("user_id", "orders", "lines", "quantity", "max_order_number",
                    "mean_days_gap", "top_department"))


def order_number_progression(facts: DataFrame) -> DataFrame:
    """Mean basket size and customers per order number."""
    orders = (facts.filter(F.col("order_id").isNotNull())
              .groupBy("user_id", "order_id")
              .agg(F.max(F.col("order_number").try_cast("bigint")).alias("order_number"),
                   F.sum(QTY).alias("quantity")))
    return orders.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("quantity").cast("double")).alias("mean_quantity"),
        F.countDistinct("user_id").alias("users"))


def basket_size_distribution(facts: DataFrame) -> DataFrame:
    """Orders and their mean quantity per number of loaded lines."""
    orders = (facts.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(QTY).alias("quantity")))
    return orders.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("quantity").cast("double")).alias("mean_quantity"))


def days_gap_histogram(facts: DataFrame) -> DataFrame:
    """Orders per day gap, with the gap's recency band."""
    pairs = (facts.filter(F.col("order_id").isNotNull())
             .select("order_id", "days_since_prior_order").distinct())
    return (pairs.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("band", recency_band(F.col("days_since_prior_order"))))


def department_quantity_totals(facts: DataFrame) -> DataFrame:
    """Lines, orders, customers and quantity per normalized department."""
    return facts.groupBy(department_key("department").alias("department_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("user_id").alias("users"),
        F.sum(QTY).cast(DEC).alias("quantity"))


# Fact lines that one task groups when nearly every line is a group.
GROUPED_LINES = 500_000
FACT_COLUMNS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
                "days_since_prior_order", "product", "aisle", "department", QTY]


def duplicate_fact_lines(facts: DataFrame) -> DataFrame:
    """Groups of fact lines equal in every column but key and load time.

    Nearly every line is a group of its own, so the lines are dealt to as many
    tasks as keep the groups that one of them holds in memory few.
    """
    tasks = max(facts.sparkSession.sparkContext.defaultParallelism, math.ceil(facts.count() / GROUPED_LINES))
    return (facts.repartition(tasks, *FACT_COLUMNS).groupBy(*FACT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"))
            .filter(F.col("copies") >= 2))


def approx_distinct_users_by_department(facts: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct customers per department from one theta sketch each.

    The sketches are built in one pass and merged across partitions. A theta
    sketch keeps every hash until it holds ``2 ** log_entries`` of them, so
    smaller departments are counted exactly; above, the relative error is about
    one percent. Every id gets a mark in front, because the sketch skips empty ones.
    """
    return (facts.filter(F.col("user_id").isNotNull())
            .groupBy(department_key("department").alias("department_key"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), "user_id"), log_entries))
                 .cast("bigint").alias("users")))


def heavy_hitter_products(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all quantity.

    Per-product sums are combined map-side, so the shuffle carries one row per
    product and partition. The sums are checkpointed (the facts are read
    once); the grand total, one number, comes from that small table, and the
    share filter runs in parallel over it.
    """
    per_product = materialize(facts.groupBy(product_key("product").alias("product_key")).agg(
        F.sum(F.col(QTY).cast("double")).alias("quantity")))
    total = per_product.agg(F.sum("quantity")).first()[0]
    if not total:
        # No quantity at all: no product holds a share of it.
        return per_product.filter(F.lit(False)).select(
            "product_key", "quantity", F.lit(None).cast("double").alias("share"))
    return (per_product.withColumn("share", F.col("quantity") / F.lit(total))
            .filter(F.col("product_key").isNotNull() & (F.col("share") >= share))
            .select("product_key", "quantity", "share"))


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, null, blank and distinct counts for every column of the given tables.

    Each column is profiled in its own branch that reads only that column, so
    the plan never expands the rows once per column.
    """
    parts = []
    for name, df in tables.items():
        for field in df.schema.fields:
            is_text = field.dataType.simpleString() == "string"
            per_value = (df.select(F.col(field.name).alias("v"))
                         .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
            v = F.col("v")
            blank = (F.sum(F.when(v.isNotNull() & (strip_ws(v) == ""), F.col("n")))
                     if is_text else F.lit(0))
            parts.append(per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint")
                .alias("nulls"),
                F.coalesce(blank, F.lit(0)).cast("bigint").alias("blanks"),
                F.count(v).cast("bigint").alias("distinct_values"),
            ).select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                     "rows", "nulls", "blanks", "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
