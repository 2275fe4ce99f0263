"""Customers who come back: weekly cohorts, and how long products last until bought again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.functions.text import product_key

# Orders of one customer whose day gaps one window adds up; the windows' sums are added after.
ORDERS_PER_BLOCK = 1_000


def customer_retention(facts: DataFrame) -> DataFrame:
    """Customers of each weekly cohort with an order in each later week.

    An order belongs to the week (from Monday) in which its first line was
    loaded, so a repeated batch adds no activity. A customer's set of weeks is
    bounded by the calendar, however many orders they place.
    """
    day = F.to_date(F.min("loaded_at"))
    orders = (facts.filter(F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
              .groupBy("user_id", "order_id").agg(day.alias("day"))
              .select("user_id", F.date_sub("day", F.weekday("day")).alias("week")))
    active = orders.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    counts = (active.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # every customer is active in week 0, so no week has more of them
    size = F.max("customers").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("customers") / size)


def days_so_far(orders: DataFrame) -> DataFrame:
    """Running ``days`` and number of ``known`` gaps over each customer's orders ``n``.

    Sums are taken within blocks of order numbers and then over the blocks, so
    a customer with very many orders is spread over tasks.
    """
    blocked = orders.withColumn("block", F.floor(F.col("n") / ORDERS_PER_BLOCK))
    inside = Window.partitionBy("user_id", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (blocked.groupBy("user_id", "block").agg(F.sum("gap").alias("days"), F.count("gap").alias("known"))
            .select("user_id", "block", F.coalesce(F.sum("days").over(before), F.lit(0)).alias("days_before"),
                    F.coalesce(F.sum("known").over(before), F.lit(0)).alias("known_before")))
    running = blocked.select("user_id", "block", "n", F.coalesce(F.sum("gap").over(inside), F.lit(0)).alias("days"),
                             F.count("gap").over(inside).alias("known"))
    return running.join(sums, ["user_id", "block"]).select(
        "user_id", "n", (F.col("days") + F.col("days_before")).alias("days"),
        (F.col("known") + F.col("known_before")).alias("known"))


def restock_intervals(facts: DataFrame) -> DataFrame:
    """Per product, the days between one order with it and the customer's next.

    The day gaps of all orders in between are added up. A repurchase counts
    only if none of those orders is missing or without a gap: then as many gaps
    are known between the two as their order numbers differ by.
    """
    lines = (facts.withColumn("n", F.col("order_number").try_cast("bigint"))
             .filter(F.col("user_id").isNotNull() & F.col("n").isNotNull()))
    orders = lines.groupBy("user_id", "n").agg(F.max("days_since_prior_order").alias("gap"))
    bought = (lines.select("user_id", "n", product_key("product").alias("product_key"))
              .filter(F.col("product_key").isNotNull()).distinct())
    last = Window.partitionBy("user_id", "product_key").orderBy("n")
    since = {c: F.col(c) - F.lag(c).over(last) for c in ("n", "days", "known")}
    again = (bought.join(days_so_far(orders), ["user_id", "n"])
             .select("product_key", *[since[c].alias(c) for c in since])
             .filter(F.col("known") == F.col("n")))
    return (again.groupBy("product_key", "days").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("product_key")
            .agg(F.sum("times").alias("repurchases"),
                 (F.sum(F.col("days") * F.col("times")) / F.sum("times")).alias("mean_days"),
                 F.percentile("days", F.lit(0.5), F.col("times")).alias("median_days")))
