"""Market-basket analysis over the fact table.

Baskets are the sets of normalized product keys per order. Frequent sets come
from Spark ML's FPGrowth, with supports counted as ceil(min_support * N).
Pairs and one-to-one rules are counted directly.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.labels import recency_band
from basketlab.functions.text import product_key
from basketlab.operators.joins import broadcast_if_small
from basketlab.session import materialize

QTY = "add_to_cart_order"
# Baskets of more frequent products than this are looked up instead of paired out.
HUGE_BASKET = 1_000


def baskets(facts: DataFrame) -> DataFrame:
    """order_id and items, the distinct non-NULL product keys of each non-NULL order.

    Orders whose products are all NULL keep an empty basket, so they count in N.
    """
    return (facts.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set(product_key("product"))).alias("items")))


def _fp_model(basket_df: DataFrame, min_count: int, n: int, min_confidence: float = 0.0):
    # FPGrowth keeps itemsets seen in at least ceil(minSupport * N) baskets; aim
    # half a basket below min_count so float rounding cannot lift the bound.
    support = max(min_count - 0.5, 0.0) / max(n, 1)
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence,
                  numPartitions=max(1, basket_df.sparkSession.sparkContext.defaultParallelism))
    return fp.fit(basket_df)


def frequent_itemsets(facts: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every product set in at least ceil(min_support * N) baskets, any size."""
    b = materialize(baskets(facts).select("items"))
    n = b.count()
    min_count = max(1, math.ceil(min_support * n))
    model = _fp_model(b, min_count, n)
    out = (model.freqItemsets.filter(F.col("freq") >= min_count)
           .select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"),
                   F.size("items").alias("size")))
    return out


def _all_pairs(kept: DataFrame) -> DataFrame:
    """Baskets in which each product pair occurs; a row never holds more than one basket."""
    first = kept.select("items", F.posexplode("items").alias("i", "a"))
    rest = first.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
    return rest.groupBy("a", "b").agg(F.count("*").alias("freq"))


def _pair_counts(facts: DataFrame, min_orders: int) -> tuple[DataFrame, DataFrame, int]:
    """Products and product pairs in at least ``min_orders`` baskets, and the number of baskets.

    Rare products leave the baskets first: no pair with one can be frequent.
    The pairs of each basket are counted where they are made, so only one row
    per pair and task is shuffled. A few huge baskets can't make a pair frequent
    alone, so only the pairs that the others nearly suffice for are looked up in
    them; their own pairs, which grow with the square of their size, aren't made.
    """
    b = materialize(baskets(facts).select("order_id", "items"))
    singles = materialize(b.select(F.explode("items").alias("p")).groupBy("p")
                          .agg(F.count("*").alias("f")).filter(F.col("f") >= min_orders))
    kept = (b.select("order_id", F.explode("items").alias("p"))
            .join(broadcast_if_small(singles), "p", "left_semi")
            .groupBy("order_id").agg(F.array_sort(F.collect_list("p")).alias("items")))
    kept = materialize(kept)
    huge = kept.filter(F.size("items") > HUGE_BASKET)
    n_huge = huge.count()
    if 0 < n_huge < min_orders:
        likely = _all_pairs(kept.filter(F.size("items") <= HUGE_BASKET)).filter(
            F.col("freq") >= min_orders - n_huge)
        held = huge.select("order_id", F.explode("items").alias("a"))
        both = (likely.join(held, "a").join(held.withColumnRenamed("a", "b"), ["order_id", "b"])
                .select("a", "b", F.lit(1).cast("long").alias("freq")))
        counted = likely.unionByName(both).groupBy("a", "b").agg(F.sum("freq").alias("freq"))
    else:
        counted = _all_pairs(kept)
    return singles, counted.filter(F.col("freq") >= min_orders), b.count()


def product_pair_cooccurrence(facts: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    _, pairs, n = _pair_counts(facts, min_orders)
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                        F.col("freq").alias("orders"), (F.col("freq") / F.lit(n)).alias("support"))


def association_rules(facts: DataFrame, min_orders: int = 20,
                      min_confidence: float = 0.1) -> DataFrame:
    """One-to-one rules between products of frequent pairs, with confidence and lift."""
    singles, pairs, n = _pair_counts(facts, min_orders)
    rules = (pairs.select(F.col("a").alias("x"), F.col("b").alias("y"), "freq")
             .unionByName(pairs.select(F.col("b").alias("x"), F.col("a").alias("y"), "freq")))
    fx = singles.select(F.col("p").alias("x"), F.col("f").alias("fx"))
    fy = singles.select(F.col("p").alias("y"), F.col("f").alias("fy"))
    out = (rules.join(fx, "x").join(fy, "y")
           .withColumn("confidence", F.col("freq") / F.col("fx"))
           .withColumn("lift", F.col("confidence") / (F.col("fy") / F.lit(n))))
    return (out.filter(F.col("confidence") >= min_confidence)
            .select(F.col("x").alias("antecedent"), F.col("y").alias("consequent"),
                    F.col("freq").alias("orders"), "confidence", "lift"))


def reorder_rate_by_product(facts: DataFrame) -> DataFrame:
    """Per product, the share of purchases repeating one from an earlier order.

    A purchase is a reorder when its order number exceeds the smallest order
    number at which the same customer bought the same product. This is two
    aggregations (per customer, product and order number, then per customer
    and product), which combine map-side even for a very active customer.
    """
    purchases = (facts.select("user_id", "order_id", product_key("product").alias("product_key"),
                              F.col("order_number").try_cast("bigint").alias("order_number"))
                 .filter(F.col("user_id").isNotNull() & F.col("order_id").isNotNull()
                         & F.col("product_key").isNotNull() & F.col("order_number").isNotNull())
                 .distinct())
    per_number = purchases.groupBy("user_id", "product_key", "order_number").agg(
        F.count(F.lit(1)).alias("c"))
    per_user = per_number.groupBy("user_id", "product_key").agg(
        F.sum("c").alias("n"), F.min_by("c", "order_number").alias("first"))
    return (per_user.groupBy("product_key")
            .agg(F.sum("n").alias("purchases"), F.sum(F.col("n") - F.col("first")).alias("reorders"))
            .withColumn("reorder_rate", F.col("reorders") / F.col("purchases")))


def stratified_order_sample(facts: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Keep each (order, band) pair independently with probability ``fraction``.

    The keep decision is a seeded hash of the pair, so it needs no state, is
    the same on every rerun or retried task, and treats every band alike.
    """
    banded = (facts.withColumn("band", recency_band(F.col("days_since_prior_order")))
              .filter(F.col("band").isNotNull()))
    totals = banded.groupBy("order_id", "band").agg(
        F.sum(QTY).cast("decimal(38,2)").alias("quantity"))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("order_id", F.lit("\u0000")), "band"),
                F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return totals.filter(u < F.lit(fraction)).select("order_id", "band", "quantity")
