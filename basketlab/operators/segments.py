"""Recency segmentation: bands, basket and customer totals, quartiles, labels.

The fact table is scanned once: every line gets its band as a column and the
three bands are grouped together, instead of one filtered pass per band.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.labels import recency_band, segment_label
from basketlab.functions.measures import wall_time
from basketlab.rules import DEFAULT_SEGMENTS, SegmentRules

QTY = "add_to_cart_order"


def recency_bands(facts: DataFrame, rules: SegmentRules = DEFAULT_SEGMENTS) -> DataFrame:
    """Fact lines that fall in a band, tagged with it; gaps 8, 9 and NULL are dropped."""
    return (
        facts.select("prod_order_details_key", "user_id", "order_id", "order_dow",
                     "days_since_prior_order", QTY)
        .withColumn("band", recency_band(F.col("days_since_prior_order"), rules))
        .filter(F.col("band").isNotNull())
    )


def order_totals_by_band(banded: DataFrame) -> DataFrame:
    """Basket size per (order, weekday, exact day gap, band), with zero placeholders."""
    return (
        banded.groupBy("order_id", "order_dow", "days_since_prior_order", "band")
        .agg(F.sum(QTY).cast("decimal(38,2)").alias("quantity"))
        .withColumn("out_q1", F.lit(0))
        .withColumn("out_q2", F.lit(0))
        .withColumn("out_q3", F.lit(0))
    )


def user_totals_by_band(banded: DataFrame) -> DataFrame:
    """Quantity per (customer, weekday, exact day gap, band)."""
    return (
        banded.groupBy("user_id", "order_dow", "days_since_prior_order", "band")
        .agg(F.sum(QTY).cast("decimal(38,2)").alias("total_products"))
    )


def basket_quartiles(order_totals: DataFrame) -> DataFrame:
    """Exact, linearly interpolated quartiles of order totals per group.

    ``percentile`` keeps a count per distinct value and merges partial
    aggregates, so a large group never has to sit in one task as raw rows.
    """
    q = F.percentile(F.col("quantity").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        order_totals.filter(F.col("order_dow").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("order_dow", "days_since_prior_order", "band")
        .agg(q.alias("q"))
        .select("order_dow", "days_since_prior_order", "band",
                F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))
    )


def basket_histogram(order_totals: DataFrame) -> DataFrame:
    """Orders per group and order total; groups without a weekday have no quartiles."""
    return (order_totals.filter(F.col("order_dow").isNotNull() & F.col("quantity").isNotNull())
            .groupBy("order_dow", "days_since_prior_order", "band", "quantity")
            .agg(F.count(F.lit(1)).alias("orders")))


def histogram_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to a histogram when these orders' totals turn from ``before`` to ``after``."""
    gone = basket_histogram(before).withColumn("orders", -F.col("orders"))
    return basket_histogram(after).unionByName(gone)


def histogram_quartiles(changes: DataFrame) -> DataFrame:
    """The quartiles of ``basket_quartiles``, from all changes made to a histogram."""
    held = (changes.groupBy("order_dow", "days_since_prior_order", "band", "quantity")
            .agg(F.sum("orders").alias("orders")).filter("orders > 0"))
    q = F.percentile(F.col("quantity").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("orders"))
    return (held.groupBy("order_dow", "days_since_prior_order", "band").agg(q.alias("q"))
            .select("order_dow", "days_since_prior_order", "band",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")))


def summed(totals: DataFrame, quantity: str) -> DataFrame:
    """Totals of one key, kept in several parts, added up."""
    keys = [c for c in totals.columns if c != quantity]
    return totals.groupBy(*keys).agg(F.sum(quantity).cast("decimal(38,2)").alias(quantity))


def approx_basket_quartiles(order_totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("quantity").cast("double"),
                            F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (
        order_totals.filter(F.col("order_dow").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("order_dow", "days_since_prior_order", "band")
        .agg(q.alias("q"))
        .select("order_dow", "days_since_prior_order", "band",
                F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))
    )


def attach_thresholds(user_totals: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Left join customer totals to the quartiles of their group (NULL keys match nothing).

    The quartile table has one row per (weekday, day gap, band), so adaptive
    execution turns this into a broadcast join once its real size is known.
    """
    keys = ["order_dow", "days_since_prior_order", "band"]
    return user_totals.join(quartiles, keys, "left").select(
        "user_id", *keys, "total_products", "q1", "q2", "q3")


def label_segments(attached: DataFrame, rules: SegmentRules = DEFAULT_SEGMENTS) -> DataFrame:
    """Add ``user_segmentation`` to attached customer totals."""
    return attached.withColumn(
        "user_segmentation",
        segment_label(F.col("total_products"), F.col("band"), F.col("q1"), F.col("q2"),
                      F.col("q3"), rules))


def segment_users(facts: DataFrame, rules: SegmentRules = DEFAULT_SEGMENTS) -> DataFrame:
    """Every customer's segmentation rows from the whole fact table (not deduplicated)."""
    banded = recency_bands(facts, rules)
    quartiles = basket_quartiles(order_totals_by_band(banded))
    attached = attach_thresholds(user_totals_by_band(banded), quartiles)
    return label_segments(attached, rules).select("user_id", "user_segmentation")


def segment_changes(facts: DataFrame, earlier: dt.datetime,
                    rules: SegmentRules = DEFAULT_SEGMENTS) -> DataFrame:
    """Customers and labels whose row counts differ between an earlier run and one over all facts."""
    before = segment_users(facts.filter(F.col("loaded_at") < wall_time(earlier)), rules)
    after = segment_users(facts, rules)
    both = before.withColumn("late", F.lit(0)).unionByName(after.withColumn("late", F.lit(1)))
    return (both.groupBy("user_id", "user_segmentation")
            .agg(F.sum(1 - F.col("late")).alias("rows_before"), F.sum("late").alias("rows_after"))
            .filter(F.col("rows_before") != F.col("rows_after")))


def campaign_list(labels: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Every customer with an id once: their category and the segments they qualify for."""
    mine = (segmentation.filter(F.col("user_segmentation") != "").groupBy("user_id")
            .agg(F.array_sort(F.collect_set("user_segmentation")).alias("segments")))
    return (labels.filter(F.col("user_id").isNotNull()).join(mine, "user_id", "left")
            .select("user_id", "user_category",
                    F.coalesce("segments", F.array().cast("array<string>")).alias("segments")))


def segment_label_counts(facts: DataFrame, rules: SegmentRules = DEFAULT_SEGMENTS) -> DataFrame:
    """Rows and distinct customers per (band, label)."""
    banded = recency_bands(facts, rules)
    quartiles = basket_quartiles(order_totals_by_band(banded))
    labelled = label_segments(attach_thresholds(user_totals_by_band(banded), quartiles), rules)
    return labelled.groupBy("band", "user_segmentation").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"))
