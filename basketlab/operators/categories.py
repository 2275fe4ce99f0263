"""Customer categories from the departments they buy from.

One conditional aggregate per customer computes all four bucket sums and the
total in a single shuffle; partial aggregation keeps a hot customer cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.functions.labels import bucket_flags, category_label
from basketlab.operators.keys import assign_keys
from basketlab.rules import DEFAULT_BUCKETS, BucketRules

QTY = "add_to_cart_order"
DEC = "decimal(38,2)"


def department_buckets(facts: DataFrame, rules: BucketRules = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct department value with its four bucket flags."""
    flags = bucket_flags(F.col("department"), rules)
    return facts.select("department").distinct().select(
        "department", *[flags[k].alias(k) for k in ("mom", "single", "pet", "mystery")])


def user_department_totals(facts: DataFrame) -> DataFrame:
    """Quantity and line count per (customer, department as stored)."""
    return facts.groupBy("user_id", "department").agg(
        F.sum(QTY).cast(DEC).alias("quantity"), F.count(F.lit(1)).alias("lines"))


def user_bucket_totals(lines: DataFrame, rules: BucketRules = DEFAULT_BUCKETS,
                       by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per customer (or other group): the sum of each bucket (NULL when empty) and the total."""
    flags = bucket_flags(F.col("department"), rules)
    q = F.col(QTY)
    return lines.groupBy(*by).agg(
        F.sum(F.when(flags["mom"], q)).cast(DEC).alias("mom_qty"),
        F.sum(F.when(flags["single"], q)).cast(DEC).alias("single_qty"),
        F.sum(F.when(flags["pet"], q)).cast(DEC).alias("pet_qty"),
        F.sum(F.when(flags["mystery"], q)).cast(DEC).alias("mystery_qty"),
        F.sum(q).cast(DEC).alias("total"),
    )


def _share(part: str) -> F.Column:
    total = F.col("total")
    return F.when(F.col(part).isNotNull() & total.isNotNull() & (total != 0),
                  F.col(part).cast("double") / total.cast("double"))


def user_bucket_shares(totals: DataFrame) -> DataFrame:
    """Bucket totals with the mom, single and pet shares of the total."""
    return totals.select(
        "user_id", "mom_qty", "single_qty", "pet_qty", "mystery_qty", "total",
        _share("mom_qty").alias("mom_share"), _share("single_qty").alias("single_share"),
        _share("pet_qty").alias("pet_share"))


def category_labels(totals: DataFrame, rules: BucketRules = DEFAULT_BUCKETS) -> DataFrame:
    """One label per customer by the ordered threshold rules, on exact decimals."""
    return totals.select(
        "user_id",
        category_label(F.col("mom_qty"), F.col("single_qty"), F.col("pet_qty"),
                       F.col("total"), rules).alias("user_category"))


def category_history(facts: DataFrame, rules: BucketRules = DEFAULT_BUCKETS) -> DataFrame:
    """Each customer's labels over the load days, with the days between which each held.

    Lines are summed per customer and day first, so the running totals order a
    few rows per customer, however many lines one of them has.
    """
    daily = user_bucket_totals(facts.withColumn("day", F.to_date("loaded_at")), rules,
                               ("user_id", "day"))
    days = Window.partitionBy("user_id").orderBy("day")
    so_far = daily.select("user_id", "day", *[
        F.sum(c).over(days).cast(DEC).alias(c) for c in ("mom_qty", "single_qty", "pet_qty", "total")])
    labelled = so_far.select("user_id", "day", category_label(
        F.col("mom_qty"), F.col("single_qty"), F.col("pet_qty"), F.col("total"), rules)
        .alias("user_category"))
    changed = (labelled.withColumn("previous", F.lag("user_category").over(days))
               .filter(~F.col("user_category").eqNullSafe(F.col("previous"))))
    return changed.select("user_id", "user_category", F.col("day").alias("valid_from"),
                          F.lead("day").over(days).alias("valid_to"))


def category_distribution(labels: DataFrame) -> DataFrame:
    """Customers per label and their share of all labelled rows.

    The share divides by the sum over the handful of label rows, so no second
    pass over the labels is needed.
    """
    counts = labels.groupBy("user_category").agg(F.count(F.lit(1)).alias("users"))
    all_rows = F.sum("users").over(Window.partitionBy())
    return counts.select("user_category", "users",
                         (F.col("users") / all_rows).alias("share"))


def user_category_changes(stored: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored label against the label the full history gives, per non-NULL customer."""
    old = stored.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("user_category").alias("old_category"))
    new = labels.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("user_category").alias("new_category"))
    return old.join(new, "user_id", "full_outer").select(
        "user_id", "old_category", "new_category",
        (~F.col("old_category").eqNullSafe(F.col("new_category"))).alias("changed"))


def category_upsert(stored: DataFrame, updates: DataFrame, key_start_after: int) -> DataFrame:
    """Insert new customers and relabel known ones, keeping their keys.

    Matching is plain equality on user_id, so NULL users never match: stored
    NULL-user rows stay as they are and a NULL-user update is inserted.
    """
    upd = updates.select(F.col("user_id").alias("u_user"), F.col("user_category").alias("u_label"))
    joined = stored.join(upd, stored["user_id"] == upd["u_user"], "full_outer")
    known = (joined.filter(F.col("user_category_key").isNotNull())
             .select("user_category_key", "user_id",
                     F.coalesce(F.col("u_label"), F.col("user_category")).alias("user_category")))
    fresh = (joined.filter(F.col("user_category_key").isNull())
             .select(F.col("u_user").alias("user_id"), F.col("u_label").alias("user_category")))
    added = assign_keys(fresh, "user_category_key", key_start_after)
    return known.unionByName(added.select("user_category_key", "user_id", "user_category"))
