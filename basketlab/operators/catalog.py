"""The product catalog: feed staging, merging, and matching order lines to it.

A line matches the catalog when its upper-cased (product, aisle) equals a
catalog row's upper-cased (product_name, aisle) as stored. The catalog is a
dimension of bounded size, so matching is a broadcast hash join (behind a
row-count check) and the order lines are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.text import char_len, match_key, strip_ws
from basketlab.operators.joins import broadcast_if_small, lookup_join
from basketlab.operators.keys import assign_ordered_keys
from basketlab.rules import MAX_AISLE_LEN, MAX_DEPARTMENT_LEN, MAX_PRODUCT_LEN

CATALOG_KEY = "prod_product_details_key"
CATALOG_COLUMNS = [CATALOG_KEY, "product_name", "aisle", "department"]
ENRICHED_COLUMNS = ["source", "order_id", "user_id", "order_number", "order_dow",
                    "order_hour_of_day", "days_since_prior_order", "product", "aisle",
                    "department", "add_to_cart_order"]


def catalog_match_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed for matching: (pk, ak, cat_aisle, cat_department)."""
    return (catalog.select(match_key("product_name").alias("pk"),
                           match_key("aisle").alias("ak"),
                           F.col("aisle").alias("cat_aisle"),
                           F.col("department").alias("cat_department"))
            .filter(F.col("pk").isNotNull() & F.col("ak").isNotNull()))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct match keys of the catalog."""
    return catalog_match_rows(catalog).select("pk", "ak").distinct()


def _line_keys(lines: DataFrame) -> DataFrame:
    return lines.withColumn("pk", match_key("product")).withColumn("ak", match_key("aisle"))


def lines_in_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose key some catalog row holds, each once."""
    keys = broadcast_if_small(catalog_keys(catalog))
    return _line_keys(lines).join(keys, ["pk", "ak"], "left_semi").drop("pk", "ak")


def lines_not_in_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose key no catalog row holds, NULL keys included."""
    keys = broadcast_if_small(catalog_keys(catalog))
    return _line_keys(lines).join(keys, ["pk", "ak"], "left_anti").drop("pk", "ak")


def enrich_exact(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (line, catalog row with its key): catalog aisle and department."""
    rows = broadcast_if_small(catalog_match_rows(catalog))
    return (_line_keys(lines).join(rows, ["pk", "ak"], "inner")
            .withColumn("aisle", F.col("cat_aisle"))
            .withColumn("department", F.col("cat_department"))
            .select(*ENRICHED_COLUMNS))


def match_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One left join that both enriches matched lines and marks the rest.

    Output: the line columns, ``matched`` and, for matched lines, one row per
    catalog row with its aisle and department.
    """
    rows = broadcast_if_small(catalog_match_rows(catalog)).withColumn("hit", F.lit(True))
    joined = _line_keys(lines).join(rows, ["pk", "ak"], "left")
    matched = F.coalesce(F.col("hit"), F.lit(False))
    return (joined.withColumn("matched", matched)
            .withColumn("aisle", F.when(matched, F.col("cat_aisle")).otherwise(F.col("aisle")))
            .withColumn("department", F.col("cat_department"))
            .drop("pk", "ak", "cat_aisle", "cat_department", "hit"))


def enrich_repaired(unmatched: DataFrame, best: DataFrame, catalog: DataFrame) -> DataFrame:
    """Repair unmatched lines to their best candidate; keep the ordered aisle.

    A repaired key held by k catalog rows gives k rows; none gives one row with
    a NULL department. Lines without a candidate are dropped here.
    """
    repaired = (lookup_join(unmatched, best.select(F.col("name").alias("product"), "repaired_name"),
                            "product")
                .withColumn("product", F.col("repaired_name")).drop("repaired_name"))
    rows = broadcast_if_small(catalog_match_rows(catalog).select("pk", "ak", "cat_department"))
    return (_line_keys(repaired).join(rows, ["pk", "ak"], "left")
            .withColumn("department", F.col("cat_department"))
            .select(*ENRICHED_COLUMNS))


# -- feed staging and merging ------------------------------------------------

def dedupe_feed(items: DataFrame) -> DataFrame:
    """Stage each document's items: first per case-insensitive triple, stripped, repeats dropped.

    Both steps are aggregations keyed by document and triple; ``min`` of a
    struct led by the position picks the first item without a sort. A document
    holds the whole catalog in one row, which one task reads, so its items are
    dealt out before their keys are worked out.
    """
    first = (items.repartition("pos").groupBy("feed_id", match_key("product_name").alias("u1"),
                           match_key("aisle").alias("u2"), match_key("department").alias("u3"))
             .agg(F.min(F.struct("pos", "product_name", "aisle", "department")).alias("it"))
             .select("feed_id", "it.*"))
    stripped = first.select("feed_id", "pos", strip_ws("product_name").alias("product_name"),
                            strip_ws("aisle").alias("aisle"),
                            strip_ws("department").alias("department"))
    return (stripped.groupBy("feed_id", "product_name", "aisle", "department")
            .agg(F.min("pos").alias("pos"))
            .select("feed_id", "pos", "product_name", "aisle", "department"))


def over_long(staged: DataFrame) -> DataFrame:
    """Boolean column test: a staged item too long for the catalog columns."""
    return ((F.coalesce(char_len("product_name"), F.lit(0)) > MAX_PRODUCT_LEN)
            | (F.coalesce(char_len("aisle"), F.lit(0)) > MAX_AISLE_LEN)
            | (F.coalesce(char_len("department"), F.lit(0)) > MAX_DEPARTMENT_LEN))


def split_over_long(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejects with a reason) of a staged feed."""
    bad = over_long(staged)
    rejects = staged.filter(bad).withColumn("reason", F.lit("too_long"))
    return staged.filter(~bad), rejects


def latest_document(feed: DataFrame) -> DataFrame:
    """The feed document with the greatest fetched_at (ties to the greatest id)."""
    last = feed.agg(F.max(F.struct("fetched_at", "feed_id")).alias("m")).select("m.feed_id")
    return feed.join(F.broadcast(last), "feed_id", "left_semi")


def merge_catalog(catalog: DataFrame, staged: DataFrame, start_after: int) -> DataFrame:
    """Delete catalog rows equal to a staged row (NULL-safe), then insert all staged rows.

    Inserted rows get keys above ``start_after``, increasing in (feed_id, pos)
    order; numbering goes by range partition, never through one task.
    """
    cond = [catalog[c].eqNullSafe(staged[c]) for c in ("product_name", "aisle", "department")]
    kept = (catalog.join(staged.select("product_name", "aisle", "department").distinct(),
                         cond[0] & cond[1] & cond[2], "left_anti")
            .select(*CATALOG_COLUMNS).withColumn("is_new", F.lit(False)))
    added = (assign_ordered_keys(staged, CATALOG_KEY, start_after,
                                 ["feed_id", "pos", "product_name", "aisle"])
             .select(*CATALOG_COLUMNS).withColumn("is_new", F.lit(True)))
    return kept.unionByName(added)


def discover_products(pairs: DataFrame, staged: DataFrame) -> DataFrame:
    """Ordered (product, aisle) pairs the staged catalog lacks, ignoring case."""
    keys = broadcast_if_small(
        staged.select(match_key("product_name").alias("pk"), match_key("aisle").alias("ak"))
        .filter(F.col("pk").isNotNull() & F.col("ak").isNotNull()).distinct())
    return (pairs.withColumn("pk", match_key("product")).withColumn("ak", match_key("aisle"))
            .join(keys, ["pk", "ak"], "left_anti")
            .select(F.col("product").alias("product_name"), "aisle",
                    F.lit(None).cast("string").alias("department")))


def catalog_name_collisions(catalog: DataFrame) -> DataFrame:
    """Match keys held by two or more catalog rows, with their departments."""
    return (catalog.filter(F.col("product_name").isNotNull() & F.col("aisle").isNotNull())
            .groupBy(match_key("product_name").alias("product_key"),
                     match_key("aisle").alias("aisle_key"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("department")).alias("departments"))
            .filter(F.col("rows") >= 2))
