"""Source scans, basket unpacking and catalog matching of the order sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import baskets, catalog as cat, fuzzy, similarity_join
from basketlab.operators.joins import broadcast_if_small
from basketlab.plans.jobs import ingest_step, stored
from basketlab.session import materialize, scratch_path
from basketlab.sources import exports as ex, feed as fd, store as st
from basketlab.sources.tables import (CATALOG_FEED, FEED_DOCUMENTS, ORDER_EXPORTS, PRODUCT_CATALOG,
                                      STORE_ORDERS, read_table)
from basketlab.sources.warehouse import Warehouse


def _sources(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, STORE_ORDERS), read_table(spark, base, ORDER_EXPORTS)


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return baskets.classify_items(baskets.raw_orders(*_sources(spark, base)))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return baskets.order_lines(_classified(spark, base))


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PRODUCT_CATALOG)


def catalog_feed_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per catalog item of each feed document's first result."""
    return fd.catalog_feed_scan(read_table(spark, base, CATALOG_FEED))


def feed_document_scan(spark: SparkSession, base: str) -> DataFrame:
    """Catalog items of landed JSON documents; unreadable documents are kept as a table."""
    documents = read_table(spark, base, FEED_DOCUMENTS)
    stored(spark, "unreadable_feed_documents", fd.unreadable_documents(documents))
    return fd.feed_document_scan(documents)


def export_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order records of every CSV file in a folder; malformed lines are kept as a table."""
    exports = ex.read_export_folder(spark, folder)
    malformed = ex.export_records(exports).filter("malformed")
    stored(spark, "malformed_export_lines", malformed.select("source", "line_no", "text"))
    return ex.export_csv_scan(exports)


def export_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Export lines parsed into raw order records, bound by header name."""
    return ex.export_csv_scan(read_table(spark, base, ORDER_EXPORTS))


def store_orders_scan(spark: SparkSession, base: str) -> DataFrame:
    """The whole store order table as raw records tagged 'SQL SERVER'."""
    return st.store_orders_scan(read_table(spark, base, STORE_ORDERS))


def unpack_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, typed basket items of both sources."""
    return _lines(spark, base)


def distinct_products(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ordered (product, aisle) pairs, case-sensitive, with line counts."""
    return _lines(spark, base).groupBy("product", "aisle").agg(F.count(F.lit(1)).alias("lines"))


def lines_in_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose (product, aisle) is in the catalog, ignoring case."""
    return cat.lines_in_catalog(_lines(spark, base), _catalog(spark, base))


def lines_not_in_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Lines that match no catalog row."""
    return cat.lines_not_in_catalog(_lines(spark, base), _catalog(spark, base))


def enrich_exact(spark: SparkSession, base: str) -> DataFrame:
    """Catalog-matched lines with the catalog's aisle and department."""
    return cat.enrich_exact(_lines(spark, base), _catalog(spark, base))


def _fuzzy_parts(spark: SparkSession, base: str):
    catalog = _catalog(spark, base)
    # The unmatched lines feed both the fuzzy join and the join back to it.
    unmatched = materialize(cat.lines_not_in_catalog(_lines(spark, base), catalog))
    return catalog, unmatched, (fuzzy.unmatched_names(unmatched), fuzzy.candidate_names(catalog))


def fuzzy_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog name within the similarity cutoff of an unmatched name."""
    return fuzzy.fuzzy_candidates(*_fuzzy_parts(spark, base)[2])


def fuzzy_best_match(spark: SparkSession, base: str) -> DataFrame:
    """The best catalog candidate per unmatched name."""
    return fuzzy.best_matches(*_fuzzy_parts(spark, base)[2])


def enrich_repaired(spark: SparkSession, base: str) -> DataFrame:
    """Unmatched lines repaired to their best candidate, with its department."""
    catalog, unmatched, names = _fuzzy_parts(spark, base)
    # Searched once: the join first measures the matches, then reads them.
    best = materialize(fuzzy.best_matches(*names))
    return cat.enrich_repaired(unmatched, best, catalog)


def ingest_orders(spark: SparkSession, base: str) -> DataFrame:
    """Staged lines: exact matches plus repaired lines, from both sources.

    Runs the ingestion step of the batch job: the staged lines and the rejects
    are written as this batch's tables, and the staged lines are returned.
    """
    wh = Warehouse(spark, scratch_path(spark, "ingest"))
    run_id = wh.new_run_id()
    store, exports = _sources(spark, base)
    staged, _ = ingest_step(wh, run_id, store, exports, _catalog(spark, base))
    wh.commit(run_id, [("staging_order_details", None), ("order_rejects", None)])
    return staged


def fuzzy_repair_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per repaired name: replacement, score, and the lines and quantity it changed."""
    _, unmatched, names = _fuzzy_parts(spark, base)
    best = fuzzy.best_matches(*names)
    return (unmatched.join(best.withColumnRenamed("name", "product"), "product", "inner")
            .groupBy(F.col("product").alias("name"))
            .agg(F.first("repaired_name").alias("repaired_name"),
                 F.first("score").alias("score"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("source", "order_id").alias("orders"),
                 F.sum("add_to_cart_order").cast("decimal(38,2)").alias("quantity"))
            .withColumn("case_only", F.upper("name") == F.upper("repaired_name")))


def unmatched_product_report(spark: SparkSession, base: str) -> DataFrame:
    """Ordered products with no catalog row and no fuzzy candidate, with their volume."""
    _, unmatched, names = _fuzzy_parts(spark, base)
    named = fuzzy.best_matches(*names).select(F.col("name").alias("product"))
    return (unmatched.join(named, "product", "left_anti")
            .groupBy("product", "aisle")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("source", "order_id").alias("orders"),
                 F.countDistinct("user_id").alias("users"),
                 F.sum("add_to_cart_order").cast("decimal(38,2)").alias("quantity")))


def catalog_coverage_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Per source kind: items matched exactly, repaired, unmatched or rejected."""
    classified = materialize(_classified(spark, base))
    catalog = _catalog(spark, base)
    lines = baskets.order_lines(classified)
    keys = cat.catalog_keys(catalog).withColumn("hit", F.lit(True))
    marked = (lines.withColumn("pk", F.upper("product")).withColumn("ak", F.upper("aisle"))
              .join(broadcast_if_small(keys), ["pk", "ak"], "left"))
    unmatched = marked.filter(F.col("hit").isNull()).select(*baskets.LINE_COLUMNS)
    best = fuzzy.best_matches(fuzzy.unmatched_names(unmatched), fuzzy.candidate_names(catalog))
    repaired_names = best.select(F.col("name").alias("product"), F.lit(True).alias("fixed"))
    outcome_lines = (marked.join(repaired_names, "product", "left")
                     .withColumn("outcome",
                                 F.when(F.col("hit"), "exact")
                                 .when(F.col("fixed"), "repaired").otherwise("no_match"))
                     .select("source", "outcome", "add_to_cart_order"))
    outcome_rejects = (baskets.order_line_rejects(classified)
                       .select("source", F.lit("rejected").alias("outcome"),
                               F.lit(None).cast("decimal(6,2)").alias("add_to_cart_order")))
    kind = F.when(F.col("source") == "SQL SERVER", "database").otherwise("file")
    return (outcome_lines.unionByName(outcome_rejects)
            .groupBy(kind.alias("source_kind"), "outcome")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("add_to_cart_order").cast("decimal(38,2)").alias("quantity")))


def catalog_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Match keys held by several catalog rows."""
    return cat.catalog_name_collisions(_catalog(spark, base))


def export_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: lines, records, malformed lines, orders, items and rejects."""
    exports = read_table(spark, base, ORDER_EXPORTS)
    per_file = exports.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"),
                                                F.count(F.lit(1)).alias("lines"))
    records = ex.export_records(exports)
    rec = records.groupBy(F.col("source").alias("file_name")).agg(
        F.sum(F.when(~F.col("malformed"), 1).otherwise(0)).alias("records"),
        F.sum(F.when(F.col("malformed"), 1).otherwise(0)).alias("malformed"),
        F.countDistinct(F.when(~F.col("malformed"), F.col("order_id"))).alias("orders"))
    classified = baskets.classify_items(baskets.raw_orders(None, exports))
    items = classified.groupBy(F.col("source").alias("file_name")).agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("items"),
        F.sum(F.when(F.col("reason").isNotNull() & (F.col("reason") != baskets.MALFORMED_LINE),
                     1).otherwise(0)).alias("rejected_items"))
    out = per_file.join(rec, "file_name", "left").join(items, "file_name", "left")
    return out.select("file_name", "landed_at", "lines",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("records", "malformed", "orders", "items", "rejected_items")])


def dedupe_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each feed document's staged items."""
    return cat.dedupe_feed(fd.catalog_feed_scan(read_table(spark, base, CATALOG_FEED)))


def discover_products(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs that the latest staged feed lacks, as new catalog rows."""
    feed = read_table(spark, base, CATALOG_FEED)
    staged = cat.dedupe_feed(fd.catalog_feed_scan(cat.latest_document(feed)))
    pairs = _lines(spark, base).select("product", "aisle").distinct()
    return cat.discover_products(pairs, staged)


def approx_fuzzy_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy candidates of unmatched names found through a trigram index."""
    catalog = _catalog(spark, base)
    unmatched = cat.lines_not_in_catalog(_lines(spark, base), catalog)
    return similarity_join.approx_fuzzy_candidates(fuzzy.unmatched_names(unmatched),
                                                   fuzzy.candidate_names(catalog))


def product_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Families of near-identical catalog product names."""
    return similarity_join.product_name_variants(_catalog(spark, base))
