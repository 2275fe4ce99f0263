"""Batch jobs that keep warehouse state: refresh, ingest, promote, label, segment.

Each job step writes its outputs under the run's own directories; the run is
recorded in the warehouse log only after every write has finished, so a run
that stops part way leaves nothing visible and can simply be started again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.measures import wall_time
from basketlab.functions.text import strip_ws
from basketlab.operators import baskets, catalog as cat, categories, feeds, returning, segments
from basketlab.operators.ingest import ingest
from basketlab.operators.joins import broadcast_if_small
from basketlab.operators.keys import assign_file_keys, assign_keys, max_key
from basketlab.operators.quality import first_loads
from basketlab.operators.sources_audit import order_load_status, resent_export_files
from basketlab.rules import STORE_SOURCE
from basketlab.session import scratch_path
from basketlab.sources.feed import catalog_feed_scan
from basketlab.sources.tables import (CATALOG_FEED, ORDER_EXPORTS, ORDER_HISTORY, PRODUCT_CATALOG,
                                      STORE_ORDERS, USER_CATEGORIES, read_table)
from basketlab.sources.warehouse import FACTS, Warehouse

# Load time stamped on promoted lines unless the run names its own.
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)
FACT_KEY = "prod_order_details_key"
FACT_COLUMNS = [FACT_KEY, "order_id", "user_id", "order_number", "order_dow",
                "order_hour_of_day", "days_since_prior_order", "product", "aisle", "department",
                "add_to_cart_order", "loaded_at"]

# Table names inside the warehouse.
CATALOG_TABLE = "product_details"
CATALOG_STAGING = "staging_product_details"
CATALOG_REJECTS = "product_rejects"
LINE_STAGING = "staging_order_details"
LINE_REJECTS = "order_rejects"
BUCKET_HISTORY = "staging_user_category"
LABELS = "user_category"
SEGMENTS = "user_segmentation"
# What segmentation keeps of the facts between runs, one slice for each run.
BASKET_TOTALS = "basket_totals"
BASKET_HISTOGRAM = "basket_histogram"
CUSTOMER_TOTALS = "customer_totals"
BASKET_SHARES = 64      # partitions of the basket totals, so that a small batch reads few of them
KEYS = "_keys"
LISTING_HISTORY = "product_listing_history"
# Complete versions of the facts, for jobs that replace lines instead of adding them.
FACT_VERSIONS = "order_details_version"


@dataclass
class State:
    """Warehouse state before a run: catalog, facts and stored labels."""

    catalog: DataFrame
    facts: DataFrame
    labels: DataFrame


def initial_state(spark: SparkSession, base: str) -> State:
    return State(read_table(spark, base, PRODUCT_CATALOG), read_table(spark, base, ORDER_HISTORY),
                 read_table(spark, base, USER_CATEGORIES))


def last_key(wh: Warehouse, facts: DataFrame) -> int:
    """The greatest fact key given out so far, by the facts or by an earlier run's record."""
    stored = wh.snapshot(KEYS)
    given = 0 if stored is None else stored.filter(F.col("table") == FACTS).agg(F.max("last_key")).first()[0]
    return max(max_key(facts, FACT_KEY), given or 0)


def stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write a result as a committed table of a warehouse and return it as stored."""
    wh = _fresh_warehouse(spark, table)
    run_id = wh.new_run_id()
    wh.write_snapshot(rows, table, run_id)
    wh.commit(run_id, [(table, None)])
    return wh.snapshot(table)


# -- steps --------------------------------------------------------------------

def refresh_step(wh: Warehouse, run_id: str, catalog: DataFrame, feed: DataFrame,
                 ordered: DataFrame | None = None, table: str = CATALOG_TABLE) -> DataFrame:
    """Apply the feed documents; write staging, rejects and the new catalog version.

    ``ordered`` are (product, aisle) pairs to add where the last document lacks them.
    """
    result = feeds.refresh(catalog, feed, ordered=ordered)
    wh.write_snapshot(result["staged"].select("feed_id", "pos", *feeds.TRIPLE), CATALOG_STAGING,
                      run_id)
    wh.write_snapshot(result["rejects"].select("feed_id", "pos", *feeds.TRIPLE, "reason"),
                      CATALOG_REJECTS, run_id)
    wh.write_snapshot(result["catalog"].select(*cat.CATALOG_COLUMNS), table, run_id)
    return wh.written(table, run_id)


def discover_step(wh: Warehouse, run_id: str, catalog: DataFrame, feed: DataFrame,
                  staged: DataFrame) -> DataFrame:
    """Add the staged lines' products that the newest document lacks, without a department."""
    items = cat.dedupe_feed(catalog_feed_scan(cat.latest_document(feed)))
    found = cat.discover_products(staged.select("product", "aisle").distinct(), items)
    wh.write_snapshot(found.withColumn("feed_id", F.lit(None).cast("bigint"))
                      .withColumn("pos", F.lit(None).cast("int")), "_discovered_products", run_id)
    merged = cat.merge_catalog(catalog, wh.written("_discovered_products", run_id),
                               max_key(catalog, cat.CATALOG_KEY))
    wh.write_snapshot(merged.select(*cat.CATALOG_COLUMNS), CATALOG_TABLE, run_id)
    return wh.written(CATALOG_TABLE, run_id)


def ingest_step(wh: Warehouse, run_id: str, store: DataFrame | None, exports: DataFrame | None,
                catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpack and match both sources; replace the staged lines and rejects tables."""
    return ingest_raw(wh, run_id, baskets.raw_orders(store, exports), catalog)


def ingest_raw(wh: Warehouse, run_id: str, raw: DataFrame,
               catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpack and match raw order records; replace the staged lines and rejects tables.

    The classified items are written once and read back, so the fuzzy step and
    both outputs reuse them instead of re-reading and re-parsing the sources.
    """
    wh.write_snapshot(baskets.classify_items(raw), "_classified_items", run_id)
    items = wh.written("_classified_items", run_id)
    result = ingest(items, catalog)
    wh.write_snapshot(result.staged, LINE_STAGING, run_id)
    wh.write_snapshot(result.rejects, LINE_REJECTS, run_id)
    return wh.written(LINE_STAGING, run_id), wh.written(LINE_REJECTS, run_id)


def promote_step(wh: Warehouse, run_id: str, facts: DataFrame, staged: DataFrame,
                 batch: F.Column, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Append staged lines to the facts under new keys, partitioned by batch.

    ``staged`` is the staged-lines table as read back from its files.
    """
    start = last_key(wh, facts)
    keyed = (assign_file_keys(staged, FACT_KEY, start).withColumn("batch_id", batch).drop("source")
             .withColumn("loaded_at", wall_time(run_time)))
    wh.append_facts(keyed.select(*FACT_COLUMNS, "batch_id"), run_id)
    last = max_key(wh.run_facts(run_id), FACT_KEY) or start
    wh.write_snapshot(wh.spark.createDataFrame([(FACTS, int(last))], "table string, last_key long"),
                      KEYS, run_id)
    return wh.run_facts(run_id).select(*FACT_COLUMNS)


def categorize_step(wh: Warehouse, run_id: str, history_lines: DataFrame, batch_lines: DataFrame,
                    stored_labels: DataFrame) -> DataFrame:
    """Append this batch's bucket totals to the history, relabel, upsert the labels.

    The warehouse's first run starts the history with the lines loaded before
    it; later runs only add up what is stored and never read those lines again.
    """
    totals = categories.user_bucket_totals(batch_lines)
    if wh.appended(BUCKET_HISTORY) is None:
        totals = totals.unionByName(categories.user_bucket_totals(history_lines))
    wh.append(totals, BUCKET_HISTORY, run_id)
    history = _with_run(wh, BUCKET_HISTORY, run_id)
    resummed = history.groupBy("user_id").agg(
        *[F.sum(c).cast("decimal(38,2)").alias(c)
          for c in ("mom_qty", "single_qty", "pet_qty", "mystery_qty", "total")])
    labels = categories.category_labels(resummed)
    upserted = categories.category_upsert(stored_labels, labels,
                                          max_key(stored_labels, "user_category_key"))
    wh.write_snapshot(upserted, LABELS, run_id)
    return wh.written(LABELS, run_id)


def _with_run(wh: Warehouse, table: str, run_id: str) -> DataFrame:
    """All committed slices of a table and the one this run has written."""
    new, earlier = wh.written(table, run_id), wh.appended(table)
    return new if earlier is None else earlier.unionByName(new)


def stored_totals(wh: Warehouse, changed: DataFrame) -> DataFrame | None:
    """Totals so far of the baskets in ``changed``; reads only the partitions they are in."""
    earlier = wh.appended(BASKET_TOTALS)
    if earlier is None:
        return None
    shares = [r.share for r in changed.select("share").distinct().collect()]
    keys = changed.select(*[F.col(c).alias(f"_{c}") for c in ("order_id", "order_dow", "days_since_prior_order")])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("order_id", "order_dow", "days_since_prior_order")]
    touched = earlier.filter(F.col("share").isin(shares)).join(keys, same[0] & same[1] & same[2], "left_semi")
    return segments.summed(touched, "quantity")


def resegment_step(wh: Warehouse, run_id: str, facts: DataFrame, added: DataFrame) -> DataFrame:
    """Replace the segmentation after a batch, from totals kept between runs.

    Quartiles come from the number of orders per group and total. A batch only
    changes those numbers for the orders it touches, so the facts themselves
    are read once, by the warehouse's first run.
    """
    first = wh.appended(BASKET_TOTALS) is None
    banded = segments.recency_bands(facts.unionByName(added) if first else added)
    share = F.pmod(F.xxhash64("order_id"), F.lit(BASKET_SHARES)).cast("int")
    baskets_now = segments.order_totals_by_band(banded).drop("out_q1", "out_q2", "out_q3")
    wh.append(baskets_now.withColumn("share", share), BASKET_TOTALS, run_id, by="share")
    changed = wh.written(BASKET_TOTALS, run_id)
    before = stored_totals(wh, changed)
    change = (segments.basket_histogram(changed) if before is None else
              segments.histogram_change(before, segments.summed(before.unionByName(changed), "quantity")))
    wh.append(change, BASKET_HISTOGRAM, run_id)
    wh.append(segments.user_totals_by_band(banded), CUSTOMER_TOTALS, run_id)
    customers = segments.summed(_with_run(wh, CUSTOMER_TOTALS, run_id), "total_products")
    quartiles = segments.histogram_quartiles(_with_run(wh, BASKET_HISTOGRAM, run_id))
    labelled = segments.label_segments(segments.attach_thresholds(customers, quartiles))
    wh.write_snapshot(labelled.select("user_id", "user_segmentation"), SEGMENTS, run_id)
    return wh.written(SEGMENTS, run_id)


def segment_step(wh: Warehouse, run_id: str, facts: DataFrame) -> DataFrame:
    """Recompute segmentation from the whole fact table; truncate and reload it."""
    wh.write_snapshot(segments.segment_users(facts), SEGMENTS, run_id)
    return wh.written(SEGMENTS, run_id)


# -- whole runs -----------------------------------------------------------------

def incremental_load_run(spark: SparkSession, wh: Warehouse, state: State, feed: DataFrame,
                         store: DataFrame, exports: DataFrame,
                         run_time: dt.datetime = DEFAULT_RUN_TIME,
                         discover: bool = False) -> dict[str, DataFrame]:
    """One batch run over existing state; every table is committed together at the end.

    With ``discover``, products that the staged orders name but the newest feed
    document lacks join the catalog once the orders are matched to it.
    """
    run_id = wh.new_run_id()
    catalog = refresh_step(wh, run_id, state.catalog, feed,
                           table="_refreshed_catalog" if discover else CATALOG_TABLE)
    staged, rejects = ingest_step(wh, run_id, store, exports, catalog)
    if discover:
        catalog = discover_step(wh, run_id, catalog, feed, staged)
    promoted = promote_step(wh, run_id, state.facts, staged, F.lit(run_id), run_time)
    facts = state.facts.select(*FACT_COLUMNS).unionByName(promoted)
    labels = categorize_step(wh, run_id, state.facts, staged, state.labels)
    segmentation = resegment_step(wh, run_id, state.facts.select(*FACT_COLUMNS), promoted)
    wh.commit(run_id, [(CATALOG_TABLE, None), (CATALOG_STAGING, None), (CATALOG_REJECTS, None),
                       (LINE_STAGING, None), (LINE_REJECTS, None), (FACTS, run_id),
                       (BUCKET_HISTORY, None), (LABELS, None), (SEGMENTS, None), (KEYS, None),
                       (BASKET_TOTALS, None), (BASKET_HISTOGRAM, None), (CUSTOMER_TOTALS, None)])
    return {"catalog": catalog, "staged": staged, "rejects": rejects, "facts": facts,
            "labels": labels, "segmentation": segmentation}


def store_batch_id(store: DataFrame) -> str:
    """The store extract's batch id: its greatest modified_at, to the microsecond."""
    newest = store.agg(F.max("modified_at")).first()[0]
    stamp = newest.strftime("%Y-%m-%d %H:%M:%S.%f") if newest is not None else "empty"
    return f"{STORE_SOURCE}@{stamp}"


def replay_safe_run(spark: SparkSession, wh: Warehouse, facts_before: DataFrame,
                    store: DataFrame, exports: DataFrame, catalog: DataFrame,
                    run_time: dt.datetime = DEFAULT_RUN_TIME) -> int:
    """Load every batch not yet recorded; record the batches with the facts, last.

    Batches are the export files and the store extract. All pending batches
    go through one plan and one fact write; the log append that follows is
    the commit. A run stopped anywhere before it leaves no visible lines, and
    the next run finds the same batches pending. Returns the batches loaded.
    """
    store_batch = store_batch_id(store)
    done = wh.committed_batches().select("batch_id")
    files = exports.select(F.col("file_name").alias("batch_id")).distinct()
    pending_files = files.join(done, "batch_id", "left_anti")
    store_pending = done.filter(F.col("batch_id") == store_batch).limit(1).count() == 0
    pending = pending_files
    if store_pending:
        pending = pending.unionByName(spark.createDataFrame([(store_batch,)], "batch_id string"))
    pending = pending.cache()
    if pending.count() == 0:
        pending.unpersist()
        return 0
    run_id = wh.new_run_id()
    todo_exports = exports.join(pending_files.withColumnRenamed("batch_id", "file_name"),
                                "file_name", "left_semi")
    staged, _ = ingest_step(wh, run_id, store if store_pending else None, todo_exports, catalog)
    batch = F.when(F.col("source") == STORE_SOURCE, F.lit(store_batch)).otherwise(F.col("source"))
    known = wh.facts()
    before = facts_before if known is None else facts_before.select(FACT_KEY).unionByName(
        known.select(FACT_KEY))
    promote_step(wh, run_id, before, staged, batch, run_time)
    n = pending.count()
    log_rows = pending.select(F.lit(run_id).alias("run_id"), F.lit(FACTS).alias("table"),
                              "batch_id",
                              F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                              .cast("timestamp_ntz").alias("committed_at"))
    log_rows.write.mode("append").parquet(wh.path("_runs"))
    pending.unpersist()
    return n


def loaded_batches(wh: Warehouse) -> DataFrame:
    """batch_id and the fact lines it added, for every recorded batch."""
    counts = (wh.facts().groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
              if wh.facts() is not None else None)
    batches = wh.committed_batches().select("batch_id").distinct()
    if counts is None:
        return batches.withColumn("lines", F.lit(0).cast("bigint"))
    return (batches.join(counts, "batch_id", "left")
            .select("batch_id", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


# -- named queries ------------------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


def refresh_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Apply every feed document in fetch order; return the committed final catalog."""
    wh = _fresh_warehouse(spark, "refresh")
    run_id = wh.new_run_id()
    refresh_step(wh, run_id, read_table(spark, base, PRODUCT_CATALOG),
                 read_table(spark, base, CATALOG_FEED))
    wh.commit(run_id, [(CATALOG_TABLE, None), (CATALOG_STAGING, None), (CATALOG_REJECTS, None)])
    return wh.snapshot(CATALOG_TABLE)


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys above the largest fact key for every store-order line of a new batch."""
    return key_lines(_fresh_warehouse(spark, "keys"), read_table(spark, base, ORDER_HISTORY),
                     read_table(spark, base, STORE_ORDERS))


def key_lines(wh: Warehouse, facts: DataFrame, store: DataFrame) -> DataFrame:
    """Give the store-order lines keys that no earlier run has given; record the last one."""
    spark, run_id = wh.spark, wh.new_run_id()
    lines = baskets.unpack_order_lines(store, None)
    start = last_key(wh, facts)
    keyed = assign_keys(lines.select("source", "order_id", "item_pos", "product"), FACT_KEY, start)
    wh.write_snapshot(keyed, "_keyed_lines", run_id)
    out = wh.written("_keyed_lines", run_id)
    last = max_key(out, FACT_KEY) or start
    wh.write_snapshot(spark.createDataFrame([(FACTS, int(last))], "table string, last_key long"),
                      KEYS, run_id)
    wh.commit(run_id, [("_keyed_lines", None), (KEYS, None)])
    return out


def segment_users(spark: SparkSession, base: str) -> DataFrame:
    """Recompute every customer's segmentation rows and replace the stored ones."""
    wh = _fresh_warehouse(spark, "segments")
    run_id = wh.new_run_id()
    segment_step(wh, run_id, read_table(spark, base, ORDER_HISTORY))
    wh.commit(run_id, [(SEGMENTS, None)])
    return wh.snapshot(SEGMENTS)


def order_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines and items that cannot be loaded, one reason each, kept as a table."""
    rejected = baskets.rejects(read_table(spark, base, STORE_ORDERS), read_table(spark, base, ORDER_EXPORTS))
    return stored(spark, LINE_REJECTS, rejected)


def catalog_versions(spark: SparkSession, base: str) -> DataFrame:
    """Version history of every catalog listing across fetches, kept as a table."""
    return stored(spark, LISTING_HISTORY, feeds.catalog_versions(read_table(spark, base, CATALOG_FEED)))


def merge_step(wh: Warehouse, run_id: str, catalog: DataFrame, feed: DataFrame,
               ordered: DataFrame | None = None) -> DataFrame:
    """Merge the latest feed document into the catalog; write rejects and the new version.

    Given ``ordered``, the (product, aisle) pairs that orders name, the pairs
    that the document lacks are staged with it, without a department.
    """
    items = cat.dedupe_feed(catalog_feed_scan(cat.latest_document(feed)))
    staged, rejected = cat.split_over_long(items)
    if ordered is not None:
        staged = staged.unionByName(cat.discover_products(ordered, items), allowMissingColumns=True)
    wh.write_snapshot(rejected.select("feed_id", "pos", *feeds.TRIPLE, "reason"), CATALOG_REJECTS, run_id)
    wh.write_snapshot(staged, CATALOG_STAGING, run_id)
    merged = cat.merge_catalog(catalog, wh.written(CATALOG_STAGING, run_id),
                               max_key(catalog, cat.CATALOG_KEY))
    wh.write_snapshot(merged, CATALOG_TABLE, run_id)
    wh.commit(run_id, [(CATALOG_TABLE, None), (CATALOG_STAGING, None), (CATALOG_REJECTS, None)])
    return wh.snapshot(CATALOG_TABLE)


def catalog_merge(spark: SparkSession, base: str) -> DataFrame:
    """The catalog after merging the latest feed document, as the new stored version."""
    wh = _fresh_warehouse(spark, "merge")
    return merge_step(wh, wh.new_run_id(), read_table(spark, base, PRODUCT_CATALOG),
                      read_table(spark, base, CATALOG_FEED))


def merge_discovered_products(spark: SparkSession, base: str) -> DataFrame:
    """The catalog after merging the latest feed and the products that only orders name."""
    wh = _fresh_warehouse(spark, "discover")
    lines = baskets.unpack_order_lines(read_table(spark, base, STORE_ORDERS),
                                       read_table(spark, base, ORDER_EXPORTS))
    return merge_step(wh, wh.new_run_id(), read_table(spark, base, PRODUCT_CATALOG),
                      read_table(spark, base, CATALOG_FEED), lines.select("product", "aisle").distinct())


def catalog_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Over-long items of every feed document, kept as a table."""
    items = cat.dedupe_feed(catalog_feed_scan(read_table(spark, base, CATALOG_FEED)))
    return stored(spark, CATALOG_REJECTS, cat.split_over_long(items)[1])


def staged_order_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Everything that one ingestion of both sources rejects, kept as a table."""
    wh = _fresh_warehouse(spark, "rejects")
    run_id = wh.new_run_id()
    ingest_step(wh, run_id, read_table(spark, base, STORE_ORDERS),
                read_table(spark, base, ORDER_EXPORTS), read_table(spark, base, PRODUCT_CATALOG))
    wh.commit(run_id, [(LINE_STAGING, None), (LINE_REJECTS, None)])
    return wh.snapshot(LINE_REJECTS)


def remove_replayed_facts(spark: SparkSession, base: str) -> DataFrame:
    """The facts without the lines that a repeated batch loaded again, as a new version."""
    return stored(spark, FACT_VERSIONS, first_loads(read_table(spark, base, ORDER_HISTORY)))


def newest_records(store: DataFrame, exports: DataFrame) -> DataFrame:
    """The newest raw record of every order; files sent again under a new name are left out."""
    resent = broadcast_if_small(resent_export_files(exports).select("file_name"))
    return baskets.newest_orders(baskets.raw_orders(store, exports.join(resent, "file_name", "left_anti")))


def replace_orders_step(wh: Warehouse, facts: DataFrame, store: DataFrame, exports: DataFrame,
                        catalog: DataFrame, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load the newest version of every order in place of its stored lines.

    Files sent again under a new name are left out. An order whose newest
    version has no good line keeps its stored lines.
    """
    run_id = wh.new_run_id()
    staged, _ = ingest_raw(wh, run_id, newest_records(store, exports), catalog)
    replaced = staged.select(strip_ws("order_id").alias("id")).distinct()
    kept = facts.join(replaced, strip_ws(facts["order_id"]) == replaced["id"], "left_anti")
    added = (assign_file_keys(staged, FACT_KEY, last_key(wh, facts))
             .withColumn("loaded_at", wall_time(run_time)))
    wh.write_snapshot(kept.select(*FACT_COLUMNS).unionByName(added.select(*FACT_COLUMNS)),
                      FACT_VERSIONS, run_id)
    wh.commit(run_id, [(FACT_VERSIONS, None), (LINE_STAGING, None), (LINE_REJECTS, None)])
    return wh.snapshot(FACT_VERSIONS)


def merge_orders_into_facts(spark: SparkSession, base: str) -> DataFrame:
    """The facts after each new order replaced its earlier version."""
    return replace_orders_step(
        _fresh_warehouse(spark, "replace"), read_table(spark, base, ORDER_HISTORY),
        read_table(spark, base, STORE_ORDERS), read_table(spark, base, ORDER_EXPORTS),
        read_table(spark, base, PRODUCT_CATALOG))


def restock_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Per product, the days until customers buy it again, new orders included."""
    return returning.restock_intervals(merge_orders_into_facts(spark, base))


def audit_orders_step(wh: Warehouse, facts: DataFrame, store: DataFrame, exports: DataFrame,
                      catalog: DataFrame) -> DataFrame:
    """Stage every order's newest record and compare it with the order's facts."""
    run_id = wh.new_run_id()
    staged, _ = ingest_raw(wh, run_id, newest_records(store, exports), catalog)
    return order_load_status(wh.written("_classified_items", run_id), staged, first_loads(facts))


def order_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which orders the facts hold as they now stand, which are outdated, and which are missing."""
    return audit_orders_step(
        _fresh_warehouse(spark, "audit"), read_table(spark, base, ORDER_HISTORY),
        read_table(spark, base, STORE_ORDERS), read_table(spark, base, ORDER_EXPORTS),
        refresh_catalog(spark, base))


def restate_departments(spark: SparkSession, base: str) -> DataFrame:
    """The facts with every product in the department that the newest feed gives it, as a new version."""
    return stored(spark, FACT_VERSIONS, feeds.restate_departments(
        read_table(spark, base, ORDER_HISTORY), read_table(spark, base, CATALOG_FEED)))


def promote_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after appending this batch's staged lines."""
    wh = _fresh_warehouse(spark, "promote")
    run_id = wh.new_run_id()
    state = initial_state(spark, base)
    staged, _ = ingest_step(wh, run_id, read_table(spark, base, STORE_ORDERS),
                            read_table(spark, base, ORDER_EXPORTS), state.catalog)
    promoted = promote_step(wh, run_id, state.facts, staged, F.lit(run_id))
    wh.commit(run_id, [(LINE_STAGING, None), (LINE_REJECTS, None), (FACTS, run_id), (KEYS, None)])
    return state.facts.select(*FACT_COLUMNS).unionByName(promoted)


def category_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stored labels after upserting the labels the whole fact table gives."""
    wh = _fresh_warehouse(spark, "upsert")
    run_id = wh.new_run_id()
    state = initial_state(spark, base)
    labels = categories.category_labels(categories.user_bucket_totals(state.facts))
    upserted = categories.category_upsert(state.labels, labels,
                                          max_key(state.labels, "user_category_key"))
    wh.write_snapshot(upserted, LABELS, run_id)
    wh.commit(run_id, [(LABELS, None)])
    return wh.snapshot(LABELS)


def categorize_users(spark: SparkSession, base: str) -> DataFrame:
    """Relabel customers from their history plus this batch; upsert the labels."""
    wh = _fresh_warehouse(spark, "categorize")
    run_id = wh.new_run_id()
    state = initial_state(spark, base)
    staged, _ = ingest_step(wh, run_id, read_table(spark, base, STORE_ORDERS),
                            read_table(spark, base, ORDER_EXPORTS), state.catalog)
    labels = categorize_step(wh, run_id, state.facts, staged, state.labels)
    wh.commit(run_id, [(LINE_STAGING, None), (LINE_REJECTS, None), (BUCKET_HISTORY, None),
                       (LABELS, None)])
    return labels


def incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """One full batch run; returns the final customer labels."""
    wh = _fresh_warehouse(spark, "warehouse")
    out = incremental_load_run(spark, wh, initial_state(spark, base),
                               read_table(spark, base, CATALOG_FEED),
                               read_table(spark, base, STORE_ORDERS),
                               read_table(spark, base, ORDER_EXPORTS))
    return out["labels"]


def load_with_discovery(spark: SparkSession, base: str) -> DataFrame:
    """One full batch run that also adds products only its orders name; returns the final catalog."""
    wh = _fresh_warehouse(spark, "discovery")
    out = incremental_load_run(spark, wh, initial_state(spark, base),
                               read_table(spark, base, CATALOG_FEED),
                               read_table(spark, base, STORE_ORDERS),
                               read_table(spark, base, ORDER_EXPORTS), discover=True)
    return out["catalog"]


def replay_safe_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every batch exactly once; a second run over the same input adds nothing."""
    wh = _fresh_warehouse(spark, "replay")
    state = initial_state(spark, base)
    store = read_table(spark, base, STORE_ORDERS)
    exports = read_table(spark, base, ORDER_EXPORTS)
    for _ in range(2):
        replay_safe_run(spark, wh, state.facts, store, exports, state.catalog)
    return loaded_batches(wh)


def state_after(wh: Warehouse, before: State) -> State:
    """The state a next run starts from: committed snapshots over the initial tables."""
    catalog = wh.snapshot(CATALOG_TABLE)
    labels = wh.snapshot(LABELS)
    facts = wh.facts()
    all_facts = before.facts.select(*FACT_COLUMNS)
    if facts is not None:
        all_facts = all_facts.unionByName(facts.select(*FACT_COLUMNS))
    return State(catalog if catalog is not None else before.catalog, all_facts,
                 labels if labels is not None else before.labels)
