"""Structured Streaming jobs over landed files, exactly once per micro-batch.

Every job reads a folder (or glob) of landed Parquet files with the file
source, so each file is read whole, once, and progress lives in the query's
checkpoint. Outputs go through ``foreachBatch`` into a ``Warehouse``: each
micro-batch writes under its own run id, reads state as of the batch before
it, and commits in the warehouse log last. A batch that Spark replays after a
stop rewrites the same run id from the same starting state, so nothing is
lost or counted twice, and a half-written batch is never visible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlab.operators import baskets, categories, versions
from basketlab.operators.ingest import ingest
from basketlab.operators.joins import broadcast_if_small
from basketlab.operators.keys import assign_keys, max_key
from basketlab.session import materialize
from basketlab.sources.warehouse import Warehouse

STAGED = "staged_lines"
REJECTS = "rejects"
ITEMS = "_classified_items"
HEADERS = "export_headers"
WAITING = "lines_without_header"
LINE_COUNTS = "weekday_hour_lines"
ORDER_COUNTS = "weekday_hour_orders"
LATEST = "latest_store_orders"
REJECT_COUNTS = "reject_counts"
LABELS = "user_category"
HISTORY_TOTALS = "history_bucket_totals"
MERGE_EVERY = 20        # batches after which a table of newest rows is merged into one version

# Run id of the state a stream starts from; micro-batch ids sort after it.
INITIAL_RUN = "batch-000000000000"


def run_id(batch_id: int) -> str:
    return f"batch-{batch_id + 1:012d}"


def landed_rows(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_landed(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every file that has landed, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


# -- tables that keep the newest row of each key ------------------------------------

def kept_rows(wh: Warehouse, table: str, before: str | None = None) -> DataFrame | None:
    """The rows of such a table: its last merged version and what batches added since.

    A key may have several rows, of which the newest holds. However many batches
    there were, at most ``MERGE_EVERY`` of them are read one by one.
    """
    merged = wh.last_run(f"{table}_merged", before)
    added = wh.appended(table, before, after=merged)
    if merged is None:
        return added
    rows = wh.written(f"{table}_merged", merged)
    return rows if added is None else rows.unionByName(added)


def _keep_newest(wh: Warehouse, rows: DataFrame, table: str, batch_id: int,
                 newest: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows and commit them; now and then merge all rows, by ``newest``."""
    rid = run_id(batch_id)
    wh.append(rows, table, rid)
    tables = [table]
    if (batch_id + 1) % MERGE_EVERY == 0:
        earlier, new = kept_rows(wh, table, before=rid), wh.written(table, rid)
        wh.write_snapshot(newest(new if earlier is None else earlier.unionByName(new)), f"{table}_merged", rid)
        tables.append(f"{table}_merged")
    wh.commit(rid, [(t, None) for t in tables])


# -- running orders, lines and quantity by weekday and hour ---------------------

def stream_weekday_hour_counts(spark: SparkSession, source: str, schema: StructType,
                               wh: Warehouse, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain orders, lines and quantity per (weekday, hour) as fact lines land.

    Lines and quantity are running totals. An order counts once per group even
    when its lines arrive in different batches. Both the totals and the orders
    seen are Spark state, so no batch reads earlier lines again.
    """
    keys = ["order_dow", "order_hour_of_day"]
    landed = landed_rows(spark, source, schema, max_files_per_trigger)

    def keep_lines(totals: DataFrame, batch_id: int) -> None:
        wh.write_snapshot(totals, LINE_COUNTS, run_id(batch_id))
        wh.commit(run_id(batch_id), [(LINE_COUNTS, None)])

    def add_orders(new: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        counts = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"))
        prev = wh.snapshot(ORDER_COUNTS, before=rid)
        if prev is not None:
            counts = prev.unionByName(counts).groupBy(*keys).agg(F.sum("orders").alias("orders"))
        wh.write_snapshot(counts, ORDER_COUNTS, rid)
        wh.commit(rid, [(ORDER_COUNTS, None)])

    lines = landed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("add_to_cart_order").cast("decimal(38,2)").alias("quantity"))
    orders = landed.filter(F.col("order_id").isNotNull()).select(*keys, "order_id").dropDuplicates()
    run_landed(lines, keep_lines, f"{checkpoint}/lines", "complete")
    run_landed(orders, add_orders, f"{checkpoint}/orders")
    total, seen = wh.snapshot(LINE_COUNTS), wh.snapshot(ORDER_COUNTS)
    return (_null_safe_join(total, seen, keys, "left")
            .select(*[total[k] for k in keys], F.coalesce("orders", F.lit(0)).alias("orders"),
                    "lines", "quantity"))


# -- latest version of every store order ---------------------------------------

def stream_store_orders_cdc(spark: SparkSession, source: str, schema: StructType,
                            wh: Warehouse, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each batch of order versions into the table of latest versions.

    Versions may arrive late and in any order: the newer ``modified_at`` wins,
    so a late older version never replaces a newer one and a repeat changes
    nothing. Each batch adds only its own newest versions to the table, and
    readers take the newest of all. Every ``MERGE_EVERY`` batches the table is
    merged, so reading it doesn't slow down with the number of batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = versions.latest_store_orders
        _keep_newest(wh, newest(batch), LATEST, batch_id, newest)

    run_landed(landed_rows(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return versions.latest_store_orders(kept_rows(wh, LATEST))


# -- export files: lines wait for their header ------------------------------------

def _with_headers(wh: Warehouse, batch: DataFrame, rid: str) -> DataFrame:
    """The lines whose file's header has landed, now or earlier, with those headers.

    A file may land in parts. Headers are kept for later parts, and lines that
    arrive before their header wait for it.
    """
    wh.append(batch.filter(F.col("line_no") == 0), HEADERS, rid)
    earlier, waiting = wh.appended(HEADERS, before=rid), wh.snapshot(WAITING, before=rid)
    lines = batch if waiting is None else batch.unionByName(waiting)
    headers = wh.written(HEADERS, rid)
    if earlier is not None:
        ours = earlier.join(lines.select("file_name").distinct(), "file_name", "left_semi")
        headers = headers.unionByName(ours)
    known = broadcast_if_small(headers.select("file_name").distinct())
    wh.write_snapshot(lines.join(known, "file_name", "left_anti"), WAITING, rid)
    body = lines.filter(F.col("line_no") != 0).join(known, "file_name", "left_semi")
    return body.unionByName(headers)


def waiting_rejects(wh: Warehouse) -> DataFrame:
    """Lines whose header has not landed yet, as malformed items; a late header clears them."""
    return baskets.classify_items(baskets.raw_orders(None, wh.snapshot(WAITING)))


# -- export files: staged lines and rejects -------------------------------------

def stream_export_ingest(spark: SparkSession, source: str, schema: StructType,
                         catalog: DataFrame, wh: Warehouse, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage matched lines and rejects of export files as they land.

    The items of a batch are written once and read back for both outputs, which
    are committed together. Lines without a header are in neither until it lands;
    ``export_rejects`` adds those to the rejects.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        wh.write_snapshot(baskets.classify_items(baskets.raw_orders(None, _with_headers(wh, batch, rid))),
                          ITEMS, rid)
        result = ingest(wh.written(ITEMS, rid), catalog)
        wh.append(result.staged, STAGED, rid)
        wh.append(result.rejects, REJECTS, rid)
        wh.commit(rid, [(STAGED, None), (REJECTS, None), (HEADERS, None), (WAITING, None)])

    run_landed(landed_rows(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return wh.appended(STAGED)


def export_rejects(wh: Warehouse) -> DataFrame:
    """All rejects of the ingested export files, with the lines that still have no header."""
    return wh.appended(REJECTS).unionByName(baskets.order_line_rejects(waiting_rejects(wh)))


# -- rejected export items per landing day ---------------------------------------

def stream_reject_monitor(spark: SparkSession, source: str, schema: StructType,
                          wh: Warehouse, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Count rejected export items per (landing day, reason), late files included.

    A file that lands days late adds to the count of its own landing day; the
    counts table is small (days x reasons) and is rewritten per batch.
    """
    keys = ["landed_date", "reason"]

    def per_day(items: DataFrame) -> DataFrame:
        return (items.filter(F.col("reason").isNotNull())
                .groupBy(F.to_date("landed_at").alias("landed_date"), "reason")
                .agg(F.count(F.lit(1)).alias("rejects")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        counts = per_day(baskets.classify_items(
            baskets.raw_orders(None, _with_headers(wh, batch, rid))))
        prev = wh.snapshot(REJECT_COUNTS, before=rid)
        if prev is not None:
            counts = (prev.unionByName(counts).groupBy(*keys)
                      .agg(F.sum("rejects").alias("rejects")))
        wh.write_snapshot(counts, REJECT_COUNTS, rid)
        wh.commit(rid, [(REJECT_COUNTS, None), (HEADERS, None), (WAITING, None)])

    run_landed(landed_rows(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return (wh.snapshot(REJECT_COUNTS).unionByName(per_day(waiting_rejects(wh)))
            .groupBy(*keys).agg(F.sum("rejects").alias("rejects")))


# -- customer labels kept current as staged lines arrive --------------------------

_BUCKETS = ["mom_qty", "single_qty", "pet_qty", "mystery_qty", "total"]


def stream_user_categories(spark: SparkSession, source: str, schema: StructType,
                           history: DataFrame, stored_labels: DataFrame, wh: Warehouse,
                           checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Relabel the customers of each batch of staged lines and upsert their labels.

    The first run starts from the stored labels relabelled from the history, and
    keeps both; later runs go on from there, whatever the history holds by then.
    The per-customer bucket sums of the stream are Spark state. Each batch hands
    over the customers it changed, whose sums are added to their history totals
    and labelled. Only their label rows are written; the newest row of a key holds.
    """
    if wh.snapshot(HISTORY_TOTALS) is None:
        wh.write_snapshot(categories.user_bucket_totals(history), HISTORY_TOTALS, INITIAL_RUN)
        totals = wh.written(HISTORY_TOTALS, INITIAL_RUN)
        last = max_key(stored_labels, "user_category_key")
        start = categories.category_upsert(stored_labels, categories.category_labels(totals), last)
        wh.append(start.select("*", F.lit(-1).cast("bigint").alias("batch"),
                               (F.col("user_category_key") <= last).alias("was_stored")),
                  LABELS, INITIAL_RUN)
        wh.commit(INITIAL_RUN, [(HISTORY_TOTALS, None), (LABELS, None)])
    hist = wh.snapshot(HISTORY_TOTALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        h = hist.select("user_id", *[F.col(c).alias(f"h_{c}") for c in _BUCKETS])
        joined = _null_safe_join(batch, h, ["user_id"], "left").drop(h["user_id"])
        combined = joined.select("user_id", *[
            F.when(F.col(c).isNull() & F.col(f"h_{c}").isNull(), F.lit(None))
            .otherwise(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"h_{c}"), F.lit(0)))
            .cast("decimal(38,2)").alias(c) for c in _BUCKETS])
        labels = materialize(categories.category_labels(combined))
        current = current_labels(wh, before=rid)
        changed = _relabelled(current, labels).withColumn("batch", F.lit(batch_id).cast("bigint"))
        _keep_newest(wh, changed, LABELS, batch_id, _newest_labels)

    sums = categories.user_bucket_totals(landed_rows(spark, source, schema, max_files_per_trigger))
    run_landed(sums, handle, checkpoint, "update")
    return current_labels(wh).select("user_category_key", "user_id", "user_category")


def current_labels(wh: Warehouse, before: str | None = None) -> DataFrame:
    """The newest row of every label key."""
    return _newest_labels(kept_rows(wh, LABELS, before)).drop("batch")


def _newest_labels(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("user_category_key")
            .agg(F.max(F.struct("batch", "user_id", "user_category", "was_stored")).alias("row"))
            .select("user_category_key", "row.*"))


def _relabelled(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Label rows of the given customers: known ones keep their keys, new ones get the next.

    Stored rows without a customer belong to past runs and stay as they are; the
    stream keeps one such row of its own.
    """
    ours = current.filter(F.col("user_id").isNotNull() | ~F.col("was_stored")).select(
        "user_category_key", F.col("user_id").alias("known_user"), "was_stored")
    joined = (labels.join(ours, labels["user_id"].eqNullSafe(ours["known_user"]), "left")
              .drop("known_user"))
    known = joined.filter(F.col("user_category_key").isNotNull())
    new = (joined.filter(F.col("user_category_key").isNull())
           .select("user_id", "user_category", F.lit(False).alias("was_stored")))
    return known.unionByName(assign_keys(new, "user_category_key",
                                         max_key(current, "user_category_key")))
