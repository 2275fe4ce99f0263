"""Cross-source audits of order ids, customer ids and export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.text import product_key, strip_ws
from basketlab.sources.exports import export_csv_scan


def _ids(history: DataFrame, store: DataFrame, exports: DataFrame) -> DataFrame:
    """(order_id, user_id, origin) as text from the three order sources."""
    h = history.select("order_id", "user_id", F.lit("history").alias("origin"))
    s = store.select(F.col("order_id").cast("string"), F.col("user_id").cast("string"),
                     F.lit("store").alias("origin"))
    e = export_csv_scan(exports).select(strip_ws("order_id").alias("order_id"),
                                        strip_ws("user_id").alias("user_id"),
                                        F.lit("exports").alias("origin"))
    return h.unionByName(s).unionByName(e)


def orders_in_multiple_sources(history: DataFrame, store: DataFrame,
                               exports: DataFrame) -> DataFrame:
    """Order ids present in at least two of facts, store table and export files."""
    ids = _ids(history, store, exports).filter(
        F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    per_id = ids.groupBy("order_id").agg(
        F.max(F.col("origin") == "history").alias("in_history"),
        F.max(F.col("origin") == "store").alias("in_store"),
        F.max(F.col("origin") == "exports").alias("in_exports"))
    sources = (F.col("in_history").cast("int") + F.col("in_store").cast("int")
               + F.col("in_exports").cast("int"))
    return per_id.withColumn("sources", sources).filter(F.col("sources") >= 2)


def user_id_conflicts(history: DataFrame, store: DataFrame, exports: DataFrame) -> DataFrame:
    """Order ids carrying two or more distinct customer ids across sources or versions."""
    pairs = (_ids(history, store, exports)
             .select(strip_ws("order_id").alias("order_id"), strip_ws("user_id").alias("user_id"))
             .filter(F.col("order_id").isNotNull() & (F.col("order_id") != "")
                     & F.col("user_id").isNotNull() & (F.col("user_id") != ""))
             .distinct())
    return (pairs.groupBy("order_id").agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .filter(F.size("user_ids") >= 2))


def _utc_micros(table: DataFrame, column: str) -> F.Column:
    """Microseconds since 1970 of a UTC time, whatever the session's time zone."""
    time = F.col(column)
    if dict(table.dtypes)[column] != "timestamp_ntz":
        return F.unix_micros(time)
    seconds = F.extract(F.lit("SECOND"), time).cast("decimal(18,6)") + F.minute(time) * 60 + F.hour(time) * 3600
    return F.unix_date(F.to_date(time)) * 86_400_000_000 + (seconds * 1_000_000).cast("bigint")


def late_export_files(exports: DataFrame, max_delay_days: int = 3) -> DataFrame:
    """Files that landed more than ``max_delay_days`` after the order day in their name."""
    files = exports.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    day_text = F.regexp_extract("file_name", r"^orders_([0-9]{8})", 1)
    file_day = F.try_to_timestamp(day_text, F.lit("yyyyMMdd"))
    out = (files.withColumn("file_day", F.to_date(file_day))
           .filter(F.col("file_day").isNotNull())
           .withColumn("delay_hours",
                       (_utc_micros(exports, "landed_at")
                        - F.unix_date("file_day") * 86_400_000_000) / 3.6e9))
    return (out.filter(F.col("delay_hours") > max_delay_days * 24)
            .select("file_name", "file_day", "landed_at", "delay_hours"))


def resent_export_files(exports: DataFrame) -> DataFrame:
    """Files whose full byte content repeats a file that landed earlier.

    A file's content is fingerprinted by two independent 64-bit hashes of
    each (line_no, line) pair, summed exactly per file, plus its line count
    and byte total. Sums combine map-side, so even a file holding a large
    share of all lines is never gathered in one task; the position in the
    hash keeps the fingerprint sensitive to line order.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line_no", "line").cast("decimal(38,0)")
    fp = (exports.groupBy("file_name")
          .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
               F.sum(F.length("line")).alias("bytes"), F.sum(h1).alias("fp1"),
               F.sum(h2).alias("fp2")))
    keys = ["fp1", "fp2", "lines", "bytes"]
    first = fp.groupBy(*keys).agg(F.min(F.struct("landed_at", "file_name")).alias("orig"))
    return (fp.join(first, keys)
            .filter(F.col("file_name") != F.col("orig.file_name"))
            .select("file_name", F.col("orig.file_name").alias("original_file"),
                    "landed_at", "lines"))


def order_load_status(newest: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Whether the facts hold each order as its newest record now gives it.

    ``newest`` names the orders and their source, ``staged`` are the lines they
    give. Orders are compared as sets of (product, quantity), ignoring case, so
    a product that several catalog rows list counts once. Status is
    ``unloadable`` without staged lines, else ``missing`` without facts, else
    ``current`` if the sets are equal and ``outdated`` if not.
    """
    def items(lines: DataFrame, loaded: bool) -> DataFrame:
        return lines.select(strip_ws("order_id").alias("order_id"), product_key("product").alias("product"),
                            F.col("add_to_cart_order").cast("decimal(6,2)").alias("quantity"),
                            F.lit(not loaded).alias("is_staged"), F.lit(loaded).alias("is_loaded"))

    compared = (items(staged, False).unionByName(items(facts, True))
                .groupBy("order_id", "product", "quantity")
                .agg(F.max("is_staged").alias("is_staged"), F.max("is_loaded").alias("is_loaded"))
                .groupBy("order_id")
                .agg(F.count_if("is_staged").alias("staged"), F.count_if("is_loaded").alias("loaded"),
                     F.count_if(F.col("is_staged") & F.col("is_loaded")).alias("shared")))
    orders = newest.select(strip_ws("order_id").alias("order_id"), "source").distinct()
    staged_n, loaded_n, shared = (F.coalesce(c, F.lit(0)) for c in ("staged", "loaded", "shared"))
    status = (F.when(staged_n == 0, "unloadable").when(loaded_n == 0, "missing")
              .when((staged_n == shared) & (loaded_n == shared), "current").otherwise("outdated"))
    return orders.join(compared, "order_id", "left").select(
        "order_id", "source", status.alias("status"), (staged_n - shared).alias("missing_items"),
        (loaded_n - shared).alias("extra_items"))
