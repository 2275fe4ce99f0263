"""Product feed documents: only the first result's items are the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed documents, one JSON file each: feed_id, fetched_at and the bytes.

    The id is the number in the file's name; the fetch time is when the file
    was written, in UTC. Spark passes over files without any content.
    """
    name = F.element_at(F.split("path", "/"), -1)
    written = F.to_utc_timestamp("modificationTime", F.current_timezone())
    return spark.read.format("binaryFile").load(folder).select(
        F.regexp_extract(name, "([0-9]+)", 1).try_cast("bigint").alias("feed_id"),
        written.cast("timestamp_ntz").alias("fetched_at"), F.col("content").alias("document"))


def _parsed(documents: DataFrame) -> DataFrame:
    """Add ``json``: an array of the document and an end mark, or NULL.

    The parser stops after the first complete value, so the mark shows that
    nothing else follows the document.
    """
    text = F.try_validate_utf8(F.col("document").cast("string"))
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    whole = F.size(F.try_variant_get("framed", "$", "array<variant>")) == 2
    return (documents.withColumn("framed", framed)
            .withColumn("json", F.when(whole, F.col("framed"))).drop("framed"))


def feed_document_scan(documents: DataFrame) -> DataFrame:
    """One row per catalog item of every readable document, as ``catalog_feed_scan`` gives.

    Item fields are found by name in any case. A document that is not complete,
    valid JSON gives no rows; ``unreadable_documents`` returns it.
    """
    items = F.try_variant_get("json", "$[0].results[0].items", "array<variant>")
    rows = (_parsed(documents)
            .select("feed_id", "fetched_at", F.posexplode(items).alias("pos", "item"))
            .withColumn("fields", F.map_entries(F.try_variant_get("item", "$", "map<string,string>"))))

    def field(name: str) -> F.Column:
        return F.get(F.filter("fields", lambda f: F.lower(f["key"]) == name), F.lit(0))["value"].alias(name)

    return rows.select("feed_id", "fetched_at", "pos", field("product_name"), field("aisle"),
                       field("department"))


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Documents that are not complete, valid JSON in UTF-8."""
    return _parsed(documents).filter(F.col("json").isNull()).drop("json")


def catalog_feed_scan(feed: DataFrame) -> DataFrame:
    """One row per item of ``results[0].items`` with its 0-based position.

    Later results are ignored; a NULL item gives a row of NULL fields.
    """
    items = F.get(F.col("results"), 0).getField("items")
    return (feed.select("feed_id", "fetched_at", F.posexplode(items).alias("pos", "item"))
            .select("feed_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("item.product_name").alias("product_name"),
                    F.col("item.aisle").alias("aisle"),
                    F.col("item.department").alias("department")))
