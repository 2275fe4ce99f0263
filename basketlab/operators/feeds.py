"""Feed history: listing versions across fetches and the catalog refresh.

Feed documents are few (one per fetch) and each carries the whole catalog, so
document order is computed over the small document table and joined back as
a broadcast after a size check; everything per listing is keyed by the
listing itself, and nothing is grouped by document alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.operators import catalog as cat
from basketlab.operators.joins import broadcast_if_small, lookup_join
from basketlab.operators.keys import assign_ordered_keys
from basketlab.session import materialize
from basketlab.sources.feed import catalog_feed_scan

TRIPLE = ["product_name", "aisle", "department"]


def document_order(feed: DataFrame) -> DataFrame:
    """feed_id, fetched_at and idx, the 0-based position in (fetched_at, feed_id) order."""
    w = Window.orderBy("fetched_at", "feed_id")
    return feed.select("feed_id", "fetched_at").withColumn("idx", F.row_number().over(w) - 1)


def staged_feed(feed: DataFrame) -> DataFrame:
    """dedupe_feed rows of every document, with the document's idx."""
    docs = broadcast_if_small(document_order(feed))
    return cat.dedupe_feed(catalog_feed_scan(feed)).join(docs, "feed_id")


def listings(feed: DataFrame) -> DataFrame:
    """Distinct (idx, product_key, aisle_key, department_key) per document."""
    s = staged_feed(feed).filter(F.col("product_name").isNotNull() & F.col("aisle").isNotNull())
    return s.select("idx", F.upper("product_name").alias("product_key"),
                    F.upper("aisle").alias("aisle_key"),
                    F.upper("department").alias("department_key")).distinct()


def listed_departments(feed: DataFrame) -> DataFrame:
    """The one department in which the newest document with a product lists it, in lower case.

    ``listing`` holds the upper-cased name and aisle. Products in several
    departments there, or in none, are left out.
    """
    staged = cat.split_over_long(staged_feed(feed))[0]
    listing = F.struct(F.upper("product_name").alias("name"), F.upper("aisle").alias("aisle"))
    named = F.lower("department")
    return (staged.filter(F.col("product_name").isNotNull() & F.col("aisle").isNotNull())
            .groupBy(listing.alias("listing"), "idx").agg(F.min(named).alias("least"), F.max(named).alias("greatest"))
            .groupBy("listing").agg(F.max(F.struct("idx", "least", "greatest")).alias("newest"))
            .filter(F.col("newest.least") == F.col("newest.greatest"))
            .select("listing", F.col("newest.least").alias("listed")))


def restate_departments(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Fact lines with the department that ``listed_departments`` gives, else the stored one."""
    listing = F.struct(F.upper("product").alias("name"), F.upper("aisle").alias("aisle"))
    keyed = facts.withColumn("listing", F.when(F.col("product").isNotNull() & F.col("aisle").isNotNull(), listing))
    return (lookup_join(keyed, listed_departments(feed), "listing", "left")
            .withColumn("department", F.coalesce("listed", "department")).select(*facts.columns))


def catalog_versions(feed: DataFrame) -> DataFrame:
    """One row per listing and maximal run of consecutive documents holding it."""
    docs = broadcast_if_small(document_order(feed))
    keys = ["product_key", "aisle_key", "department_key"]
    w = Window.partitionBy(*keys).orderBy("idx")
    runs = (listings(feed).withColumn("run", F.col("idx") - F.row_number().over(w))
            .groupBy(*keys, "run")
            .agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"),
                 F.count(F.lit(1)).alias("fetches")))
    start = docs.select(F.col("idx").alias("first_idx"), F.col("fetched_at").alias("valid_from"))
    end = docs.select((F.col("idx") - 1).alias("last_idx"), F.col("fetched_at").alias("valid_to"))
    return (runs.join(start, "first_idx").join(end, "last_idx", "left")
            .select(*keys, "valid_from", "valid_to", "fetches"))


def catalog_changes_by_fetch(feed: DataFrame) -> DataFrame:
    """Per document: listings, added, dropped, and products whose departments changed."""
    docs = broadcast_if_small(document_order(feed))
    lst = listings(feed)
    keys = ["product_key", "aisle_key", "department_key"]
    prev = lst.withColumn("idx", F.col("idx") + 1)
    cond = lambda a, b: ((a["idx"] == b["idx"]) & (a["product_key"] == b["product_key"])
                         & (a["aisle_key"] == b["aisle_key"])
                         & a["department_key"].eqNullSafe(b["department_key"]))
    added = lst.join(prev, cond(lst, prev), "left_anti").groupBy("idx").agg(
        F.count(F.lit(1)).alias("added"))
    dropped = prev.join(lst, cond(prev, lst), "left_anti").groupBy("idx").agg(
        F.count(F.lit(1)).alias("dropped"))
    depts = (lst.groupBy("idx", "product_key", "aisle_key")
             .agg(F.array_sort(F.collect_set(F.struct("department_key"))).alias("depts")))
    before = depts.withColumn("idx", F.col("idx") + 1).withColumnRenamed("depts", "before")
    moved = (depts.join(before, ["idx", "product_key", "aisle_key"])
             .filter(F.col("depts") != F.col("before"))
             .groupBy("idx").agg(F.count(F.lit(1)).alias("moved")))
    counts = lst.groupBy("idx").agg(F.count(F.lit(1)).alias("listings"))
    out = docs
    for part in (counts, added, dropped, moved):
        out = out.join(part, "idx", "left")
    return out.select("feed_id", "fetched_at",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("listings", "added", "dropped", "moved")])


def refresh(catalog: DataFrame, feed: DataFrame, max_key: int | None = None,
            ordered: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply every feed document, in fetch order, to the catalog in one plan.

    Sequential merges have a closed form: a stored row survives when no
    document stages an equal row (NULL-safe); a staged row survives when no
    later document stages an equal row. Every staged row gets its key at
    insertion: the keys before it plus its place in (document, position)
    order, so keys keep growing across documents.

    Given ``ordered``, the distinct (product, aisle) pairs that orders name, the
    pairs that the last document lacks are staged with it, without a department.

    Returns the final ``catalog`` (with ``is_new`` and ``idx``, the document
    that inserted the row), the loadable ``staged`` rows and the ``rejects``.
    """
    # Staged once: the keys, the surviving rows, the rejects and the staging table all need it.
    staged_all = materialize(staged_feed(feed))
    staged, rejects = cat.split_over_long(staged_all)
    if ordered is not None:
        last_idx = feed.count() - 1
        found = cat.discover_products(ordered, staged_all.filter(F.col("idx") == last_idx))
        staged = staged.unionByName(found.withColumn("idx", F.lit(last_idx)), allowMissingColumns=True)
    if max_key is None:
        max_key = catalog.agg(F.max(cat.CATALOG_KEY)).first()[0] or 0
    # Keys follow (document, position) order. Range partitioning spreads even one
    # document that carries the whole catalog over many tasks.
    keyed = assign_ordered_keys(staged, cat.CATALOG_KEY, max_key, ["idx", "pos", "product_name", "aisle"])
    # A staged row survives when its document is the last one staging that triple.
    last = Window.partitionBy(*TRIPLE)
    survivors = (keyed.withColumn("last_idx", F.max("idx").over(last))
                 .filter(F.col("idx") == F.col("last_idx"))
                 .select(*cat.CATALOG_COLUMNS, "idx").withColumn("is_new", F.lit(True)))
    triples = staged.select(*TRIPLE).distinct()
    cond = (catalog["product_name"].eqNullSafe(triples["product_name"])
            & catalog["aisle"].eqNullSafe(triples["aisle"])
            & catalog["department"].eqNullSafe(triples["department"]))
    kept = (catalog.join(triples, cond, "left_anti").select(*cat.CATALOG_COLUMNS)
            .withColumn("idx", F.lit(None).cast("int")).withColumn("is_new", F.lit(False)))
    return {"catalog": kept.unionByName(survivors), "staged": staged, "rejects": rejects}
