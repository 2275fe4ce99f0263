"""Warehouse constraint checks: keys, uniqueness and not-null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _duplicates(df: DataFrame, table: str, constraint: str, key: list[str],
                include_null: bool) -> DataFrame:
    # grouped by the columns themselves: joined text could be the same for different keys
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    text = F.concat_ws("|", *key) if len(key) > 1 else F.col(key[0]).cast("string")
    grouped = grouped.select(text.alias("key_value"), "rows")
    bad = F.col("rows") > 1
    if include_null:
        bad = bad | F.col("key_value").isNull()
    else:
        grouped = grouped.filter(F.col("key_value").isNotNull())
    return grouped.filter(bad).select(F.lit(table).alias("table_name"),
                                      F.lit(constraint).alias("constraint_name"),
                                      "key_value", "rows")


def check_constraints(catalog: DataFrame, facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows breaking the primary keys, the product triple and the unique customer."""
    triple_ok = (F.col("product_name").isNotNull() & F.col("aisle").isNotNull()
                 & F.col("department").isNotNull())
    parts = [
        _duplicates(catalog, "product_catalog", "pk",
                    ["prod_product_details_key"], True),
        _duplicates(facts, "order_history", "pk",
                    ["prod_order_details_key"], True),
        _duplicates(labels, "user_categories", "pk",
                    ["user_category_key"], True),
        _duplicates(catalog.filter(triple_ok), "product_catalog", "unique_product",
                    ["product_name", "aisle", "department"], False),
        _duplicates(labels, "user_categories", "unique_user", ["user_id"], False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_loads(facts: DataFrame) -> DataFrame:
    """Fact lines loaded on the first day that their content was; later repeats are dropped.

    Content is every column but the key and the load time. Equal lines of one
    day all stay, such as a product listed twice in a basket.
    """
    content = [c for c in facts.columns if c not in ("prod_order_details_key", "loaded_at")]
    first = F.min(F.to_date("loaded_at")).over(Window.partitionBy(*content))
    return (facts.withColumn("first_day", first)
            .filter(F.to_date("loaded_at") == F.col("first_day")).drop("first_day"))
