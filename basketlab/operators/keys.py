"""Surrogate keys: unique, increasing keys without a single-task row number.

A row's key is the start plus the rows before its part of the table plus its
place in that part. For computed rows the parts are the partitions of a
checkpoint in the shared folder; for rows read from Parquet they are the files,
whose metadata numbers the rows. Neither depends on how a scan is split, so
both passes agree even when executors join, leave or retry tasks in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlab.operators.joins import broadcast_if_small
from basketlab.session import materialize


def max_key(df: DataFrame, key: str) -> int:
    """The greatest key of a table, 0 when it is empty."""
    return df.agg(F.max(key)).first()[0] or 0


def _numbered(located: DataFrame, key: str, start_after: int) -> DataFrame:
    """Rows with ``_part`` and ``_at``, their place in it from 0, under keys over all parts."""
    sizes = located.groupBy("_part").agg((F.max("_at") + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (located.join(broadcast_if_small(offsets), "_part")
            .withColumn(key, (F.lit(start_after) + F.col("_off") + F.col("_at") + 1).cast("bigint"))
            .drop("_part", "_at", "_off"))


def assign_keys(rows: DataFrame, key: str, start_after: int) -> DataFrame:
    """Add ``key``: distinct bigints above ``start_after``, dense per run."""
    part, number = F.spark_partition_id(), F.monotonically_increasing_id()
    located = materialize(rows).withColumns(
        {"_part": part, "_at": number - F.shiftleft(part.cast("bigint"), 33)})
    return _numbered(located, key, start_after)


def assign_file_keys(files: DataFrame, key: str, start_after: int) -> DataFrame:
    """Like ``assign_keys`` for a table just read from Parquet files, without copying it."""
    located = files.withColumns({"_part": F.col("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
    return _numbered(located, key, start_after)


def assign_ordered_keys(rows: DataFrame, key: str, start_after: int,
                        order_by: list[str]) -> DataFrame:
    """Like ``assign_keys``, with keys increasing in ``order_by`` order.

    ``order_by`` must identify a row. The rows are range-partitioned on it (a
    hot leading value still splits over many tasks) and sorted inside each
    partition; the checkpoint keeps both, so partition offset plus position
    is the row's rank.
    """
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return assign_keys(ordered, key, start_after)
