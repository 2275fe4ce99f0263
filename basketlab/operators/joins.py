"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import materialize

# A side within both limits is shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# A key is spread when it holds more than this share of a task's even share of the rows.
HOT_SHARE = 0.5
PORTIONS = 16


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when the side holds few enough rows and bytes (measured as JSON).

    Measuring costs one pass over the (small, usually already pruned) side;
    above a limit the join is left to a shuffle join, which adaptive
    execution can still convert or split at run time.
    """
    size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    if size["n"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                tasks: int | None = None) -> DataFrame:
    """Join ``rows`` to a lookup table by one key, however unevenly the key is spread.

    A small lookup table is broadcast. Otherwise the keys that would fill a
    large part of one task are cut into ``PORTIONS`` for each task that their
    rows would fill, and only their lookup rows are copied to each portion.
    There are at most ``tasks / HOT_SHARE`` such keys, so the list of them
    stays small. ``how`` is ``inner`` or ``left``.
    """
    small = broadcast_if_small(lookup)
    if small is not lookup:
        return rows.join(small, key, how)
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(key).isNotNull())
    even = rows.count() / tasks
    hot = counts.filter(F.col("_n") > HOT_SHARE * even).select(
        key, F.ceil(PORTIONS * F.col("_n") / even).alias("_ways"))
    hot = F.broadcast(materialize(hot))
    turn = F.pmod(F.monotonically_increasing_id(), F.coalesce("_ways", F.lit(1)))
    dealt = rows.join(hot, key, "left").withColumn("_turn", turn).drop("_ways")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_ways", F.lit(1)) - 1))
    copied = lookup.join(hot, key, "left").withColumn("_turn", copies).drop("_ways")
    return dealt.join(copied, [key, "_turn"], how).drop("_turn")
