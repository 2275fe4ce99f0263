"""Keys that survive another split of the files, joins on hot keys, and huge baskets."""

from __future__ import annotations

import itertools
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from basketlab.operators import mining
from basketlab.operators.joins import broadcast_if_small, lookup_join
from basketlab.operators.keys import assign_file_keys
from basketlab.sources.exports import read_export_folder
from basketlab.sources.warehouse import Warehouse


def test_file_keys_do_not_depend_on_splits(spark):
    folder = tempfile.mkdtemp(prefix="keys-")
    rows = spark.range(60_000, numPartitions=3).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    rows.write.option("parquet.block.size", 64 * 1024).mode("overwrite").parquet(f"{folder}/t")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        seen = []
        for split in ("128m", "100k", "700k"):
            # The offsets are planned with the first setting, the rows with the second.
            spark.conf.set(size, "1m" if split == "100k" else "90k")
            keyed = assign_file_keys(spark.read.parquet(f"{folder}/t"), "k", 500)
            spark.conf.set(size, split)
            found = keyed.select("id", "k").toPandas()
            assert sorted(found["k"]) == list(range(501, 60_501))
            seen.append(dict(zip(found["id"], found["k"])))
        assert seen[0] == seen[1] == seen[2]
    finally:
        spark.conf.set(size, before)


def test_line_numbers_of_a_file_read_in_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(f"{folder}/a.csv", "w") as file:
        file.writelines(f"line {i}\n" for i in range(30_000))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "50k")
        lines = read_export_folder(spark, folder)
        spark.conf.set(size, "9k")
        got = {r.line_no: bytes(r.line) for r in lines.collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {i: f"line {i}".encode() for i in range(30_000)}


def test_batches_get_files_by_size(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="files-"))
    facts = spark.range(2_000, numPartitions=16).select(
        F.col("id").alias("prod_order_details_key"), (F.col("id") % 4).cast("string").alias("batch_id"))
    wh.append_facts(facts, "r")
    per_batch = (wh.run_facts("r").select("batch_id", F.col("_metadata.file_path").alias("file")).distinct()
                 .groupBy("batch_id").agg(F.count("*").alias("n")))
    assert {r.batch_id: r.n for r in per_batch.collect()} == {str(i): 1 for i in range(4)}


def test_runs_of_one_second_keep_their_order(spark):
    ids = [Warehouse.new_run_id() for _ in range(200)]
    assert ids == sorted(ids)


def test_wide_sides_are_not_broadcast(spark):
    wide = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    assert broadcast_if_small(wide, max_bytes=100_000) is wide
    assert broadcast_if_small(wide, max_rows=50) is wide
    assert broadcast_if_small(wide) is not wide


def test_hot_key_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr("basketlab.operators.joins.BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr("basketlab.operators.joins.broadcast_if_small", lambda df: df)
    rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 999 != 1, F.concat(
        F.lit("n"), F.col("id") % 500)).alias("name"), "id")
    lookup = spark.createDataFrame([("hot", "H"), ("hot", "I"), *((f"n{i}", str(i)) for i in range(400))],
                                   "name string, found string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup_join(rows, lookup, "name")
        per_task = sorted(joined.groupBy(F.spark_partition_id()).count().toPandas()["count"])
        for how in ("inner", "left"):
            want = Counter(tuple(r) for r in rows.join(lookup, "name", how).collect())
            assert Counter(tuple(r) for r in lookup_join(rows, lookup, "name", how).collect()) == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_task) == 8 and per_task[-1] < 2 * per_task[4]


def test_pairs_with_huge_baskets(spark, monkeypatch):
    rng = random.Random(3)
    orders = [rng.sample(range(40), rng.randrange(1, 9)) for _ in range(300)]
    orders += [rng.sample(range(40), n) for n in (30, 35, 40)]
    facts = spark.createDataFrame([(str(i), f"p{p:02d}") for i, o in enumerate(orders) for p in o],
                                  "order_id string, product string")
    want = Counter(pair for o in orders for pair in itertools.combinations(sorted(f"P{p:02d}" for p in o), 2))
    for huge in (1_000, 20, 6):
        monkeypatch.setattr(mining, "HUGE_BASKET", huge)
        got = {(r.product_a, r.product_b): r.orders for r in mining.product_pair_cooccurrence(facts, 8).collect()}
        assert got == {pair: n for pair, n in want.items() if n >= 8}


def test_an_order_of_20000_products(spark):
    everything = spark.range(20_000).selectExpr("'all' as order_id", "concat('p', id) as product")
    pairs = spark.range(20_000 * 3).selectExpr("cast(id % 30000 as string) as order_id",
                                               "concat('p', (id % 30000 + 7 * (id div 30000)) % 20000) as product")
    got = mining.product_pair_cooccurrence(everything.unionByName(pairs), 2)
    assert got.filter("orders < 2").count() == 0 and got.count() >= 20_000
