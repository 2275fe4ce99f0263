"""A warehouse of Parquet tables with a run log, for jobs that keep state.

Layout under one root folder (any Hadoop file system):

* ``<table>/run_id=<run>/``: one complete snapshot of a snapshot table
  (catalog, labels, segmentation, staging, rejects) written by that run;
* ``order_details/run_id=<run>/batch_id=<batch>/``: fact lines appended by a
  run, partitioned by the batch they came from;
* ``_runs/``: the log; one row per (run, table, batch) that a run committed,
  appended in one small write after all of the run's data is written.

Readers only see what the log records, so a run that stopped half way leaves
nothing visible, and its run directory is simply never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from basketlab.operators.joins import broadcast_if_small

FACTS = "order_details"
RUN_LOG = "_runs"
LOG_SCHEMA = StructType([StructField("run_id", StringType()), StructField("table", StringType()),
                         StructField("batch_id", StringType()),
                         StructField("committed_at", TimestampNTZType())])
# Fact lines with the run and batch that wrote them. The schema is given on every
# read: a batch may hold no lines, and a batch named 0012 must stay text.
FACT_SCHEMA = ("prod_order_details_key long, order_id string, user_id string, order_number string, "
               "order_dow string, order_hour_of_day int, days_since_prior_order int, product string, "
               "aisle string, department string, add_to_cart_order decimal(6,2), "
               "loaded_at timestamp_ntz, run_id string, batch_id string")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and the log ---------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    def log(self) -> DataFrame:
        if not self._exists(self.path(RUN_LOG)):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path(RUN_LOG))

    def commit(self, run_id: str, entries: list[tuple[str, str | None]]) -> None:
        """Record the run's tables (and batches) as complete, in one append."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, table, batch, now) for table, batch in entries]
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path(RUN_LOG)))

    @staticmethod
    def new_run_id() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    # -- snapshot tables ------------------------------------------------------
    def write_snapshot(self, df: DataFrame, table: str, run_id: str) -> None:
        """Write a complete new version of a table (truncate-and-load semantics)."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/run_id={run_id}")

    def written(self, table: str, run_id: str) -> DataFrame:
        """What one run wrote of a table, committed or not."""
        return self.spark.read.parquet(f"{self.path(table)}/run_id={run_id}")

    def snapshot(self, table: str, before: str | None = None) -> DataFrame | None:
        """The table as of the last committed run that wrote it, or None.

        With ``before``, only runs whose id sorts below it count, so a replayed
        run reads the state its first attempt started from.
        """
        last = self.last_run(table, before)
        return None if last is None else self.written(table, last)

    def last_run(self, table: str, before: str | None = None) -> str | None:
        """The last committed run that wrote a table, optionally before another run."""
        log = self.log().filter(F.col("table") == table)
        if before is not None:
            log = log.filter(F.col("run_id") < before)
        return log.agg(F.max("run_id")).first()[0]

    def append(self, df: DataFrame, table: str, run_id: str, by: str | None = None) -> None:
        """Write one run's slice of an append-only table, optionally partitioned by a column."""
        write = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        write.mode("overwrite").parquet(f"{self.path(table)}/run_id={run_id}")

    def appended(self, table: str, before: str | None = None, after: str | None = None) -> DataFrame | None:
        """Every committed slice of an append-only table, optionally before or after a run."""
        runs = self.log().filter(F.col("table") == table).select("run_id").distinct()
        if before is not None:
            runs = runs.filter(F.col("run_id") < before)
        if after is not None:
            runs = runs.filter(F.col("run_id") > after)
        if runs.limit(1).count() == 0:
            return None
        rows = self.spark.read.option("basePath", self.path(table)).parquet(self.path(table))
        if after is not None:
            rows = rows.filter(F.col("run_id") > after)     # leaves the files of earlier runs unread
        return rows.join(broadcast_if_small(runs), "run_id", "left_semi").drop("run_id")

    # -- the fact table -------------------------------------------------------
    def append_facts(self, df: DataFrame, run_id: str) -> None:
        """Write a run's fact lines under its run, partitioned by ``batch_id``.

        Lines are first brought together by batch, so a batch has as many files
        as its size needs, not one for every task; large batches are split.
        """
        (df.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id")
         .parquet(f"{self.path(FACTS)}/run_id={run_id}"))

    def committed_batches(self) -> DataFrame:
        return (self.log().filter((F.col("table") == FACTS) & F.col("batch_id").isNotNull())
                .select("run_id", "batch_id").distinct())

    def facts(self) -> DataFrame | None:
        """Every committed fact line, with its run_id and batch_id."""
        batches = self.committed_batches()
        if batches.limit(1).count() == 0:
            return None
        lines = (self.spark.read.schema(FACT_SCHEMA).option("basePath", self.path(FACTS))
                 .parquet(self.path(FACTS)))
        return lines.join(broadcast_if_small(batches), ["run_id", "batch_id"], "left_semi")

    def run_facts(self, run_id: str) -> DataFrame:
        """The fact lines that one run wrote; none if its batches held no good lines."""
        path = self.path(FACTS)
        return (self.spark.read.schema(FACT_SCHEMA).option("basePath", path)
                .parquet(f"{path}/run_id={run_id}"))
