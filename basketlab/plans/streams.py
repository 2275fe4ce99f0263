"""Streaming queries over the landed tables, run until every landed file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.plans.jobs import LINE_STAGING, ingest_step
from basketlab.session import scratch_path
from basketlab.sources.tables import (ORDER_EXPORTS, ORDER_HISTORY, PRODUCT_CATALOG, STORE_ORDERS,
                                      USER_CATEGORIES, read_table, table_glob)
from basketlab.sources.warehouse import Warehouse
from basketlab.streaming import jobs as sj, segments as live


def _setup(spark: SparkSession, name: str) -> tuple[Warehouse, str]:
    root = scratch_path(spark, name)
    return Warehouse(spark, f"{root}/tables"), f"{root}/checkpoint"


def stream_weekday_hour_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running orders, lines and quantity by weekday and hour over appended fact lines."""
    wh, ckpt = _setup(spark, "stream-heatmap")
    schema = read_table(spark, base, ORDER_HISTORY).schema
    return sj.stream_weekday_hour_counts(spark, table_glob(base, ORDER_HISTORY), schema, wh, ckpt)


def stream_store_orders_cdc(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of every store order, maintained from its change stream."""
    wh, ckpt = _setup(spark, "stream-cdc")
    schema = read_table(spark, base, STORE_ORDERS).schema
    return sj.stream_store_orders_cdc(spark, table_glob(base, STORE_ORDERS), schema, wh, ckpt)


def stream_export_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Staged lines of the export files, ingested as the files land."""
    wh, ckpt = _setup(spark, "stream-exports")
    schema = read_table(spark, base, ORDER_EXPORTS).schema
    return sj.stream_export_ingest(spark, table_glob(base, ORDER_EXPORTS), schema,
                                   read_table(spark, base, PRODUCT_CATALOG), wh, ckpt)


def stream_reject_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Rejected export items per landing day and reason."""
    wh, ckpt = _setup(spark, "stream-rejects")
    schema = read_table(spark, base, ORDER_EXPORTS).schema
    return sj.stream_reject_monitor(spark, table_glob(base, ORDER_EXPORTS), schema, wh, ckpt)


def stream_user_categories(spark: SparkSession, base: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer labels kept current while the lines that an ingestion staged stream in."""
    wh, ckpt = _setup(spark, "stream-labels")
    run_id = wh.new_run_id()
    staged, _ = ingest_step(wh, run_id, read_table(spark, base, STORE_ORDERS),
                            read_table(spark, base, ORDER_EXPORTS),
                            read_table(spark, base, PRODUCT_CATALOG))
    return sj.stream_user_categories(
        spark, f"{wh.path(LINE_STAGING)}/run_id={run_id}", staged.schema,
        read_table(spark, base, ORDER_HISTORY), read_table(spark, base, USER_CATEGORIES), wh, ckpt,
        max_files_per_trigger)


def stream_user_segments(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's segments, kept current while fact lines are appended."""
    wh, ckpt = _setup(spark, "stream-segments")
    schema = read_table(spark, base, ORDER_HISTORY).schema
    return live.stream_user_segments(spark, table_glob(base, ORDER_HISTORY), schema, wh, ckpt)
