"""Customer segments kept current while fact lines are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlab.plans.jobs import (BASKET_HISTOGRAM, BASKET_TOTALS, CUSTOMER_TOTALS, SEGMENTS,
                                  resegment_step)
from basketlab.sources.warehouse import Warehouse
from basketlab.streaming.jobs import landed_rows, run_id, run_landed


def stream_user_segments(spark: SparkSession, source: str, schema: StructType, wh: Warehouse,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replace the segmentation after each batch, with exact quartiles of all lines so far.

    The totals of orders and customers are kept between batches, so earlier
    lines are never read again, and lines may arrive in any order. A batch that
    Spark repeats after its tables were committed is left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rid = run_id(batch_id)
        if wh.log().filter(F.col("run_id") == rid).limit(1).count():
            return
        resegment_step(wh, rid, batch.limit(0), batch)
        wh.commit(rid, [(t, None) for t in (BASKET_TOTALS, BASKET_HISTOGRAM, CUSTOMER_TOTALS, SEGMENTS)])

    run_landed(landed_rows(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return wh.snapshot(SEGMENTS)
