"""Embedding tables: the rows that can take part, and their vectors as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of rows with an id and a finite, non-zero vector.

    Of rows that repeat a vec_id the one with the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                    & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column, width: int) -> np.ndarray:
    """Rows of vectors as doubles; shorter vectors are filled up with zeros."""
    if isinstance(column, (pa.Array, pa.ChunkedArray)):
        column = column.to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out
