"""Vocabulary files, and columns that an encoder or decoder adds to a table."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROWS = 256              # documents passed on together


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Text of a vocabulary file: a plain path is read here, a URL through Spark.

    Only this process needs to see the file; executors get what is made of it.
    """
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def add_column(table: DataFrame, source: str, column: str, kind: str, convert: Callable[[list], list]) -> DataFrame:
    """``table`` with ``column``, which ``convert`` makes of the values of ``source``.

    ``kind`` is ``binary`` or ``string``. A column of that name is replaced.
    """
    kept = [c for c in table.columns if c != column]
    table = table.select(*kept)
    at = kept.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(0, whole.num_rows, ROWS):
                batch = whole.slice(row, ROWS)
                made = pa.array(convert(batch.column(at).to_pylist()),
                                pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*kept, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    return table.mapInArrow(run, f"{fields}, `{column}` {kind}")
