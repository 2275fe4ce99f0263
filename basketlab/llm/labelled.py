"""Labelled rows for fitting classifiers: which may be learned from, and a bounded sample."""

from __future__ import annotations

import dataclasses
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def free_name(table: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet, made of ``name``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    """True for the ids whose labels (or texts) are kept for measuring a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0,
                      F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> DataFrame:
    """(text, y) of at most ``per_class`` labelled rows of each class, none held out.

    Rows are taken in the order of a hash of their id, so the sample is the
    same on every run. Null ids, labels and texts are left out, and repeated
    label rows count once.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.col(label).cast("int").alias("y"))
             .filter(F.col("y").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .dropDuplicates(["doc_id"]))
    order = F.xxhash64("doc_id")
    picked = None
    for y in (0, 1):
        part = known.filter(F.col("y") == y).orderBy(order, "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text")).filter("text is not null")
    # at most 2 * per_class ids by construction
    return (texts.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "text", "y"))


def fit_on_worker(sample: DataFrame, model: type, fit: Callable[[list[str], np.ndarray], object]):
    """Fit a model (a dataclass) on a bounded sample in one task, to spare the driver's memory."""
    names = [f.name for f in dataclasses.fields(model)]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "y": []}), *parts]).sort_values("doc_id")
        fitted = fit(rows["text"].tolist(), rows["y"].to_numpy(np.int64))
        yield pd.DataFrame({"state": [pickle.dumps({n: getattr(fitted, n) for n in names})]})

    state = sample.select("doc_id", "text", "y").repartition(1).mapInPandas(run, "state binary").first()
    return model(**pickle.loads(state[0])) if state else fit([], np.zeros(0, np.int64))
