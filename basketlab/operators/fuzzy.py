"""Fuzzy repair of ordered product names against catalog names.

Only distinct unmatched names are scored, each once. Two physical plans give
the same rows:

* index broadcast: when the distinct catalog names pass a size check, they are
  shipped once to every executor, and each task scores its share of the names
  against a pruned in-memory index (``mapInPandas``, Arrow batches);
* grid: otherwise names are hashed into buckets and catalog names into shards,
  each (bucket, shard) cell is scored by ``cogroup().applyInPandas``, and the
  cells together cover every pair exactly once. No cell holds more than a
  bucket of names and a shard of candidates.

Neither plan materializes the name x candidate product as rows; pairs below
the cutoff are discarded inside the task that scores them.
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from basketlab.functions import similarity
from basketlab.functions.similarity import CandidateIndex
from basketlab.rules import FUZZY_CUTOFF

# The scoring code runs on executors; it travels with each job by value, so
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(similarity)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = StructType([StructField("name", StringType()),
                               StructField("candidate", StringType()),
                               StructField("score", DoubleType())])

# Distinct catalog names up to this count are broadcast as an index.
INDEX_BROADCAST_MAX_NAMES = 500_000
INDEX_BROADCAST_MAX_CHARS = 64 * 1024 * 1024
# Grid cell sizes when the catalog names are too many to broadcast.
GRID_NAMES_PER_BUCKET = 5_000
GRID_CANDIDATES_PER_SHARD = 50_000

FRAME_ROWS = 100_000    # pairs that a task holds before it passes them on

_INDEX_CACHE: dict[str, CandidateIndex] = {}


# What a task looks up in the index for one name: (candidate, score) pairs.
Search = Callable[[CandidateIndex, str], Iterable[tuple[str, float]]]


def _score_frames(names: Iterable[str], index: CandidateIndex, search: Search) -> Iterator[pd.DataFrame]:
    """What the search finds for the names, in frames of bounded size."""
    found = ((name, candidate, score) for name in names if name is not None
             for candidate, score in search(index, name))
    while part := list(islice(found, FRAME_ROWS)):
        yield pd.DataFrame(part, columns=["name", "candidate", "score"])


def _parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism) * 4


def candidate_names(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog product names, as stored."""
    return (catalog.select(F.col("product_name").alias("candidate"))
            .filter(F.col("candidate").isNotNull()).distinct())


def fuzzy_candidates(names: DataFrame, candidates: DataFrame, cutoff: float = FUZZY_CUTOFF,
                     broadcast_max_names: int = INDEX_BROADCAST_MAX_NAMES,
                     broadcast_max_chars: int = INDEX_BROADCAST_MAX_CHARS,
                     shortlist: tuple[float, int] | None = None) -> DataFrame:
    """Every (name, candidate, score) with score >= cutoff.

    ``names`` has a ``name`` column (distinct), ``candidates`` a ``candidate``
    column (distinct). The plan is picked from the measured candidate size.
    With ``shortlist=(share, min_shared)`` each name only considers
    candidates sharing its rarest trigrams: faster, and it may miss a few
    distant pairs, but every pair it reports carries its exact score.
    """
    def search(index: CandidateIndex, name: str) -> Iterable[tuple[str, float]]:
        return index.matches(name, cutoff, index.shortlist(name, *shortlist) if shortlist else None)

    return _searched(names, candidates, search, broadcast_max_names, broadcast_max_chars)


def best_matches(names: DataFrame, candidates: DataFrame, cutoff: float = FUZZY_CUTOFF,
                 broadcast_max_names: int = INDEX_BROADCAST_MAX_NAMES,
                 broadcast_max_chars: int = INDEX_BROADCAST_MAX_CHARS) -> DataFrame:
    """The best candidate of every name that has one: name, repaired_name and score.

    Equals ``fuzzy_best_match`` of all candidates, but each task scores only
    those that can still win, so few pairs are scored and none is shuffled
    unless the catalog has to be split.
    """
    def search(index: CandidateIndex, name: str) -> Iterable[tuple[str, float]]:
        best = index.best(name, cutoff)
        return [best] if best else []

    return fuzzy_best_match(_searched(names, candidates, search, broadcast_max_names, broadcast_max_chars))


def _searched(names: DataFrame, candidates: DataFrame, search: Search, max_names: int,
              max_chars: int) -> DataFrame:
    stats = candidates.agg(F.count(F.lit(1)).alias("n"),
                           F.coalesce(F.sum(F.char_length("candidate")), F.lit(0)).alias("chars")
                           ).first()
    if stats["n"] <= max_names and stats["chars"] <= max_chars:
        return _broadcast_index_plan(names, candidates, search)
    return _grid_plan(names, candidates, search, stats["n"])


def _broadcast_index_plan(names: DataFrame, candidates: DataFrame, search: Search) -> DataFrame:
    sc = names.sparkSession.sparkContext
    # Size-checked above: at most the broadcast limits of distinct names.
    values = [r[0] for r in candidates.toLocalIterator()]
    shared = sc.broadcast(values)
    bid = uuid.uuid4().hex

    def score(batches):
        index = _INDEX_CACHE.get(bid)
        if index is None:
            _INDEX_CACHE.clear()
            index = _INDEX_CACHE[bid] = CandidateIndex(shared.value)
        for batch in batches:
            yield from _score_frames(batch["name"], index, search)

    spread = names.select("name").repartition(_parallelism(names), "name")
    return spread.mapInPandas(score, CANDIDATE_SCHEMA)


def _grid_plan(names: DataFrame, candidates: DataFrame, search: Search, n_candidates: int) -> DataFrame:
    n_names = names.count()
    buckets = max(1, math.ceil(n_names / GRID_NAMES_PER_BUCKET))
    shards = max(1, math.ceil(n_candidates / GRID_CANDIDATES_PER_SHARD))
    left = (names.select("name")
            .withColumn("bucket", F.pmod(F.xxhash64("name"), F.lit(buckets)))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    right = (candidates.select("candidate")
             .withColumn("shard", F.pmod(F.xxhash64("candidate"), F.lit(shards)))
             .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))

    def score_cell(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        index = CandidateIndex(right_pdf["candidate"].tolist())
        found = list(_score_frames(left_pdf["name"], index, search))
        return pd.concat(found) if found else pd.DataFrame(columns=CANDIDATE_SCHEMA.names)

    return (left.groupBy("bucket", "shard")
            .cogroup(right.groupBy("bucket", "shard"))
            .applyInPandas(score_cell, CANDIDATE_SCHEMA))


def fuzzy_best_match(candidates: DataFrame) -> DataFrame:
    """The top candidate per name; ties go to the greatest candidate string."""
    return (candidates.groupBy("name")
            .agg(F.max(F.struct("score", "candidate")).alias("b"))
            .select("name", F.col("b.candidate").alias("repaired_name"),
                    F.col("b.score").alias("score")))


def unmatched_names(unmatched_lines: DataFrame) -> DataFrame:
    """Distinct ordered product names of lines that matched no catalog row."""
    return (unmatched_lines.select(F.col("product").alias("name"))
            .filter(F.col("name").isNotNull()).distinct())
