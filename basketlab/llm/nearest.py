"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms,
turns a unit vector; its hash is the signed axis it then lies nearest to. Each
table lists the vectors of every axis. A query reads the lists of its own
nearest axes in every table; each gives its vectors a vote, the larger the
nearer the axis. The few vectors with the most votes are ranked by the exact
inner product.

Largest inner product becomes smallest angle by one more coordinate that
brings all vectors to the same length. The index is sharded: each task hashes
a shard of the vectors and answers a block of queries from it, so neither a
full bucket nor the number of queries decides what a task must hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.vectors import matrix, usable
from basketlab.session import materialize

TABLES = 16
PROBED = 0.2            # share of each table's axes that a query looks at
RANKED = 0.08           # share of the vectors, those with the most votes, ranked exactly,
LEAST = 400             # and at least this many
TOGETHER = 250          # queries that collect votes together
SHARD = 20_000          # vectors indexed by one task
QUERIES = 4_000         # queries answered by one task


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, keeping lengths; the width is a power of two."""
    n, h = x.shape[1], 1
    while h < n:
        x = x.reshape(len(x), -1, 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        h *= 2
    return x / np.sqrt(n)


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation of each row, its own for every table."""
    signs = np.random.default_rng(1_000 + table).choice([-1.0, 1.0], (3, x.shape[1]))
    for s in signs:
        x = hadamard(x * s)
    return x


def _votes(queries: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each query and vector the sum, over the tables, of how near the query lies to its axis.

    Only the lists of the axes that a query probes are read.
    """
    votes = np.zeros((len(queries), size), np.float32)
    for table, (rows, ends) in enumerate(lists):
        turned = rotate(queries, table)
        signed = np.stack([turned, -turned], axis=2).reshape(len(queries), -1).astype(np.float32)
        probes = max(1, int(PROBED * signed.shape[1]))
        least = -np.partition(-signed, probes - 1, axis=1)[:, probes - 1:probes]
        for axis in np.flatnonzero(np.diff(ends)).tolist():
            asking = np.flatnonzero(signed[:, axis] >= least[:, 0])
            if len(asking):
                held = rows[ends[axis]:ends[axis + 1]]
                votes[asking[:, None], held] += signed[asking, axis][:, None]
    return votes


def search(queries: np.ndarray, q_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, inner product) of the best ``k`` found for each query."""
    width = 1 << int(vectors.shape[1]).bit_length()
    spare = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1) / longest ** 2))
    points, asked = np.zeros((len(vectors), width)), np.zeros((len(queries), width))
    points[:, :vectors.shape[1]], points[:, vectors.shape[1]] = vectors / longest, spare
    asked[:, :queries.shape[1]] = queries
    lists = []
    for table in range(TABLES):
        turned = rotate(points, table)
        axis = np.argmax(np.abs(turned), axis=1)
        axis = axis * 2 + (turned[np.arange(len(axis)), axis] < 0)
        rows = np.argsort(axis, kind="stable")
        lists.append((rows, np.searchsorted(axis[rows], np.arange(2 * width + 1))))
    ranked = min(len(vectors), max(LEAST, int(RANKED * len(vectors)), k + 1))
    out = []
    for first in range(0, len(queries), TOGETHER):
        votes = _votes(asked[first:first + TOGETHER], lists, len(vectors))
        for q, votes_of_q in enumerate(votes, first):
            at = np.argpartition(-votes_of_q, ranked - 1)[:ranked]
            at = at[ids[at] != q_ids[q]]
            scores = vectors[at] @ queries[q]
            order = np.lexsort((ids[at], -scores))[:k]
            out.append((np.full(len(order), q_ids[q]), ids[at[order]], scores[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query, best first.

    Queries are the rows whose vec_id is divisible by ``every``; a query is not
    its own neighbour. Returns query_id, rank (from 1), vec_id and score. Ties
    go to the smaller vec_id. Vectors that are null, zero or hold a null or
    non-finite component take no part; of rows that repeat a vec_id one counts.
    """
    rows = materialize(usable(embeddings))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width"),
                    F.max(length).alias("longest"),
                    F.count(F.when(F.col("vec_id") % every == 0, 1)).alias("queries")).first()
    width, longest = size["width"] or 1, size["longest"] or 1.0
    shards, blocks = size["n"] // SHARD + 1, size["queries"] // QUERIES + 1
    vectors = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards).cast("long")).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(False).alias("query"), "vec_id", "embedding")
    queries = rows.filter(F.col("vec_id") % every == 0).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.lit(True).alias("query"), "vec_id", "embedding")

    def run(part: pd.DataFrame) -> pd.DataFrame:
        asked, stored = part[part["query"]], part[~part["query"]].sort_values("vec_id")
        names = ["query_id", "vec_id", "score"]
        if asked.empty or stored.empty:
            return pd.DataFrame({n: [] for n in names})
        found = search(matrix(asked["embedding"], width), asked["vec_id"].to_numpy(),
                       matrix(stored["embedding"], width), stored["vec_id"].to_numpy(), longest, k)
        return pd.DataFrame(dict(zip(names, found)))

    found = (vectors.unionByName(queries).groupBy("shard", "block")
             .applyInPandas(run, "query_id long, vec_id long, score double"))
    # a query has at most k rows of each shard
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
