"""Near duplicates among embeddings, by spherical k-means cells.

Unit vectors are assigned to the nearest of a set of centres fitted on a
bounded sample. Each vector lives in one cell and visits every earlier cell that
can hold a close neighbour: one bound follows from the distance of the two
centres, another from how far the cell's own vectors lie from its centre. Both
are exact for vectors of any kind, so no link is lost, and vectors of two cells
meet once only, in the earlier one.
Within a cell cosines come from matrix products of blocks, so a cell of any
size is spread over many tasks of bounded memory. A task returns link counts
and, for its groups, one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.links import smallest_reachable
from basketlab.llm.vectors import matrix, usable
from basketlab.operators.similarity_join import connected_components
from basketlab.session import materialize

SAMPLE = 20_000         # vectors that the centres are fitted on, at most
CELL_ROWS = 5_000       # vectors of a cell, on average
MOST_CELLS = 1_024
BLOCK = 5_000           # vectors of a cell that one task compares with as many others
STRIP = 500             # of them at once


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Spherical k-means: unit centres, each the direction of its vectors' sum."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``embeddings``.

    ``n_links`` counts the other vectors at a cosine of at least ``threshold``.
    ``component_id`` is the smallest vec_id reachable by links; the vector of
    that id is kept. Vectors that are null, zero or hold a null or non-finite
    component link with nothing and are kept. Rows that repeat a vec_id get the
    same answer each; a row without an id has no links and isn't kept.
    """
    spark = embeddings.sparkSession
    rows = materialize(usable(embeddings))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width = size["width"] or 1
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    fitted = matrix(sample["embedding"], width)
    fitted /= np.maximum(np.linalg.norm(fitted, axis=1, keepdims=True), 1e-300)
    cells = min(MOST_CELLS, size["n"] // CELL_ROWS + 1)
    centres = fit_centres(fitted, cells) if len(fitted) else np.zeros((1, width))
    # a neighbour is at most this far away, so seen along the line between two centres it is
    # at most this part of their distance nearer to the other one
    apart = np.sqrt(2 - 2 * threshold) * np.linalg.norm(centres[:, None] - centres[None], axis=2)
    shipped = spark.sparkContext.broadcast((centres, apart))

    def nearness(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unit = matrix(column, width)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        return unit, unit @ shipped.value[0].T

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, near = nearness(batch.column(1))
            yield pa.RecordBatch.from_arrays([pa.array(np.argmax(near, axis=1)), pa.array(near.max(axis=1))],
                                             names=["cell", "least"])

    # the cosine between each centre and the farthest vector of its cell
    farthest = rows.mapInArrow(reach, "cell long, least double").groupBy("cell").agg(F.min("least").alias("least"))
    angle = np.full(len(centres), -np.inf)      # nobody visits an empty cell
    for cell, least in farthest.collect():
        angle[cell] = np.arccos(np.clip(least, -1, 1)) + np.arccos(np.clip(threshold, -1, 1))
    within = np.where(angle == -np.inf, np.inf, np.cos(np.minimum(angle, np.pi)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, near = nearness(batch.column(1))
            home = np.argmax(near, axis=1)
            visited = near >= np.maximum(near.max(axis=1, keepdims=True) - shipped.value[1][home], within) - 1e-9
            row, cell = np.nonzero(visited & (np.arange(len(within)) <= home[:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), batch.column(0).take(pa.array(row)),
                 pa.array(cell == home[row]), pa.array([v.tobytes() for v in unit[row]], pa.binary())],
                names=["cell", "vec_id", "home", "unit"])

    placed = rows.mapInArrow(place, "cell int, vec_id long, home boolean, unit binary")
    placed = materialize(placed)
    # blocks of a cell: those that live there are compared with all that live there or visit
    counts = placed.groupBy("cell").agg(
        (F.floor(F.sum(F.col("home").cast("long")) / BLOCK) + 1).alias("homes"),
        (F.floor(F.count("*") / BLOCK) + 1).alias("guests"))
    dealt = placed.join(F.broadcast(counts), "cell")   # at most MOST_CELLS rows
    home = dealt.filter("home").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "homes").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("guests") - 1)).alias("j"),
        F.lit(True).alias("home"), F.lit(False).alias("visitor"), "vec_id", "unit")
    guest = dealt.select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)).alias("i"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), "guests").alias("j"),
        F.lit(False).alias("home"), (~F.col("home")).alias("visitor"), "vec_id", "unit")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own, other = block[block["home"]], block[~block["home"]]
        if own.empty or other.empty:
            return pd.DataFrame({"vec_id": [], "n": [], "other": []}).astype("int64")
        x, y = (np.frombuffer(b"".join(b["unit"]), np.float64).reshape(len(b), -1) for b in (own, other))
        # one node per vector: those that live here are on both sides
        ids, at = np.unique(np.concatenate([own["vec_id"], other["vec_id"]]), return_inverse=True)
        a, b = at[:len(own)], at[len(own):]
        visitor, nodes = other["visitor"].to_numpy(bool), np.arange(len(ids))
        n, near = np.zeros(len(ids), np.int64), []
        for s in range(0, len(a), STRIP):
            mine = a[s:s + STRIP]
            linked = (x[s:s + STRIP] @ y.T >= threshold) & (mine[:, None] != b)
            n[mine] += linked.sum(axis=1)
            n[b[visitor]] += linked[:, visitor].sum(axis=0)     # they count these links nowhere else
            i, j = np.nonzero(linked)
            near.append(smallest_reachable(mine[i], b[j], nodes))
        label = smallest_reachable(np.tile(nodes, len(near)), np.concatenate(near), ids)
        found = (n > 0) | (label != ids)
        return pd.DataFrame({"vec_id": ids[found], "n": n[found], "other": label[found]})

    found = materialize(home.unionByName(guest).groupBy("cell", "i", "j")
                        .applyInPandas(compare, "vec_id long, n long, other long"))
    links = found.filter("vec_id != other").select(F.col("vec_id").alias("src"),
                                                   F.col("other").alias("dst")).distinct()
    edges = materialize(links.unionByName(links.select(F.col("dst").alias("src"),
                                                       F.col("src").alias("dst"))).distinct())
    groups = connected_components(edges, edges.select(F.col("src").alias("v")).distinct())
    degree = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    answers = degree.join(groups.withColumnRenamed("v", "vec_id"), "vec_id", "left")
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(answers, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("label", "vec_id").alias("component_id"),
                    F.coalesce(F.col("label").isNull() & F.col("vec_id").isNotNull()
                               | (F.col("label") == F.col("vec_id")), F.lit(False)).alias("kept")))
