"""Exact n-gram Jaccard join: groups of documents whose shingle sets overlap.

Two texts link when ``intersection * 100 >= percent * union``. Every linked
pair shares one of the first tokens (the prefix) of both sets under any common
order, so an inverted index over prefixes finds all of them. The order puts
very frequent shingles last; it decides only how fast the join is.

Set relations keep the join far from all pairs:

* equal sets are one node from the start;
* each index list names a hub, the set with the largest share of frequent
  shingles. Sets that meet the same hub in most of their lists are its family.
  They are highly similar, so each member is compared with the hub first, and
  takes over the hub's answer (its group) if they link. Only the few that don't
  are compared with the whole family, by matrix products over the shingles that
  any two members share;
* lists that hold several families are cut into blocks by set size. A set
  reads only the blocks that can hold partners, and skips positions from which
  the needed overlap is out of reach. Shared prefix tokens are counted, and
  only pairs whose count leaves the threshold reachable are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.links import smallest_reachable
from basketlab.llm.words import shingle_sets
from basketlab.operators.joins import broadcast_if_small
from basketlab.operators.similarity_join import connected_components
from basketlab.session import materialize

COUNT_WINDOW = 4_000_000   # shingles counted together while looking for frequent ones
FREQUENT_IN_WINDOW = 4     # documents of a window that make a shingle worth reporting
ORDERED_LAST = 200_000     # most frequent shingles whose order is by count
FAMILY_BLOCK = 1_000       # members of a family compared at once
TOKEN_BLOCK = 4_096        # shingles multiplied at once


def _signature(tokens: np.ndarray) -> int:
    """One signed 64-bit name for a set."""
    with np.errstate(over="ignore"):
        x = (tokens * np.uint64(0xD6E8FEB86659FD93)) ^ (tokens >> np.uint64(32))
        s = int((x * x + x).sum(dtype=np.uint64)) * 0x9E3779B97F4A7C15 + len(tokens)
    s ^= (s & (2**64 - 1)) >> 29
    return (s + 2**63) % 2**64 - 2**63


def _profile(size: int):
    """Per document its set's name and size (kind 0), and frequent shingles (kind 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def frequent() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            keep = counts >= FREQUENT_IN_WINDOW
            rows = int(keep.sum())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.ones(rows, np.int32)), pa.nulls(rows, pa.int64()),
                 pa.array(tokens[keep].view(np.int64)), pa.array(counts[keep].astype(np.int64))],
                names=["kind", "doc_id", "name", "n"])

        for batch in batches:
            names, sizes = [], []
            for _, tokens in shingle_sets(batch.column(1), size):
                names.append(_signature(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                held.append(tokens)
                n += len(tokens)
                if n >= COUNT_WINDOW:
                    yield frequent()
                    held, n = [], 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(len(names), np.int32)), batch.column(0).cast(pa.int64()),
                 pa.array(names, pa.int64()), pa.array(sizes, pa.int64())],
                names=["kind", "doc_id", "name", "n"])
        if held:
            yield frequent()
    return run


def _prefixes(size: int, percent: int, last):
    """Index entries: the first tokens of each set, those of frequent shingles last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_last, ranks = last.value
        seen: set[int] = set()
        for batch in batches:
            out: list[tuple[np.ndarray, int, int]] = []
            for _, tokens in shingle_sets(batch.column(0), size):
                if not len(tokens):
                    continue
                name, common = _signature(tokens), 0
                if name in seen:
                    continue
                seen.add(name)
                if len(tokens_last):
                    at = np.minimum(np.searchsorted(tokens_last, tokens), len(tokens_last) - 1)
                    rank = np.where(tokens_last[at] == tokens, ranks[at], 0)
                    tokens = tokens[np.argsort(rank, kind="stable")]
                    common = int(1_000 * np.count_nonzero(rank) / len(rank))
                n = len(tokens)
                out.append((tokens[:n - -(-percent * n // 100) + 1], name, n, common))
            if not out:
                continue
            lengths = [len(t) for t, *_ in out]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([t for t, *_ in out]).view(np.int64)),
                 pa.array(np.repeat(np.array([s for _, s, *_ in out], np.int64), lengths)),
                 pa.array(np.repeat(np.array([n for *_, n, _ in out], np.int32), lengths)),
                 pa.array(np.concatenate([np.arange(x, dtype=np.int32) for x in lengths])),
                 pa.array(np.repeat(np.array([c for *_, c in out], np.int32), lengths))],
                names=["token", "name", "n", "pos", "common"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [t for _, t in shingle_sets(batch.column(0), size)]
            names = [_signature(t) for t in rows]
            at = np.concatenate([[0], np.cumsum([len(t) for t in rows])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(at), pa.array(
                    np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)))],
                names=["name", "tokens"])
    return run


def _sets_of(wanted: DataFrame, docs: DataFrame, profile: DataFrame, size: int) -> DataFrame:
    """name and tokens of the sets in ``wanted``, read from one document each."""
    holders = (profile.join(wanted, "name", "left_semi").groupBy("name")
               .agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    holders = broadcast_if_small(materialize(holders))
    texts = docs.join(holders, docs["doc_id"].eqNullSafe(holders["doc_id"]), "left_semi")
    # rows that repeat an id may hold further sets, which no join asks for
    return materialize(texts.select("text").mapInArrow(_sets(size), "name long, tokens array<long>")
                       .dropDuplicates(["name"]))


def _overlaps(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets, by matrix products."""
    tokens, at, times = np.unique(np.concatenate([*x, *y]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(x) + len(y)), [len(t) for t in (*x, *y)])
    shared = times > 1
    column = (np.cumsum(shared) - 1)[at]
    owner, column = owner[shared[at]], column[shared[at]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(x), len(y)), np.float32)
    for first in range(0, int(shared.sum()), TOKEN_BLOCK):
        a, b = np.searchsorted(column, [first, first + TOKEN_BLOCK])
        inside = np.zeros((len(x) + len(y), TOKEN_BLOCK), np.float32)
        inside[owner[a:b], column[a:b] - first] = 1
        total += inside[:len(x)] @ inside[len(x):].T
    return total


def _blocks(families: DataFrame, name: str) -> DataFrame:
    """Into how many blocks each family is dealt."""
    return families.groupBy("family").agg((F.floor(F.count("*") / FAMILY_BLOCK) + 1).alias(name))


def _each(blocks: str):
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def _hub_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of each family's members with its hub b: one comparison for each member."""
    dealt = families.join(_blocks(families, "blocks"), "family")
    members = dealt.filter("name != family").select("family", "name", F.pmod("name", "blocks").alias("i"))
    hubs = dealt.filter("name = family").select("family", "name", _each("blocks").alias("i"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        own = part["name"] == part["family"]
        if not own.any() or own.all():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        hub, others = part[own], part[~own]
        tokens = np.sort(hub["tokens"].iloc[0])
        lengths = others["tokens"].map(len).to_numpy()
        every = np.concatenate(others["tokens"].to_list())
        hit = tokens[np.minimum(np.searchsorted(tokens, every), len(tokens) - 1)] == every
        shared = np.add.reduceat(hit, np.cumsum(lengths) - lengths, dtype=np.int64)
        linked = others["name"][shared * (100 + percent) >= (lengths + len(tokens)) * percent]
        return pd.DataFrame({"a": linked, "b": hub["name"].iloc[0]})

    return materialize(members.unionByName(hubs).join(sets, "name").groupBy("family", "i")
                       .applyInPandas(compare, "a long, b long"))


def _family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the members of each family as all its links would.

    Members linked with the hub take over its answer, the group. Only the rest
    are compared with the whole family.
    """
    near = _hub_links(families, sets, percent)
    rest = materialize(families.filter("name != family").join(
        near.select(F.col("a").alias("name"), F.col("b").alias("family")), ["name", "family"], "left_anti"))
    rows, columns = _blocks(rest, "rows"), _blocks(families, "columns")
    own = (rest.join(columns, "family").join(rows, "family")
           .select("family", "name", F.lit(True).alias("own"), F.pmod("name", "rows").alias("i"), _each("columns").alias("j")))
    other = (families.join(rows, "family").join(columns, "family")
             .select("family", "name", F.lit(False).alias("own"), F.pmod("name", "columns").alias("j"), _each("rows").alias("i")))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x, y = part[part["own"]], part[~part["own"]]
        a, b = x["name"].to_numpy(), y["name"].to_numpy()
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = x["tokens"].map(len).to_numpy()[:, None] + y["tokens"].map(len).to_numpy()[None, :]
        shared = _overlaps(list(x["tokens"]), list(y["tokens"]))
        i, j = np.nonzero((shared * (100 + percent) >= sizes * percent) & (a[:, None] != b[None, :]))
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = smallest_reachable(at[i], at[len(a) + j], nodes)
        return pd.DataFrame({"a": nodes[label != nodes], "b": label[label != nodes]})

    more = own.unionByName(other).join(sets, "name").groupBy("family", "i", "j").applyInPandas(compare, "a long, b long")
    return materialize(near.unionByName(more))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets reach the threshold, by their full intersection."""
    both = (pairs.join(sets.select(F.col("name").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("name").alias("b"), F.col("tokens").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return materialize(both.filter(
        shared * (100 + percent) >= (F.size("x") + F.size("y")) * percent).select("a", "b"))


def _groups(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    return connected_components(edges, edges.select(F.col("src").alias("v")).distinct())


def jaccard_groups(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable by links. Null and empty
    texts have no shingles and link with nothing. Rows that repeat a doc_id
    count as documents of their own; a null doc_id links like any other but
    never names a group. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    rows = materialize(docs.mapInArrow(_profile(size), "kind int, doc_id long, name long, n long"))
    profile = rows.filter("kind = 0").drop("kind")
    frequent = (rows.filter("kind = 1").groupBy("name").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "name").limit(ORDERED_LAST).toPandas())
    tokens = frequent["name"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    last = spark.sparkContext.broadcast((tokens[order], len(tokens) - order))

    entries = docs.select("text").mapInArrow(
        _prefixes(size, percent, last), "token long, name long, n int, pos int, common int")
    alike = Window.partitionBy("token").orderBy(F.desc("common"), "name")
    index = materialize(
        entries.withColumns({"after": F.lead("name").over(alike), "hub": F.first("name").over(alike)})
        # tasks that hold copies of a text each list its set: the last row of each set stays,
        # unless the whole list is one set
        .filter("coalesce(after, hub) != name").drop("after", "common"))

    # the hub that a set meets in most lists, if those are a good part of its lists
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    met = (index.groupBy("name", "hub").agg(F.count("*").alias("c"), F.max(prefix).alias("p"))
           .filter("hub != name and c * 4 >= p").groupBy("name")
           .agg(F.max_by("hub", F.struct("c", "hub")).alias("family")))
    met = materialize(met)
    families = materialize(met.unionByName(met.select(F.col("family").alias("name"), "family")).distinct())
    links = _family_links(families, _sets_of(families.select("name"), docs, profile, size), percent)
    groups = _groups(links).withColumnRenamed("v", "name")

    # a hub that belongs to another family as well stays with its own here
    one = families.groupBy("name").agg(F.max_by("family", F.col("family") == F.col("name")).alias("family"))
    # how many of a set's prefix tokens any other set has, which bounds what a pair can share
    met_by_any = index.groupBy("name").agg(F.count("*").alias("met"))
    known = materialize(met_by_any.join(one, "name", "left").join(groups, "name", "left"))
    named = (index.select("token", "name", "n", "pos").join(broadcast_if_small(known), "name", "left")
             .withColumns({"label": F.coalesce("label", "name"), "family": F.coalesce("family", "name")}))
    whole = Window.partitionBy("token")
    named = (named.withColumns({"low": F.min("family").over(whole), "high": F.max("family").over(whole)})
             .filter("low != high").drop("low", "high"))
    step = float(np.log(100 / percent))
    block = F.floor(F.log(F.col("n").cast("double")) / step + 1e-9).cast("int")
    blocks = materialize(named.withColumn("block", block))
    left = blocks.select("token", F.explode(F.array(F.col("block"), F.col("block") + 1))
                         .alias("block"), *[F.col(c).alias(f"{c}_a") for c in
                                            ("name", "n", "pos", "label", "family", "met")])
    need = (F.col("n_a") + F.col("n")) * percent / (100 + percent) - 1e-6
    reach = F.least("pos_a", "pos") + F.least(F.col("n_a") - F.col("pos_a"),
                                              F.col("n") - F.col("pos"))
    beyond = F.greatest(*[F.ceil(F.col(c) * percent / 100) - 1 for c in ("n_a", "n")])
    rest = (left.join(blocks, ["token", "block"])
            .filter((F.col("label_a") != F.col("label")) & (F.col("family_a") != F.col("family"))
                    & ((F.col("n_a") < F.col("n"))
                       | ((F.col("n_a") == F.col("n")) & (F.col("name_a") < F.col("name"))))
                    & (F.col("n_a") * 100 >= F.col("n") * percent) & (reach >= need)
                    & (F.least("met_a", "met") + beyond >= need))
            .groupBy(F.col("name_a").alias("a"), F.col("name").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.first(need).alias("need"),
                 F.first(beyond).alias("beyond"))
            .filter("c + beyond >= need").select("a", "b"))
    rest = materialize(rest)
    ends = rest.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    more = _linked(rest, _sets_of(ends, docs, profile, size), percent)
    labels = _groups(links.unionByName(more))

    grouped = (profile.join(labels.withColumnRenamed("v", "name"), "name", "left")
               .withColumn("root", F.coalesce("label", "name")))
    smallest = (grouped.filter("root is not null").groupBy("root")
                .agg(F.min("doc_id").alias("component_id")))
    return (grouped.join(smallest, "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("root").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def one_per_group(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The documents without those that have a similar document of a smaller doc_id.

    Rows with a null doc_id are kept; rows that repeat a kept doc_id all stay.
    """
    groups = jaccard_groups(documents, size, percent)
    gone = (groups.filter("component_id < doc_id").select("doc_id").distinct())
    return documents.join(broadcast_if_small(materialize(gone)), "doc_id", "left_anti")
