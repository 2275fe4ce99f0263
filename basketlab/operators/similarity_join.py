"""Index-based similarity joins: an approximate candidate join and name families.

The approximate join is a trigram search: every name looks its character
trigrams up in the index's postings, and only the candidates found there are
scored exactly. Pairs it reports always carry their true score; pairs it
misses share no trigram at all, which a close pair almost never does. The
answer doesn't depend on how the catalog is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.text import strip_ws
from basketlab.operators.fuzzy import fuzzy_candidates
from basketlab.session import materialize


def approx_fuzzy_candidates(names: DataFrame, candidates: DataFrame, cutoff: float = 0.6,
                            prefix_share: float = 1.0, min_shared: int = 1) -> DataFrame:
    """(name, candidate, score) pairs found through shared rare trigrams, scored exactly.

    Runs the fuzzy join's plan with a trigram shortlist: each name looks up
    its trigrams (by default all of them) in the index's postings and only
    candidates sharing ``min_shared`` of them are bounded and scored.
    """
    return fuzzy_candidates(names, candidates, cutoff, shortlist=(prefix_share, min_shared))


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest vertex of each component, by min-label propagation with pointer jumping.

    ``edges`` has (src, dst) in both directions; ``vertices`` a ``v`` column.
    Each round takes the smallest label among a vertex and its neighbours,
    then replaces every label by its own label's label, which roughly halves
    the longest label chain, so a path of n names needs about log n rounds
    rather than n. Labels are checkpointed every round so the lineage stays
    short; the loop ends when no label changes. ``max_rounds`` is only a
    guard: reaching it raises instead of returning unfinished labels.
    """
    labels = materialize(vertices.select("v", F.col("v").alias("label")))
    for _ in range(max_rounds):
        proposals = (edges.join(labels.withColumnRenamed("v", "src"), "src")
                     .select(F.col("dst").alias("v"), "label"))
        propagated = (labels.unionByName(proposals).groupBy("v")
                      .agg(F.min("label").alias("label")))
        parents = propagated.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        updated = materialize(propagated.join(parents, "label", "left")
                              .select("v", F.least("label", "grand").alias("label")))
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "v")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def product_name_variants(catalog: DataFrame, cutoff: float = 0.9) -> DataFrame:
    """Families of near-identical catalog names, linked transitively.

    Names are linked when equal ignoring case (each linked to the smallest
    name of its case group, a star rather than all pairs) or when their
    similarity in either direction reaches ``cutoff``; families are the
    connected components, named by their smallest member.
    """
    names = (catalog.select(strip_ws("product_name").alias("v"))
             .filter(F.col("v").isNotNull()).distinct())
    names = materialize(names)
    case_root = names.groupBy(F.upper("v").alias("u")).agg(F.min("v").alias("root"))
    case_edges = (names.join(case_root, F.upper(names["v"]) == case_root["u"])
                  .filter(F.col("v") != F.col("root"))
                  .select(F.col("v").alias("src"), F.col("root").alias("dst")))
    similar = (fuzzy_candidates(names.select(F.col("v").alias("name")),
                                names.select(F.col("v").alias("candidate")), cutoff)
               .filter(F.col("name") != F.col("candidate"))
               .select(F.col("name").alias("src"), F.col("candidate").alias("dst")))
    one_way = case_edges.unionByName(similar)
    edges = materialize(one_way.unionByName(one_way.select(F.col("dst").alias("src"),
                                                           F.col("src").alias("dst"))).distinct())
    labels = connected_components(edges, names)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("name"), F.col("label").alias("family"), "family_size"))
