"""Order ingestion: unpack, clean and match every raw order to the catalog.

Plan shape: the raw orders of both sources are unpacked and classified in one
pass; good lines meet the catalog in a single broadcast left join that both
enriches exact matches and isolates the misses; only the misses' distinct
names go through the fuzzy join; the repaired lines meet the catalog again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators import baskets, catalog as cat, fuzzy
from basketlab.rules import FUZZY_CUTOFF
from basketlab.session import materialize

LINE_COLUMNS = baskets.LINE_COLUMNS


@dataclass
class Ingested:
    """The outputs of one ingestion: staged lines and rejects, plus the parts."""

    staged: DataFrame
    rejects: DataFrame
    exact: DataFrame
    repaired: DataFrame
    unmatched: DataFrame
    best: DataFrame


def ingest(items: DataFrame, catalog: DataFrame, cutoff: float = FUZZY_CUTOFF) -> Ingested:
    """Match classified basket items to the catalog, repairing misses by fuzzy name."""
    lines = items.filter(F.col("reason").isNull()).select(*LINE_COLUMNS, "raw")
    matched = cat.match_lines(lines, catalog)
    exact = matched.filter(F.col("matched")).select(*cat.ENRICHED_COLUMNS)
    unmatched = matched.filter(~F.col("matched")).select(*LINE_COLUMNS, "raw")
    # Scored once: the staged lines and the rejects both depend on the matches.
    best = materialize(fuzzy.best_matches(fuzzy.unmatched_names(unmatched),
                                          fuzzy.candidate_names(catalog), cutoff))
    repaired = cat.enrich_repaired(unmatched, best, catalog)
    no_match = (unmatched.join(best.select(F.col("name").alias("product")), "product",
                               "left_anti")
                .select("source", "order_id", "item_pos",
                        F.lit(baskets.NO_MATCH).alias("reason"), "raw"))
    staged = exact.unionByName(repaired)
    rejects = baskets.order_line_rejects(items).unionByName(no_match)
    return Ingested(staged, rejects, exact, repaired, unmatched, best)
