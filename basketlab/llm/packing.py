"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted at once. A sequence costs its tokens,
what attention adds for looking at all pairs of them, and a fixed share. Pieces
are placed from the longest down, each into the fullest open sequence that
still holds it. Where none does, the length that costs least for each token it
can expect to hold is opened. At the end every sequence shrinks to the shortest
permitted length that holds its contents.

Pieces are dealt by hash to groups of a few thousand, packed independently;
a group leaves at most a few sequences half full.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm import byte_bpe
from basketlab.session import materialize

CAPACITIES = (2_048, 4_096, 8_192, 16_384)
OVERHEAD = 64           # cost of a sequence besides its length, in tokens
ATTENTION = 8_192       # length at which attention costs as much as everything else
GROUP_PIECES = 4_000    # pieces that are packed together, on average


def cost(capacity: int, overhead: float = OVERHEAD) -> float:
    """What training on one sequence costs, in tokens."""
    return overhead + capacity + capacity * capacity / ATTENTION


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             overhead: float = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset in the bin and final capacity of the bin for each piece.

    ``lengths`` must be in descending order, none above the largest capacity.
    """
    capacities = sorted(capacities)
    lengths = np.asarray(lengths, dtype=np.int64)
    volume = np.concatenate([np.cumsum(lengths[::-1])[::-1], [0]])
    descending = -lengths
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []    # (free tokens, bin), ascending
    used: list[int] = []
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            def price(c: int) -> float:
                # pieces still to come that fit beside this one
                rest = volume[max(i + 1, np.searchsorted(descending, length - c))]
                return cost(c, overhead) / (length + min(c - length, rest))

            free = min((c for c in capacities if c >= length), key=lambda c: (price(c), c))
            b = len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += length
        if free > length:
            insort(room, (free - length, b))
    fitted = np.asarray(capacities)[np.searchsorted(capacities, used)]
    return bins, offsets, fitted[bins]


def pack(documents: DataFrame, capacities: Sequence[int] = CAPACITIES,
         overhead: float = OVERHEAD, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    Given a byte-level ``tokenizer`` (the path of a file of ranks), a text's
    tokens are those that it makes and one end mark. Without one they are the
    text's UTF-8 bytes and the mark, as byte-level models count, which costs
    next to nothing. A null or empty text takes one token. Texts longer than the
    largest capacity are cut into pieces of that length; ``start`` is the
    piece's first token in its text.
    ``bin_id`` names a sequence, ``capacity`` its final length and ``position``
    the piece's place in it. Rows that repeat a doc_id are packed each.
    """
    longest = max(capacities)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    length = F.octet_length("text")
    if tokenizer:
        texts, length = byte_bpe.encode(texts, tokenizer), F.octet_length("ids") / 4
    sizes = texts.select("doc_id", (F.coalesce(length, F.lit(0)) + 1).cast("long").alias("size"))
    pieces = ((materialize(sizes) if tokenizer else sizes)
              .select("doc_id", "size", F.posexplode(F.sequence(
                  F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
                  .alias("piece", "start"))
              .select("doc_id", "piece", "start",
                      F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("length")))
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True],
                                ignore_index=True)
        bins, offsets, fitted = best_fit(rows["length"].to_numpy(), capacities, overhead)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64"), "piece": rows["piece"], "start": rows["start"],
            "length": rows["length"], "bin_id": rows["part"] * (1 << 32) + bins,
            "capacity": fitted, "position": offsets})

    return dealt.groupBy("part").applyInPandas(
        run, "doc_id long, piece int, start long, length long, bin_id long, capacity long, "
             "position long")
