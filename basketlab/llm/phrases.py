"""Collocations of each language: phrases whose words stand together more often than chance.

A phrase scores by its count against the counts of its two parts, at the cut
where that ratio is lowest. No phrase scores more than its language's size over
the count of its first or of its last word, so counts of words bound everything
that grows from them. Phrases between rare words therefore come first: each
round counts only phrases that start or end with a word below a frequency
limit, and a language is done once enough phrases score above anything the more
frequent words could still give. What remains goes on with a higher limit; the
last round has none.

Texts are cut and hashed in numpy, block by block. A task returns counts, not
occurrences, and Spark adds them up. Fixed-size bitmaps of frequent words and
pairs spare most longer phrases from being counted; a false hit in them costs a
row, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.words import blocks, lower, mix, span_hashes, word_spans
from basketlab.session import materialize

ROUNDS = (14, None)     # words above 1/2**k of all occurrences wait for the next round
BITS = 26               # a bitmap has 2**BITS bits
_BETWEEN = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"


class Blocks:
    """Words of a block of texts, and the places where phrases of a given length stand."""

    def __init__(self, data: np.ndarray, at: np.ndarray, languages: np.ndarray):
        breaks = np.isin(np.arange(256), np.frombuffer(_BREAKS, np.uint8))
        spaces = breaks | np.isin(np.arange(256), np.frombuffer(_BETWEEN, np.uint8))
        self.data = lower(data)
        self.starts, self.ends, first = word_spans(data, at, spaces)
        self.row = np.repeat(np.arange(len(at) - 1), np.diff(first))
        self.words = mix(span_hashes(data, self.starts, self.ends) ^ languages[self.row])
        # grows with every mark and every text, so equal numbers mean the same piece
        self.piece = np.cumsum(breaks[data], dtype=np.int64)[self.starts] + self.row

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``size`` words."""
        n = len(self.words) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.piece[:n] == self.piece[size - 1:])
        key = self.words[first]
        for k in range(1, size):
            key = mix(key) + self.words[first + k]
        return first, key if size == 1 else mix(key)

    def text(self, first: int, size: int) -> str:
        words = self.data[self.starts[first]:self.ends[first + size - 1]].tobytes()
        return b" ".join(words.split()).decode()


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << BITS) - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Bitmap of a column ``key``; what reaches the driver is at most 2**BITS bits."""
    at = F.col("key").bitwiseAND(F.lit((1 << BITS) - 1))
    found = (keys.groupBy(F.shiftright(at, 6).alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas())
    out = np.zeros(1 << BITS - 6, np.uint64)
    out[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _counted(texts: DataFrame, count, schema: str) -> DataFrame:
    """Rows that ``count`` makes of every block of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column(1).to_numpy().view(np.uint64)
            for row, data, at in blocks(batch.column(2)):
                block = Blocks(data, at, seeds[row:row + len(at) - 1])
                yield from count(block, batch.column(0).slice(row, len(at) - 1))

    return texts.mapInArrow(run, schema)


def _listed(block: Blocks, languages: pa.Array, first: np.ndarray, keys: np.ndarray, size: int) -> pa.RecordBatch:
    keys, at, n = np.unique(keys, return_index=True, return_counts=True)
    first = first[at]
    return pa.RecordBatch.from_arrays(
        [languages.take(pa.array(block.row[first])), pa.array([block.text(i, size) for i in first.tolist()], pa.string()),
         pa.array(np.full(len(n), size, np.int32)), pa.array(n), pa.array(keys.view(np.int64))],
        names=["lang", "phrase", "size", "n", "key"])


_COUNTS = "lang string, phrase string, size int, n long, key long"


def _totals(counts: DataFrame, least: int) -> DataFrame:
    return (counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a"), F.min("key").alias("key"))
            .filter(F.col("a") >= least))


def count_phrases(texts: DataFrame, frequent: np.ndarray, waiting: np.ndarray, longest: int,
                  least: int) -> DataFrame:
    """Counts of all phrases of two words or more that start or end outside ``waiting``."""
    context = texts.sparkSession.sparkContext
    words = context.broadcast((frequent, waiting))

    def marks(block: Blocks) -> tuple[np.ndarray, np.ndarray]:
        known, late = words.value
        at = np.minimum(np.searchsorted(late, block.words), max(len(late) - 1, 0))
        return _has(known, block.words), (late[at] == block.words if len(late) else np.zeros(len(at), bool))

    def pairs(block: Blocks, _) -> Iterator[pa.RecordBatch]:
        good, late = marks(block)
        first, keys = block.phrases(2)
        keys = keys[good[first] & good[first + 1] & ~(late[first] & late[first + 1])]
        keys, n = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    found = _counted(texts, pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    common = context.broadcast(_bitmap(found.filter(F.col("n") >= least)))

    def grown(block: Blocks, languages: pa.Array) -> Iterator[pa.RecordBatch]:
        _, late = marks(block)
        first, keys = block.phrases(2)
        good = np.zeros(len(block.words) + longest, bool)
        good[first] = _has(common.value, keys) | late[first] & late[first + 1]
        for size in range(2, longest + 1):
            first, keys = block.phrases(size)
            kept = ~(late[first] & late[first + size - 1])
            for k in range(size - 1):
                kept &= good[first + k]
            yield _listed(block, languages, first[kept], keys[kept], size)

    return _totals(_counted(texts, grown, _COUNTS), least)


def _part(begin: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", begin, length), " ")


def score_phrases(counts: DataFrame, words: DataFrame, sizes: DataFrame, waiting: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of phrases that no equally frequent longer one holds.

    Phrases that start or end with a word of ``waiting`` are left for later.
    """
    phrases = counts.withColumn("words", F.split("phrase", " "))
    longer = phrases.filter("size > 2").select(
        "lang", "a", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"))
    own = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")
    for end in (F.element_at("words", 1), F.element_at("words", -1)):
        own = own.withColumn("word", end).join(F.broadcast(waiting), ["lang", "word"], "left_anti").drop("word")
    cuts = own.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = words.select("lang", "phrase", "a").unionByName(counts.select("lang", "phrase", "a"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    wide = [F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")]
    cuts = cuts.join(F.broadcast(sizes), "lang").withColumns({"up": 1000 * wide[0] * wide[1], "down": wide[2] * wide[3]})
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r"))
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(lowest.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(documents: DataFrame, least: int = 100, top: int = 2_000, longest: int = 5) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are what spaces and tabs separate, with A-Z in lower case; no phrase
    reaches over a mark ``.,;:!?`` or a line end. ``n`` counts the language's
    words, ``a`` the phrase, ``l`` and ``r`` its parts at the cut where
    ``1000 * a * n / (l * r)`` is lowest (of equal cuts the first). Phrases of
    2 to ``longest`` words found at least ``least`` times count, unless a longer
    one found as often holds them. Ties go to the more frequent, then to the
    smaller phrase in byte order. A null language is ``und``; null and empty
    texts have no words, and each repeated row counts.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(language.alias("lang"), F.xxhash64(language).alias("seed"),
                             F.col("text").cast("string").alias("text"))

    def single(block: Blocks, languages: pa.Array) -> Iterator[pa.RecordBatch]:
        yield _listed(block, languages, *block.phrases(1), 1)

    everything = materialize(_totals(_counted(texts, single, _COUNTS), 1))
    sizes = materialize(everything.groupBy("lang").agg(F.sum("a").alias("n")))
    words = everything.filter(F.col("a") >= least)
    total = sizes.agg(F.sum("n")).first()[0] or 0
    frequent = _bitmap(words)
    done, ordered = [], Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    for share in ROUNDS:
        limit = total if share is None else max(total >> share, least)
        late = words.filter(F.col("a") > limit)     # at most 2**share words
        waiting = np.sort(late.select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
        counts = materialize(count_phrases(texts, frequent, waiting, longest, least))
        scored = score_phrases(counts, words, sizes, late.select("lang", F.col("phrase").alias("word")))
        best = materialize(scored.withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= top))
        if share is None:
            done.append(best)
            break
        # the best that a phrase with a waiting word could score
        beaten = F.col("score") > F.floor(1000 * F.col("n") / (limit + 1))
        settled = best.filter(beaten & (F.col("rank") == top)).select("lang")
        done.append(best.join(F.broadcast(settled), "lang", "left_semi"))
        texts = texts.join(F.broadcast(settled), "lang", "left_anti")
    return reduce(DataFrame.unionByName, done).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
