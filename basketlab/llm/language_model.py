"""A maximum-entropy language model with hashed n-gram and skip features.

The softmax over the vocabulary is factored by word class: first the class of
the next word given the words before it, then the word within its class. The
most frequent words are classes of their own, the others are classed by their
last two characters. The class model has weights for the previous class, the
one before it (a skip feature) and both together, hashed into one table.

Its gradient depends on the corpus through the number of times each class
follows each context. These counts are taken over every training text, so each
update is a full gradient over the whole corpus: the contexts are spread over
the cluster, and every partition returns its share of the gradient.

Word pairs are learned on top: after each word, part of the probability goes to
the words seen after it, by how often they were, and the rest to the class model's
guess. That part grows with the evidence, up to PAIR_SHARE after frequent words.

Every pair of the corpus counts. Tasks hold the most frequent pairs. All other
places in the texts are dealt by their pair (by their word, if it is rare), counted
where equal ones meet, and what they add to each text's score is sent back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.labelled import held_out
from basketlab.llm.words import blocks, lower, mix, word_hashes, word_spans
from basketlab.session import materialize

FOLDS = 10
CLASSES = 64
SINGLES = 24            # most frequent tokens, each a class of its own
FEATURES = 1 << 13      # hashed weights, each a row of one number per class
UPDATES = 15
RATE = 0.6              # of each update
PRIOR = 5.0             # observations that speak for a weight of zero
SMOOTHING = 0.1
CARRIED = 200_000       # most frequent tokens whose counts every task holds; others are counted where they meet
PAIRED = 1_000          # most frequent tokens whose pairs may be held by every task
PAIRS = 300_000         # most frequent pairs of these that every task holds; others are counted where they meet
PAIR_SHARE = 0.6        # most of a word's probability that pairs decide after a carried word
PAIR_PRIOR = 20.0       # pairs seen after a word at which they decide half of that
TOGETHER = 2_000_000    # tokens that are counted together, about

# a place in a text whose pair, or whose word and pair, are counted elsewhere
_PAIR = np.dtype([("pair", "<u8"), ("text", "<u4"), ("weight", "<f4"), ("learn", "?")])
_RARE = np.dtype([("word", "<u8"), *((n, _PAIR[n]) for n in _PAIR.names)])
# what some places add to a text
_SUMS = np.dtype([("text", "<u4"), ("tokens", "<u4"), ("known", "<u4"), ("counts", "<f8"), ("factor", "<f8")])

_END = np.uint64(0x0123456789ABCDEF)    # the token that ends each text


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, token hashes, codes of their last characters, offsets by text)."""
    for row, data, at in blocks(texts):
        words, first = word_hashes(data, at)
        starts, ends, _ = word_spans(data, at)
        small = lower(data).astype(np.uint32)
        before = np.where(ends - starts > 1, small[ends - 2] if len(data) > 1 else 0, 0) \
            if len(ends) else np.zeros(0, np.uint32)
        tail = ((small[ends - 1] if len(ends) else before) * 31 + before) * np.uint32(2654435761)
        yield (row, np.insert(words, first[1:], _END), np.insert(tail >> np.uint32(16), first[1:], 0),
               first + np.arange(len(first)))


def classes(words: np.ndarray, tails: np.ndarray, singles: np.ndarray) -> np.ndarray:
    """The class of each token; ``singles`` are the sorted hashes of the most frequent ones."""
    own = (tails % (CLASSES - SINGLES) + SINGLES).astype(np.int64)
    if len(singles):
        at = np.minimum(np.searchsorted(singles, words), len(singles) - 1)
        own = np.where(singles[at] == words, at, own)
    return own


def contexts(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the classes of the two before it; a text starts after two ends (class 0)."""
    one, two = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
    one[1:], two[2:] = own[:-1] + 1, own[:-2] + 1
    one[first[:-1]] = 0
    two[first[:-1]] = 0
    second = first[:-1] + 1
    two[second[second < first[1:]]] = 0
    return two * (CLASSES + 1) + one


def features(context: np.ndarray) -> np.ndarray:
    """Hashed features of each context: bias, previous class, skipped class, both."""
    two, one = np.divmod(np.asarray(context, np.uint64), np.uint64(CLASSES + 1))
    keys = [np.zeros_like(one), one + np.uint64(1_000), two + np.uint64(2_000),
            np.asarray(context, np.uint64) + np.uint64(10_000)]
    return np.stack([((k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(FEATURES)
                     for k in keys], axis=1).astype(np.int64)


def class_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    logits = weights[features(context)].sum(axis=1)
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each token is in the sorted hashes ``known``, -1 for those that aren't."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def pair_codes(at: np.ndarray) -> np.ndarray:
    """One number for each token's place and that of the token before it, -1 if either is unknown.

    A text starts after an end, which is also the last token of every block.
    """
    before = np.roll(at, 1)
    return np.where((at >= 0) & (before >= 0), (before << 32) | at, -1)


def _count_pairs(known: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            for _, words, _, _ in tokens(batch.column(0)):
                codes = pair_codes(places(words, known.value))
                held.append(codes[codes >= 0])
                size += len(held[-1])
                if size > 4_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()
    return run


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The rows with the greatest ``n``, at most ``most``; about equally frequent ones stay or go together.

    The cut comes from a small histogram, so no more than these rows reach the
    driver, however many partitions there are.
    """
    level = F.floor(F.log2("n") * 64)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).toPandas()
    sizes = sizes.sort_values("level", ascending=False)
    kept = sizes["level"][sizes["rows"].cumsum() <= most]
    return counts.filter(level >= (int(kept.min()) if len(kept) else 1 << 20)).toPandas()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        words, at, n = np.unique(np.concatenate([w for w, _ in held]), return_index=True,
                                 return_counts=True)
        tails = np.concatenate([t for _, t in held])[at]
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tails.astype(np.int64)),
                                           pa.array(n.astype(np.int64))], names=["word", "tail", "n"])

    for batch in batches:
        for _, words, tails, _ in tokens(batch.column(0)):
            held.append((words, tails))
            size += len(words)
            if size > 4_000_000:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def _count_contexts(singles: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1) ** 2 * CLASSES, np.int64)
        for batch in batches:
            for _, words, tails, first in tokens(batch.column(0)):
                own = classes(words, tails, singles)
                total += np.bincount(contexts(own, first) * CLASSES + own, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])
    return run


def train_classes(counts: DataFrame, updates: int = UPDATES) -> np.ndarray:
    """Weights of the class model; ``counts`` has ``code`` (context and class) and ``n``.

    Every update follows the full gradient: how often a feature was seen with a
    class, less how often the model expects it. Each weight's step is scaled by
    its own counts, and a prior keeps the weights of rare features small. The
    partitions' shares are summed on the cluster; at most FEATURES * CLASSES
    numbers come back.
    """
    sc = counts.sparkSession.sparkContext
    weights = np.zeros((FEATURES, CLASSES))
    for _ in range(updates):
        shipped = sc.broadcast(weights)

        def gradient(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, expected = np.zeros((2, FEATURES, CLASSES))
            for part in parts:
                known, at = np.unique(part["code"].to_numpy() // CLASSES, return_inverse=True)
                own = np.zeros((len(known), CLASSES))
                np.add.at(own, (at, part["code"].to_numpy() % CLASSES), part["n"].to_numpy())
                guess = class_probabilities(shipped.value, known) * own.sum(axis=1, keepdims=True)
                for f in features(known).T:
                    np.add.at(seen, f, own)
                    np.add.at(expected, f, guess)
            feature, own = np.nonzero(expected)
            yield pd.DataFrame({"feature": feature, "class": own.astype(np.int32),
                                "seen": seen[feature, own], "expected": expected[feature, own]})

        sums = (counts.mapInPandas(gradient, "feature long, class int, seen double, expected double")
                .groupBy("feature", "class").agg(F.sum("seen").alias("seen"), F.sum("expected").alias("expected"))
                .toPandas())
        at = sums["feature"].to_numpy(), sums["class"].to_numpy()
        slope = (sums["seen"] - sums["expected"]).to_numpy() - PRIOR * weights[at]
        weights[at] += RATE * slope / (np.maximum(sums["seen"], sums["expected"]).to_numpy() + PRIOR)
        shipped.unpersist()
    return weights


def packed(rows: np.ndarray) -> bytes:
    """The bytes of a structured array field by field, which compress far better than row by row."""
    return b"".join(rows[name].tobytes() for name in rows.dtype.names)


def unpacked(data: list[bytes], kind: np.dtype) -> list[np.ndarray]:
    """The structured arrays that were ``packed``."""
    out = []
    for d in data:
        rows, at = np.empty(len(d) // kind.itemsize, kind), 0
        for name in kind.names:
            rows[name] = np.frombuffer(d, kind[name], len(rows), at)
            at += rows[name].nbytes
        out.append(rows)
    return out


def _score_known(model: Broadcast, groups: int):
    """Sums of each text over what the task knows, and the places to be counted elsewhere.

    Each block of texts gives one row of sums, with its ids and a ``part`` of its
    own below 0, and rows of places: pairs of carried words in the parts up to
    ``groups``, rare words in as many parts after them.
    """
    share, prior = PAIR_SHARE, PAIR_PRIOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, ahead, known, n, codes, times = model.value
        log_n, log_rest = np.log10(n + SMOOTHING), np.log10(1 - share * n / (n + prior))
        # how much a pair seen once weighs after each word, against the class model; after a rare word: the last
        odds = np.append(share / ((1 - share) * n + prior), share / prior)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            learn = batch.column(2).to_numpy(zero_copy_only=False)
            for row, hashes, tails, first in tokens(batch.column(1)):
                own, at = classes(hashes, tails, singles), places(hashes, known)
                found, before = at >= 0, np.roll(at, 1)
                factor = ahead[contexts(own, first), own]
                count = np.zeros(len(hashes))
                count[found] = log_n[at[found]]
                weight = odds[before] / 10 ** (count + factor)
                factor[found] += log_rest[at[found]]    # every token of a text comes before one, its end before the first
                pair = places(pair_codes(at), codes)
                held = pair >= 0
                factor[held] += np.log10(1 + weight[held] * times[pair[held]])

                sums = np.zeros(len(first) - 1, _SUMS)
                sums["text"], sums["tokens"] = np.arange(len(sums)), np.diff(first)
                for name, values in (("known", found.astype(np.int64)), ("counts", count), ("factor", factor)):
                    sums[name] = np.add.reduceat(values, first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - block]), pa.array([block]),
                     pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()),
                                              batch.column(0).slice(row, len(sums))),
                     pa.array([packed(sums)])], names=["part", "block", "doc_id", "data"])

                both = mix(np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + hashes)
                text = np.repeat(np.arange(len(sums)), np.diff(first))
                for kind, which, key, start in ((_PAIR, found & ~held, both, 0), (_RARE, ~found, hashes, groups)):
                    which = np.flatnonzero(which)
                    part = (mix(key[which]) % np.uint64(groups)).astype(np.int64)
                    by_part = np.argsort(part, kind="stable")
                    which, part = which[by_part], part[by_part]
                    away = np.zeros(len(which), kind)
                    away["pair"], away["text"], away["weight"] = both[which], text[which], weight[which]
                    away["learn"] = learn[row + text[which]]
                    if kind is _RARE:
                        away["word"] = hashes[which]
                    parts, starts = np.unique(part, return_index=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts + start), pa.array(np.full(len(parts), block)),
                         pa.nulls(len(parts), pa.list_(pa.int64())),
                         pa.array([packed(a) for a in np.split(away, starts[1:])][:len(parts)], pa.binary())],
                        names=["part", "block", "doc_id", "data"])
                block += 1
    return run


def seen(keys: np.ndarray, learn: np.ndarray) -> np.ndarray:
    """For each key, how many equal ones are in training texts."""
    _, at = np.unique(keys, return_inverse=True)
    return np.bincount(at, learn)[at]


def _count_places(groups: int, share: float, prior: float):
    """Counts the pairs (and rare words) of one part and sums what they add to each text."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.select(["block", "doc_id", "data"])
        part = key[0].as_py()
        if part < 0:
            return rows
        held = unpacked(rows["data"].to_pylist(), _PAIR if part < groups else _RARE)
        of_row, place = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate(held)
        adds = np.zeros(len(place), _SUMS)
        weight = place["weight"].astype(np.float64)
        if part >= groups:
            n = seen(place["word"], place["learn"])
            adds["known"], adds["counts"] = n > 0, np.log10(n + SMOOTHING)
            adds["factor"] = np.log10(prior / (share * n + prior))
            weight /= n + SMOOTHING
        adds["factor"] += np.log10(1 + weight * seen(place["pair"], place["learn"]))
        # the places of a text are next to each other in each row
        new = np.flatnonzero(np.diff(of_row, prepend=-1) | np.diff(place["text"].astype(np.int64), prepend=-1))
        sums = np.zeros(len(new), _SUMS)
        sums["text"] = place["text"][new]
        for name in ("known", "counts", "factor"):
            sums[name] = np.add.reduceat(adds[name], new)
        split = np.split(sums, np.searchsorted(of_row[new], np.arange(1, len(held))))
        return rows.set_column(2, "data", pa.array([packed(s) for s in split], pa.binary()))
    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """The texts of one block with all their sums."""
    ids = pc.list_flatten(rows["doc_id"]).combine_chunks()
    sums = np.concatenate(unpacked(rows["data"].to_pylist(), _SUMS))
    total = {name: np.bincount(sums["text"], sums[name], len(ids)) for name in _SUMS.names[1:]}
    return pa.table({"doc_id": ids, "n_tokens": total["tokens"].astype(np.int64),
                     "n_known": total["known"].astype(np.int64),
                     "counts": total["counts"], "factor": total["factor"]})


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text, by the model and by smoothed token counts.

    Learns from the rows that aren't held out (one in ten is). Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (token counts alone) and score (the model). A null or empty
    text is one end token. Rows that repeat a doc_id are scored each.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    train = docs.filter(~held_out(folds=FOLDS)).select("text")
    words = materialize(train.mapInArrow(_count_words, "word long, tail long, n long")
                        .groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n")))
    carried = most_frequent(words.select("word", "n"), CARRIED).sort_values(["n", "word"], ascending=[False, True])
    top = np.sort(carried["word"].to_numpy(np.int64)[:SINGLES].view(np.uint64))

    own_class = F.lit(SINGLES) + F.col("tail") % (CLASSES - SINGLES)
    for k, w in enumerate(top.view(np.int64).tolist()):
        own_class = F.when(F.col("word") == w, k).otherwise(own_class)
    by_class = words.groupBy(own_class.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    n_class, v_class = np.zeros(CLASSES), np.zeros(CLASSES)
    n_class[by_class["class"]], v_class[by_class["class"]] = by_class["n"], by_class["v"]
    all_n, all_v = int(n_class.sum()), int(v_class.sum())
    rest_base = float(np.log10(all_n + SMOOTHING * (all_v + 1)))
    rest_class = np.log10(n_class + SMOOTHING * (v_class + 1))

    counts = materialize(train.mapInArrow(_count_contexts(top), "code long, n long")
                         .groupBy("code").agg(F.sum("n").alias("n")))
    weights = train_classes(counts)
    every = np.arange((CLASSES + 1) ** 2)
    order = np.argsort(carried["word"].to_numpy(np.int64).view(np.uint64))
    known = carried["word"].to_numpy(np.int64).view(np.uint64)[order]
    n = carried["n"].to_numpy(np.float64)[order]
    paired = np.sort(order.argsort()[:PAIRED])      # places of the most frequent tokens in ``known``
    often = materialize(train.mapInArrow(_count_pairs(spark.sparkContext.broadcast(known[paired])), "pair long, n long")
                        .groupBy("pair").agg(F.sum("n").alias("n")))
    pairs = most_frequent(often, PAIRS).sort_values("pair")
    codes = pairs["pair"].to_numpy(np.int64)
    codes = (paired[codes >> 32] << 32) | paired[codes & 0xFFFFFFFF] if len(codes) else codes
    model = spark.sparkContext.broadcast((
        top, np.log10(class_probabilities(weights, every)).astype(np.float32) - rest_class,
        known, n, codes, pairs["n"].to_numpy(np.float64)))

    groups = 1 + all_n // TOGETHER
    dealt = (docs.select("doc_id", "text", (~held_out(folds=FOLDS)).alias("learn"))
             .mapInArrow(_score_known(model, groups), "part long, block long, doc_id array<long>, data binary"))
    added = dealt.groupBy("part").applyInArrow(_count_places(groups, PAIR_SHARE, PAIR_PRIOR),
                                               "block long, doc_id array<long>, data binary")
    scored = added.groupBy("block").applyInArrow(
        _add_up, "doc_id long, n_tokens long, n_known long, counts double, factor double")
    return scored.select(
        "doc_id", held_out(folds=FOLDS).alias("held_out"), "n_tokens", "n_known",
        F.lit(all_n).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * rest_base).alias("base_score"),
        (F.col("counts") + F.col("factor")).alias("score"))
