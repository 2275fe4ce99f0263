"""Supervised subword embeddings: a text classifier over averaged n-gram vectors.

Every word, pair of adjacent words and character n-gram of a text is hashed to
a learned vector; their mean goes through a softmax. A pair of equal words has
a bucket of its own, so that stuttering text is recognised whatever its words.
Vectors and output weights are fitted together by stochastic gradient descent
in numpy on a bounded sample of labelled rows.

With two classes the output depends on the difference of the two logits only,
and that difference is linear in the mean vector. Scoring therefore looks up
one number per n-gram instead of one vector, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from basketlab.llm.labelled import fit_on_worker, free_name, held_out, training_sample
from basketlab.llm.words import blocks, mix, word_hashes

BUCKETS = 1 << 17        # hashed n-gram vectors
DIMENSIONS = 8
CHAR_SIZES = (2, 4)
PER_CLASS = 2_000        # labelled rows of each class that the model is fitted on
EPOCHS = 4
THRESHOLD = 0.3          # a text with at least this score counts as good


@dataclass(frozen=True)
class Classifier:
    """Logit of class 1 against class 0: ``bias`` plus the mean of ``weights`` over n-grams."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias, dtype=np.float64)
        for row, parts in ngrams(texts):
            total = n = 0
            for grams, first in parts:
                sums = np.concatenate([[0.0], np.cumsum(self.weights[grams], dtype=np.float64)])
                total, n = total + np.diff(sums[first]), n + np.diff(first)
            out[row:row + len(n)] += total / np.maximum(n, 1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def ngrams(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """(first row, parts) by block of texts; a part has its n-grams' buckets and text offsets."""
    for row, data, at in blocks(texts):
        words, first = word_hashes(data, at)
        parts = [(words >> np.uint64(40), first)]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(40)
        pairs[words[:-1] == words[1:]] = 1
        parts.append(_within(pairs, first, 2))
        wide = data.astype(np.uint32)
        for size in CHAR_SIZES:
            code = np.full(max(len(data) - size + 1, 0), size, dtype=np.uint32)
            for k in range(size):
                code = (code ^ wide[k:k + len(code)]) * np.uint32(16777619)
            parts.append(_within(code ^ (code >> np.uint32(15)), at, size))
        yield row, [((p & p.dtype.type(BUCKETS - 1)).astype(np.int32), f) for p, f in parts]


def _within(grams: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out the n-grams that reach over the end of their text."""
    inside = np.ones(len(grams), dtype=bool)
    for k in range(1, size):
        over = at[1:] - k
        inside[over[(over >= at[:-1]) & (over < len(grams))]] = False
    lengths = np.maximum(np.diff(at) - size + 1, 0)
    return grams[inside], np.concatenate([[0], np.cumsum(lengths)])


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.5,
        seed: int = 7) -> Classifier:
    """Stochastic gradient descent, one text a step; both classes weigh the same."""
    labels = np.asarray(labels)
    if len(np.unique(labels)) < 2:   # nothing to tell apart: the prior, leaning to class 1
        return Classifier(np.zeros(BUCKETS, np.float32), 1.0 if not len(labels) or labels[0] else -1.0)
    bags = []
    for _, parts in ngrams(texts):
        for i in range(len(parts[0][1]) - 1):
            grams = np.concatenate([g[first[i]:first[i + 1]] for g, first in parts])
            ids, counts = np.unique(grams, return_counts=True)
            bags.append((ids, (counts / max(len(grams), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((2, DIMENSIONS + 1), np.float32)
    weight = len(labels) / (2.0 * np.bincount(labels, minlength=2))
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, share = bags[i]
            lr = rate * (1 - steps / total)
            steps += 1
            mean = np.append(share @ vectors[ids], np.float32(1))
            logits = output @ mean
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            error *= min(weight[labels[i]], 5)
            back = error @ output[:, :-1]
            output -= lr * np.outer(error, mean)
            # n-grams are shared out by frequency; the root gives rarer ones a say
            vectors[ids] -= (lr * 20) * np.outer(share, back)
    ahead = output[1] - output[0]
    return Classifier((vectors @ ahead[:-1]).astype(np.float32), float(ahead[-1]))


def fit_labelled(documents: DataFrame, labels: DataFrame, label: str = "quality",
                 per_class: int = PER_CLASS) -> Classifier:
    """A classifier from a bounded sample of the rows of ``labels`` that aren't held out."""
    return fit_on_worker(training_sample(documents, labels, label, per_class), Classifier,
                         lambda texts, known: fit(pa.array(texts, pa.large_string()), known))


def score_texts(documents: DataFrame, model, column: str = "score") -> DataFrame:
    """``documents`` with its texts' scores (0 to 1); ``model`` is any object with ``score``.

    A null text scores as an empty one. A column named like ``column`` is replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)
    rest = documents.drop(column)
    schema = StructType([*rest.schema, StructField(column, DoubleType())])
    text = rest.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shipped.value.score(batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores],
                                             names=[*batch.schema.names, column])

    return rest.mapInArrow(run, schema)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text scores as good, with their columns as they were."""
    score = free_name(documents, "quality")
    scored = score_texts(documents, fit_labelled(documents, labels), score)
    return scored.filter(F.col(score) >= THRESHOLD).drop(score)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) of every row of ``documents``."""
    model = fit_labelled(documents, labels)
    scored = score_texts(documents.select("doc_id", F.col("text").cast("string").alias("text")), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
