"""Toxicity scores from a subsequence string kernel, a Nyström map and a linear SVM.

The kernel compares two strings by the subsequences of three characters they
share, each weighted down by the length it is stretched over. A word with
inserted characters ("id.iot") or an unseen ending therefore stays close to
the insult it hides. Where characters stand between all letters ("i.d.i.o.t"),
the word is compared without them as well. A text is described by its best kernel value against each
of a few landmark strings, mapped by the inverse root of the landmarks' own
kernel matrix (Nyström), and scored by a support vector machine.

Landmarks are character n-grams that occur in toxic training texts and hardly
in others. They are chosen one after the other, each covering the most toxic
texts that none before it covers, so small languages get landmarks too.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.labelled import fit_on_worker, free_name, held_out, training_sample
from basketlab.llm.quality import score_texts

PER_CLASS = 1_500       # labelled rows of each class that the model is fitted on
THRESHOLD = 0.5         # a text with at least this score counts as toxic
LANDMARKS = 64
DECAY = 0.7             # weight of every character a subsequence is stretched over
SIZES = (4, 5, 6)       # lengths of landmark strings
START = "^"             # marks the start of a word, so that landmarks can hold on to it
DEGREE = 3              # of the polynomial over the kernel: partial likeness fades
SLACK = 2               # words are compared in windows this much longer than the landmark
NEAR = 0.15             # smaller kernel values count as none
LEAST = 6               # words of toxic texts that a landmark must explain,
LEAST_SHARE = 0.03      # and this many to a toxic text
SEEN_WORDS = 300_000    # words a task remembers between texts
STRETCH = 1 << 20       # characters compared at once

_SPELLED = re.compile(r"(?<!\S)(?:\S[ ]){3,}\S(?!\S)")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased words; a word spelled with spaces ("i d i o t") counts as one too."""
    text = (text or "").lower()
    found = text.split()
    found += [m[0].replace(" ", "") for m in _SPELLED.finditer(text)]
    return {START + w for w in found}


class _Letters(dict):
    """Translation table that drops all but letters and the marks that belong to them."""

    def __missing__(self, code: int) -> int | None:
        self[code] = code if unicodedata.category(chr(code))[0] in "LM" else None
        return self[code]


_LETTERS = _Letters()


def forms(word: str) -> list[str]:
    """The word, and what it reads without characters inserted between its letters."""
    found, core = [word], word[len(START):]
    letters = core.translate(_LETTERS)
    if letters not in core:
        found.append(START + letters)
    if len(core) >= 2 * min(SIZES) - 1:
        # whatever was inserted, letters too, takes every second place
        found += [START + half for half in (core[::2], core[1::2]) if START + half not in found]
    return found


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _bits(codes: np.ndarray) -> np.ndarray:
    """Each character as one bit of 61; zeros, which fill gaps, have none."""
    return np.where(codes > 0, np.uint64(1) << (codes % 61).astype(np.uint64), np.uint64(0))


def kernel(words: np.ndarray, landmark: str, decay: float = DECAY) -> np.ndarray:
    """Gap-weighted kernel over subsequences of three characters, for many words at once.

    ``words`` has the characters of a word in each row, filled up with zeros.
    """
    codes, n = words, len(landmark)
    # inner[i]: weighted matches of i characters that end anywhere before, reaching up to here
    inner = [np.ones((n + 1, len(words)), np.float32), *(np.zeros((n + 1, len(words)), np.float32)
                                                          for _ in range(2))]
    total = np.zeros(len(words), np.float32)
    for k in range(codes.shape[1]):
        same = [codes[:, k] == ord(c) for c in landmark]
        for j in range(n):
            total += decay * decay * same[j] * inner[2][j]
        for i in (2, 1):
            run = np.zeros(len(words), np.float32)
            fresh = inner[i] * decay
            for j in range(n):
                run = decay * run + decay * decay * same[j] * inner[i - 1][j]
                fresh[j + 1] += run
            inner[i] = fresh
    return total


@dataclass
class ToxicityModel:
    landmarks: list[str]
    root: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    bias: float = 0.0
    slope: float = 4.0

    def __post_init__(self):
        self._own = np.array([kernel(_codes(m)[None], m)[0] for m in self.landmarks], np.float32)
        self._seen: set[str] = set()
        self._near: dict[str, np.ndarray] = {}

    def _compare(self, words: list[str]) -> None:
        """Remember which words come near a landmark, and how near."""
        if not words:
            return
        # all words in one row, with room between them, so that no window reaches into the next
        gap = max(map(len, self.landmarks)) + SLACK
        owners, parts = zip(*[(w, form) for w in words for form in forms(w)])
        ends = np.cumsum([len(p) + gap for p in parts])
        codes = _codes(("\0" * gap).join(parts) + "\0" * gap)
        for first in range(0, len(codes), STRETCH):
            self._windows(codes[first:first + STRETCH + gap], first, ends, owners)

    def _windows(self, codes: np.ndarray, first: int, ends: np.ndarray, owners: tuple[str, ...]) -> None:
        bits = _bits(codes)
        held = {}       # the characters in the window from each place on, by the window's size
        for size in {len(m) + SLACK for m in self.landmarks}:
            held[size] = np.zeros(max(len(bits) - size + 1, 0), np.uint64)
            for k in range(size if len(held[size]) else 0):
                held[size] |= bits[k:k + len(held[size])]
        for k, landmark in enumerate(self.landmarks):
            size = len(landmark) + SLACK
            # windows start in a word; those that lack two of the landmark's characters share next to nothing
            lacking = ~held[size] & np.bitwise_or.reduce(_bits(_codes(landmark)))
            at = np.flatnonzero((np.bitwise_count(lacking) <= 1) & (bits[:len(lacking)] > 0))
            for start in range(0, len(at), STRETCH // 4):
                near = at[start:start + STRETCH // 4]
                values = np.minimum(kernel(codes[near[:, None] + np.arange(size)], landmark) / self._own[k], 1)
                good = np.flatnonzero(values ** DEGREE >= NEAR)
                which = np.searchsorted(ends, near[good] + first, "right")
                for i, value in zip(which.tolist(), (values[good] ** DEGREE).tolist()):
                    row = self._near.setdefault(owners[i], np.zeros(len(self.landmarks)))
                    row[k] = max(row[k], value)

    def features(self, texts) -> np.ndarray:
        """Best kernel value of each text's words against each landmark, after the Nyström map."""
        out = np.zeros((len(texts), len(self.landmarks)))
        bags: list[set[str]] = []
        fresh: set[str] = set()

        def settle(end: int) -> None:
            self._compare(sorted(fresh))
            self._seen.update(fresh)
            fresh.clear()
            for i, bag in enumerate(bags, end - len(bags)):
                for w in self._near.keys() & bag:
                    np.maximum(out[i], self._near[w], out=out[i])
            bags.clear()
            if len(self._seen) > SEEN_WORDS:
                self._seen.clear()
                self._near.clear()

        for i, text in enumerate(texts):
            bags.append(words_of(text))
            fresh |= bags[-1] - self._seen
            if len(fresh) > 15_000 or len(bags) >= 2_000 or len(text or "") > STRETCH:
                settle(i + 1)
        settle(len(texts))
        return out @ self.root

    def score(self, texts: pa.Array) -> np.ndarray:
        if not self.landmarks:
            return np.full(len(texts), 0.01)
        margin = self.features(texts.to_pylist()) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin, -30, 30)))

    def __getstate__(self):
        return self.__dict__ | {"_seen": set(), "_near": {}}


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]],
                     most: int = LANDMARKS) -> list[str]:
    """Character n-grams that tell toxic texts from clean ones.

    Each choice explains the most words of toxic texts that no earlier choice
    does. It must explain enough of them (``LEAST``, ``LEAST_SHARE``), and
    occur at most one time in fifty as often in clean texts.
    """
    least = max(LEAST, LEAST_SHARE * len(toxic))
    harmless = set().union(*clean) if clean else set()
    words = Counter(w for bag in toxic for w in bag - harmless)
    grams = {w: _grams(w) for w in words}
    counts: Counter[str] = Counter()
    for w, c in words.items():
        for g in grams[w]:
            counts[g] += c
    likely = {g for g, _ in sorted(((g, c) for g, c in counts.items() if c >= least),
                                   key=lambda x: (-x[1], x[0]))[:20_000]}
    harmful = Counter(g for bag in clean for w in bag for g in _grams(w) & likely)
    scale = len(toxic) / max(len(clean), 1)
    likely = {g for g in likely if harmful[g] * scale * 50 <= counts[g]}
    holders: dict[str, set[str]] = {g: set() for g in likely}
    for w, own in grams.items():
        for g in own & likely:
            holders[g].add(w)
    left = {g: counts[g] for g in likely}
    chosen: list[str] = []
    while left and len(chosen) < most and (top := max(left.values())) >= least:
        # of those that explain nearly as much, the longest is the most telling
        best = min((g for g, c in left.items() if c >= 0.6 * top), 
                   key=lambda g: (-len(g), g[0] != START, -left[g], g))
        chosen.append(best)
        for w in list(holders[best]):
            for g in grams[w] & likely:
                left[g] -= words[w]
                holders[g].discard(w)
    return chosen


def _grams(word: str) -> set[str]:
    return {word[i:i + n] for n in SIZES for i in range(len(word) - n + 1)}


def fit(texts: list[str], labels: np.ndarray, steps: int = 400) -> ToxicityModel:
    """Landmarks, Nyström map and a linear SVM (squared hinge) from labelled texts."""
    bags = [words_of(t) for t in texts]
    labels = np.asarray(labels)
    landmarks = choose_landmarks([b for b, y in zip(bags, labels) if y == 1],
                                 [b for b, y in zip(bags, labels) if y == 0])
    if not landmarks:
        return ToxicityModel([], np.zeros((0, 0)), np.zeros(0))
    padded = np.array(landmarks).view(np.uint32).reshape(len(landmarks), -1)
    gram = np.array([kernel(padded, m) for m in landmarks], np.float64)
    own = np.sqrt(np.diag(gram))
    values, vectors = np.linalg.eigh((gram / own[:, None] / own) ** DEGREE)
    root = vectors @ np.diag(np.maximum(values, 1e-2) ** -0.5) @ vectors.T
    model = ToxicityModel(landmarks, root, np.zeros(len(landmarks)))
    x = np.hstack([model.features(texts), np.ones((len(texts), 1))])
    y = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step = 0.5 / (np.linalg.norm(x.T * share @ x, 2) + 1e-4)
    for _ in range(steps):
        short = np.maximum(0, 1 - y * (x @ w))
        slope = -2 * (share * y * short) @ x + 1e-4 * w
        speed = 0.9 * speed - step * slope
        w = w + speed
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def fit_labelled(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of the rows of ``labels`` that aren't held out."""
    return fit_on_worker(training_sample(documents, labels, "toxic", PER_CLASS), ToxicityModel, fit)


def civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text isn't toxic, with their columns as they were."""
    score = free_name(documents, "toxicity")
    scored = score_texts(documents, fit_labelled(documents, labels), score)
    return scored.filter(F.col(score) < THRESHOLD).drop(score)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) of every row of ``documents``.

    A null or empty text gets the score of a text without any landmark.
    """
    model = fit_labelled(documents, labels)
    scored = score_texts(documents.select("doc_id", F.col("text").cast("string").alias("text")), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
