"""Ratcliff/Obershelp similarity with vectorized, lossless pruning.

score(c, n) = 2M / (len(c) + len(n)), where M counts the characters of the
matching blocks found by repeatedly taking the longest common block (ties to
the earliest in c, then in n) and recursing left and right of it. This is
``difflib.SequenceMatcher(None, c, n).ratio()``, which for names of 200
characters or more starts no block with a very common character.

Three upper bounds never cut a true match: the length bound
2 * min(len) / (len sum), the character-count bound
2 * sum(min(counts)) / (len sum), and the longest-common-subsequence bound
2 * LCS / (len sum), since the matching blocks form a common subsequence.
A ``CandidateIndex`` finds shared characters through an inverted index and
bounds only the candidates that share enough of them (the LCS with the
bit-parallel recurrence of Allison and Dix / Hyyro, one 64-bit word per
candidate). Its size grows with the text of the names. What is left is scored
exactly, or for the best match only until no bound beats the best score. Most
best matches are near ones: these are found through the name's rarest trigrams,
without a look at the other candidates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np

# Bounds are compared with a little slack so float rounding never prunes a pair
# whose exact score reaches the cutoff.
_SLACK = 1e-9
NEAR = 0.95     # candidates of this score are looked for before any others
CLOSE = 0.82    # least score for which shared trigrams can tell the candidates
LIKELY = 4      # candidates scored to see what the best one must reach
FEW = 24    # candidates up to this number are bounded one by one


def ratio(candidate: str, name: str) -> float:
    """Exact score with the candidate (catalog name) first."""
    return SequenceMatcher(None, candidate, name).ratio()


def trigrams(text: str) -> list[str]:
    """Character trigrams of the text padded with start and end marks."""
    padded = "\x02" + text + "\x03"
    return [padded[i:i + 3] for i in range(max(1, len(padded) - 2))]


def _gram_codes(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """One number for each trigram, in the order of the trigrams as text."""
    return (first.astype(np.int64) << 42) | (second.astype(np.int64) << 21) | third.astype(np.int64)


class CandidateIndex:
    """Candidate names sorted by length, with a list of names for each n-th use of a character."""

    def __init__(self, names):
        self.names = sorted(set(n for n in names if n is not None), key=lambda s: (len(s), s))
        self.lengths = np.fromiter(map(len, self.names), dtype=np.int64, count=len(self.names))
        self.starts = np.cumsum(self.lengths) - self.lengths
        text = np.frombuffer("".join(self.names).encode("utf-32-le"), dtype="<u4")
        self.alphabet, codes = np.unique(text, return_inverse=True)
        self.codes = codes.astype(np.int32)     # each character's place in the alphabet
        row = np.repeat(np.arange(len(self.names), dtype=np.int32), self.lengths)
        # Which use of its character in its name each character is, from 0.
        order = np.lexsort((text, row))
        row, chars = row[order], text[order]
        at = np.arange(len(row))
        fresh = np.append(True, (row[1:] != row[:-1]) | (chars[1:] != chars[:-1]))[:len(row)]
        use = at - np.maximum.accumulate(np.where(fresh, at, 0))
        order = np.lexsort((row, use, chars))
        self.rows, chars, use = row[order], chars[order], use[order]
        first = np.flatnonzero(np.append(True, (chars[1:] != chars[:-1]) | (use[1:] != use[:-1]))[:len(use)])
        ends = np.append(first[1:], len(use))
        self.lists = {(c, k): (a, b) for c, k, a, b in zip(
            chars[first].tolist(), use[first].tolist(), first.tolist(), ends.tolist())}
        self.scored = 0     # exact scores computed so far

    def __len__(self) -> int:
        return len(self.names)

    def _shared(self, name: str, start: int, stop: int) -> np.ndarray:
        """Characters that each candidate from ``start`` to ``stop`` shares with the name."""
        found = [np.zeros(0, np.int32)]
        ends = np.array([start, stop], np.int32)    # of the lists' type, or each list would be converted
        for ch, n in Counter(name).items():
            for use in range(n):
                a, b = self.lists.get((ord(ch), use), (0, 0))
                rows = self.rows[a:b]
                i, j = rows.searchsorted(ends)
                found.append(rows[i:j])
        return np.bincount(np.concatenate(found) - start, minlength=stop - start)

    def _build_postings(self) -> None:
        """For each trigram the rows that hold it, as one array cut by trigram."""
        marked = np.frombuffer("".join(f"\x02{n}\x03" for n in self.names).encode("utf-32-le") + bytes(4), "<u4")
        starts = self.starts + 2 * np.arange(len(self.names))
        held = np.maximum(self.lengths, 1)      # trigrams of each name
        row = np.repeat(np.arange(len(self.names), dtype=np.int32), held)
        at = np.arange(len(row)) + np.repeat(starts - (np.cumsum(held) - held), held)
        grams = _gram_codes(marked[at], marked[at + 1], np.where(self.lengths[row] > 0, marked[at + 2], 0))
        order = np.argsort(grams, kind="stable")
        grams, row = grams[order], row[order]
        fresh = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))[:len(row)]
        self.gram_rows = row[fresh]
        self.grams, first = np.unique(grams[fresh], return_index=True)
        self.gram_ends = np.append(first, len(self.gram_rows))

    def _postings(self, name: str) -> list[np.ndarray]:
        """Rows that hold each distinct trigram of the name, rarest trigram first."""
        if not hasattr(self, "grams"):
            self._build_postings()
        marked = np.frombuffer(f"\x02{name}\x03".encode("utf-32-le") + bytes(4), "<u4")
        n = max(1, len(name))
        grams = np.unique(_gram_codes(marked[:n], marked[1:n + 1], marked[2:n + 2]))
        if not len(self.grams):
            return [self.gram_rows] * len(grams)
        at = np.minimum(self.grams.searchsorted(grams), len(self.grams) - 1)
        first = self.gram_ends[at]
        size = np.where(self.grams[at] == grams, self.gram_ends[at + 1] - first, 0)
        order = np.argsort(size, kind="stable")
        return [self.gram_rows[a:a + k] for a, k in zip(first[order].tolist(), size[order].tolist())]

    def shortlist(self, name: str, share: float, min_shared: int = 1) -> np.ndarray:
        """Rows sharing at least ``min_shared`` of the name's rarest trigrams.

        The rarest ``share`` of the name's trigrams (by how many candidates
        hold them) are looked up in the trigram postings; a close candidate
        shares most trigrams, so it is very likely among the rows returned.
        """
        lists = self._postings(name)
        lists = lists[:max(1, int(np.ceil(len(lists) * share)))]
        counts = np.bincount(np.concatenate(lists), minlength=len(self.names))
        return np.nonzero(counts >= min_shared)[0]

    def _close(self, name: str, cutoff: float) -> tuple[np.ndarray, np.ndarray]:
        """As ``_bounded`` for a cutoff over 0.8, reading only the rows of the name's rarest trigrams.

        Of a candidate's and the name's characters, M each are matched. Every
        other character of the name breaks at most three of its trigrams, every
        other one of the candidate at most two. A score limits how many can be
        broken, so one of any greater number of trigrams is shared.
        """
        ln = len(name)
        lo, hi = cutoff * ln / (2 - cutoff) - _SLACK, (2 - cutoff) * ln / cutoff + _SLACK
        broken = max(ln * (3 - 2.5 * cutoff) + lc * (2 - 2.5 * cutoff) for lc in (lo, hi))
        ends = self.lengths.searchsorted([lo, hi + 1e-6]).astype(np.int32)
        most_broken = int(broken + 1e-6)
        lists = self._postings(name)[:2 * most_broken + 4]
        found = []
        for rows in lists:
            i, j = rows.searchsorted(ends)
            found.append(rows[i:j])
        held = np.bincount(np.concatenate(found) - ends[0], minlength=1)
        rows = np.flatnonzero(held >= max(1, len(lists) - most_broken)) + ends[0]
        total = self.lengths[rows] + ln
        most = np.minimum(np.minimum(self.lengths[rows], ln), self._common_subsequence(name, rows))
        bound = np.where(total > 0, 2.0 * most / np.maximum(total, 1), 1.0)
        good = bound >= cutoff - _SLACK
        return rows[good], bound[good]

    def _bounded(self, name: str, cutoff: float, rows: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Candidates whose bounds reach the cutoff, and the most that each can score."""
        ln = len(name)
        # Length bound: 2 * min(lc, ln) / (lc + ln) >= cutoff bounds lc on both sides.
        if cutoff > 0:
            lo = int(np.floor(cutoff * ln / (2 - cutoff))) if cutoff < 2 else ln
            hi = int(np.ceil((2 - cutoff) * ln / cutoff)) + 1
        else:
            lo, hi = 0, 1 << 30
        start = int(np.searchsorted(self.lengths, lo, side="left"))
        stop = int(np.searchsorted(self.lengths, hi, side="right"))
        shared = self._shared(name, start, stop)
        total = self.lengths[start:stop] + ln
        kept = 2.0 * shared >= (cutoff - _SLACK) * total
        if rows is not None:
            listed = np.zeros(stop - start, dtype=bool)
            listed[rows[(rows >= start) & (rows < stop)] - start] = True
            kept &= listed
        at = np.flatnonzero(kept)
        most = np.minimum(shared[at], self._common_subsequence(name, at + start))
        bound = np.where(total[at] > 0, 2.0 * most / np.maximum(total[at], 1), 1.0)
        good = bound >= cutoff - _SLACK
        return at[good] + start, bound[good]

    def _likely(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that share most trigrams with the name for their length."""
        held = np.bincount(np.concatenate(self._postings(name)), minlength=1)
        rows = np.flatnonzero(held > held.max() // 2)
        share = held[rows] / (self.lengths[rows] + len(name) + 1)
        rows = rows[np.argsort(-share, kind="stable")[:LIKELY]]
        return rows, np.ones(len(rows))

    def _common_subsequence(self, name: str, rows: np.ndarray) -> np.ndarray:
        """Length of each candidate's longest common subsequence with the name; unbounded over 64 characters.

        ``rows`` ascend, and with them the candidates' lengths.
        """
        out = np.full(len(rows), np.iinfo(np.int64).max)
        rows = rows[:self.lengths[rows].searchsorted(64, side="right")]
        places: dict[str, int] = {}
        for i, ch in enumerate(name):
            places[ch] = places.get(ch, 0) | 1 << i
        full = (1 << len(name)) - 1
        if len(name) > 64 or len(rows) <= FEW:
            for i, row in enumerate(rows.tolist()):
                v = full
                for ch in self.names[row]:
                    u = v & places.get(ch, 0)
                    v = ((v + u) | (v - u)) & full
                out[i] = len(name) - v.bit_count()
            return out
        held = np.zeros(len(self.alphabet), np.uint64)
        for ch, bits in places.items():
            at = int(self.alphabet.searchsorted(ord(ch)))
            if at < len(held) and self.alphabet[at] == ord(ch):
                held[at] = bits
        # Each step takes one more character of every candidate that has one.
        v = np.full(len(rows), full, np.uint64)
        at, lengths = self.starts[rows], self.lengths[rows]
        first = lengths.searchsorted(np.arange(int(lengths[-1])), side="right").tolist()
        with np.errstate(over="ignore"):
            for k, i in enumerate(first):
                old = v[i:]
                u = old & held[self.codes[at[i:] + k]]
                v[i:] = (old + u) | (old - u)
        out[:len(rows)] = len(name) - np.bitwise_count(v & np.uint64(full)).astype(np.int64)
        return out

    def _score(self, matcher: SequenceMatcher, row: int) -> float:
        self.scored += 1
        matcher.set_seq1(self.names[row])
        return matcher.ratio()

    def matches(self, name: str, cutoff: float,
                rows: np.ndarray | None = None) -> Iterator[tuple[str, float]]:
        """Every (candidate, score) of at least ``cutoff``; with ``rows``, only among those."""
        matcher = SequenceMatcher(None, "", name)
        for row in self._bounded(name, cutoff, rows)[0].tolist():
            score = self._score(matcher, row)
            if score >= cutoff:
                yield self.names[row], score

    def best(self, name: str, cutoff: float) -> tuple[str, float] | None:
        """The (candidate, score) of highest score, ties to the greatest candidate.

        Those of at least ``NEAR`` are looked for first. If there are none, a few
        that share most trigrams are scored, and only candidates that can reach
        the best of these are looked for. Candidates are scored from the highest
        bound down, until no bound left reaches the best score.
        """
        matcher = SequenceMatcher(None, "", name)
        scores: dict[int, float] = {}

        def top(rows: np.ndarray, bound: np.ndarray) -> float:
            best = cutoff
            for i in np.argsort(-bound, kind="stable").tolist():
                if bound[i] < best - _SLACK:
                    break
                row = int(rows[i])
                if row not in scores:
                    scores[row] = self._score(matcher, row)
                best = max(best, scores[row])
            return best

        if cutoff >= NEAR or top(*self._close(name, NEAR)) < NEAR:
            least = top(*self._likely(name))
            top(*(self._close(name, least) if least > CLOSE else self._bounded(name, least, None)))
        found = max(((score, self.names[row]) for row, score in scores.items() if score >= cutoff), default=None)
        return found and found[::-1]
