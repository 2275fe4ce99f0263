"""Byte-level byte-pair encoding in padded matrices, and decoding.

A pattern splits each text into pieces. Pieces not seen before are sorted by
length into matrices with one row of tokens per piece, padded at the end. In
each round every row merges its leftmost pair of lowest rank, looked up in a
hash table of pairs, and closes the gap; rows without a pair left are done.

A piece of any length stays linear: it is cut into windows that are encoded
as rows of their own. Tokens are right exactly if each two neighbours are the
encoding of their joint bytes, so only the tokens around a cut that fail this
test are encoded again.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame

from basketlab.llm.vocabularies import add_column, read_vocabulary

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WINDOW = 128            # bytes of a long piece that are encoded as one row
CELLS = 1 << 20         # of a matrix, at most
REMEMBERED = 64 << 20   # bytes of pieces and ids that a task keeps
_NONE = np.iinfo(np.int32).max


class Pairs:
    """Hash table from two neighbouring tokens to the token they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        merged = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        keys, values = np.array(merged, np.int64).reshape(-1, 2).T
        self.bits = max(4, int(4 * len(keys) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]      # of several for one slot the last stays
            left = self.keys[slot] != keys
            self.values[slot[~left]] = values[~left]
            keys, values, slot = keys[left], values[left], self._next(slot[left])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & (len(self.keys) - 1)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; a high number where it doesn't merge."""
        keys = a.astype(np.int64) << 32 | b
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = self._next(slot[open_])
            held = self.keys[slot[open_]]
            hit = open_[held == keys[open_]]
            found[hit] = self.values[slot[hit]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        return found


class ByteEncoder:
    """Encodes and decodes with one vocabulary; made once and sent to every worker."""

    def __init__(self, vocabulary: str, pattern: str = PATTERN):
        """``vocabulary`` has a token in base64 and its rank on each line; all single bytes are tokens."""
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = Pairs(self.ranks)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.fits: dict[tuple[int, int], bool] = {}

    def _merge(self, rows: Sequence[bytes], width: int) -> list[np.ndarray]:
        """Tokens of byte strings of at most ``width`` bytes, all in one matrix."""
        size = np.array([len(r) for r in rows])
        ids = np.full((len(rows), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < size[:, None]] = self.single[np.frombuffer(b"".join(rows), np.uint8)]
        rank = np.full((len(rows), width), _NONE, np.int32)
        row, at = np.nonzero(ids[:, 1:] >= 0)
        rank[row, at] = self.pairs.ranks(ids[row, at], ids[row, at + 1])
        out: list[np.ndarray] = [None] * len(rows)
        origin, column = np.arange(len(rows)), np.arange(width + 1)
        while len(ids):
            here = np.arange(len(ids))
            at = rank.argmin(axis=1)
            merged = rank[here, at]
            done = merged == _NONE
            if done.any():
                for i in np.flatnonzero(done).tolist():
                    out[origin[i]] = ids[i, :size[i]].copy()
                ids, rank, size, origin = ids[~done], rank[~done], size[~done], origin[~done]
                if not len(ids):
                    break
                here, at, merged = here[:len(ids)], at[~done], merged[~done]
                most = size.max()
                ids, rank, column = ids[:, :most + 1], rank[:, :most], column[:most + 1]
            # the token after the merged one goes, and all behind it move up
            closed = np.minimum(column + (column > at[:, None]), len(column) - 1)
            ids = np.take_along_axis(ids, closed, axis=1)
            rank = np.take_along_axis(rank, np.minimum(closed[:, :-1], rank.shape[1] - 1), axis=1)
            ids[here, at] = merged
            size -= 1
            ids[here, size] = -1
            rank[here, size - 1] = _NONE
            for left in (at - 1, at):
                row = np.flatnonzero((left >= 0) & (left + 1 < size))
                left = left[row]
                rank[row, left] = self.pairs.ranks(ids[row, left], ids[row, left + 1])
        return out

    def _rows(self, rows: Sequence[bytes]) -> list[np.ndarray]:
        """Tokens of each byte string, by matrices of similar length."""
        out: list[np.ndarray] = [None] * len(rows)
        lengths = np.array([len(r) for r in rows], np.int64)
        buckets = np.ceil(np.log2(np.maximum(lengths, 4))).astype(int)
        for bucket in np.unique(buckets).tolist():
            member, width = np.flatnonzero(buckets == bucket), 1 << bucket
            step = max(1, CELLS // width)
            for start in range(0, len(member), step):
                part = member[start:start + step].tolist()
                for i, ids in zip(part, self._merge([rows[i] for i in part], width)):
                    out[i] = ids
        return out

    def _fitting(self, pairs: Sequence[tuple[int, int]]) -> list[bool]:
        """Whether two tokens side by side are the encoding of their joint bytes."""
        new = [p for p in set(pairs) if p not in self.fits]
        for pair, ids in zip(new, self._rows([self.tokens[a] + self.tokens[b] for a, b in new])):
            self.fits[pair] = tuple(ids.tolist()) == pair
        return [self.fits[p] for p in pairs]

    def _bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _join(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The encoding of each two neighbouring parts, from their own encodings."""
        out: list[np.ndarray] = [None] * len(parts)
        waiting, near = list(range(len(parts))), 0
        while waiting:
            # the ``near`` tokens on each side of the cut are encoded again
            ends = [(a[:max(0, len(a) - near)], b[near:]) for a, b in (parts[i] for i in waiting)]
            middle = self._rows([self._bytes(a[len(x):]) + self._bytes(b[:len(b) - len(y)])
                                 for (a, b), (x, y) in zip((parts[i] for i in waiting), ends)])
            whole = [[p for p in (x, m, y) if len(p)] for (x, y), m in zip(ends, middle)]
            seams = [[(int(p[-1]), int(q[0])) for p, q in zip(w, w[1:])] for w in whole]
            good = iter(self._fitting([s for seam in seams for s in seam]))
            left = []
            for i, w, seam in zip(waiting, whole, seams):
                if all([next(good) for _ in seam]):
                    out[i] = np.concatenate(w)
                else:
                    left.append(i)
            waiting, near = left, max(1, 2 * near)
        return out

    def encode_pieces(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """Ids of each piece of any length; a piece that is a token is that token."""
        whole = [self.ranks.get(p) for p in pieces]
        rest = [i for i, rank in enumerate(whole) if rank is None]
        cuts = [range(0, len(pieces[i]), WINDOW) for i in rest]
        rows = iter(self._rows([pieces[i][c:c + WINDOW] for i, cut in zip(rest, cuts) for c in cut]))
        parts = [[next(rows) for _ in cut] for cut in cuts]
        while any(len(p) > 1 for p in parts):
            joined = iter(self._join([(p[k], p[k + 1]) for p in parts for k in range(0, len(p) - 1, 2)]))
            parts = [[next(joined) if k + 1 < len(p) else p[k] for k in range(0, len(p), 2)] for p in parts]
        out = [np.array([rank], np.int32) if rank is not None else None for rank in whole]
        for i, part in zip(rest, parts):
            out[i] = part[0]
        return out

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.pattern.findall(t) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.known.clear()
            self.fits.clear()
            self.held = 0
        new = list({piece for pieces in split for piece in pieces}.difference(self.known))
        for piece, ids in zip(new, self.encode_pieces([p.encode() for p in new])):
            self.known[piece] = ids.astype("<u4").tobytes()
            self.held += 2 * len(piece) + 4 * len(ids) + 150
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the tokens, joined."""
        return self._bytes(np.frombuffer(ids, "<u4"))


def load_encoder(table: DataFrame, tokenizer: str, pattern: str = PATTERN) -> ByteEncoder:
    return ByteEncoder(read_vocabulary(table.sparkSession, tokenizer), pattern)


def encode(documents: DataFrame, tokenizer: str, pattern: str = PATTERN) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each text (4 bytes each, little-endian).

    ``tokenizer`` is the path of a file of ranks, ``pattern`` the expression that
    splits texts. There are no special tokens: their names are ordinary text. A
    null or empty text has no ids. A column named ``ids`` is replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(load_encoder(documents, tokenizer, pattern))
    return add_column(documents, "text", "ids", "binary", lambda texts: shipped.value.encode(texts))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of the tokens in ``ids``; null ids give none."""
    shipped = encoded.sparkSession.sparkContext.broadcast(load_encoder(encoded, tokenizer))
    return add_column(encoded, "ids", "decoded", "binary",
                      lambda rows: [shipped.value.decode(i or b"") for i in rows])
