"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, and that encoding is the one
of a shorter prefix plus one token. An automaton with suffix links lists the
vocabulary entries that end at each character; the one that may follow the
last token of the prefix before it is kept. Back-pointers then give the ids,
in time linear in the word, with no merging of pairs.

Two tokens may stand side by side if no merge across their border would have
come first. That needs only the pieces along the border: the right edge of the
first token's merge tree and the left edge of the second's.
"""

from __future__ import annotations

import json
import unicodedata

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from basketlab.llm.vocabularies import add_column, read_vocabulary

_END = "</w>"
_LAST = 0x10000         # added to a word's last character, which has tokens of its own
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
REMEMBERED = 600_000    # words whose encoding a task keeps


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in plain)
    table = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [table[b] for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary; made on the driver, sent to every worker once."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the JSON text of a word-level BPE tokenizer."""
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.names = {i: t for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            whole = ids[a + b]
            self.merges[ids[a], ids[b]] = rank
            self.parts.setdefault(whole, (rank, ids[a], ids[b]))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token.endswith(_END) and len(token) > len(_END):
                token = self._closed(token[:-len(_END)])
            # a token that its own two parts would not merge into is never produced
            if i not in self.parts or self._reachable(i):
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.bytes = byte_characters()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None

    @staticmethod
    def _closed(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _LAST)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens along one edge of a merge tree, each with the rank that swallows it."""
        out, until = [(token, float("inf"))], token
        while until in self.parts:
            rank, *halves = self.parts[until]
            until = halves[side]
            out.append((until, rank))
        return out

    def _beside(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge across the border of two tokens comes first."""
        for x, x_ends in self._edge(a, 1):
            for y, y_ends in self._edge(b, 0):
                rank = self.merges.get((x, y))
                # of equal merges the leftmost comes first
                if rank is not None and rank < before and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def _reachable(self, token: int) -> bool:
        rank, a, b = self.parts[token]
        return self._beside(a, b, before=rank)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, from the last token of each of its prefixes."""
        text = self._closed("".join([self.bytes[b] for b in word.encode()]))
        last: list[int | None] = [None] * (len(text) + 1)
        start = [0] * (len(text) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] is not None:
                continue
            begin = end - length
            if begin:
                pair = (last[begin], token)
                if pair[0] is None:
                    continue
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = self._beside(*pair)
                if not good:
                    continue
            last[end], start[end] = token, begin
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.split is None or "<" not in text:
            return self._encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else self._encode_plain(part) for part in self.split.split(text))

    def _encode_plain(self, text: str) -> bytes:
        # each capital sigma becomes the plain small one, wherever it stands
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = _PIECE.findall(text)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
            if len(self.fits) > 2 * REMEMBERED:
                self.fits.clear()
        for word in set(words).difference(known):
            known[word] = np.array(self.encode_word(word), "<u4").tobytes()
        return b"".join([known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        """The tokens' own text, separated by spaces."""
        return " ".join([self.names[i] for i in np.frombuffer(ids, "<u4").tolist()])


def load_encoder(documents: DataFrame, tokenizer: str) -> Encoder:
    return Encoder(read_vocabulary(documents.sparkSession, tokenizer))


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each text (4 bytes each, little-endian).

    A null text has no ids. A column named ``ids`` is replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(load_encoder(documents, tokenizer))
    return add_column(documents, "text", "ids", "binary",
                      lambda texts: [shipped.value.encode(t) for t in texts])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of the tokens in ``ids``; null ids give an empty one."""
    shipped = encoded.sparkSession.sparkContext.broadcast(load_encoder(encoded, tokenizer))
    return add_column(encoded, "ids", "decoded", "string",
                      lambda rows: [shipped.value.decode(i or b"") for i in rows])
