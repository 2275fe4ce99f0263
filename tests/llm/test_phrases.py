"""Collocations against a plain-Python count of every phrase."""

from __future__ import annotations

import collections
import random
import re

import pytest

from basketlab.llm import phrases


def expected(rows, least, top, longest=5):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(b >= a and len(q) == len(p) + 1 and p in (q[1:], q[:-1]) for q, b in f.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return out


def made_up(rng):
    """Texts in which rare words come in fixed phrases and frequent ones by chance."""
    names = [f"{a}{b}" for a in ("Ost", "NORD", "süd") for b in ("heim", "berg", "au", "tal")]
    for _ in range(400):
        words = []
        while len(words) < 25:
            if rng.random() < 0.15:
                i = rng.randrange(len(names) - 3)
                words += names[i:i + rng.choice([2, 3, 4])]
            words.append(rng.choice(["the", "of", "and", "to"]) + rng.choice(["", "", ".", " \t", "\x0b", "!?"]))
        yield " ".join(words)


@pytest.mark.parametrize("rounds", [(None,), (6, None), (3, 1, None)])
def test_collocations_equal_plain_count(spark, monkeypatch, rounds):
    monkeypatch.setattr(phrases, "ROUNDS", rounds)
    rng = random.Random(8)
    rows = [(t, rng.choice(["en", "en", "fr", None])) for t in made_up(rng)]
    rows += [(None, "en"), ("", "xx"), (" .\t, ", "yy"), ("one", "zz"), ("a a a a a a a a a a a a a a", "aa")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows],
                                 "text string, lang string, n int, phrase string").repartition(5)
    for top in (10, 2_000):
        got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score)
               for r in phrases.collocations(docs, least=5, top=top).collect()}
        assert got == expected(rows, 5, top)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_019
    counts = spark.createDataFrame([("en", "a b", 2, big)], "lang string, phrase string, size int, a long")
    words = spark.createDataFrame([("en", "a", big + 2), ("en", "b", big + 7)], "lang string, phrase string, a long")
    sizes = spark.createDataFrame([("en", 10**13 + 1)], "lang string, n long")
    row = phrases.score_phrases(counts, words, sizes, words.selectExpr("lang", "phrase as word").limit(0)).first()
    assert row.score == 1000 * big * (10**13 + 1) // ((big + 2) * (big + 7))
