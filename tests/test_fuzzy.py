"""Fuzzy repair: the pruned index and both Spark plans agree with difflib."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import numpy as np
from hypothesis import given, settings, strategies as st

from basketlab.functions.similarity import CandidateIndex, ratio
from basketlab.operators import fuzzy


def brute(name, candidates, cutoff):
    out = []
    for c in set(candidates):
        s = SequenceMatcher(None, c, name).ratio()
        if s >= cutoff:
            out.append((c, s))
    return sorted(out)


words = st.text(alphabet="abcdeAB xyz12", min_size=0, max_size=40)


@settings(max_examples=200, deadline=None)
@given(name=words, candidates=st.lists(words, min_size=0, max_size=30))
def test_index_equals_brute_force(name, candidates):
    idx = CandidateIndex(candidates)
    assert sorted(idx.matches(name, 0.6)) == brute(name, candidates, 0.6)


@settings(max_examples=50, deadline=None)
@given(name=st.text(alphabet="ab", min_size=50, max_size=90),
       candidates=st.lists(st.text(alphabet="ab", min_size=40, max_size=90), max_size=10))
def test_long_names_skip_only_the_word_bound(name, candidates):
    idx = CandidateIndex(candidates)
    assert sorted(idx.matches(name, 0.6)) == brute(name, candidates, 0.6)


@settings(max_examples=200, deadline=None)
@given(name=words, candidates=st.lists(words, min_size=0, max_size=30))
def test_best_first_search_equals_the_top_match(name, candidates):
    want = max(((s, c) for c, s in brute(name, candidates, 0.6)), default=None)
    assert CandidateIndex(candidates).best(name, 0.6) == (want and want[::-1])


def test_best_first_search_scores_few_candidates():
    rng = random.Random(4)
    names = ["".join(rng.choice("abcd ") for _ in range(rng.randrange(8, 30))) for _ in range(3_000)]
    every, best = CandidateIndex(names), CandidateIndex(names)
    for name in names[:40]:
        typo = name[:3] + name[4:]
        matches = list(every.matches(typo, 0.6))
        assert best.best(typo, 0.6) == max(matches, key=lambda m: m[::-1])
    assert best.scored * 5 < every.scored


def test_near_matches_are_found_without_looking_at_all_candidates():
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghijkl", k=rng.randrange(15, 30))) for _ in range(4_000)]
    index, looked_at = CandidateIndex(names), []
    bound = index._common_subsequence
    index._common_subsequence = lambda name, rows: looked_at.append(len(rows)) or bound(name, rows)
    index._bounded = None       # the search that reads the lists of every character
    for name in [n for n in names if len(n) > 24][:50]:
        typo = name[:9] + name[10:]
        assert index.best(typo, 0.6) == (name, ratio(name, typo))
    assert sum(looked_at) < 50 * 10


def test_a_task_passes_on_pairs_in_small_frames(monkeypatch):
    monkeypatch.setattr(fuzzy, "FRAME_ROWS", 3)
    frames = fuzzy._score_frames(["aaaa", None, "aaab"], CandidateIndex(["aaaa", "aaab", "aaac", "zzzz"]),
                                 lambda index, name: index.matches(name, 0.6))
    assert [len(f) for f in frames] == [3, 3]


def test_names_of_200_characters_start_no_block_with_common_ones():
    # The name repeats four characters 50 times each; only "xyz" is rare enough to start a block.
    name = "abcd" * 49 + "xyzd"
    assert len(name) == 200
    candidates = ["q" + "abcd" * 49, "abcd" * 49 + "xyzd", name[:199], "abcd" * 30 + "xyz" + "abcd" * 18]
    found = dict(CandidateIndex(candidates).matches(name, 0.6))
    assert found == dict(brute(name, candidates, 0.6)) and candidates[0] not in found
    assert candidates[0] in dict(CandidateIndex(candidates).matches(name[:199], 0.6))


def test_index_size_follows_the_text():
    # Every name has letters of its own, so a table of names by letters would have a million cells.
    index = CandidateIndex([chr(0x4E00 + i) * 3 for i in range(5_000)])
    assert len(index.rows) == 15_000 and len(index.lists) == 15_000
    assert list(index.matches(chr(0x4E00) * 4, 0.6)) == [(chr(0x4E00) * 3, 6 / 7)]


def test_known_cases():
    assert ratio("Dog Biscuits", "Dog Biscits") == 22 / 23
    assert ratio("tide", "diet") == 0.25 and ratio("diet", "tide") == 0.5
    idx = CandidateIndex(["Cola A", "Cola B", "abcxy", "Bananas", "tide"])
    assert idx.best("Cola X", 0.6) == ("Cola B", 10 / 12)
    assert idx.best("abcde", 0.6) == ("abcxy", 0.6)
    assert idx.best("BANANAS", 0.6) is None
    assert idx.best("diet", 0.6) is None


def test_broadcast_and_grid_plans_agree(spark):
    names = ["Dog Biscits", "Cola X", "abcde", "BANANAS", "diet", "Whole Mlk", None]
    cands = ["Dog Biscuits", "Cola A", "Cola B", "abcxy", "Bananas", "tide", "Whole Milk"]
    n = spark.createDataFrame([(x,) for x in names], "name string").filter("name is not null")
    c = spark.createDataFrame([(x,) for x in cands], "candidate string")
    broadcast = sorted(tuple(r) for r in fuzzy.fuzzy_candidates(n, c).collect())
    grid = sorted(tuple(r) for r in fuzzy.fuzzy_candidates(n, c, broadcast_max_names=0)
                  .collect())
    assert broadcast == grid
    want = sorted((nm, cd, s) for nm in names if nm for cd, s in brute(nm, cands, 0.6))
    assert broadcast == want
    best = {r.name: (r.repaired_name, r.score) for r in fuzzy.best_matches(n, c).collect()}
    assert best == {r.name: (r.repaired_name, r.score) for r in
                    fuzzy.best_matches(n, c, broadcast_max_names=0).collect()}
    assert best["Cola X"] == ("Cola B", 10 / 12)
    assert "BANANAS" not in best and "diet" not in best


def test_plan_candidates_match_difflib_on_small_tables(spark, small_dir):
    from basketlab.plans import ingest

    catalog, unmatched, parts = ingest._fuzzy_parts(spark, small_dir)
    candidates = fuzzy.fuzzy_candidates(*parts)
    names = [r.name for r in fuzzy.unmatched_names(unmatched).collect()]
    cands = [r.candidate for r in fuzzy.candidate_names(catalog).collect()]
    want = sorted((nm, cd, s) for nm in names for cd, s in brute(nm, cands, 0.6))
    assert sorted(tuple(r) for r in candidates.collect()) == want


def test_repairs_search_every_name_once(spark, small_dir, monkeypatch):
    from basketlab.plans import ingest

    given = []
    monkeypatch.setattr(ingest.cat, "enrich_repaired", lambda lines, best, catalog: given.append(best))
    ingest.enrich_repaired(spark, small_dir)
    assert "MapInPandas" not in given[0]._jdf.queryExecution().toString()


def test_shortlist_never_invents_pairs(spark, small_dir):
    from basketlab.plans import ingest

    exact = {(r.name, r.candidate): r.score for r in ingest.fuzzy_candidates(spark, small_dir).collect()}
    approx = ingest.approx_fuzzy_candidates(spark, small_dir).collect()
    assert all(exact.get((r.name, r.candidate)) == r.score for r in approx)
    close = {k for k, s in exact.items() if s >= 0.8}
    found = {(r.name, r.candidate) for r in approx}
    assert len(close & found) >= 0.95 * len(close)


@settings(max_examples=100, deadline=None)
@given(name=words, candidates=st.lists(words, min_size=0, max_size=30))
def test_shortlisted_matches_are_exact(name, candidates):
    idx = CandidateIndex(candidates)
    full = dict(idx.matches(name, 0.6))
    short = dict(idx.matches(name, 0.6, idx.shortlist(name, 0.4, 1)))
    assert all(full[c] == s for c, s in short.items())


def test_common_subsequences_from_the_index_are_exact():
    names = ["", "a", "Salted Caramel", "caramel, salted", "é" * 64, "ab" * 32, "x" * 65]
    index = CandidateIndex(names)
    for name in ["", "camel salt", "abba" * 20, "é", "zzz"]:
        rows = np.arange(len(index))
        got = index._common_subsequence(name, rows).tolist()
        for candidate, length in zip(index.names, got):
            row = [0] * (len(name) + 1)
            for c in candidate:
                row, last = [0], row
                for i, d in enumerate(name):
                    row.append(last[i] + 1 if c == d else max(row[i], last[i + 1]))
            assert length == (row[-1] if len(candidate) <= 64 else np.iinfo(np.int64).max), (candidate, name)
