"""Vector search against brute force, classifiers by held-out accuracy, and the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from basketlab.llm import nearest as nearest_module
from basketlab.llm import quality, toxicity
from basketlab.llm.embedding_dedup import near_duplicates
from basketlab.llm.nearest import nearest

ODD = [(-1, None), (-2, [0.0] * 8), (-3, [float("nan")] * 8), (-4, [None] * 8), (-5, [float("inf")] + [0.0] * 7),
       (None, [1.0] * 8)]


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], 1)
                                  for i, v in rows], "vec_id long, embedding array<float>, cell int")


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("basketlab.llm.embedding_dedup.CELL_ROWS", 100)
    monkeypatch.setattr("basketlab.llm.embedding_dedup.BLOCK", 60)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 8))
    x = np.concatenate([base, np.repeat(base[:1], 150, 0), base[10:30], rng.normal(size=(200, 8))])
    x = (x + 0.08 * rng.normal(size=x.shape)).astype(np.float32)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_duplicates(vectors(spark, [*enumerate(x), *ODD])).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    while True:
        best = np.array([min(label[i], label[linked[i]].min(initial=len(x))) for i in range(len(x))])
        if (best == label).all():
            break
        label = best
    for i in range(len(x)):
        assert got[i] == (linked[i].sum(), label[i], label[i] == i)
    assert all(got[i] == (0, i, True) for i in range(-5, 0)) and got[None] == (0, None, False)


def test_no_link_is_lost_on_wide_vectors_of_low_rank(spark, monkeypatch):
    monkeypatch.setattr("basketlab.llm.embedding_dedup.CELL_ROWS", 60)
    rng = np.random.default_rng(2)
    inner = rng.normal(size=(700, 30))
    inner[350:] = inner[:350] + 0.4 * rng.normal(size=(350, 30))
    x = (inner @ rng.normal(size=(30, 768))).astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert linked.sum() > 300
    got = {r.vec_id: r.n_links for r in near_duplicates(vectors(spark, [*enumerate(x)])).collect()}
    assert got == dict(enumerate(linked.tolist()))


def test_long_unbroken_words_are_scored():
    # an insult made up for the test
    rng = random.Random(1)
    model = toxicity.fit(texts(rng, 300) + texts(rng, 80, ["zwuffel"]), np.array([0] * 300 + [1] * 80))
    long = "".join(rng.choice("bcdfghjkmnpqrsty0123456789") for _ in range(1_000_000))
    scores = model.score(pa.array([long, "zwuffel" + long, "a nice day"]))
    assert (scores[[0, 2]] < 0.5).all() and scores[1] >= 0.5


def test_clashing_score_columns_stay(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words", 2.0, 3.0)], "doc_id long, text string, Quality double, toxicity double")
    labels = spark.createDataFrame([(9, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.good_documents(docs, labels).collect() == docs.collect()
    assert toxicity.civil_documents(docs, labels).collect() == docs.collect()


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3_000, 8)).astype(np.float32)
    x[5] = x[45]
    rows = nearest(vectors(spark, [*enumerate(x), *ODD])).collect()
    found, scores = {}, x.astype(float) @ x.astype(float).T
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 and r.query_id != r.vec_id
    assert set(found) == set(range(0, 3_000, 20)) and all(sorted(f) == list(range(1, 21)) for f in found.values())
    hits = 0
    for q, f in found.items():
        scores[q, q] = -np.inf
        hits += len(set(f.values()) & set(np.argsort(-scores[q], kind="stable")[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)
    few = nearest(vectors(spark, [(0, [1.0, 0]), (1, [1.0, 1]), (2, [1.0, 1]), (3, [-1.0, 0])])).collect()
    assert [(r.rank, r.vec_id) for r in few] == [(1, 1), (2, 2), (3, 3)]
    assert nearest(vectors(spark, ODD[:5])).count() == 0


def test_few_vectors_are_ranked_exactly(monkeypatch):
    monkeypatch.setattr(nearest_module, "LEAST", 0)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(6_000, 32)) @ np.diag(np.linspace(0.2, 1.5, 32))
    queries = np.arange(0, 6_000, 60)
    q, found, _ = nearest_module.search(x[queries], queries, x, np.arange(6_000), np.linalg.norm(x, axis=1).max(), 20)
    exact = x[queries] @ x.T
    exact[np.arange(100), queries] = -np.inf
    best = np.argsort(-exact, axis=1)[:, :20]
    hits = sum(len(np.intersect1d(found[q == i], b)) for i, b in zip(queries, best))
    assert hits >= 0.9 * 20 * 100 and nearest_module.RANKED <= 0.1


def texts(rng, n, also=()):
    letters = random.Random(9)
    words = ["".join(letters.choice("aeiou") + letters.choice("bdklmnrst") for _ in range(letters.randrange(1, 4)))
             for _ in range(400)]
    return [" ".join([rng.choice(words) for _ in range(40)] + [rng.choice(also) for _ in range(2 if also else 0)])
            for _ in range(n)]


def test_quality_is_learned_from_form():
    rng = random.Random(1)
    good, bad = texts(rng, 300), [" ".join(w + " " + w for w in t.split()) for t in texts(rng, 100)]
    model = quality.fit(pa.array(good[:200] + bad[:60]), np.array([1] * 200 + [0] * 60))
    scores = model.score(pa.array(good[200:] + bad[60:] + ["", None]))
    assert (scores[:100] >= 0.3).mean() > 0.95 and (scores[100:140] < 0.3).mean() > 0.95
    assert np.isfinite(scores).all() and scores[-1] == scores[-2]


def test_toxicity_tolerates_gaps_and_endings():
    # insults made up for the test
    rng = random.Random(1)
    clean, toxic = texts(rng, 400), texts(rng, 120, ["zwuffel", "qivvotard", "gruxling"])
    model = toxicity.fit(clean[:300] + toxic[:80], np.array([0] * 300 + [1] * 80))
    scores = model.score(pa.array(clean[300:] + toxic[80:]))
    assert (scores[:100] < 0.5).mean() > 0.95 and (scores[100:] >= 0.5).mean() > 0.95
    hidden = model.score(pa.array(["you z w u f f e l", "what a zwu-ffel", "zwuffelest", "a nice day", "", None]))
    assert (hidden[:3] >= 0.5).all() and (hidden[3:] < 0.5).all()
    for between in [*".-*_/,+~1x", "..", "\u0336"]:
        spread = model.score(pa.array([f"you {between.join(w)} there" for w in ("zwuffel", "gruxling", "qivvotard")]))
        assert (spread >= 0.5).all(), between
    assert (model.score(pa.array(["you z.w-u*f_f/e1l", "you zawbucfdfeefl"])) >= 0.5).all()
    assert (model.score(pa.array(["a n.i.c.e-d.a.y", "see www.example.org/a-b_c", "1.2.3.4.5.6.7"])) < 0.5).all()


def test_models_learn_from_enough_rows(spark, monkeypatch):
    docs = spark.range(5_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic", "doc_id % 2 as quality")
    monkeypatch.setattr(toxicity, "fit_on_worker", lambda sample, *_: sample.groupBy("y").count().collect())
    monkeypatch.setattr(quality, "fit_on_worker", lambda sample, *_: sample.groupBy("y").count().collect())
    assert sorted(map(tuple, toxicity.fit_labelled(docs, labels))) == [(0, 1_500), (1, 1_500)]
    assert all(1_900 < n <= 2_000 for _, n in quality.fit_labelled(docs, labels, "quality"))


def test_pipeline_keeps_columns_and_packs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_scores_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (None, "some words", 2.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None, None), (9, 1, 0)], "doc_id long, quality int, toxic int")
    for scores in (quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels)):
        rows = scores.collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert quality.good_documents(docs, labels).collect() == docs.collect()
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
