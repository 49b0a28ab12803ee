"""Vector searches against brute force over small made-up vectors and a sample table."""

from __future__ import annotations

import numpy as np
import pytest

from farelake.llm import hard_negatives, queries, vector_shares
from farelake.llm.hard_negatives import hard_negatives as mine
from farelake.llm.vantage_trees import near_neighbours
from farelake.llm.vector_search import nearest
from farelake.llm.vector_shares import quantised, sound_vectors

KIND = "vec_id long, embedding array<double>, label int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Clusters, ties, an equal pair, vectors of zeros and unusable ones."""
    draw = np.random.default_rng(4)
    x = np.repeat(draw.normal(size=(40, 8)), 15, 0) + draw.normal(size=(600, 8)) * 0.3
    x *= draw.choice([0.2, 1.0, 3.0], 600)[:, None]
    x[7] = x[450]
    x[30:33] = 0
    labels = [None if i % 97 == 5 else int(k) for i, k in enumerate(draw.integers(0, 4, 600))]
    sound = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [NAN] * 8, 1), (903, [INF] * 8, 1), (None, [1.0] * 8, 1),
           (904, [1.0] * 3, 2), (905, [], 2)]
    return sound, [*sound, *odd, sound[3]]


@pytest.fixture(scope="module")
def many_shares():
    """Small shares and blocks, so that every search spans several."""
    before = vector_shares.SHARE, vector_shares.QUERY_BLOCK, vector_shares.TOGETHER, hard_negatives.BUCKET
    vector_shares.SHARE, vector_shares.QUERY_BLOCK, vector_shares.TOGETHER, hard_negatives.BUCKET = 150, 40, 16, 30
    yield
    vector_shares.SHARE, vector_shares.QUERY_BLOCK, vector_shares.TOGETHER, hard_negatives.BUCKET = before


def best(scores, k):
    return sorted(((-s, i) for i, s in scores), key=lambda p: p)[:k]


def test_exact_search_equals_brute_force(spark, rows, many_shares):
    sound, table = rows
    vectors = quantised(sound_vectors(spark.createDataFrame(table, KIND)), 1024)
    found = nearest(vectors, vectors.where("vec_id % 5 = 0"), 7).collect()
    x = {i: np.floor(np.array(v) * 1024) for i, v, _ in sound}
    for q in range(0, 600, 5):
        got = sorted((r.rank, -r.score, r.vec_id) for r in found if r.query_id == q)
        assert [g[1:] for g in got] == best([(i, int(x[q] @ v)) for i, v in x.items() if i != q], 7)
    assert nearest(vectors.limit(0), vectors).count() == nearest(vectors, vectors.limit(0)).count() == 0


def test_relaxed_search_is_exact_at_factor_one(spark, rows, many_shares):
    sound, table = rows
    vectors = sound_vectors(spark.createDataFrame(table, KIND))
    asked = vectors.where("vec_id % 5 = 0")
    x = {i: np.array(v) for i, v, _ in sound if any(v)}
    truth = {q: best([(i, float(x[q] @ v)) for i, v in x.items() if i != q], 6) for q in x if q % 5 == 0}
    exact = near_neighbours(vectors, asked, 6, factor=1.0).collect()
    assert {r.query_id for r in exact} == set(truth)
    for q, expected in truth.items():
        got = sorted((r.rank, r.vec_id, r.score) for r in exact if r.query_id == q)
        assert [g[2] for g in got] == pytest.approx([-s for s, _ in expected])
        assert [g[1] for g in got] == [i for _, i in expected]
    relaxed = near_neighbours(vectors, asked, 6).collect()
    hits = {(r.query_id, r.vec_id) for r in relaxed} & {(q, i) for q, e in truth.items() for _, i in e}
    assert len(hits) >= 0.9 * sum(map(len, truth.values()))


def test_recall_on_the_sample_table(spark, sf01):
    found = {(r.query_id, r.vec_id) for r in queries.neighbouring_vectors(spark, sf01).collect()}
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").toArrow()
    ids = table.column("vec_id").to_numpy()
    x = np.array(table.column("embedding").to_pylist(), float)
    scores = x[ids % 20 == 0] @ x.T
    scores[ids[ids % 20 == 0][:, None] == ids] = -9
    true = {(q, ids[i]) for q, row in zip(ids[ids % 20 == 0], scores) for i in np.argsort(-row)[:20]}
    assert len(found & true) >= 0.9 * len(true)


def negatives(rows, anchors, n_positives=5, n_negatives=3):
    """Hard negatives by comparing every anchor with every vector."""
    for a, x, label in rows:
        if a not in anchors:
            continue
        scored = [(i, int(x @ y), k) for i, y, k in rows if i != a]
        for less, p in best([(i, s) for i, s, k in scored if k == label], n_positives):
            fits = [(i, s) for i, s, k in scored if k != label and 50 * -less <= 100 * s <= 95 * -less]
            for rank, (score, i) in enumerate(best(fits, n_negatives), 1):
                yield a, p, rank, i, -less, -score


def test_coordinate_ranges_lose_no_vector(rows):
    x = np.array([v for _, v, _ in rows[0]])
    x[:300] /= np.maximum(np.sqrt((x[:300] ** 2).sum(1)), 1e-300)[:, None]
    x[300:] = x[:300] * np.linspace(0.9, 1, 300)[:, None]
    lengths = np.sqrt((x ** 2).sum(1))
    bucket = hard_negatives.Bucket(np.arange(600), np.zeros(600), x, lengths)
    directions, scores = x / np.maximum(lengths, 1e-300)[:, None], x @ x.T
    for percent in (50, 80, 99):
        least = np.percentile(scores, percent, axis=1)
        met, compared = np.zeros((600, 600), bool), 0
        for anchors, columns in bucket.candidates(directions, lengths, least):
            met[np.ix_(anchors, columns)] = True
            compared += len(anchors) * len(columns)
        assert met[scores >= least[:, None] + 1e-9].all()
    assert compared < 0.8 * met.size  # high scores leave few candidates


def test_hard_negatives_equal_brute_force(spark, rows, many_shares):
    sound, table = rows
    vectors = quantised(sound_vectors(spark.createDataFrame(table, KIND), "label"), 256)
    found = {tuple(r) for r in mine(vectors, vectors.where("vec_id % 5 = 0")).collect()}
    whole = [(i, np.floor(np.array(v) * 256), k) for i, v, k in sound if k is not None]
    assert found == set(negatives(whole, set(range(0, 600, 5))))
    assert mine(vectors.limit(0), vectors).count() == mine(vectors, vectors.limit(0)).count() == 0


def test_mined_negatives_of_the_sample_table(spark, sf001):
    found = {tuple(r) for r in queries.mined_negatives(spark, sf001).collect()}
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    whole = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256),
              (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in table]
    assert found == set(negatives(whole, {r.vec_id for r in table if r.vec_id % 50 == 0}))
