"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest

from evlog.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, ranks int, pivot string"


def rows_of(x, first=0):
    return [(first + i, v.tolist(), 1, "x") for i, v in enumerate(np.asarray(x, np.float32))]


def brute(rows, k):
    """The k best per vector whose id is divisible by 20, ties by id."""
    found = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids, x = np.array(sorted(found)), np.array([found[i] for i in sorted(found)])
    out = {}
    for q in ids[ids % 20 == 0].tolist():
        score = np.round(x @ found[q], 9)
        order = np.lexsort([ids, -score])
        out[q] = [(int(ids[i]), score[i]) for i in order if ids[i] != q][:k]
    return out


def searched(spark, rows, k):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(got[r.query_id])
    return got


@pytest.mark.parametrize("lengths", [False, True])
def test_recall_over_nine_in_ten(spark, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "POSTINGS", 700)  # several groups, and files spread over several of them
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 32)) + 2 * draw.normal(size=(30, 32))[draw.integers(0, 30, 3000)]
    rows = rows_of(x / np.linalg.norm(x, axis=1, keepdims=True) * (draw.uniform(0.5, 2, (3000, 1)) if lengths else 1))
    got, want = searched(spark, rows, 20), brute(rows, 20)
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_copies_and_odd_rows(spark):
    """Few vectors are all compared, so results are exact."""
    x = np.random.default_rng(1).integers(-3, 4, (40, 8)) + 0.5
    rows = rows_of(x) + rows_of(np.repeat(x[:1], 300, axis=0), 100) + rows_of(x[:5]) + [
        (500, None, 1, "x"), (520, [], 1, "x"), (540, [0.0] * 8, 1, "x"), (560, [1.0, None] * 4, 1, "x"), (580, [float("nan")] * 8, 1, "x"), (None, [1.0] * 8, 1, "x")]
    assert searched(spark, rows, 5) == brute(rows, 5)


def test_fewer_vectors_than_wanted_and_none(spark):
    rows = rows_of([[1, 0], [1, 1], [2, 0]])
    assert searched(spark, rows, 20) == {0: [(2, 2.0), (1, 1.0)]}
    assert searched(spark, rows[:1], 20) == {}
    assert searched(spark, [], 20) == {}
