"""Links between documents and between vectors, against comparisons of all pairs."""

import random

import numpy as np
import pytest

from evlog.llm import similarity
from evlog.llm.graph import components
from evlog.llm.similarity import similar_documents
from evlog.llm.vectors import bucket_keys, linked_vectors


def groups(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_similar_documents(spark, length, percent):
    draw, rows = random.Random(5), []  # made-up near copies of random word lists
    for size in (0, 1, 3, 4, 5, 8, 10, 13, 20, 40, 90, 300):
        for _ in range(4):
            base = [f"w{draw.randrange(900)}" for _ in range(size)]
            for _ in range(6):
                words = list(base)
                for _ in range(draw.choice([0, 0, 1, 1, size // 50])):
                    if words:
                        words[draw.randrange(len(words))] = "new"
                rows.append((len(rows), " ".join(words)))
    rows.append((len(rows), None))
    sets = {}
    for doc, text in rows:
        words = (text or "").split()
        sets[doc] = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), length, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), want[d]) for d in sets}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_linked_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 24))
    vectors = [(i, (centres[i % 30] + draw.normal(size=24) * 0.03).tolist(), i % 30 % 3) for i in range(240)]
    vectors += [(300 + i, vectors[0][1], 0) for i in range(3)]
    odd = [(400, None, 1), (401, [0.0] * 24, 1), (402, [float("nan")] * 24, 1), (403, [None] * 24, 1), (404, vectors[0][1], None), (405, [], 1)]
    x = np.array([v for _, v, _ in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([k for _, _, k in vectors])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    ids = [i for i, _, _ in vectors]
    low = groups(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)))])
    want = {i: (int(near[k].sum()) - 1, low[i]) for k, i in enumerate(ids)} | {i: (0, i) for i, _, _ in odd}
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as n_links", "0 as component_id")
    got = linked_vectors(rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_recall_just_at_the_limit():
    draw = np.random.default_rng(0)
    a, z = draw.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    z -= (z * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    x, y = bucket_keys(a, 5, 2), bucket_keys(b, 5, 2)
    assert (x[..., None] == y[..., None, :]).any(axis=(1, 2, 3)).mean() > 0.95


def test_long_documents_with_a_passage_in_common_are_not_compared(spark, monkeypatch):
    draw = random.Random(8)  # made-up texts: one passage in all of them, and words of their own
    passage = [f"p{draw.randrange(10**6)}" for _ in range(450)]
    texts = [" ".join(passage + [f"w{draw.randrange(10**9)}" for _ in range(2550)]) for _ in range(12)]
    compared, store = [], similarity.stored

    def spy(rows, name):
        kept = store(rows, name)
        if "signatures" in kept.columns:
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(similarity, "stored", spy)
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(12)}
    assert compared == [0]


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_their_first_elements(percent):
    draw = np.random.default_rng(4)
    for size in (6, 9, 30, 200, 700, 3000):
        for _ in range(20):
            pool = np.unique(draw.integers(1, 1 << 63, 2 * size).astype(np.uint64))
            least = similarity.least_common(size, percent)
            a, b = np.sort(draw.permutation(pool)[:size]), None
            b = np.sort(draw.permutation(a)[:least])  # the smallest similar set
            some = np.sort(draw.permutation(pool)[:size // 2])
            frequent = similarity.Frequent(some, draw.integers(1, 5, len(some)).astype(np.int8))
            shared = np.intersect1d(*(similarity.signatures(s, percent, frequent) for s in (a, b)))
            assert len(shared) >= max(similarity.least_with_any(len(s), percent) for s in (a, b))
