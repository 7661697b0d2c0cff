"""Vector searches against brute force, with odd vectors among small made-up ones."""

import numpy as np

from ledgerline.llm.exact_search import exact_neighbours
from ledgerline.llm.graph_search import near_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(whole):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 12)) * rng.choice([1, 3], size=(700, 1))
    points[50:80] = points[50]
    points = np.floor(points * 4) if whole else points
    odd = [(9001, None, 0), (9020, [float("nan")] * 12, 0), (9040, [None] + [1.0] * 11, 0), (9060, [float("inf")] * 12, 0), (9080, [], 0), (9100, [9.0], 0), (9120, [9.0] * 13, 0), (None, [9.0] * 12, 0)]
    return [(i, p.astype(np.float32).tolist(), 1) for i, p in enumerate(points)] + odd


def best(rows, k):
    ids = np.array([r[0] for r in rows[:700]])
    points = np.array([r[1] for r in rows[:700]], dtype=np.float32).astype(float)
    out = {}
    for q in ids[ids % 20 == 0]:
        score = points @ points[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        out[int(q)] = [(int(i), score[i]) for i in order]
    return out


def answers(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.vectors.SHARD", 200)
    monkeypatch.setattr("ledgerline.llm.vectors.QUERIES", 10)
    monkeypatch.setattr("ledgerline.llm.vectors.TOGETHER", 4)
    monkeypatch.setattr("ledgerline.llm.vectors.MOST_TASKS", 3)
    rows = vectors(whole=True)
    assert answers(exact_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 15)) == best(rows, 15)


def test_approximate_recall(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.vectors.SHARD", 300)
    rows = vectors(whole=False)
    expected, found = best(rows, 15), answers(near_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 15))
    assert found.keys() == expected.keys()
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in found[q]}) for q in expected)
    assert hits >= 0.95 * 15 * len(expected)
    assert all(np.isclose(s, dict(expected[q]).get(i, s)) for q in found for i, s in found[q])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 0.0], 1)], SCHEMA)
    assert answers(exact_neighbours(few, "vec_id = 0", 5)) == {0: [(1, 1), (2, 0)]}
    assert answers(near_neighbours(few, "vec_id = 0", 5)) == {0: [(1, 1.0)]}
    none = spark.createDataFrame([], SCHEMA)
    assert exact_neighbours(none, "vec_id = 0").collect() == near_neighbours(none, "vec_id = 0").collect() == []
