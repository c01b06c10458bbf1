"""Recall against a full comparison, ties, and vectors that cannot be compared."""

import numpy as np

from marketframe.llm.vector_search import search, usable


def test_recall_against_a_full_comparison(spark, sf_medium):
    vectors = usable(spark.read.parquet(f"{sf_medium}/embeddings.parquet"), "vec_id", "embedding")
    rows = vectors.collect()
    ids, matrix = np.array([r.id for r in rows]), np.array([r.vector for r in rows])
    found = {}
    for r in search(vectors, vectors.where("id % 5 = 0"), 20).collect():
        found.setdefault(r.query_id, {})[r.id] = r.score
    hits = 0
    for query, near in found.items():
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:20]]) & set(near))
        assert all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in near.items())
    assert hits >= 0.9 * 20 * len(found) and len(found) == sum(ids % 5 == 0)


def test_ties_go_to_smaller_ids_and_odd_vectors_take_no_part(spark):
    same = [(i, [1.0, 2.0]) for i in range(50)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]), (104, [float("inf"), 1.0]), (105, [1.0]), (None, [1.0, 1.0])]
    vectors = usable(spark.createDataFrame(same + odd, "id long, vector array<double>"), "id", "vector")
    rows = search(vectors, vectors.where("id in (0, 30)"), 3).collect()
    assert sorted((r.query_id, r.rank, r.id) for r in rows) == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (30, 1, 0), (30, 2, 1), (30, 3, 2)]
    assert search(vectors.where("id < 0"), vectors, 3).count() == 0


def test_a_query_far_from_all_others_still_finds_its_nearest(spark):
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=64) * 0.1 + 1).tolist()) for i in range(1000)] + [(2000, [-1.0] * 64)]
    vectors = usable(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector")
    found = search(vectors, vectors.where("id % 100 = 0"), 20)
    assert found.count() == 11 * 20 and found.select("id", "score").distinct().count() > 0
    scores = {i: -sum(v) for i, v in rows[:-1]}
    assert [r.id for r in found.where("query_id = 2000").orderBy("rank").collect()] == sorted(scores, key=lambda i: -scores[i])[:20]
