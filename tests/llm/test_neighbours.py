"""Nearest neighbours against all inner products."""

import numpy as np

from ratingscope.llm.neighbours import nearest_neighbours


def test_neighbours_recall_and_scores(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32) * draw.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).toPandas()
    scores = vectors.astype(np.float64) @ vectors.T.astype(np.float64)
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    assert set(found["query_id"]) == set(range(0, 1500, 20))
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21))
        np.testing.assert_allclose(part["score"], scores[query, part["vec_id"]])
        exact = np.lexsort((np.arange(1500), -scores[query]))[:20]
        hits += len(set(exact) & set(part["vec_id"]))
    assert hits / (20 * 75) > 0.9
    # Sixty equal vectors: the nearest of one are the others, smallest ids first.
    same = found[(found["query_id"] == 120) & np.isclose(found["score"], found["score"].max())]
    if len(same):
        assert same.sort_values("rank")["vec_id"].is_monotonic_increasing


def test_every_query_finds_enough(spark):
    draw = np.random.default_rng(3)
    few = draw.normal(size=(15, 16))
    few[1:] -= 4 * few[0]           # all others lie far from the query
    many = draw.normal(size=(400, 16))
    many[7] *= 1000                 # one is far longer than the rest
    for vectors, queries, others in ((few, 1, 14), (many, 20, 20)):
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
        found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas()
        assert found.groupby("query_id").size().tolist() == [others] * queries


def test_neighbours_of_nothing(spark):
    empty = spark.createDataFrame([(0, None)], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty).collect() == []
