"""Hard negatives against plain sorting of all inner products."""

import numpy as np
import pytest

from ratingscope.llm.hard_negatives import PackedVectors, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>"


def by_hand(rows, every, positives=5, most=5):
    """All results, from a full sort for every anchor."""
    used = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    out = set()
    for anchor, label, vector in used:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in used if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -80 * best <= -100 * s[0] <= -100 * best][:most]
            out |= {(anchor, positive, rank, i, -best, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def test_packed_scores_are_exact():
    draw = np.random.default_rng(1)
    for size in (3, 300, 2 ** 24):
        vectors = draw.integers(-size, size + 1, (70, 40))
        packed = PackedVectors(vectors, 40 * size)
        for vector in (vectors[0], -vectors[0], np.full(40, -size), np.full(40, size)):
            np.testing.assert_array_equal(packed.scores(vector.tolist()), vectors @ vector)


def test_negatives_equal_a_full_sort(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(900, 8)) + 0.5
    vectors[100:300] = vectors[100]         # many ties
    vectors[400] = 0
    rows = [(i - 100, int(draw.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None, [1.0] * 8), (2050, 1, None), (2100, 1, [float("nan")] * 8), (2150, 1, [None] * 8),
           (2200, 1, [1.0]), (None, 1, [1.0] * 8), (2250, 77, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5).selectExpr("*", "label AS rank", "1 AS anchor")
    found = mine_hard_negatives(table, lambda key: key % 50 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == by_hand(rows + [(2250, 77, [1.0] * 8)], 50)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one_label = spark.createDataFrame([(i, 1, [1.0, 2.0]) for i in range(5)], SCHEMA)
    lone = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], SCHEMA)
    for rows in (empty, one_label, lone):
        assert mine_hard_negatives(rows, lambda key: key % 1 == 0).collect() == []


def test_oversized_components_are_refused(spark):
    rows = spark.createDataFrame([(i, i % 2, [1e9, 1.0]) for i in range(4)], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        mine_hard_negatives(rows, lambda key: key % 1 == 0).collect()
