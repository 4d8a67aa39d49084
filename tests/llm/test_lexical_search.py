"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import numpy as np

from ratingscope.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [t.translate(lower) for t in TERM.findall(text or "")]


def by_hand(docs, items, most=10):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    rows, size = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, c, n in counted:
            m = 100 - 90 + 90 * n * rows // size
            score = sum(math.floor(1000 * math.log((2 * rows + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_ranking_equals_scoring_everything(spark):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "x y", "A_b", "\U0001F600", "don't", "ÀB c"]
    odds = 1 / np.arange(1, len(words) + 1)

    def text(length):
        return " ".join(draw.choice(words, length, p=odds / odds.sum()))

    docs = [(i, text(int(draw.integers(1, 80)))) for i in range(1500)]
    docs += [(i, docs[7][1]) for i in range(-40, 0)]                    # copies: ties by id
    docs += [(3000, None), (3001, ""), (3002, "?! \n"), (3003, text(30_000)), (3004, "w5")]
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, "unheard of"), (42, docs[7][1]), (43, "W1, w1; w299")]
    rows = spark.createDataFrame(docs + [(None, "w1")], "doc_id long, text string").repartition(6).selectExpr("*", "1 AS size")
    asked = spark.createDataFrame(items + [(None, "w1"), (43, "w1")], "item_id long, text string")
    found = rank_documents(rows, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
