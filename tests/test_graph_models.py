"""Graph components against union-find; rating models against a mean-rating baseline."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratingscope.operators import graph
from ratingscope.sources.tables import Tables


def union_find_components(pairs, businesses):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b in businesses:
        find(("b", b))
    for b, u in pairs:
        ra, rb = find(("b", b)), find(("u", u))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        bs = sorted(n[1] for n in members if n[0] == "b")
        us = [n for n in members if n[0] == "u"]
        for b in bs:
            out[b] = (bs[0], len(bs), len(us))
    return out


def test_components_match_union_find(spark, data_root):
    review = Tables(spark, f"{data_root}/odd").review
    got = {r.business_id: (r.component, r.businesses, r.users)
           for r in graph.reviewer_business_components(review).collect()}
    pairs = [(r.business_id, r.user_id) for r in review.where("business_id IS NOT NULL AND user_id IS NOT NULL")
             .select("business_id", "user_id").distinct().collect()]
    businesses = [r.business_id for r in review.where("business_id IS NOT NULL").select("business_id").distinct().collect()]
    assert got == union_find_components(pairs, businesses)


def test_components_of_a_long_chain(spark):
    """Ids far apart along a chain still meet, in few rounds."""
    nodes = [(i * 7919) % 2003 for i in range(2003)]
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    found = graph.connected_components(edges, "a", "b").collect()
    assert len(found) == 2003 and {r.component for r in found} == {0}


def test_components_of_a_chain(spark):
    # Made-up reviews forming a chain b3-u1-b2-u2-b1, a lone business and a pair.
    review = spark.createDataFrame(
        [("r1", "b3", "u1"), ("r2", "b2", "u1"), ("r3", "b2", "u2"), ("r4", "b1", "u2"), ("r5", "b9", None),
         ("r6", "b8", "u7"), ("r7", None, "u7")],
        "review_id string, business_id string, user_id string").withColumn("stars", F.lit(4.0)).withColumn("date", F.lit(None).cast("string"))
    got = {r.business_id: (r.component, r.businesses, r.users)
           for r in graph.reviewer_business_components(review).collect()}
    assert got == {"b1": ("b1", 3, 2), "b2": ("b1", 3, 2), "b3": ("b1", 3, 2), "b8": ("b8", 1, 1),
                   "b9": ("b9", 1, 0)}


def rmse(df, col="prediction"):
    return math.sqrt(df.agg(F.avg((F.col("stars") - F.col(col)) ** 2)).first()[0])


def made_up_tastes(spark):
    """Made-up ratings: even reviewers love even businesses and dislike odd ones, odd reviewers the reverse."""
    rows = [(f"r{u}-{b}", f"b{b:02}", f"u{u:02}", 5.0 if (u + b) % 2 == 0 else 1.0, "2014-01-01")
            for u in range(40) for b in range(30) if (u * 7 + b * 3) % 5]
    review = spark.createDataFrame(rows, "review_id string, business_id string, user_id string, stars double, date string")
    users = review.select("user_id").distinct()
    business = spark.createDataFrame([(f"b{b:02}", "AZ", ["Food"]) for b in range(30)] + [("b00", None, None), (None, "AZ", ["Food"])],
                                     "business_id string, state string, categories array<string>")
    return business, review, users
