"""Connected components, and the groups of businesses that shared reviewers link.

Components are found by alternating two steps on a shrinking edge table: every
node hands its larger neighbours, then its smaller ones, to the least node it
knows.  A chain of n nodes takes about log(n) rounds, and a node of any degree
costs one row per edge.  Each step's edges are written to the shared folder, so
that plans stay short and a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.session import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the least of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = (edges.join(least, "high").where("low > least")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return others.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Per node of the undirected ``edges``: (node, component), named for the component's least node.

    Edges with a null end are ignored.  A node whose only edge leads to itself
    is a component of its own.
    """
    ends = edges.where(F.col(one).isNotNull() & F.col(other).isNotNull())
    pairs = materialize(ends.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
                        .distinct(), "edges")
    current, before = pairs.where("high > low"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = materialize(_link_smaller(materialize(_link_larger(current), "edges")), "edges")
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node")).distinct().join(members, "node", "left_anti")
    return members.union(roots.select("node", F.col("node").alias("component")))


def review_edges(review: DataFrame) -> DataFrame:
    """Distinct (business_id, user_id) pairs with both ids present."""
    return (review.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
            .select("business_id", "user_id").distinct())


def reviewer_business_components(review: DataFrame) -> DataFrame:
    """Per business: its component (least business id in it) and the component's node counts."""
    edges = materialize(review_edges(review), "review-edges")
    # Tying each business to the least business of every reviewer links the same groups.
    least = materialize(edges.groupBy("user_id").agg(F.min("business_id").alias("least")), "least-business")
    linked = connected_components(edges.join(least, "user_id"), "business_id", "least")
    unlinked = (review.where(F.col("business_id").isNotNull()).select(F.col("business_id").alias("node")).distinct()
                .join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))
    labels = materialize(linked.union(unlinked), "business-components")
    businesses = labels.groupBy("component").agg(F.count(F.lit(1)).alias("businesses"))
    users = (least.join(labels, least["least"] == labels["node"])
             .groupBy("component").agg(F.count(F.lit(1)).alias("users")))
    return (labels.join(businesses, "component").join(users, "component", "left")
            .select(F.col("node").alias("business_id"), "component", "businesses",
                    F.coalesce("users", F.lit(0).cast("long")).alias("users")))
