"""Hard negatives: rows of another label that an anchor scores nearly as high as one of its own label.

Scores are exact integer inner products.  The same component of many vectors is
packed into one wide integer, a field for each vector, so that a single
multiplication by an anchor's component serves all of them; the sum over the
components then holds every vector's score in its own field.

Anchors are shared with the tasks in blocks of bounded size.  Each task compares
the vectors it reads with a whole block and keeps only the best few for each
anchor, so no vector is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingscope.session import materialize

ANCHORS_AT_ONCE = 20_000    # that are shared with all tasks at a time
PACKED = 4096               # vectors in one wide integer
LARGEST = 2 ** 24           # size of a scaled component up to which every score fits 64 bits


class PackedVectors:
    """The components of some integer vectors, each component of all of them in one wide integer.

    ``reach`` is the greatest sum of component sizes of the vectors that they will be multiplied by.
    """

    def __init__(self, vectors: np.ndarray, reach: int):
        # Fields hold no signs, so every component is raised by the same amount.
        self.raised = int(np.abs(vectors).max(initial=0))
        self.field = np.dtype("<u4" if 2 * self.raised * reach < 2 ** 31 else "<u8")
        self.count = len(vectors)
        self.components = [self._pack(column) for column in (vectors + self.raised).T]
        self.middle = 2 ** (8 * self.field.itemsize - 1)
        self.middles = self._pack(np.full(self.count, self.middle, dtype=np.uint64))

    def _pack(self, numbers: np.ndarray) -> int:
        return int.from_bytes(numbers.astype(self.field).tobytes(), "little")

    def scores(self, vector: list[int]) -> np.ndarray:
        """The inner product of every packed vector with ``vector``.

        A field's sum may be negative; raised to the middle of its range it is not, and so takes nothing
        from the next field.
        """
        total = sum(map(mul, vector, self.components), self.middles)
        fields = np.frombuffer(total.to_bytes(self.field.itemsize * self.count, "little"), dtype=self.field)
        signed = (fields ^ self.field.type(self.middle)).view(f"<i{self.field.itemsize}")
        return signed.astype(np.int64) - self.raised * sum(vector)


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores, ties to the smaller id."""
    if len(scores) > most:
        near = scores >= np.partition(scores, -most)[-most]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _search(vectors: DataFrame, anchors: pd.DataFrame, most: int, same_label: bool) -> DataFrame:
    """(anchor, place, id, score): each task's best rows for every anchor and each of its score ranges.

    A range (least, greatest) is given for every ``place`` of an anchor in the column ``ranges``.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        asked = list(zip(block["id"], block["label"], block["vector"], block["ranges"]))
        reach = max((sum(map(abs, vector)) for _, _, vector, _ in asked), default=0)
        found = [[(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ranges] for *_, ranges in asked]
        for rows in (b.iloc[at:at + PACKED] for b in batches for at in range(0, len(b), PACKED)):
            packed = PackedVectors(np.stack(rows["vector"]), reach)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            for best, (own, label, vector, ranges) in zip(found, asked):
                scores = packed.scores(vector)
                fits = ((labels == label) == same_label) & (ids != own)
                for place, (least, greatest) in enumerate(ranges):
                    held, held_scores = best[place]
                    if len(held) == most:
                        least = max(least, held_scores[-1])
                    near = np.flatnonzero(fits & (scores >= least) & (scores <= greatest))
                    if len(near):
                        best[place] = _best(np.concatenate([held, ids[near]]),
                                            np.concatenate([held_scores, scores[near]]), most)
        rows = [(own, place, i, score) for best, (own, *_) in zip(found, asked)
                for place, held in enumerate(best) for i, score in zip(*held)]
        yield pd.DataFrame(rows, columns=["anchor", "place", "id", "score"])

    return vectors.mapInPandas(run, "anchor long, place int, id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of all tasks' rows for each anchor and place, numbered from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, most: int = 5,
                        margin: int = 80, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For every anchor and positive, the best-scored rows of another label in reach of the positive.

    An anchor is a row for whose ``key`` the function ``is_anchor`` holds.  Components count as ``scale`` times
    their value, rounded down.  An anchor's positives are its ``positives`` best-scored rows of the same label.  A
    row of another label is a hard negative of a positive if it scores no more than it, but at least ``margin``
    percent of it.  Higher scores come first, ties go to the smaller key.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score); fewer than ``most`` rows
    only where there are fewer negatives, none for an anchor without positives.  Rows with a null key, label or
    vector, a null or non-finite component, or another length than most rows take no part.  Rows that share a key
    all count as candidates, but never for the anchor of that key, which is the least of them.
    Components beyond ``LARGEST`` after scaling raise an error, as scores would not fit 64 bits.
    """
    value = F.col(vector)
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), value.alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)

    def scaled(x: Column) -> Column:
        whole = F.floor(scale * x.cast("double"))
        return F.when(F.abs(whole) <= LARGEST, whole).otherwise(
            F.raise_error(F.lit("vector components are too large for exact 64-bit scores")))

    usable = usable.where(F.size("vector") == lengths["size"]).withColumn("vector", F.transform("vector", scaled))
    anchors = materialize(usable.where(is_anchor(F.col("id"))).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                          .select("id", "row.*"), "anchors")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    results = []
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        asked["vector"] = [[int(x) for x in vector] for vector in asked["vector"]]
        asked["ranges"] = [[(-2 ** 63, 2 ** 63 - 1)]] * len(asked)
        own = materialize(_ranked(_search(usable, asked, positives, True), positives), "positives")
        scores = own.groupBy("anchor").agg(F.sort_array(F.collect_set("score"), asc=False).alias("scores")).toPandas()
        asked = asked.merge(scores, left_on="id", right_on="anchor")
        asked["ranges"] = [[(-(-margin * int(s) // 100), int(s)) for s in found] for found in asked["scores"]]
        near = _ranked(_search(usable, asked, most, False), most)
        places = own.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                            (F.dense_rank().over(Window.partitionBy("anchor").orderBy(F.desc("score"))) - 1).alias("place"))
        results.append(near.join(places, ["anchor", "place"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.union, results) if results else rows.sparkSession.createDataFrame([], schema)
