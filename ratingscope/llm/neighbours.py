"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on random Gaussian directions and cut into intervals; the
intervals hit in one table name a bucket.  A query visits its own bucket and
then those where a near vector most likely fell just beyond an interval's edge,
and goes on as long as too few vectors were in them.  All vectors found in any table are ranked by their exact inner product.

Inner products are turned into distances first: with one more component that
evens out the norms, the nearest vector is the one with the largest product.
Vectors are hashed in bands of similar norms, so that a few long ones do not
press all others into one bucket; a query visits every band.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingscope.session import materialize

BUCKET_PART = 4096          # vectors of a bucket that one group holds at most
PENDING = 400_000           # candidates that a task gathers before it drops the worse ones
KEY_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                        0xA0761D6478BD642F], dtype=np.uint64)
DIRECTIONS = len(KEY_FACTORS) - 1       # of each table; a cell is the band and an interval for each direction


@dataclass(frozen=True)
class HashTables:
    """Random projections: ``tables`` tables of four directions, cut into intervals of ``width``."""

    size: int
    longest: float
    tables: int = 4
    probes: int = 60
    width: float = 1.2

    def bands(self, vectors: np.ndarray) -> np.ndarray:
        """How often the norm of each vector, doubled, still fits the longest."""
        norms = np.linalg.norm(vectors, axis=1)
        return np.maximum(np.floor(np.log2(self.longest / norms)), 0)

    def project(self, vectors: np.ndarray, table: int, is_query: bool) -> np.ndarray:
        random = np.random.default_rng(table)
        directions = random.normal(size=(self.size + 1, DIRECTIONS))
        shifts = random.uniform(size=DIRECTIONS)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        longest = norms if is_query else self.longest * 2.0 ** -self.bands(vectors)[:, None]
        rest = np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0))
        return np.hstack([vectors / longest, rest]) @ directions / self.width + shifts


def bucket_keys(cells: np.ndarray) -> np.ndarray:
    """One number for each row of interval numbers."""
    return (cells.astype(np.int64).view(np.uint64) * KEY_FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64)


def probe_cells(place: np.ndarray, probes: int) -> np.ndarray:
    """The cells to visit for one projected query: its own, then neighbours by rising squared distance."""
    own = np.floor(place)
    below = place - own
    steps = sorted([(d * d, k, -1) for k, d in enumerate(below)] + [((1 - d) ** 2, k, 1) for k, d in enumerate(below)])
    order, found = count(), [own]
    # Sets of steps in order of total cost: each set grows by the next step, or moves its last one on.
    waiting = [(steps[0][0], next(order), (0,))]
    while waiting and len(found) < probes:
        cost, _, chosen = heapq.heappop(waiting)
        if len({steps[i][1] for i in chosen}) == len(chosen):
            cell = own.copy()
            for i in chosen:
                cell[steps[i][1]] += steps[i][2]
            found.append(cell)
        following = chosen[-1] + 1
        if following < len(steps):
            heapq.heappush(waiting, (cost + steps[following][0], next(order), (*chosen, following)))
            heapq.heappush(waiting, (cost + steps[following][0] - steps[chosen[-1]][0], next(order),
                                     (*chosen[:-1], following)))
    return np.array(found)


class Occupied:
    """The cells of one table and band that hold vectors, and how many."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.band, self.cells, self.counts, self.keys = cells[0, 0], cells[:, 1:], counts, bucket_keys(cells)
        self.held = dict(zip(self.keys.tolist(), counts.tolist()))

    def visit(self, place: np.ndarray, probes: int, least: int) -> list[int]:
        """The buckets for one projected query: those among the first ``probes`` cells, and as many of the
        following as it takes to meet ``least`` vectors, or all.
        """
        near = probe_cells(place, probes)
        keys = [k for k in bucket_keys(np.hstack([np.full((len(near), 1), self.band), near])).tolist() if k in self.held]
        if sum(self.held[k] for k in keys) < least:
            beyond = np.maximum(np.maximum(self.cells - place, place - self.cells - 1), 0)
            order = np.argsort((beyond ** 2).sum(axis=1), kind="stable")
            enough = np.searchsorted(np.cumsum(self.counts[order]), least) + 1
            keys = list({*keys, *self.keys[order[:enough]].tolist()})
        return keys


def _place_vectors(vectors: DataFrame, tables: HashTables) -> DataFrame:
    """(id, vector, table, bucket, cell): where each vector lies in each table."""
    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            values = np.stack(rows["vector"]).astype(np.float64)
            for table in range(tables.tables):
                cells = np.hstack([tables.bands(values)[:, None], np.floor(tables.project(values, table, False))])
                yield rows.assign(table=table, bucket=bucket_keys(cells), cell=list(cells.astype(np.int64)))

    return vectors.mapInPandas(place, "id long, vector array<float>, table int, bucket long, cell array<long>")


def _place_queries(vectors: DataFrame, tables: HashTables, buckets: pd.DataFrame, least: int) -> DataFrame:
    """(id, vector, table, bucket): all ``buckets`` that each query visits."""
    occupied: list[list[Occupied]] = [[] for _ in range(tables.tables)]
    for (table, _), group in buckets.groupby(["table", buckets["cell"].str[0]]):
        occupied[table].append(Occupied(np.stack(group["cell"]).astype(np.float64), group["rows"].to_numpy()))
    shared = vectors.sparkSession.sparkContext.broadcast(occupied)

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            values = np.stack(rows["vector"]).astype(np.float64)
            for table, bands in enumerate(shared.value):
                visited = [[key for band in bands for key in band.visit(p, tables.probes, least)]
                           for p in tables.project(values, table, True)]
                found = rows.loc[rows.index.repeat([len(keys) for keys in visited])]
                yield found.assign(table=table, bucket=np.concatenate(visited).astype(np.int64))

    return vectors.mapInPandas(place, "id long, vector array<float>, table int, bucket long")


def _best(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """Each query's ``most`` best candidates, each once."""
    ordered = found.sort_values(["score", "id"], ascending=[False, True]).drop_duplicates(["query", "id"])
    return ordered[ordered.groupby("query").cumcount() < most]


def _rank_buckets(most: int):
    """Score the queries that visit a bucket with its vectors; rows come sorted, vectors before queries."""
    def rank(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids, vectors = None, [], []
        pending: list[pd.DataFrame] = []
        size = 0
        for rows in batches:
            for key, group in rows.groupby(["table", "bucket", "part"], sort=False):
                if key != current:
                    current, ids, vectors = key, [], []
                is_query = group["is_query"].to_numpy()
                if not is_query.all():
                    ids.append(group["id"].to_numpy()[~is_query])
                    vectors.append(np.stack(group["vector"][~is_query]).astype(np.float64))
                if not is_query.any() or not ids:
                    continue
                held, queries = np.concatenate(ids), group["id"].to_numpy()[is_query]
                scores = np.stack(group["vector"][is_query]).astype(np.float64) @ np.concatenate(vectors).T
                if len(held) > most:
                    top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                else:
                    top = np.broadcast_to(np.arange(len(held)), scores.shape)
                pending.append(pd.DataFrame({"query": np.repeat(queries, top.shape[1]), "id": held[top].ravel(),
                                             "score": np.take_along_axis(scores, top, axis=1).ravel()}))
                size += top.size
                if size > PENDING:
                    pending = [_best(pd.concat(pending), most)]
                    size = len(pending[0])
                    if size > PENDING // 2:
                        yield pending.pop()
                        size = 0
        if pending:
            yield _best(pd.concat(pending), most)

    return rank


def nearest_neighbours(vectors: DataFrame, most: int = 20, every: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """For each row whose ``key`` is divisible by ``every``, the ``most`` other rows with the largest inner product.

    Returns (query_id, rank, vec_id, score), ties going to the smaller id; fewer rows only where
    there are fewer other vectors.  Vectors that are null, zero, hold null or non-finite components or have another
    length than most rows take no part.  The search is approximate; every score is exact.
    """
    value = F.col(vector)
    usable = vectors.select(F.col(key).alias("id"), value.cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(value, lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square"))
    common = lengths.orderBy(F.desc("rows"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == common["size"])
    tables = HashTables(common["size"], common["square"] ** 0.5)

    # Equal vectors are searched for once.  Of any number of them only the smallest
    # ids can be among a query's nearest: as many as asked for, and the query itself.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = materialize(usable.withColumn("at", smallest).where(F.col("at") <= most + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                           .withColumn("id", F.col("ids")[0]), "distinct-vectors")
    asked = materialize(usable.where(F.col("id") % every == 0).withColumnRenamed("id", "query_id")
                        .join(distinct, "vector").select("query_id", "id"), "queries")

    points = materialize(_place_vectors(distinct.select("id", "vector"), tables), "points")
    # A unit vector's projections span a few intervals, so the buckets do not grow with the vectors.
    buckets = materialize(points.groupBy("table", "bucket").agg(F.first("cell").alias("cell"), F.count(F.lit(1)).alias("rows")),
                          "buckets")
    probes = _place_queries(distinct.select("id", "vector").join(asked.select("id").distinct(), "id", "left_semi"),
                            tables, buckets.toPandas(), most + 1)
    parts = buckets.select("table", "bucket", F.ceil(F.col("rows") / BUCKET_PART).cast("int").alias("parts"))
    place = ["table", "bucket", "part"]
    split = (points.join(parts, ["table", "bucket"])
             .select("id", "vector", "table", "bucket", F.pmod(F.hash("id"), "parts").alias("part"),
                     F.lit(False).alias("is_query")))
    visits = (probes.join(parts, ["table", "bucket"])
              .select("id", "vector", "table", "bucket",
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_query")))
    found = (split.union(visits).repartition(*place).sortWithinPartitions(*place, "is_query")
             .mapInPandas(_rank_buckets(most + 1), "query long, id long, score double")
             .groupBy("query", "id").agg(F.max("score").alias("score")))

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    classes = (found.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
               .where(F.col("at") <= most + 1).join(distinct.select("id", "ids"), "id")
               .select("query", "score", F.explode("ids").alias("vec_id"))
               .withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= most + 1))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(classes, F.col("id") == F.col("query")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
