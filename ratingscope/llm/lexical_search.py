"""Exact ranked search for documents by the words they share with an item.

A document is a sparse vector with a weight for each of its terms, an item one
with the weights of its terms in the corpus; the score is their inner product.
Each task arranges the documents it reads in ball trees.  What a ball can hold at
most follows from its centre and radius, so that most subtrees are never looked
into; the documents of the remaining leaves are scored in whole numbers.

Items are shared with the tasks in blocks of bounded size, and a task returns
only its best documents for each item.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingscope.session import materialize

TERMS_AT_ONCE = 20_000      # of the items that are shared with all tasks at a time
CELLS = 8_000_000           # documents times terms of one tree
LEAF = 16                   # documents that are not divided further

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z in lower case; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


class BallTree:
    """A tree of balls around document vectors, the rows of ``weights``.

    An item has few of the terms, and one distance over all of them would say little about those few.  A
    ball's radius is therefore the greatest distance from its centre in each term.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.rows: list[np.ndarray] = []
        self.children: list[tuple[int, ...]] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[np.ndarray] = []
        self._grow(np.arange(len(weights)))

    def _grow(self, rows: np.ndarray) -> int:
        held = self.weights[rows]
        centre = held.mean(axis=0, dtype=np.float64)
        node = len(self.rows)
        self.rows.append(rows)
        self.children.append(())
        self.centres.append(centre)
        self.radii.append(np.maximum(held.max(axis=0) - centre, centre - held.min(axis=0)))
        if len(rows) > LEAF and self.radii[node].max(initial=0) > 0:
            # Divide along the line from a row far off the centre to one far off that row.
            squares = np.einsum("ij,ij->i", held, held)
            one = held[(squares - 2 * (held @ centre.astype(held.dtype))).argmax()]
            other = held[(squares - 2 * (held @ one)).argmax()]
            order = np.argsort(held @ (other - one), kind="stable")
            del held
            half = len(rows) // 2
            self.children[node] = self._grow(rows[order[:half]]), self._grow(rows[order[half:]])
        return node

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """What each item (column) can score at most in each ball, rounded up beyond any error of the sums."""
        return (np.stack(self.centres) + np.stack(self.radii)) @ items * (1 + 1e-9) + 1


class BestDocuments:
    """The best documents found so far for one item, given by its terms and their weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, most: int):
        self.terms, self.weights, self.most = terms, weights, most
        self.ids = self.scores = np.empty(0, dtype=np.int64)

    def search(self, tree: BallTree, bounds: np.ndarray, ids: np.ndarray) -> None:
        """Look into the balls of ``tree`` in order of what they can hold, until none can hold a better document."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            least = self.scores[-1] if len(self.scores) == self.most else 1
            if -bound < least:
                return
            for child in tree.children[node]:
                heapq.heappush(waiting, (-bounds[child], child))
            if not tree.children[node]:
                rows = tree.rows[node]
                scores = tree.weights[np.ix_(rows, self.terms)].astype(np.int64) @ self.weights
                near = scores >= least
                if near.any():
                    found, scores = np.append(self.ids, ids[rows[near]]), np.append(self.scores, scores[near])
                    order = np.lexsort((found, -scores))[:self.most]
                    self.ids, self.scores = found[order], scores[order]


def _count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(id, size, slots, times): each document's number of terms, and which of ``terms`` it holds how often."""
    slots = docs.sparkSession.sparkContext.broadcast({term: slot for slot, term in enumerate(terms)})

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for key, text in zip(rows["id"], rows["text"]):
                if own := terms_of(text):
                    times = Counter(own)
                    known = [(slots.value[term], n) for term, n in times.items() if term in slots.value]
                    found.append((key, len(own), [slot for slot, _ in known], [n for _, n in known]))
            yield pd.DataFrame(found, columns=["id", "size", "slots", "times"])

    return docs.mapInPandas(count, "id long, size long, slots array<int>, times array<long>")


def _search(counted: DataFrame, items: pd.DataFrame, weights: np.ndarray, rows: int, terms: int, most: int) -> DataFrame:
    """(item, doc, score): each task's best documents for every item (columns item, slots)."""
    shared = counted.sparkSession.sparkContext.broadcast((items["item"].tolist(), items["slots"].tolist(), weights))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, slots, weights = shared.value
        best = [BestDocuments(own, weights[own], most) for own in slots]
        wanted = np.zeros((len(weights), len(names)))
        for column, own in enumerate(slots):
            wanted[own, column] = weights[own]
        size = max(LEAF, CELLS // len(weights))
        for docs in (b.iloc[at:at + size] for b in batches for at in range(0, len(b), size)):
            held = docs["slots"].str.len().to_numpy()
            times = np.concatenate(docs["times"].to_numpy()).astype(np.int64)
            damping = np.repeat(100 - 90 + 90 * docs["size"].to_numpy() * rows // terms, held)
            # Below 2**24, so 32-bit floats hold these numbers exactly.
            matrix = np.zeros((len(docs), len(weights)), dtype=np.float32)
            matrix[np.repeat(np.arange(len(docs)), held), np.concatenate(docs["slots"].to_numpy()).astype(np.int64)] = (
                1_000_000_000 * times // (1000 * times + 8 * damping))
            tree = BallTree(matrix)
            ids = docs["id"].to_numpy()
            for item, bounds in zip(best, tree.bounds(wanted).T):
                item.search(tree, bounds, ids)
        found = [(name, doc, score) for name, item in zip(names, best) for doc, score in zip(item.ids, item.scores)]
        yield pd.DataFrame(found, columns=["item", "doc", "score"])

    return counted.mapInPandas(run, "item long, doc long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, doc_key: str = "doc_id",
                   item_key: str = "item_id", text: str = "text") -> DataFrame:
    """For every item the ``most`` documents that match its terms best: (item_id, rank, doc_id, score).

    With N documents that have a term and L terms in them, a term found in df of them weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))).  Found tf times among a document's n terms, it adds
    w * (10^9 tf div (1000 tf + 8 m)), where m = 10 + 90 n N div L.  Each of an item's terms counts once.
    Documents without a score are not returned; equal scores go by document key.

    Rows with a null key are left out, and null texts have no terms.  Rows of items with the same key make up one
    item; documents with the same key are ranked one by one.
    """
    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            terms = [sorted(set(terms_of(value))) for value in rows["text"]]
            yield pd.DataFrame({"item": rows["item"], "term": terms}).explode("term").dropna()

    def texts(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias(name), F.col(text).cast("binary").alias("text")).dropna()

    asked = materialize(texts(items, item_key, "item").mapInPandas(split, "item long, term binary").distinct(), "item-terms")
    blocks = -(-asked.count() // TERMS_AT_ONCE)
    results = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        own["slot"], terms = pd.factorize(own["term"].map(bytes), sort=True)
        counted = materialize(_count_terms(texts(docs, doc_key, "id"), list(terms)), "term-counts")
        rows, size = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
        holding = counted.select(F.explode("slots").alias("slot")).groupBy("slot").count().toPandas()
        times = np.zeros(len(terms))
        times[holding["slot"]] = holding["count"]
        weights = np.floor(1000 * np.log((2 * rows + 2) / (2 * times + 1))).astype(np.int64)
        slots = own.groupby("item")["slot"].agg(list).reset_index(name="slots")
        results.append(_search(counted, slots, weights, rows, size, most))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"))
