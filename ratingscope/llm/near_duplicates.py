"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's signature is dealt to several trees, each a sequence of minima.
Rows are sorted by tree and sequence, so documents that share a long prefix
stand together.  A document looks back at its predecessors as long as they
share ``LEAST_DEPTH`` minima.  Candidates whose sketches look similar are
compared on their full sets, and the links found are followed to groups.

Where more documents share these minima than a document looks back at, that
finds most groups but not every link.  The documents of such crowded runs are
then joined on their rarest shingles, of which any two similar ones share at
least one, as far as they are not in one group already.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.graph import connected_components
from ratingscope.session import materialize

TREES = 16
DEPTH = 8               # minima in each tree's sequence
LEAST_DEPTH = 3         # minima that candidates share at least
LOOK_BACK = 64          # predecessors a document is held against in each tree
BEST = 8                # similar predecessors it is linked with in each tree of a crowded run, the closest first
SKETCH = 64             # bytes that estimate the similarity
MARGIN = 0.26           # how far below the threshold an estimate may lie, over five standard errors
COUNTERS = 2 ** 20      # that tell frequent shingles from rare ones
COUNTER_PARTS = 64      # that are summed apart from each other
REMEMBERED = 200_000     # words whose hashes a task keeps
TEXTS_AT_ONCE = 1000    # that are signed together
FILTER_BITS = 2 ** 26   # of the bitmap that spares documents without candidates, 8 MB


class WordHashes(dict):
    """64-bit hashes of words, remembered as long as they are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of ``text``, A-Z in lower case.

    Fewer words make one shingle; no words make none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    count = max(1, len(words) - size + 1)
    mixed = np.full(count, min(size, len(words)), dtype=np.uint64)
    for k in range(min(size, len(words))):
        mixed = (mixed ^ found[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2 ** 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sign_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per document: (doc_id, n_shingles, content, signature, sketch).

    ``content`` is equal for documents with equal sets and unique where the set
    is empty.  ``signature`` holds the minima as 16-bit numbers, high byte first;
    ``sketch`` holds the low bytes of the last ones.
    """
    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, factors = WordHashes(), _multipliers()
        for rows in (batch.iloc[at:at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            sets = [shingle_set(text, words, hashes) for text in rows["text"]]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            minima = np.zeros((len(sets), len(factors)), dtype=">u2")
            full = np.flatnonzero(sizes)
            if len(full):
                flat = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                for k, factor in enumerate(factors):
                    minimum = np.minimum.reduceat(flat * factor, starts)
                    minima[full, k] = (minimum * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
            content = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else b"empty %d" % i
                       for s, i in zip(sets, rows["doc_id"])]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": sizes, "content": content,
                                "signature": [m.tobytes() for m in minima],
                                "sketch": [m.tobytes() for m in minima[:, -SKETCH:].astype(np.uint8)]})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, content binary, signature binary, sketch binary")


def _forest(signed: DataFrame) -> DataFrame:
    """Per document and tree: (tree, start, path, doc_id, sketch), where ``start`` holds the first minima of the path."""
    return (signed.select("doc_id", "sketch", "signature",
                          F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
            .select("tree", F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * LEAST_DEPTH})").alias("start"),
                    F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})").alias("path"),
                    "doc_id", "sketch"))


def crowded_runs(signed: DataFrame) -> DataFrame:
    """The (tree, start) that more documents share than one looks back at."""
    return (_forest(signed).groupBy("tree", "start").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > LOOK_BACK + 1).select("tree", "start"))


def forest_candidates(signed: DataFrame, crowded: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (one, other) that stand together in a tree and look similar.

    These are all such pairs, except in the ``crowded`` runs.
    """
    entries = (_forest(signed).join(crowded.withColumn("crowded", F.lit(True)), ["tree", "start"], "left")
               .withColumn("crowded", F.col("crowded").isNotNull()))
    # Ranges, unlike hashes, also split documents that share a whole path; only crowded runs are split.
    partitions = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (entries.repartitionByRange(partitions, "tree", "start", F.when(F.col("crowded"), F.col("path")),
                                          F.when(F.col("crowded"), F.col("doc_id")))
               .sortWithinPartitions("tree", "path", "doc_id").select("tree", "path", "doc_id", "sketch", "crowded"))
    least = similarity - MARGIN

    def look_back(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = np.empty(0, dtype=np.int64)
        paths = np.empty((0, LEAST_DEPTH + 1), dtype=np.uint16)
        sketches = np.empty((0, SKETCH), dtype=np.uint8)
        for rows in batches:
            old = len(ids)
            path = np.frombuffer(b"".join(rows["path"]), dtype=np.uint16).reshape(-1, DEPTH)[:, :LEAST_DEPTH]
            tree = rows["tree"].to_numpy(dtype=np.uint16)[:, None]
            ids = np.concatenate([ids, rows["doc_id"].to_numpy()])
            paths = np.concatenate([paths, np.hstack([tree, path])])
            sketches = np.concatenate([sketches, np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8)
                                       .reshape(-1, SKETCH)])
            is_crowded = rows["crowded"].to_numpy(dtype=bool)
            found = []
            at = np.arange(old, len(ids))
            for back in range(1, LOOK_BACK + 1):
                at = at[at >= back]
                at = at[(paths[at] == paths[at - back]).all(axis=1)]
                if not len(at):
                    break
                alike = (sketches[at] == sketches[at - back]).mean(axis=1)
                near = alike >= least
                found.append(pd.DataFrame({"at": at[near], "one": ids[at[near]], "other": ids[at[near] - back],
                                           "alike": alike[near]}))
            if found:
                pairs = pd.concat(found).sort_values(["at", "alike"], ascending=[True, False], kind="stable")
                taken = (pairs.groupby("at").cumcount() < BEST) | ~is_crowded[pairs["at"] - old]
                yield pairs.loc[taken.to_numpy(), ["one", "other"]]
            ids, paths, sketches = ids[-LOOK_BACK:], paths[-LOOK_BACK:], sketches[-LOOK_BACK:]

    pairs = ordered.mapInPandas(look_back, "one long, other long")
    return pairs.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()


def _bitmap_place(bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where Spark's bitmap functions keep a bit: (bucket, position), counted from bit 1."""
    return np.where(bit > 0, 1 + (bit - 1) // 32768, 0), np.where(bit > 0, (bit - 1) % 32768, 0)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap, of fixed size, with the bits of all ``ids`` (column id) set, and so of a few others."""
    bit = F.pmod(F.col("id"), F.lit(FILTER_BITS))
    buckets = (ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768 + 2, 4096), dtype=np.uint8)
    for row in buckets:
        bits[row["bucket"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents with ``ids`` (column id), and of a few others."""
    wanted = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def collect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for rows in batches:
            bucket, position = _bitmap_place(rows["doc_id"].to_numpy() % FILTER_BITS)
            rows = rows[(wanted.value[bucket, position >> 3] >> (position & 7) & 1).astype(bool)]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "shingles": [
                shingle_set(text, words, hashes).tobytes() for text in rows["text"]]})

    return docs.select("doc_id", "text").mapInPandas(collect, "doc_id long, shingles binary")


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach a similarity (shared over all) of ``percent`` hundredths."""
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            linked = []
            for a, b in zip(rows["a"], rows["b"]):
                a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield rows.loc[linked, ["one", "other"]]

    return (pairs.join(sets.select(F.col("doc_id").alias("one"), F.col("shingles").alias("a")), "one")
            .join(sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("b")), "other")
            .mapInPandas(compare, "one long, other long"))


def _count_shingles(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` fall on each counter.

    A task sends a row for each part of the counters, however many documents it reads.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for rows in batches:
            flat = np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint64)
            total += np.bincount((flat % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = total.reshape(COUNTER_PARTS, -1)
        used = [np.flatnonzero(part) for part in parts]
        found = [k for k, places in enumerate(used) if len(places)]
        yield pd.DataFrame({"part": found, "places": [used[k].astype(np.uint16).tobytes() for k in found],
                            "n": [parts[k, used[k]].tobytes() for k in found]})

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, places, n in zip(rows["part"], rows["places"], rows["n"]):
                total = totals.setdefault(part, np.zeros(COUNTERS // COUNTER_PARTS, dtype=np.int64))
                total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(n, dtype=np.int64)
        yield pd.DataFrame({"part": list(totals), "n": [total.tobytes() for total in totals.values()]})

    sums = (sets.select("shingles").mapInPandas(count, "part int, places binary, n binary")
            .repartition("part").mapInPandas(add, "part int, n binary"))
    total = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), dtype=np.int64)
    for row in sums.collect():
        total[row["part"]] = np.frombuffer(row["n"], dtype=np.int64)
    return total.reshape(-1)


def rare_shingle_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (one, other) of different groups, among them all that reach ``percent`` hundredths.

    ``sets`` has the columns doc_id, shingles and component, the group known so far.
    With the shingles of all documents in one order, rare ones first, two similar sets
    share one so early that enough others can follow in both.  Any order gives
    the same links; the rarer its first shingles, the fewer pairs are compared.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_count_shingles(sets))

    def first_shingles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = []
            for shingles in rows["shingles"]:
                found = np.frombuffer(shingles, dtype=np.uint64)
                order = np.lexsort((found, counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)]))
                parts.append(found[order[:len(found) - -(-percent * len(found) // 100) + 1]])
            lengths = [len(part) for part in parts]
            if sum(lengths):
                yield pd.DataFrame({
                    "shingle": np.concatenate(parts).view(np.int64), "at": np.concatenate([np.arange(n) for n in lengths]),
                    "doc_id": np.repeat(rows["doc_id"].to_numpy(), lengths),
                    "size": np.repeat(rows["shingles"].map(len).to_numpy() // 8, lengths),
                    "component": np.repeat(rows["component"].to_numpy(), lengths)})

    entries = materialize(sets.select("doc_id", "shingles", "component").mapInPandas(
        first_shingles, "shingle long, at long, doc_id long, size long, component long"), "first-shingles")
    # Only pairs across groups matter, and one of the two is always outside the shingle's largest group.
    groups = (entries.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                      F.count(F.lit(1)).alias("groups")).where(F.col("groups") > 1))
    mixed = materialize(entries.join(groups.select("shingle", "largest"), "shingle")
                        .withColumn("outside", F.col("component") != F.col("largest")).drop("largest"), "mixed-shingles")

    def shared(sizes: Column) -> Column:
        """The least number of shared shingles of two sets with ``sizes`` in total."""
        return F.ceil(F.lit(percent) * sizes / F.lit(100 + percent) - 1e-9)

    longer = mixed.select("shingle", "outside", *(F.col(c).alias(f"long_{c}") for c in ("at", "doc_id", "size", "component")))
    shorter = (mixed.where(F.col("size") - F.col("at") >= shared(2 * F.col("size")))
               .withColumn("outside", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False)))
                                                .otherwise(F.array(F.lit(True))))))
    pairs = longer.join(shorter, ["shingle", "outside"]).where(
        (F.col("component") != F.col("long_component"))
        & (F.struct("size", "doc_id") < F.struct("long_size", "long_doc_id"))
        & (100 * F.col("size") >= percent * F.col("long_size"))
        & (F.least(F.col("size") - F.col("at"), F.col("long_size") - F.col("long_at"))
           >= shared(F.col("size") + F.col("long_size"))))
    return pairs.select(F.least("doc_id", "long_doc_id").alias("one"),
                        F.greatest("doc_id", "long_doc_id").alias("other")).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents linked by near-equal texts.

    Two documents are linked if their sets of ``words``-word shingles (A-Z in
    lower case; fewer words: all of them as one) have a Jaccard similarity of at
    least ``similarity``.  Returns per row of ``docs`` (unique integer doc_id):
    doc_id, n_shingles, component_id (the least doc_id reached over links) and
    kept (whether the document is that one).  Null texts and texts without words
    are linked with nothing.
    """
    signed = materialize(sign_documents(docs, words), "signatures")
    # Documents with equal sets are one node, so a text copied a million times costs one row.
    nodes = signed.groupBy("content").agg(F.min("doc_id").alias("node"))
    first = materialize(signed.where("n_shingles > 0").join(
        nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "distinct-signatures")
    percent = round(100 * similarity)
    runs = materialize(crowded_runs(first), "crowded-runs")
    crowded = materialize(_forest(first).join(runs, ["tree", "start"], "left_semi").select("doc_id").distinct(), "crowded")
    pairs = materialize(forest_candidates(first, runs, similarity), "candidates")
    ids = pairs.select(F.explode(F.array("one", "other")).alias("id")).union(crowded)
    sets = materialize(shingle_sets(docs, ids, words), "shingles")
    components = connected_components(confirm_links(pairs, sets, percent), "one", "other")
    if not crowded.isEmpty():
        components = materialize(components, "components")
        known = (sets.join(crowded, "doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .withColumn("component", F.coalesce("component", "doc_id")))
        rest = materialize(rare_shingle_candidates(materialize(known, "crowded-sets"), percent), "candidates")
        links = confirm_links(rest, sets, percent).union(components)
        components = connected_components(links, "one", "other")
    named = nodes.join(components, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, "content").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group, the one with the least doc_id, with all its columns."""
    kept = near_duplicate_groups(docs, words, similarity).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
