"""Quality, language, near duplicates, sharding, mixing and licences of documents."""

import random
import textwrap
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingscope.llm import language, licences, mixing, near_duplicates, quality, sharding
from ratingscope.llm.common import WORD
from ratingscope.llm.licence_texts import TEXTS


def brute_measures(text):
    words = pd.Series([text or ""]).str.findall(WORD)[0]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    extra = spark.createDataFrame([(-1, "a b c a b c a"), (-2, "\n\nx\nx\n \n"), (-3, "\xa0 a\x0bb"), (-4, "")],
                                  "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(extra)
    texts = dict(docs.toPandas().values)
    for row in quality.quality_report(docs).collect():
        expected = brute_measures(texts[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.kept and row.base_failed)


def test_quality_agrees_with_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    found = quality.quality_report(docs).join(labels, "doc_id").where("not base_failed")
    assert found.where("kept != (quality = 1)").count() == 0


def test_rules_do_not_depend_on_their_order(spark):
    docs = spark.range(100).withColumn("kept", F.lit("old"))
    conditions = {"third": F.col("id") % 3 == 0, "fifth": F.col("id") % 5 == 0, "unknown": F.lit(None).cast("boolean")}
    order = quality.order_rules(docs, conditions)
    assert sorted(order) == sorted(conditions) and order[-1] == "unknown"
    for names in (order, order[::-1]):
        kept = [r.id for r in docs.where(quality.passes(conditions, names)).collect()]
        assert kept == [i for i in range(100) if i % 3 and i % 5]


def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.predict_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) == docs.count()
    assert (found.lang == found.lang_pred)[found.held_out].mean() > 0.97
    assert found.score.between(0, 1).all()


def test_language_spans_and_odd_texts(spark):
    english, greek = "the house and the garden of the old man ", "το σπίτι και ο κήπος του γέρου "
    train = spark.createDataFrame([(english * 5, "en"), (greek * 5, "el"), (None, "en"), (english, None)],
                                  "text string, lang string")
    model = language.learn_languages(train)
    docs = spark.createDataFrame([(0, english * 3 + greek * 2), (1, None), (2, "12 34 !"), (3, "")],
                                 "doc_id long, text string").withColumn("score", F.lit("old"))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [(s.lang, s.words) for s in found[0].spans] == [("en", 27), ("el", 14)]
    assert found[0].lang_pred == "en"
    assert {found[i].lang_pred for i in (1, 2, 3)} == {"und"}
    assert language.identify_languages(docs, language.learn_languages(train.limit(0))).first().lang_pred == "und"


def test_words_are_looked_up_a_few_texts_at_a_time(spark):
    train = spark.createDataFrame([("the house of the man", "en"), ("το σπίτι του γέρου", "el")], "text string, lang string")
    model = language.learn_languages(train)
    texts = ["the house 12", None, "σπίτι the", ""] * 3
    whole = language.WordScores(model)
    places, sizes, lengths = whole.look_up(texts)
    assert lengths.tolist() == [3, 0, 2, 0] * 3 and sizes.tolist() == [3, 5, 2, 5, 3] * 3
    known = language.WordScores(model)
    parts = [known.look_up(texts[at:at + 5]) for at in range(0, len(texts), 5)]
    scores = known.table[np.concatenate([part[0] for part in parts])]
    np.testing.assert_array_equal(scores, whole.table[places])


def test_label_words_finds_the_best_path():
    draw = np.random.default_rng(4)
    lengths = np.array([0, 5, 1, 7])
    scores = draw.normal(0, 12, (lengths.sum(), 3)).astype(np.float32)
    labels = language.label_words(scores, lengths)

    def total(path, part):
        return part[np.arange(len(path)), list(path)].sum() - language.SWITCH * np.count_nonzero(np.diff(path))

    for end, length in zip(np.cumsum(lengths), lengths):
        part = scores[end - length:end]
        best = max((total(np.unravel_index(i, (3,) * length), part) for i in range(3 ** length)), default=0) if length else 0
        assert total(labels[end - length:end], part) == pytest.approx(best, abs=1e-3)


def made_up_documents():
    """Texts of random words, some with copies and edited copies, in an order that hides them."""
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(60):
        base = draw.choices(vocabulary, k=draw.choice([30, 120, 400]))
        texts.append(" ".join(base))
        for _ in range(draw.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(draw.randint(0, len(copy) // 18)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy).upper())
    texts += ["one two", "ONE\ttwo", "two one", "", " ", None]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, group = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    kept = near_duplicates.drop_near_duplicates(docs.withColumn("kept", F.lit("old")), 4)
    assert kept.columns == ["doc_id", "text", "kept"] and kept.count() == len(set(group.values()))


def test_near_duplicates_among_many_on_one_template(spark):
    # All share 80 of 94 words (similarity 0.74), and each with its partner 4 more (0.81).
    pairs = 1500
    rows = [(i, " ".join([*(f"t{k}" for k in range(80)), *(f"p{i % pairs}-{k}" for k in range(4)),
                          *(f"own{i}-{k}" for k in range(10))])) for i in range(2 * pairs)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % pairs for i, _ in rows}


def test_counting_shingles_takes_a_row_for_each_part_of_the_counters(spark, monkeypatch):
    draw = np.random.default_rng(2)
    sets = [draw.integers(0, 2 ** 63, 400, dtype=np.uint64) for _ in range(300)]
    rows, sent = spark.createDataFrame([(s.tobytes(),) for s in sets], "shingles binary").repartition(3), []
    repartition = type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda df, *by: sent.append(df.count()) or repartition(df, *by))
    found = near_duplicates._count_shingles(rows)
    expected = np.bincount((np.concatenate(sets) % np.uint64(near_duplicates.COUNTERS)).astype(np.int64), minlength=near_duplicates.COUNTERS)
    assert (found == expected).all()
    assert sent == [3 * near_duplicates.COUNTER_PARTS]


def test_shards_move_only_into_a_new_one(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 0, "é").alias("text"))
    found = sharding.shard_documents(docs).toPandas()
    assert found.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert found["shard"].value_counts().between(2300, 2700).all() and len(found) == 20000
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {8} and 0.09 < len(moved) / len(found) < 0.13
    assert set(zip(found["size"], found["doc_id"] == 0)) == {(1, True), (3, False)}
    many = docs.select(sharding.jump_shard(F.col("doc_id"), 5000).alias("s")).agg(F.min("s"), F.max("s")).first()
    assert many[0] < 20 and 4980 < many[1] < 5000


@pytest.mark.parametrize("sources, power", [(3, 0.5), (1000, 0.8)])
def test_raking_meets_the_target_of_every_value(spark, sources, power):
    draw = np.random.default_rng(1)
    cells = pd.DataFrame([(f"s{a}", lang, int(draw.integers(500, 1500)) * (1 + a % 5)) for a in range(sources) for lang in "pq"],
                         columns=["source", "lang", "tokens"])
    found = mixing.rake(spark.createDataFrame(cells), ["source", "lang"], 0.4, power, tolerance=1e-4).toPandas()
    assert len(found) == len(cells) and found["rate"].between(0, 1).all()
    found["taken"] = found["rate"] * found["tokens"]
    for name in ("source", "lang"):
        totals = found.groupby(name)[["tokens", "taken"]].sum()
        wanted = totals["tokens"] ** power
        np.testing.assert_allclose(totals["taken"] / (0.4 * found["tokens"].sum()), wanted / wanted.sum(), rtol=0.01)


def test_mixture_of_odd_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").withColumn("rate", F.lit("old"))
    found = mixing.sample_mixture(docs).toPandas()
    assert len(found) == docs.count() and found["rate"].between(0, 1).all()
    assert 0.4 < found.loc[found["kept"], "tokens"].sum() / found["tokens"].sum() < 0.6
    assert mixing.keep_mixture(docs).columns == docs.columns


def test_mixture_without_usable_ids(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert mixing.sample_mixture(spark.createDataFrame([], schema)).collect() == []
    found = mixing.sample_mixture(spark.createDataFrame([(None, "a b", None, None)], schema)).collect()
    assert [(r.source, r.lang, r.tokens) for r in found] == [("(none)", "(none)", 2)]


def test_licences(spark):
    # Made-up files: notices in headers, a licence file at two depths, and files that only mention terms.
    files = [("a/LICENSE", "MIT License\nPermission is hereby granted, free of charge, to any person"),
             ("a/b/c/x.py", "print(1)"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
             ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
             ("a/b/d/e/z.py", None), ("q.txt", "the license of the work is this"), ("license_tools.py", "All rights reserved."),
             (None, "Released under the MIT License.")]
    found = {r.path: (r.licence, r.found_in) for r in licences.scan_licences(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "a/b/d/COPYING": ("GPL-3.0", "a/b/d/COPYING"), "a/b/d/e/z.py": ("GPL-3.0", "a/b/d/COPYING"),
        "q.txt": (None, None), "license_tools.py": ("Proprietary", "license_tools.py")}


def test_licences_in_full_texts(spark):
    # Licence files and headers made up from the standard texts; names and years are invented.
    def wrapped(text, width, lead=""):
        return "\n".join(lead + line for line in textwrap.wrap(" ".join(text.split()), width))

    holder = "Copyright (c) 2019, Ada Example and others.\nAll rights reserved.\n\n"
    bsd, mit, apache = TEXTS["BSD-3-Clause"][-1], TEXTS["MIT"][-1], TEXTS["Apache-2.0"][-1]
    prose = [(f"notes/{i}.txt", f"the copy of a work is in the source of number {i}\nand other software") for i in range(300)]
    files = [("bsd/LICENSE", holder + wrapped(bsd, 70)), ("bsd/src/a.c", "int a;"), ("bsd2/COPYING", holder + wrapped(TEXTS["BSD-2-Clause"][0], 60)),
             ("mit/LICENSE.txt", "MIT License\n\n" + holder + wrapped(mit, 78)), ("x/b.py", wrapped(apache, 60, "# ") + "\nprint(2)"),
             ("gpl/COPYING", "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Everyone may copy this document.\n"),
             ("own/LICENSE", "Copyright 2020 Some Company. All rights reserved."), ("own/c.txt", ""), ("own/d.txt", None)]
    found = {r.path: (r.licence, r.found_in) for r in licences.scan_licences(
        spark.createDataFrame(files + prose, "path string, text string")).where("path NOT LIKE 'notes/%' OR licence IS NOT NULL").collect()}
    assert found == {
        "bsd/LICENSE": ("BSD-3-Clause", "bsd/LICENSE"), "bsd/src/a.c": ("BSD-3-Clause", "bsd/LICENSE"),
        "bsd2/COPYING": ("BSD-2-Clause", "bsd2/COPYING"), "mit/LICENSE.txt": ("MIT", "mit/LICENSE.txt"),
        "x/b.py": ("Apache-2.0", "x/b.py"), "gpl/COPYING": ("GPL-3.0", "gpl/COPYING"),
        "own/LICENSE": ("Proprietary", "own/LICENSE"), "own/c.txt": ("Proprietary", "own/LICENSE"),
        "own/d.txt": ("Proprietary", "own/LICENSE")}


def test_licence_scores_equal_plain_cosines(spark):
    draw = random.Random(3)
    words = [f"t{i}" for i in range(40)]
    texts = {name: [" ".join(draw.choices(words, k=12))] for name in ("A", "B", "C")}
    files = {f"f{i}": " ".join(w if draw.random() > i / 80 else draw.choice(words) for w in texts["ABC"[i % 3]][0].split()) for i in range(60)}
    held = Counter(w for text in files.values() for w in set(text.split()))

    def vector(text):
        weighed = {w: n * (np.log((len(files) + 1) / (held[w] + 1)) + 1) for w, n in Counter(text.split()).items()}
        length = sum(x * x for x in weighed.values()) ** 0.5
        return {w: x / length for w, x in weighed.items()}

    expected = {}
    for path, text in files.items():
        own = vector(text)
        score, name = max((round(sum(x * own.get(w, 0) for w, x in vector(t).items()), 6), name) for name, (t,) in texts.items())
        if score >= licences.LEAST_COSINE:
            expected[path] = (name, pytest.approx(score, abs=2e-6))
    found = licences.match_licences(spark.createDataFrame(list(files.items()), "path string, text string"), texts)
    assert {r.path: (r.licence, r.score) for r in found.collect()} == expected and 10 < len(expected) < 60
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []


def test_shared_passages_are_compared_once(spark, monkeypatch):
    # Made-up files with one header; only the years and names of the holders differ.
    files = [(f"src/{i}.py", f"# Copyright (c) {1990 + i} Holder {i}\n# Licensed under the Apache License, Version 2.0.\ncode {i}")
             for i in range(30)]
    compared, vectors = {}, licences._vectors

    def count(texts, key, *rest):
        compared[key] = texts.count()
        return vectors(texts, key, *rest)

    monkeypatch.setattr(licences, "_vectors", count)
    found = licences.match_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {(r.path, r.licence) for r in found} == {(path, "Apache-2.0") for path, _ in files}
    assert compared["passage"] == 1


def test_terms_are_weighed_once(spark):
    texts = spark.createDataFrame([(1, ["a", "b", "b"]), (2, ["c"])], "passage int, terms array<string>")
    weights = spark.createDataFrame([("a", 3.0), ("b", 2.0)], "term string, weight double")
    vectors = licences._vectors(texts, "passage", weights, 5.0)
    assert {(r.passage, r.term): r.part for r in vectors.collect()} == pytest.approx({(1, "a"): 0.6, (1, "b"): 0.8, (2, "c"): 1.0})
    assert vectors._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
