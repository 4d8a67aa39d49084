"""Language identification for texts that may mix languages.

Every word gets a score per language from the character sequences it is made
of.  The script of its letters first narrows the languages it can belong to.
A Viterbi pass then labels the words of a text so that the scores are as high
as possible, where each change of language costs a penalty: a foreign word
keeps its neighbours' language, a foreign passage gets its own span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.llm.common import held_out

UNKNOWN = "und"
SLOTS = 2 ** 16             # of each language's table of character sequences
LONGEST = 4                 # characters in a sequence
SWITCH = 12.0               # penalty for a change of language, in natural-log units
STRONGEST = 6.0             # how far one word can speak against a language
SCRIPT_SHARE = 0.01         # of a language's letters that make a script its own
REMEMBERED = 200_000
TEXTS_AT_ONCE = 2000        # that are labelled together
TEXTS_SPLIT = 500           # whose words are held as strings together
WORDS_AT_ONCE = 10_000      # whose features are held together

# First and last code points of the letters of each script; all others count as "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
SCRIPT_NAMES = [*SCRIPTS, "other"]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-probability of each sequence slot in them, and the scripts they use."""

    languages: tuple[str, ...]
    scores: np.ndarray      # languages x SLOTS
    scripts: np.ndarray     # languages x SCRIPT_NAMES, boolean


@lru_cache(maxsize=1)
def script_of_code_points() -> np.ndarray:
    """For every code point the index in SCRIPT_NAMES of the letter there, or -1."""
    table = np.full(0x110000, -1, dtype=np.int8)
    table[[code for code in range(len(table)) if chr(code).isalpha()]] = len(SCRIPTS)
    for i, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            table[first:last + 1][table[first:last + 1] >= 0] = i
    return table


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What languages are told from: (script of each word, sequence slots, word each slot belongs to).

    A word's script is that of its first letter, -1 without letters.  Its slots
    stand for all runs of 1 to LONGEST characters of it between two word marks.
    """
    marked = [f" {word.lower()} " for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in marked])
    scripts = np.full(len(words), -1, dtype=np.int8)
    letters = np.flatnonzero(script_of_code_points()[codes] >= 0)
    found, first = np.unique(owner[letters], return_index=True)
    scripts[found] = script_of_code_points()[codes[letters[first]]]
    mixed, slots, owners = np.zeros(len(codes), dtype=np.uint32), [], []
    for length in range(1, LONGEST + 1):
        count = max(0, len(codes) - length + 1)
        mixed = (mixed[:count] ^ codes[length - 1:]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        inside = owner[:count] == owner[length - 1:]
        slots.append((mixed % np.uint32(SLOTS))[inside])
        owners.append(owner[:count][inside])
    return scripts, np.concatenate(slots), np.concatenate(owners)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language, over whole texts.

    Counts are summed per language and slot, so what reaches the driver is one
    number for each, however large the input.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, dict[str, int]] = {}
        for rows in batches:
            for name, value in zip(rows["lang"], rows["text"]):
                counts = words.setdefault(name, {})
                for word in value.split():
                    counts[word] = counts.get(word, 0) + 1
            if sum(map(len, words.values())) > REMEMBERED:
                yield from counted(words)
                words = {}
        yield from counted(words)

    def counted(words: dict[str, dict[str, int]]) -> Iterator[pd.DataFrame]:
        # Slots from SLOTS on count the words of each script.
        for name, counts in words.items():
            total = np.zeros(SLOTS + len(SCRIPT_NAMES))
            found, times = list(counts), np.fromiter(counts.values(), dtype=np.int64)
            for at in range(0, len(found), WORDS_AT_ONCE):
                weights = times[at:at + WORDS_AT_ONCE]
                scripts, slots, owner = word_features(found[at:at + WORDS_AT_ONCE])
                total[:SLOTS] += np.bincount(slots, (weights * (scripts >= 0))[owner], SLOTS)
                total[SLOTS:] += np.bincount(scripts[scripts >= 0], weights[scripts >= 0], len(SCRIPT_NAMES))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "slot": used.astype(np.int32), "n": total[used].astype(np.int64)})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (labelled.mapInPandas(count, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sums["lang"].unique()))
    table = np.zeros((len(languages), SLOTS + len(SCRIPT_NAMES)))
    table[np.searchsorted(languages, sums["lang"]) if languages else [], sums["slot"]] = sums["n"]
    sequences, scripts = table[:, :SLOTS] + 0.5, table[:, SLOTS:]
    return LanguageModel(languages, np.log(sequences / sequences.sum(axis=1, keepdims=True)),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


class WordScores(dict):
    """Places of words in ``table``, which holds their scores per language.

    The best language scores 0 and others down to -STRONGEST.  Place 0 is for
    words without letters, which favour no language.
    """

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1, len(model.languages)), dtype=np.float32)

    def add(self, words: list[str]) -> None:
        tables, size = [self.table], len(self.table)
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            scripts, slots, owner = word_features(part)
            scores = np.stack([np.bincount(owner, row[slots], len(part)) for row in self.model.scores], axis=1)
            fitting = self.model.scripts[:, scripts].T
            scores = np.where(fitting | ~fitting.any(axis=1, keepdims=True), scores / LONGEST, -np.inf)
            scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -STRONGEST)
            lettered = scripts >= 0
            places = np.where(lettered, size - 1 + np.cumsum(lettered), 0)
            tables.append(scores[lettered].astype(np.float32))
            size += len(tables[-1])
            self.update(zip(part, places.tolist()))
        self.table = np.concatenate(tables)

    def look_up(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of every word, its characters, words of each text), for ``texts`` laid end to end."""
        words = [(text or "").split() for text in texts]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        if self.model.languages:
            self.add(list({w for ws in words for w in ws if w not in self}))
        places = np.fromiter((self.get(w, 0) for ws in words for w in ws), dtype=np.int32, count=lengths.sum())
        sizes = np.fromiter((len(w) for ws in words for w in ws), dtype=np.int32, count=lengths.sum())
        return places, sizes, lengths


def label_words(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best language of every word, for texts laid end to end in ``scores`` (words x languages).

    All texts advance together, a word at a time, so the work is in whole
    columns; the longest texts come first and the shorter ones drop out.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = len(order) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), side="right")
    stays = np.zeros(scores.shape, dtype=bool)
    leader = np.zeros(len(scores), dtype=np.int16)
    labels = np.zeros(len(scores), dtype=np.int16)
    best = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
    for step, n in enumerate(active):
        at, now = starts[:n] + step, best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - SWITCH
        leader[at], stays[at] = top, now >= switched
        best[:n] = np.maximum(now, switched) + scores[at]
        best[:n] -= best[:n].max(axis=1, keepdims=True)
    current = best.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = current[:n]
        current[:n] = np.where(stays[at, current[:n]], current[:n], leader[at])
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       names: tuple[str, str, str] = ("lang_pred", "score", "spans")) -> DataFrame:
    """Label the language spans of every row's whole ``text``.

    Adds to the rows' columns, under ``names``, replacing any of the same name:
    ``lang_pred``, the language of most letters-bearing characters (ties: the
    first by name; ``und`` if the text is null or has no letter, or nothing was learned);
    ``score``, the share of those characters that have that language (``und``: 0);
    ``spans``, an array of (lang, words) in the text's order, empty for ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(*names)
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.LongType())])
    schema = T.StructType([*kept.schema.fields, T.StructField(names[0], T.StringType()),
                           T.StructField(names[1], T.DoubleType()), T.StructField(names[2], T.ArrayType(span))])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        known = WordScores(shared.value)
        for rows in (batch.iloc[at:at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            if len(known) > REMEMBERED:
                known = WordScores(shared.value)
            # Words take far more memory than their places in the table, so only a few texts are split at a time.
            split = [known.look_up(rows[text].iloc[at:at + TEXTS_SPLIT]) for at in range(0, len(rows), TEXTS_SPLIT)]
            places, sizes, lengths = map(np.concatenate, zip(*split))
            labels = label_words(known.table[places], lengths) if len(languages) > 1 else None
            found, scores, spans = [], [], []
            for end, length in zip(np.cumsum(lengths), lengths):
                lettered = places[end - length:end] > 0
                if labels is None or not lettered.any():
                    found.append(UNKNOWN), scores.append(0.0), spans.append([])
                    continue
                own = labels[end - length:end]
                share = np.bincount(own[lettered], sizes[end - length:end][lettered], len(languages) - 1)
                found.append(languages[share.argmax()])
                scores.append(share.max() / share.sum())
                cuts = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
                spans.append([{"lang": languages[own[a]], "words": int(b - a)} for a, b in zip(cuts, cuts[1:])])
            yield rows.assign(**dict(zip(names, (found, scores, spans))))

    return kept.mapInPandas(run, schema)


def predict_held_out(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Predict every document's language, learning from those outside the held-out fold."""
    out = held_out(F.col("doc_id"), folds, fold)
    model = learn_languages(docs.where(~out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "lang_pred", "score",
                    F.size("spans").alias("n_spans")))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Rows in which one language holds at least ``least_score`` of the text; learned from their own ``lang``.

    Where no row has both a text and a language, there is nothing to learn from and all rows are kept.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model, names=("_lang", "_share", "_spans"))
    return (found.where((F.col("_lang") != UNKNOWN) & (F.col("_share") >= least_score))
            .drop("_lang", "_share", "_spans"))
