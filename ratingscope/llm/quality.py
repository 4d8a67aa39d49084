"""Quality rules for documents, run as a cascade that stops at the first rejection.

Rules differ in what they cost and in how many documents they reject.  Both
are measured on a sample; the rules then run in order of rejections per unit
of cost, and a rejected document meets no further rule.  The order changes the
work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import WORD
from ratingscope.session import materialize

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, and only where the result is needed."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    found = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(found, lambda w: w != "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def count_word_characters(text: Column) -> Column:
    return F.char_length(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")).cast("long")


def count_symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def count_repeated_words(text: Column) -> Column:
    """Words that lie in a run of three words found more than once in the text."""
    # Windows are compared by 64-bit hashes.  Sorting brings equal ones together;
    # each repeated window then adds the words that the one before it left out.
    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 3)
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                         | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(starts, first, lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(at - seen["last"], F.lit(3))).alias("words")))["words"]

    return bind(words_of(text), lambda words: F.when(F.size(words) < 4, F.lit(0)).otherwise(
        bind(F.sort_array(windows(words)), lambda ordered: covered(repeated(ordered))))).cast("long")


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": count_words,
    "word_chars": count_word_characters,
    "n_symbols": count_symbols,
    "n_dup_lines": count_repeated_lines,
    "n_repeat_words": count_repeated_words,
}


def rules(measure: Mapping[str, Column]) -> dict[str, Column]:
    """The production rules: name -> condition that rejects a document, given the measures of its text."""
    words = measure["n_words"]
    return {
        "too_short": words < 50,
        "repeats_itself": 100 * measure["n_repeat_words"] > 50 * words,
        "word_length": (measure["word_chars"] < 2 * words) | (measure["word_chars"] > 15 * words),
        "symbols": 100 * measure["n_symbols"] > 30 * words,
        "repeated_lines": 10 * measure["n_dup_lines"] > words,
    }


def order_rules(docs: DataFrame, conditions: Mapping[str, Column], sample_rows: int = 2000) -> list[str]:
    """Order the rules by rejected share per second, both measured on a random sample of about ``sample_rows`` rows.

    ``conditions`` are to compute all that a rule costs, from the columns that ``docs`` holds.
    """
    rows = docs.count()
    sample = materialize(docs.sample(min(1.0, sample_rows / max(rows, 1)), seed=1), "rule-sample")

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    idle = timed(F.lit(False))[0]
    gain = {}
    for name, condition in conditions.items():
        seconds, rejected = timed(condition)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(conditions, key=lambda name: -gain[name])


def passes(conditions: Mapping[str, Column], order: Iterable[str]) -> Column:
    """False where any rule rejects the row; the first to do so, in ``order``, spares the row all others.

    A null condition does not reject.  Without rules all rows pass.
    """
    verdict = F.lit(True)
    for name in reversed(list(order)):
        verdict = F.when(conditions[name], F.lit(False)).otherwise(verdict)
    return verdict


def text_rules(text: str) -> dict[str, Column]:
    """The production rules as conditions on a text column, measures included."""
    return rules({name: measure(F.col(text)) for name, measure in MEASURES.items()})


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose ``text`` passes every rule, unchanged; null and empty texts are too short to pass."""
    conditions = text_rules(text)
    return docs.where(passes(conditions, order_rules(docs.select(text), conditions)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the measures of its whole text, whether it fails the two basic rules, and the verdict."""
    order = order_rules(docs.select("text"), text_rules("text"))
    measured = docs.select("doc_id", *(f(F.col("text")).alias(name) for name, f in MEASURES.items()))
    conditions = rules({name: F.col(name) for name in MEASURES})
    failed = conditions["too_short"] | conditions["repeats_itself"]
    return measured.select("doc_id", *MEASURES, failed.alias("base_failed"), passes(conditions, order).alias("kept"))
