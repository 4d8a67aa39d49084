"""Finding the licence of every file in a tree.

Licence files, the headers of other files and single lines are compared with
the texts of known licences, by the cosine of their TF-IDF vectors.  A file that
states no licence takes that of the nearest directory above it with a licence file.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import lower_ascii
from ratingscope.llm.licence_texts import GENERAL, TEXTS
from ratingscope.session import materialize

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.8
LINE_TERMS = 20             # of a text that is looked for in single lines
# Lines from the top of a file that are comments or blank.
HEADER = r"^(?:[ \t]*(?:(?:#|//|/\*|\*|--|;|%|<!--)[^\n]*)?(?:\n|$))+"
# Who holds the rights, and since when, says nothing about the licence.
HOLDER = r"(?i)copyright\s*(?:\(c\)|©)?\s*[0-9]{4}[^\n.]*"


def terms_of(text: Column) -> Column:
    """Lower-case terms in order: runs of letters, digits, dots and hyphens, less dots and hyphens at their ends."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?"), F.lit(0))


def telling_terms(text: Column) -> Column:
    """The terms of ``text`` without those that name the holder of the rights."""
    return terms_of(F.regexp_replace(text, HOLDER, " "))


def _vectors(texts: DataFrame, key: str, weights: DataFrame, unseen: float) -> DataFrame:
    """(key, term, part): each text's ``terms`` as a vector of length 1, weighted by count and rarity."""
    counted = texts.select(key, F.explode("terms").alias("term")).groupBy(key, "term").count()
    weighed = (counted.join(weights, "term", "left")
               .withColumn("part", F.col("count") * F.coalesce("weight", F.lit(unseen))))
    # A text's own terms are gathered with its length, so they are weighed once and not joined with themselves.
    whole = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("part") * F.col("part"))).alias("length"),
                                     F.collect_list(F.struct("term", "part")).alias("terms"))
    return (whole.select(key, "length", F.explode("terms").alias("at"))
            .select(key, "at.term", (F.col("at.part") / F.col("length")).alias("part")))


def _marks(vectors: DataFrame, most_terms: int | None = None) -> list[str]:
    """Terms of which every text close to a known one holds at least one.

    A text without the heaviest terms of a known one can only share the others; once those make up less than the
    least cosine, one of the heavy terms must be there.  Known texts of over ``most_terms`` terms are left out.
    """
    marks = set()
    for row in vectors.groupBy("template").agg(F.sort_array(F.collect_list(F.struct("part", "term")), asc=False).alias("terms")).collect():
        rest = 1.0
        for part, term in row["terms"] if most_terms is None or len(row["terms"]) <= most_terms else []:
            if rest < LEAST_COSINE ** 2:
                break
            marks.add(term)
            rest -= part ** 2
    return sorted(marks)


def match_licences(files: DataFrame, texts: Mapping[str, Collection[str]] = TEXTS,
                   general: Collection[str] = GENERAL) -> DataFrame:
    """Per file that states a licence: (path, licence, score).

    Compared are every line, the comment at the top, and of licence files also the whole text and each paragraph.
    The best-matching licence counts, ties going to the first by name; one of ``general`` only where no other
    matches.
    """
    spark = files.sparkSession
    name = F.regexp_extract("path", "[^/]*$", 0)
    total = files.count()
    # Rarity is that of a term among all files: the rarer, the more it weighs.
    rarity = F.log((F.lit(float(total)) + 1) / (F.col("count") + 1)) + 1
    weights = materialize(files.select(F.explode(F.array_distinct(terms_of(F.col("text")))).alias("term")).groupBy("term").count()
                          .select("term", rarity.alias("weight")), "term-weights")
    unseen = spark.range(1).select(F.log(F.lit(total + 1.0)) + 1).first()[0]

    listed = [(at, licence, text) for at, (licence, text) in enumerate(
        (licence, text) for licence in sorted(texts) for text in texts[licence])]
    templates = spark.createDataFrame(listed, "template int, licence string, text string")
    known = materialize(_vectors(templates.select("template", telling_terms(F.col("text")).alias("terms")), "template", weights, unseen),
                        "licence-vectors")

    text = F.col("text")
    paragraphs = F.when(name.rlike(LICENCE_FILE), F.concat(F.array(text), F.split(text, r"\n[ \t\r]*\n"))).otherwise(F.array())
    marked = "(?i)" + ("|".join(term.replace(".", "[.]") for term in _marks(known, LINE_TERMS)) or "$^")
    parts = F.concat(F.filter(F.split(text, "\n"), lambda line: line.rlike(marked)), F.array(F.regexp_extract(text, HEADER, 0)), paragraphs)
    passages = materialize(files.select("path", F.explode(parts).alias("text"))
                           .select("path", telling_terms(F.col("text")).alias("terms"))
                           .where(F.arrays_overlap("terms", F.array(*map(F.lit, _marks(known)))))
                           .withColumn("passage", F.sha2(F.array_join("terms", " "), 256)).distinct(), "passages")
    # Many files share their headers and notices, so each passage is compared once, not once for every file.
    scores = (_vectors(passages.select("passage", "terms").distinct(), "passage", weights, unseen)
              .join(known.withColumnRenamed("part", "other"), "term")
              .groupBy("passage", "template").agg(F.sum(F.col("part") * F.col("other")).alias("score"))
              .where(F.col("score") >= LEAST_COSINE))
    order = F.struct((~F.col("licence").isin(*general)).alias("special"), F.round("score", 6).alias("score"),
                     -F.col("template"), "licence")
    best = scores.join(templates.select("template", "licence"), "template").groupBy("passage").agg(F.max(order).alias("best"))
    return (passages.select("path", "passage").join(best, "passage")
            .groupBy("path").agg(F.max("best").alias("best")).select("path", "best.licence", "best.score"))


def scan_licences(files: DataFrame) -> DataFrame:
    """Per file (columns path, text): its licence, the score of the match, and where it was found.

    ``found_in`` is the file's own path, the path of the licence file it inherits
    from, or null where neither exists.  Of several licence files in a directory the
    one with the best score counts, then the least path.  Files with a null path are
    left out; paths are expected once each.  Columns of ``files`` already named ``licence``,
    ``score``, ``found_in`` or ``folder`` are dropped, and others kept.
    """
    named = files.where(F.col("path").isNotNull())
    own = materialize(match_licences(named.select("path", "text")), "licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
               .groupBy(folder.alias("above")).agg(F.min(F.struct(
                   (-F.col("score")).alias("order"), "path", "licence", "score")).alias("grant")))
    # Directories, not files, are joined with all the directories above them.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    inherited = (named.select(folder.alias("folder")).distinct().select("folder", F.explode(above).alias("at"))
                 .select("folder", "at.*").join(granted, "above")
                 .groupBy("folder").agg(F.max_by("grant", "depth").alias("grant")))
    return (named.drop("text", "licence", "score", "found_in", "folder").withColumn("folder", folder)
            .join(own, "path", "left").join(inherited, "folder", "left")
            .withColumn("found_in", F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("grant.path")))
            .withColumn("licence", F.coalesce("licence", "grant.licence"))
            .withColumn("score", F.coalesce("score", "grant.score")).drop("folder", "grant"))
