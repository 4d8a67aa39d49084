"""One name for category spellings that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\f\r "


def tidy(name: Column) -> Column:
    """``name`` without white space at its ends and with single spaces inside."""
    return F.regexp_replace(F.btrim(name, F.lit(WHITE_SPACE)), r"[\x09-\x0D\x20]+", " ")


def unify_category_names(business: DataFrame) -> DataFrame:
    """Per spelling: the name that its category goes by, and the business rows that list the spelling.

    Spellings whose tidy forms are equal in lower case are one category.  It is named after the spelling that most
    rows list, ties going to the least spelling.
    """
    spellings = (business.select(F.explode(F.array_distinct("categories")).alias("spelling"))
                 .where(F.col("spelling").isNotNull())
                 .groupBy("spelling").agg(F.count(F.lit(1)).alias("records"))
                 .withColumn("_category", F.lower(tidy(F.col("spelling")))))
    names = spellings.groupBy("_category").agg(F.min_by(
        "spelling", F.struct(-F.col("records"), F.col("spelling"))).alias("chosen"))
    return (spellings.join(names, "_category")
            .select("spelling", tidy(F.col("chosen")).alias("name"), "records"))


def rename_categories(business: DataFrame, names: DataFrame) -> DataFrame:
    """The business rows with every category replaced by its ``name`` in ``names`` (spelling, name), all else unchanged.

    Each distinct list is renamed once; lists keep their order, repeats and null elements.
    """
    lists = business.select("categories").where(F.size("categories") > 0).distinct()
    renamed = (lists.select("categories", F.posexplode("categories").alias("_at", "spelling"))
               .join(names.select("spelling", "name"), "spelling", "left")
               .groupBy("categories").agg(F.sort_array(F.collect_list(F.struct("_at", "name"))).alias("_named"))
               .select("categories", F.col("_named.name").alias("_renamed")))
    return (business.join(renamed, "categories", "left")
            .withColumn("categories", F.coalesce("_renamed", "categories")).select(*business.columns))
