"""Blocking and allowing pages by rules on their URLs.

A rule such as ``example.com/shop/`` holds for a host, all its subdomains and
every path that starts like its own.  Rules may be many, so they are not tried
one by one: each URL is expanded into the pairs of host suffix and folder that a
rule for it could name, and these are joined with the rules by a short hash.
Full digests, the rest of the path and the rules' precedence then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import lower_ascii

SHORT = 8       # hexadecimal digits of a digest that are joined on


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count(text: Column, character: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(character), F.lit("")))


def _folder(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def read_rules(rules: DataFrame) -> DataFrame:
    """Split rules (rule, verdict) into host, path and folder, and add their digests; a rule's host ends at its first slash."""
    text = F.col("rule")
    host = lower_ascii(F.substring_index(text, "/", 1))
    path = F.substr(text, F.char_length(host) + 1)
    return (rules.where(text.isNotNull() & F.col("verdict").isNotNull()).select("rule", "verdict").distinct()
            .select("rule", "verdict", host.alias("rule_host"), path.alias("rule_path"))
            .withColumn("digest", _digest(F.col("rule_host"), _folder(F.col("rule_path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add the host and path of every row's ``url``, the rule that decides on it, and the verdict.

    Of all rules that fit, the longest decides; of equally long ones that with the longer host, then a ``block``,
    then the least rule by text.  URLs that no rule fits, null ones and those without ``://`` get a null rule and
    the verdict ``otherwise``.  Rules with a null part are left out.  Columns of ``pages`` already named ``host``,
    ``path``, ``rule`` or ``verdict`` are replaced.
    """
    parsed = read_rules(rules)
    # No rule is longer than the deepest one, so neither need the expressions of a URL be.
    deepest = parsed.agg(F.max(_count(F.col("rule_host"), ".") + 1), F.max(_count(F.col("rule_path"), "/"))).first()
    labels, folders = deepest[0] or 0, deepest[1] or 0
    named = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})

    hosts = F.transform(F.sequence(F.lit(1), F.least(_count(F.col("host"), ".") + 1, F.lit(labels))),
                        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    above = F.transform(F.sequence(F.lit(0), F.least(_count(F.col("path"), "/"), F.lit(folders))),
                        lambda n: F.when(n == 0, "").otherwise(
                            F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    expressions = (named.where(F.col("host") != "").select("host", "path").distinct()
                   .select("host", "path", F.explode(hosts).alias("suffix"), above.alias("above"))
                   .select("host", "path", F.explode(F.transform("above", lambda folder: _digest(F.col("suffix"), folder)))
                           .alias("found")))
    order = F.struct(F.char_length("rule").alias("length"), F.char_length("rule_host").alias("host_length"),
                     (F.col("verdict") == "block").alias("blocks"))
    decided = (expressions.join(parsed, F.substring("found", 1, SHORT) == F.substring("digest", 1, SHORT))
               .where((F.col("found") == F.col("digest")) & F.startswith("path", "rule_path"))
               .groupBy("host", "path", order.alias("order")).agg(F.min(F.struct("rule", "verdict")).alias("best"))
               .groupBy("host", "path").agg(F.max_by("best", "order").alias("best")))
    return (named.join(decided, ["host", "path"], "left")
            .select(*named.columns, F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
