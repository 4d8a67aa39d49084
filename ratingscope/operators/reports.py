"""Report lines and chart-ready tables.

Ranked rows are folded into ordered text with ``collect_list`` over at most
k entries per group, then rendered with JVM string functions; nothing passes
through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions import always_quoted, csv_field
from ratingscope.functions.text import float32_scientific, scientific_to_plain
from ratingscope.operators.ranking import ranked_leaders, top_categories_per_state, top_states_per_category

# Years shown in the leader chart tables.
CHART_YEARS = [str(y) for y in range(2005, 2017)]


def _fold(ranked: DataFrame, key: str, label, value: str = "avg_stars", sep: str = ",") -> DataFrame:
    """Fold a key's ranked (label, value) rows into one ``sep``-joined string in rank order."""
    entries = F.array_sort(F.collect_list(F.struct("rank", F.col("_label"), F.col(value).alias("_value"))))
    rendered = F.transform("_entries", lambda e: F.struct(e["_label"].alias("label"),
                                                          float32_scientific(e["_value"]).alias("sci")))
    return (ranked.withColumn("_label", label)
            .groupBy(key)
            .agg(entries.alias("_entries"))
            .select(key, rendered.alias("_rendered"))
            .select(key, F.array_join(
                F.transform("_rendered", lambda e: F.concat(e["label"], F.lit(sep), scientific_to_plain(e["sci"]))),
                sep).alias("ranking")))


def state_ranking_list(business: DataFrame, k: int = 10, sep: str = ",") -> DataFrame:
    """Each state's ranked categories as ``"Watches",4.0,"Gifts",2.75``."""
    return _fold(top_categories_per_state(business, k), "state", always_quoted(F.col("category")), sep=sep)


def category_ranking_list(business: DataFrame, k: int = 3, sep: str = ",") -> DataFrame:
    """Each category's ranked states as ``NV,4.3333335,AZ,4.0``; states quoted when needed."""
    return _fold(top_states_per_category(business, k), "category", csv_field(F.col("state"), sep), sep=sep)


def state_category_report(business: DataFrame, k: int = 10, sep: str = ",") -> DataFrame:
    """One line per state: the state, then its ranked quoted categories and means."""
    return (state_ranking_list(business, k, sep)
            .select("state", F.concat_ws(sep, "state", "ranking").alias("line")))


def category_state_report(business: DataFrame, k: int = 3, sep: str = ",") -> DataFrame:
    """One line per category: the category (quoted when needed), then its ranked states."""
    return (category_ranking_list(business, k, sep)
            .select("category", F.concat_ws(sep, csv_field(F.col("category"), sep), "ranking").alias("line")))


def timeline_line(name, timeline) -> "F.Column":
    """``name,year,mean,year,mean,...`` with the name quoted when needed."""
    sci = F.transform(timeline, lambda t: F.struct(t["year"].alias("year"),
                                                   float32_scientific(t["avg_stars"]).alias("sci")))
    points = F.transform(sci, lambda t: F.concat(t["year"], F.lit(","), scientific_to_plain(t["sci"])))
    return F.concat(csv_field(name), F.lit(","), F.array_join(points, ","))


def category_leader_lines(leaders: DataFrame) -> DataFrame:
    """Timeline text line per (category, leader) having at least one dated year."""
    return (leaders.where(F.size("timeline") > 0)
            .select("category", "business_id",
                    timeline_line(F.col("name"), F.col("timeline")).alias("line")))


def timeline_matrix(business: DataFrame, review: DataFrame, users: DataFrame,
                    years: Sequence[str] = CHART_YEARS, k: int = 5) -> DataFrame:
    """One row per category leader with a ``yNNNN`` column of its trusted mean per year.

    The timeline list is indexed by year directly, so the pivot costs no
    shuffle and no extra job to discover the years.
    """
    leaders = ranked_leaders(business, review, users, k)
    by_year = F.map_from_entries(F.transform("timeline", lambda t: F.struct(t["year"], t["avg_stars"])))
    cols = [F.try_element_at(F.col("_by_year"), F.lit(y)).cast("double").alias(f"y{y}") for y in years]
    return (leaders.withColumn("_by_year", by_year)
            .select("category", "rank", "business_id", "name", *cols))


def timeline_melt(business: DataFrame, review: DataFrame, users: DataFrame,
                  years: Sequence[str] = CHART_YEARS, k: int = 5) -> DataFrame:
    """The leader-by-year matrix melted to one point per leader and listed year, gaps null."""
    matrix = timeline_matrix(business, review, users, years, k)
    return (matrix.unpivot(["category", "business_id", "name"], [f"y{y}" for y in years],
                           "year", "avg_stars")
            .select("category", "business_id", "name", F.substring("year", 2, 4).alias("year"),
                    "avg_stars"))


def state_category_series(business: DataFrame, states: Sequence[str] | None = None,
                          k: int = 10) -> DataFrame:
    """Each chosen state's ranked category means as (State, Category, Value)."""
    ranked = top_categories_per_state(business, k)
    if states is not None:
        ranked = ranked.where(F.col("state").isin(list(states)))
    return ranked.select(F.col("state").alias("State"), F.col("category").alias("Category"),
                         F.col("avg_stars").alias("Value"))


def top_states_wide(business: DataFrame, k: int = 3) -> DataFrame:
    """One row per category with State_RankN / State_ValueN pairs for ranks 1..k."""
    ranked = top_states_per_category(business, k)
    pairs = []
    for n in range(1, k + 1):
        pairs.append(F.max(F.when(F.col("rank") == n, F.col("state"))).alias(f"State_Rank{n}"))
        pairs.append(F.max(F.when(F.col("rank") == n, F.col("avg_stars"))).alias(f"State_Value{n}"))
    return ranked.groupBy(F.col("category").alias("Categories")).agg(*pairs)
