"""Indicators made comparable: per resident, and against the changes of other areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESIDENTS = "A1101"
#: Units of figures that are rates already.
RATE_MARKS = "%|％|当たり"


def _population_in(year: Column, figures: Column) -> Column:
    """The population of a year from an area's ascending figures: their own, on the line between two, or the nearest one outside."""
    before = F.try_element_at(F.filter(figures, lambda f: f["year"] <= year), F.lit(-1))
    after = F.get(F.filter(figures, lambda f: f["year"] >= year), 0)
    between = before["people"] + (after["people"] - before["people"]) * (year - before["year"]) / (after["year"] - before["year"])
    return F.when(before.isNull(), after["people"]).when(after.isNull() | (before["year"] == after["year"]), before["people"]).otherwise(between)


def per_resident(mart: DataFrame) -> DataFrame:
    """Every indicator row but rates, per 1,000 residents of its area and year.

    Prefecture tables take the prefectures' population, all others that of the
    municipalities.  In years without a figure it is ``estimated``: on the
    straight line between the nearest ones, or the first or last of them, since
    many indicators outrun the census.  Rows without any population keep NULLs.
    """
    level = F.col("table_name").contains("_pref_")
    counted = mart.filter(F.col("table_name").isin("a_pref_population", "a_municipal_population") & (F.col("cat01") == RESIDENTS)
                          & F.col("value").isNotNull() & F.col("year").isNotNull())
    yearly = counted.groupBy(level.alias("_pref"), "area", "year").agg(F.max("value").alias("people"))
    # An area has as many figures as years.
    figures = yearly.groupBy("_pref", "area").agg(F.array_sort(F.collect_list(F.struct("year", "people"))).alias("_figures"))
    rows = mart.filter(F.col("unit").isNull() | ~F.col("unit").rlike(RATE_MARKS)).withColumn("_pref", level)
    joined = rows.join(figures, ["_pref", "area"], "left").withColumn("population", F.when(F.col("year").isNotNull(), _population_in(F.col("year"), F.col("_figures"))))
    own = F.exists("_figures", lambda f: f["year"] == F.col("year"))
    return joined.select(
        "table_name", "cat01", "item_name", "area", "area_name", "time_name", "year", "unit", "value", "population",
        F.when(F.col("population").isNotNull(), ~own).alias("estimated"),
        F.when(F.col("population") != 0, 1000 * F.col("value") / F.col("population")).alias("per_1000"))


def suspect_values(mart: DataFrame, least_score: float = 3.5, least_peers: int = 10) -> DataFrame:
    """Values whose change on the series' last year is unlike the same item's changes elsewhere.

    Changes are ratios on a logarithmic scale, so a wrong unit stands out
    whatever the size of the area.  They are compared with the changes of all
    areas between the same two years: by their median, and by the median
    deviation from it or, if that is 0, the mean one.
    """
    yearly = mart.filter((F.col("value") > 0) & F.col("year").isNotNull()).groupBy("table_name", "cat01", "area", "year").agg(F.max("value").alias("value"))
    series = Window.partitionBy("table_name", "cat01", "area").orderBy("year")
    changes = yearly.withColumns({"previous_year": F.lag("year").over(series), "previous_value": F.lag("value").over(series)}).filter(
        "previous_year is not null").withColumn("_change", F.log(F.col("value") / F.col("previous_value")))
    # As many rows as areas.
    peers = Window.partitionBy("table_name", "cat01", "previous_year", "year")
    compared = changes.withColumns({"_peers": F.count("*").over(peers), "_typical": F.median("_change").over(peers)}).filter(F.col("_peers") >= least_peers)
    apart = F.abs(F.col("_change") - F.col("_typical"))
    compared = compared.withColumn("_apart", F.when(apart < 1e-9, 0.0).otherwise(apart))
    compared = compared.withColumns({"_median": F.median("_apart").over(peers), "_mean": F.avg("_apart").over(peers)})
    spread = F.when(F.col("_median") > 0, 1.4826 * F.col("_median")).otherwise(1.2533 * F.col("_mean"))
    scored = compared.withColumn("score", F.when(spread > 0, F.col("_apart") / spread))
    return scored.filter(F.col("score") > least_score).select(
        "table_name", "cat01", "area", "year", "value", "previous_year", "previous_value", "score")
