"""A calendar of days for time-based rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str = "2000-01-01", end: str = "2030-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``date_day``)."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias("date_day"))
