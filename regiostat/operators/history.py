"""Every value an observation was published with, and between which loads it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.operators.indicators import INDICATOR_KEY
from regiostat.operators.merge import keys_present, latest_per_key


def value_history(landed: DataFrame) -> DataFrame:
    """One row per version of an observation: ``value``, ``valid_from`` and ``valid_to``.

    A load delivers, for each key, the row with its greatest row id.  A version
    begins with the load whose value text differs from the delivery before it,
    and ends with the load that begins the next one; the current version has no
    end.  Equal deliveries in a row are one version, so replays change nothing.
    Rows with a NULL key column or load are left out.
    """
    keys = [*INDICATOR_KEY, "load_id"]
    # Dealt out by observation once: the choice within a load and the order of loads both find their rows together.
    rows = keys_present(landed.select(*keys, "row_id", "value"), keys).repartition(*INDICATOR_KEY)
    delivered = latest_per_key(rows, keys, ("row_id",))
    loads = Window.partitionBy(*INDICATOR_KEY).orderBy("load_id")
    begins = (F.row_number().over(loads) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(loads))
    versions = delivered.withColumn("begins", begins).filter("begins")
    return versions.select(*INDICATOR_KEY, "value", F.col("load_id").alias("valid_from"), F.lead("load_id").over(loads).alias("valid_to"))


def values_at(history: DataFrame, load_id: int) -> DataFrame:
    """The observations and values that users saw after a load."""
    held = (F.col("valid_from") <= load_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > load_id))
    return history.filter(held).drop("valid_from", "valid_to")
