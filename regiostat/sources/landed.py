"""Read landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.schemas import schema_of


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``, read as Parquet with its declared schema.

    The declared schema keeps codes as strings; column pruning and filter
    pushdown still reach the Parquet scan.
    """
    return spark.read.schema(schema_of(name)).parquet(landed_path(root, name))
