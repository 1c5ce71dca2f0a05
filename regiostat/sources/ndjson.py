"""Newline-delimited JSON landing: write UTF-8 NDJSON, read it back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 NDJSON files into a new folder ``path``.

    NULL fields are left out of each line, so they read back as NULL; text is
    written as is, non-ASCII included.
    """
    (
        df.write.mode("errorifexists")
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read NDJSON files with a declared schema (never inferred), failing on bad lines."""
    return (
        spark.read.schema(schema)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .json(path)
        .select(*schema.fieldNames())
    )


def ndjson_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Land ``df`` as NDJSON at ``path`` and read it back with ``df``'s own types."""
    write_ndjson(df, path)
    return read_ndjson(df.sparkSession, path, df.schema)
