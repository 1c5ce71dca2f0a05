"""CSV inputs: the standard area-code list and the subject-taxonomy seed.

Both are read with declared all-string schemas, so codes keep their leading
zeros.  The area-code list is published in Shift-JIS; Spark 4 only accepts
that charset in its CSV reader when ``spark.sql.legacy.javaCharsets`` is on,
which the reader sets for the session when needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Header names of the area-code CSV, and the column names they land as.
AREA_CSV_COLUMNS = (
    ("ken-code", "ken_code"),
    ("sityouson-code", "sityouson_code"),
    ("tiiki-code", "tiiki_code"),
    ("ken-name", "ken_name"),
    ("sityouson-name1", "sityouson_name1"),
    ("sityouson-name2", "sityouson_name2"),
    ("sityouson-name3", "sityouson_name3"),
    ("yomigana", "yomigana"),
)

SEED_COLUMNS = ("main_category_code", "main_category", "sub_category_code", "sub_category")


def _all_strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_area_code_csv(spark: SparkSession, path: str, encoding: str = "Shift_JIS") -> DataFrame:
    """The area-code list as landed rows (all text, blank cells as NULL)."""
    if encoding.replace("-", "_").lower() not in ("utf_8", "utf8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = (
        spark.read.schema(_all_strings([h for h, _ in AREA_CSV_COLUMNS]))
        .option("header", "true")
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.toDF(*[c for _, c in AREA_CSV_COLUMNS])


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The subject-field taxonomy seed with string codes."""
    return (
        spark.read.schema(_all_strings(SEED_COLUMNS))
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
