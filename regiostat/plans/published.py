"""Tables that any later session opens by name, given only the place of publication.

A publication is one appended record file that says where each table's rows lie,
so all its tables change over together and a reader never meets half of them.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.operators.census import CENSUS_TOPICS
from regiostat.operators.indicators import INDICATOR_TABLES

RECORDS = "number long, name string, path string, schema string, part string, value string, columns string"


@dataclass(frozen=True)
class TableRecord:
    """Where a table lies, its ``schema`` as JSON, and the value of the partition column ``part`` if it is one part of it.

    ``columns`` maps the names that readers see to the stored ones, as JSON; without it they see all as stored.
    """

    name: str
    path: str
    schema: str
    part: str | None = None
    value: str | None = None
    columns: str | None = None


def _records(spark: SparkSession, place: str) -> dict:
    """The last record of every name."""
    try:
        rows = spark.read.schema(RECORDS).parquet(f"{place.rstrip('/')}/_tables").collect()  # a few dozen a publication
    except AnalysisException:  # nothing was published yet
        return {}
    return {r.name: r for r in sorted(rows, key=lambda r: r.number)}


def publish_names(spark: SparkSession, place: str, tables: list[TableRecord]) -> None:
    """Make ``tables`` the ones that readers of ``place`` find; their files must be complete."""
    number = 1 + max((r.number for r in _records(spark, place).values()), default=0)
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    rows = [tuple((asdict(t) | {"number": number})[c] for c in columns) for t in tables]
    spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{place.rstrip('/')}/_tables")


def published_names(spark: SparkSession, place: str) -> list[str]:
    """The names that can be opened."""
    return sorted(_records(spark, place))


def _opened(spark: SparkSession, record) -> DataFrame:
    rows = spark.read.schema(T.StructType.fromJson(json.loads(record.schema))).parquet(record.path)
    if record.part:
        rows = rows.filter(F.col(record.part) == record.value).drop(record.part)
    return rows.select(*[F.col(stored).alias(shown) for shown, stored in json.loads(record.columns).items()]) if record.columns else rows


def open_table(spark: SparkSession, place: str, name: str) -> DataFrame:
    """The published table of that name."""
    records = _records(spark, place)
    if name not in records:
        raise LookupError(f"no table {name!r} was published under {place}")
    return _opened(spark, records[name])


def row_counts(spark: SparkSession, place: str) -> DataFrame:
    """``table_name`` and ``row_count`` of every published table, read back by name."""
    counts = [_opened(spark, r).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")).select("table_name", "row_count")
              for name, r in sorted(_records(spark, place).items())]
    return reduce(DataFrame.union, counts)


def indicator_records(path: str, rows: DataFrame) -> list[TableRecord]:
    """The 22 indicator tables in one table partitioned by ``table_name``."""
    return [TableRecord(name, path, rows.schema.json(), "table_name", name) for name in INDICATOR_TABLES]


def census_records(path: str, rows: DataFrame, columns: dict[str, dict[str, str]] | None = None) -> list[TableRecord]:
    """The census tables in one table partitioned by ``topic``; ``columns`` tells what to call a topic's columns."""
    return [TableRecord(f"census_small_area_{t}", path, rows.schema.json(), "topic", t, json.dumps(columns[t]) if columns else None) for t in CENSUS_TOPICS]
