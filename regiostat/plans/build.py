"""Shared building blocks of the named jobs: landed tables to published frames.

Each function reads the landed tables it needs under ``root`` and returns a
lazy DataFrame; jobs compose them, so Catalyst sees one plan from the Parquet
scans to the result and prunes columns and pushes filters through all of it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators import catalog as cat
from regiostat.operators import indicators as ind
from regiostat.session import new_table_path, store_root
from regiostat.sources.landed import read_landed


def make_current(spark: SparkSession, name: str, path: str) -> None:
    """Make the complete snapshot at ``path`` the one that readers of ``name`` find.

    The switch is one appended record, so readers see the old snapshot or the
    new one, never a part; files of older snapshots stay for jobs still reading them.
    """
    last = _last_switch(spark, name)
    spark.createDataFrame([(path, last.number + 1 if last else 1)], SWITCHES).coalesce(1).write.mode(
        "append").parquet(f"{store_root(spark)}/{name}/_current")


#: Snapshots that were made current; they are numbered, since clocks may run back.
SWITCHES = "path string, number long"


def _last_switch(spark: SparkSession, name: str):
    try:
        return spark.read.schema(SWITCHES).parquet(f"{store_root(spark)}/{name}/_current").orderBy(F.desc("number"), "path").first()
    except AnalysisException:  # never published
        return None


def current_path(spark: SparkSession, name: str) -> str:
    """Where the current snapshot of ``name`` lies."""
    last = _last_switch(spark, name)
    if last is None:
        raise LookupError(f"{name} was never published under {store_root(spark)}")
    return last.path


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The current snapshot of a table written by ``publish``."""
    return spark.read.parquet(current_path(spark, name))


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Write ``df`` as a published Parquet table that replaces its last snapshot, and read it back.

    Reading the written table back cuts the lineage, so later steps start
    from stored files rather than recomputing, and survive lost executors.
    """
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    make_current(spark, name, path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def staged_table_list(spark: SparkSession, root: str) -> DataFrame:
    return cat.stage_table_list(read_landed(spark, root, "table_list"))


def members(spark: SparkSession, root: str) -> DataFrame:
    return cat.current_members(read_landed(spark, root, "table_members"))


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.item_catalog(staged_table_list(spark, root), members(spark, root))


def item_lookup(spark: SparkSession, root: str) -> DataFrame:
    return ind.item_lookup(members(spark, root), staged_table_list(spark, root))


def current_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.current_indicators(ind.with_labels(read_landed(spark, root, "stat_obs")), ind.STAGED_COLUMNS)


def indicator_mart(spark: SparkSession, root: str) -> DataFrame:
    staged = ind.stage_indicators(current_indicators(spark, root))
    return ind.indicator_mart(staged, item_lookup(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ind.series_coverage(indicator_mart(spark, root))
