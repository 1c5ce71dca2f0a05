"""Keep the indicator store current from newly landed files with Structured Streaming.

Landed indicator files are read as a file stream; every micro-batch is merged
into the keyed store with the same rule as the batch merge (greatest load,
then greatest row id).  That rule is a maximum, so a batch replayed after a
restart changes nothing, and the store after the stream has consumed every
file equals the batch merge of all of them.  The stream's checkpoint records
which files were taken, so a restart picks up only new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regiostat.operators.indicators import INDICATOR_KEY
from regiostat.operators.merge import KeyedStore
from regiostat.schemas import schema_of

STREAM_COLUMNS = (
    "table_name", "tab", "cat01", "area", "time", "unit", "value", "load_id", "row_id",
)


def indicator_store(spark: SparkSession, store_path: str) -> KeyedStore:
    return KeyedStore(spark, store_path, keys=INDICATOR_KEY, partition_by=("table_name",),
                      schema=schema_of("stat_obs"))


def start_indicator_refresh(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the store at ``store_path``.

    With ``available_now`` the stream takes every file present, in one or
    more micro-batches, and stops; otherwise it keeps running.
    """
    store = indicator_store(spark, store_path)
    reader = spark.readStream.schema(schema_of("stat_obs"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        # A new checkpoint counts its batches from 0 again, so numbers alone would look merged already.
        store.merge(batch, batch_id=f"epoch-{epoch_id:012d}-{uuid.uuid4().hex}")

    writer = stream.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def refreshed_store(spark: SparkSession, landing_dir: str, store_path: str,
                    checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every landed file and return the store's indicator columns."""
    query = start_indicator_refresh(spark, landing_dir, store_path, checkpoint_dir,
                                    max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return indicator_store(spark, store_path).current().select(*STREAM_COLUMNS)
