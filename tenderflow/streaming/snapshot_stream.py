"""Keep a stored snapshot current as feed members land, with Structured Streaming.

The landed members are read as a file stream with their declared schema.
Each micro-batch is folded into the versioned snapshot store
(:func:`tenderflow.plans.snapshot_store.fold`) from ``foreachBatch``. The
stream's checkpoint records which landed files were consumed, so a restart
resumes after the last committed batch. A batch that was folded and published
but not yet committed is folded again after a restart; folding is idempotent
(maximum winner, set of history items, minimum deletion time), so that replay
changes nothing. No watermark is used: a late version still joins the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderflow.plans import snapshot_store
from tenderflow.sources import feed


def member_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed member files (Parquet) as a stream with the declared member schema."""
    reader = spark.readStream.schema(feed.MEMBER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start(spark: SparkSession, landing: str, store: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None,
          processing_time: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Start folding landed members into ``store``; returns the running query.

    The store is compacted whenever so many versions have come, so that reading stays cheap.
    """
    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        if snapshot_store.fold(batch.sparkSession, store, batch) % compact_every == 0:
            snapshot_store.compact(batch.sparkSession, store)

    writer = (member_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(fold_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything landed so far, stop, and return the stored snapshot."""
    query = start(spark, landing, store, checkpoint, available_now=True,
                  max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return snapshot_store.read_snapshot(spark, store)
