"""Stage completion events as a stream: accept the first event per run date
and event name; later repeats are ignored, across batches and restarts.

Each micro-batch reduces its events to one candidate per (date, event) (the
earliest ts, then the smallest event_id), drops keys already accepted, and
appends the rest to the accepted-events table.  That table is the deduplication
state: events that are read again, after a failure or from a new checkpoint
folder, find their keys in it and add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.monitoring import dedupe_stage_events
from ..schemas import STAGE_EVENT_SCHEMA
from ..sources.files import exists


def accepted_events(spark: SparkSession, table_root: str) -> DataFrame:
    """The events accepted so far."""
    path = f"{table_root.rstrip('/')}/accepted_events"
    return spark.read.schema(STAGE_EVENT_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], STAGE_EVENT_SCHEMA)


def dedupe_stage_event_stream(spark: SparkSession, events_root: str, table_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the dedup stream over event files until caught up; return the accepted events."""

    def process(batch: DataFrame, batch_id: int) -> None:
        known = accepted_events(spark, table_root).select("date", "event")
        first = dedupe_stage_events(batch).join(known, ["date", "event"], "left_anti").select(batch.columns)
        first.write.mode("append").parquet(f"{table_root.rstrip('/')}/accepted_events")

    reader = spark.readStream.schema(STAGE_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(events_root).writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return accepted_events(spark, table_root)
