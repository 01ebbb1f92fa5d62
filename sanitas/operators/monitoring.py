"""Operational data: stage completion events and extraction chunk metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.text import strip_ws
from .cleaning import dedupe_by_key


def dedupe_stage_events(events: DataFrame) -> DataFrame:
    """First event per (date, event): earliest ts, then smallest event_id."""
    return dedupe_by_key(events, ["date", "event"], [F.col("ts"), F.col("event_id")])


def stage_durations(accepted: DataFrame) -> DataFrame:
    """Accepted events whose trimmed duration is a finite number."""
    txt = strip_ws(F.col("duration"))
    numeric = txt.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    d = F.when(numeric, txt.try_cast("double"))
    out = accepted.select("origin", "date", "event", d.alias("duration_seconds"))
    return out.filter(F.abs("duration_seconds") < float("inf"))


def chunk_summary(metrics: DataFrame) -> DataFrame:
    """One row per (run_id, offset): the latest attempt plus the attempt count."""
    cols = [c for c in metrics.columns if c not in ("run_id", "offset")]
    packed = F.struct(F.col("timestamp"), *[F.col(c).alias(f"_{c}") for c in cols])
    agg = metrics.groupBy("run_id", "offset").agg(F.max(packed).alias("_l"), F.count(F.lit(1)).alias("attempts"))
    return agg.select("run_id", "offset", *[F.col(f"_l._{c}").alias(c) for c in cols], "attempts")


def chunk_panels(metrics: DataFrame, start: str = rules.PANEL_START, end: str = rules.PANEL_END) -> DataFrame:
    ts = F.col("timestamp")
    inside = (ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end)))
    return metrics.filter(inside).select(
        "run_id", "offset", "timestamp",
        F.when(F.col("gcs_write_skipped"), 1).otherwise(0).cast("bigint").alias("write_failure"),
        F.when(F.col("fetch_skipped"), 1).otherwise(0).cast("bigint").alias("fetch_failure"),
        "rows_extracted", "rows_dropped", "chunk_duration_seconds",
    )


def chunk_metrics_from_pages(fetches: DataFrame) -> DataFrame:
    """One metrics row per extracted chunk from the log of fetch attempts.

    Row counts and flags come from the first attempt that succeeded, the duration from all
    attempts.  A chunk without a successful attempt counts as skipped, with no rows."""
    worked = ~F.col("fetch_skipped")
    first = F.min(F.when(worked, F.struct("attempt", "fetch_id", "rows_received", "rows_dropped", "delay_applied", "write_skipped")))
    chunks = fetches.groupBy("run_id", "offset").agg(first.alias("f"), F.sum("seconds").alias("seconds"), F.max("logged_at").alias("timestamp"))
    return chunks.select(
        "run_id", "offset",
        F.coalesce(F.col("f.rows_received") - F.col("f.rows_dropped"), F.lit(0)).alias("rows_extracted"),
        F.coalesce("f.rows_dropped", F.lit(0)).alias("rows_dropped"),
        F.col("seconds").alias("chunk_duration_seconds"),
        F.coalesce("f.delay_applied", F.lit(False)).alias("delay_applied"),
        F.col("f").isNull().alias("fetch_skipped"),
        F.coalesce("f.write_skipped", F.lit(False)).alias("gcs_write_skipped"),
        "timestamp",
    )


STAGES = ("extractor", "cleaner", "loader")


def run_status(manifests: DataFrame, landed: DataFrame, events: DataFrame) -> DataFrame:
    """Per landing run date: its runs, the files they list, which of those are absent, files that no
    complete manifest commits, and how far the three processing stages got.

    ``landed`` has path and landed_at.  Each input is reduced to one row for each date or file before
    it is joined."""
    complete = F.coalesce("upload_complete", F.lit(False))
    runs = manifests.groupBy("run_date").agg(F.count_distinct("run_id").alias("runs"), F.count_distinct(F.when(complete, F.col("run_id"))).alias("complete_runs"))
    listed = manifests.filter(complete).select("run_date", F.explode("files").alias("path")).distinct()
    present = landed.select("path").distinct().withColumn("here", F.lit(True))
    files = listed.join(present, "path", "left").groupBy("run_date").agg(F.count("*").alias("listed_files"), F.count_if(F.col("here").isNull()).alias("absent_files"))
    in_folder = landed.withColumn("run_date", valid_date(F.split_part("path", F.lit("/"), F.lit(2))))
    committed = listed.select("path").distinct().withColumn("committed", F.lit(True))
    folders = in_folder.join(committed, "path", "left").groupBy("run_date").agg(F.count_if(F.col("committed").isNull()).alias("uncommitted_files"), F.max("landed_at").alias("last_landed_at"))
    done = [F.min(F.when(F.col("event") == f"{s}_completed", F.col("ts"))).alias(f"{s}_completed_at") for s in STAGES]
    stages = events.withColumn("run_date", valid_date(F.col("date"))).groupBy("run_date").agg(*done)
    out = runs
    for part in (files, folders, stages):
        out = out.join(part, "run_date", "full")
    counts = ["runs", "complete_runs", "listed_files", "absent_files", "uncommitted_files"]
    waiting = F.coalesce(*[F.when(F.col(f"{s}_completed_at").isNull(), s) for s in STAGES])
    return out.filter("run_date is not null").select(
        "run_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "last_landed_at", *[f"{s}_completed_at" for s in STAGES], waiting.alias("waiting_for"))


def valid_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text))
