"""Extraction of a whole paged feed into landed files, which a stopped run takes up again.

Pages are fetched in waves, in parallel within a wave.  A wave lands as one NDJSON file for
each page, then its metrics are written, and last a progress record names the next offset.
A run that starts again goes on from the latest record; what the stopped run did
of its last wave is done anew or found in place.  The manifest comes after the last page, so
readers never see a part of the feed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CHUNK_METRICS_SCHEMA
from .feed import read_paged
from .files import names_in, read_text, write_files, write_text
from .landing import landed_lines, read_manifest, write_manifest
from .tables import new_version_id

#: Gives the records of so many pages from an offset on: offset of the page, record as JSON text, seconds it took.
PageReader = Callable[[int, int], DataFrame]


def web_pages(spark: SparkSession, url: str, page_size: int = 1000, attempts: int = 5, backoff: float = 2.0) -> PageReader:
    """Pages of a web feed, each tried up to ``attempts`` times; a page that stays unreadable fails the run."""
    return lambda first, pages: read_paged(spark, url, first, pages * page_size, page_size, attempts, backoff)


def page_name(offset: int) -> str:
    return f"offset_{offset}.json"


def progress(spark: SparkSession, folder: str) -> dict:
    """The latest progress record: the next offset, whether the feed ended there, and the metrics written so far."""
    records = names_in(spark, f"{folder}/_progress")
    return json.loads(read_text(spark, f"{folder}/_progress/{records[-1]}")) if records else {"next_offset": 0, "ended": False, "metrics": []}


def extract_to_landing(spark: SparkSession, pages: PageReader, folder: str, date: str, page_size: int = 1000, wave: int = 64, most_waves: int | None = None) -> bool:
    """Land all pages of a feed in ``folder`` and commit them by a manifest; True once that is done.

    ``most_waves`` ends a run early.  Calling again takes it up where it stopped; once the manifest is
    written, calling again for the same folder changes nothing."""
    folder = folder.rstrip("/")
    if read_manifest(spark, folder):
        return True
    at, waves = progress(spark, folder), 0
    while not at["ended"]:
        if most_waves is not None and waves == most_waves:
            return False
        at, waves = land_wave(spark, pages, folder, at, page_size, wave), waves + 1
    files = [page_name(n) for n in range(0, at["next_offset"], page_size)]
    write_manifest(spark, folder, date, files)
    return True


def land_wave(spark: SparkSession, pages: PageReader, folder: str, at: dict, page_size: int, wave: int) -> dict:
    """Land the next pages and return the new progress record."""
    first, attempt = at["next_offset"], f"{folder}/_fetched/{new_version_id()}"
    pages(first, wave).write.parquet(attempt)  # each page is fetched once, whatever is read from it below
    fetched = spark.read.parquet(attempt)
    found = fetched.groupBy("offset").agg(F.count("*").alias("rows"), F.max("seconds").alias("seconds"))
    sizes = {r.offset: r.rows for r in found.collect()}
    offsets = range(first, first + len(sizes) * page_size, page_size)
    if sizes.keys() != set(offsets) or any(sizes[o] != page_size for o in offsets[:-1]):
        raise ValueError(f"the feed has gaps after offset {first}: {sorted(sizes.items())}")
    if sizes:
        write_files(fetched.select(F.format_string("offset_%d.json", "offset").alias("file"), F.col("record").alias("value")), folder)
    no = F.lit(False)
    found.select(
        F.lit(None).cast("long").alias("run_id"), "offset", F.col("rows").alias("rows_extracted"), F.lit(0).cast("long").alias("rows_dropped"),
        F.col("seconds").alias("chunk_duration_seconds"), no.alias("delay_applied"), no.alias("fetch_skipped"), no.alias("gcs_write_skipped"), F.current_timestamp().alias("timestamp"),
    ).write.parquet(f"{attempt}-metrics")
    ended = len(sizes) < wave or sizes[offsets[-1]] < page_size
    at = {"next_offset": offsets.stop, "ended": ended, "metrics": [*at["metrics"], f"{attempt}-metrics"]}
    write_text(spark, f"{folder}/_progress/{first:015d}.json", json.dumps(at))
    return at


def extraction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page that has landed so far."""
    written = progress(spark, folder.rstrip("/"))["metrics"]
    return spark.read.schema(CHUNK_METRICS_SCHEMA).parquet(*written) if written else spark.createDataFrame([], CHUNK_METRICS_SCHEMA)


def extracted_records(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines of a committed extraction; none before its manifest is written."""
    listed = (read_manifest(spark, folder) or {"files": []})["files"]
    return landed_lines(spark, folder, spark.createDataFrame([(f,) for f in listed], "file string"))
