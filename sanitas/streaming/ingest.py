"""Incremental ingest: clean newly committed raw files into one table.

The stream follows the commit markers (manifests), never file arrival.  Each
micro-batch (``foreachBatch``) adds the files that its complete manifests list to a
ledger.  Listed files that have landed and aren't merged yet are then merged into the state
table, which keeps per inspection id the earliest complete raw record (the
cleaner's choice, before its row filters).  A listed file that hasn't landed stays in the ledger
and is merged as soon as it is there, without a new manifest.  The cleaned table is
that state with the cleaner's filters and normalisation applied, so the
result always equals a batch cleaning of every committed row.

The state is kept copy-on-write by partition: ids are hashed by their first
characters into a fixed number of partitions, a merge reads and rewrites only
the partitions its ids fall into (new inspections carry recent ids, so few),
and a commit log names the current folder of every partition.  The work of a
merge therefore grows with the new files, not with the history.

The log also tells which files are merged.  It is the only record that counts: a merge
that broke off left no entry and is done again, and manifests that are read
again, even from a new checkpoint folder, bring nothing that isn't known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import cleaning
from ..schemas import CLEANED_CORE_COLUMNS, MANIFEST_SCHEMA, RAW_SCHEMA
from ..sources.files import exists
from ..sources.tables import cut_lineage, new_version_id, work_root

STATE_SCHEMA = StructType([StructField(c, StringType()) for c in cleaning.FEED_COLUMNS])

STATE_TABLE = "ingest_state"
PARTS = 4096


def state_part(inspection_id: Column) -> Column:
    """State partition of an id: a hash of its first four characters.  Ids
    are issued in increasing order, so a batch of new inspections touches
    few partitions, and only those are rewritten."""
    return F.pmod(F.xxhash64(F.substring(inspection_id, 1, 4)), F.lit(PARTS)).cast("int")


COMMITS = "commit string, part int, path string"


def _log(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/{STATE_TABLE}/_commits"


def _current_state(spark: SparkSession, table_root: str, parts: list[int] | None = None) -> DataFrame:
    """The state's records, or those of some partitions, each from the latest commit that wrote it."""
    paths = []
    if exists(spark, _log(table_root)):
        log = spark.read.schema(COMMITS).json(_log(table_root)).where("part is not null")
        log = log if parts is None else log.filter(F.col("part").isin(parts))
        paths = [r.path for r in log.groupBy("part").agg(F.max_by("path", "commit").alias("path")).collect()]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def _ledger(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    """Files that are ``listed`` by a complete manifest, or ``merged`` (source_file, commit)."""
    path = f"{table_root.rstrip('/')}/{STATE_TABLE}/{name}"
    schema = "source_file string, commit string"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def pending_files(spark: SparkSession, table_root: str) -> DataFrame:
    """Committed files that aren't merged yet, because they haven't landed or a merge broke off."""
    merged = _ledger(spark, table_root, "merged")
    if exists(spark, _log(table_root)):
        merged = merged.join(spark.read.schema(COMMITS).json(_log(table_root)).select("commit").distinct(), "commit", "left_semi")
    else:
        merged = merged.limit(0)
    return _ledger(spark, table_root, "listed").select("source_file").distinct().join(merged, "source_file", "left_anti")


def merge_pending(spark: SparkSession, raw_root: str, table_root: str) -> None:
    """Merge the pending files that have landed into the state, as one commit."""
    if not exists(spark, raw_root):
        return
    # The landing area is partitioned by source file, so the join prunes the scan to these files.
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_root).select(*cleaning.FEED_COLUMNS, "source_file")
    # Written once: what is merged and what is recorded as merged are the same rows, even if more files land meanwhile.
    landed = cut_lineage(raw.join(pending_files(spark, table_root), "source_file"))
    if landed.isEmpty():
        return
    commit, base = new_version_id(), f"{table_root.rstrip('/')}/{STATE_TABLE}"
    records = cleaning.drop_incomplete(cleaning.drop_unused(landed)).withColumn("_part", state_part(F.col("inspection_id")))
    parts = [r[0] for r in records.select("_part").distinct().collect()]
    merged = _current_state(spark, table_root, parts).unionByName(records.drop("_part"))
    merged = cleaning.dedupe_inspections(merged).withColumn("_part", state_part(F.col("inspection_id")))
    # A partition's rows come together first, or every task would leave a small file in every partition; large ones are cut again.
    merged.hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(f"{base}/state/{commit}")
    landed.select("source_file", F.lit(commit).alias("commit")).distinct().write.mode("append").parquet(f"{base}/merged")
    entries = [(commit, p, f"{base}/state/{commit}/_part={p}") for p in parts] or [(commit, None, None)]
    spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("append").json(_log(table_root))


def cleaned_from_state(state: DataFrame) -> DataFrame:
    """Apply the cleaner's post-dedup steps to the state records."""
    df = cleaning.valid_ids(state)
    df = cleaning.clean_zip(df)
    df = cleaning.clean_coordinates(df)
    df = cleaning.normalize_text_columns(df)
    df = cleaning.fix_city(df)
    df = cleaning.map_risk(df)
    df = cleaning.standardize_inspection_type(df)
    df = cleaning.standardize_results(df)
    df = cleaning.parse_inspection_date(df)
    df = cleaning.tokenize_violations(df, "headers")
    return df.select(*CLEANED_CORE_COLUMNS)


def ingest_incremental(
    spark: SparkSession,
    raw_root: str,
    manifest_root: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ingest stream until all committed input is processed
    (``availableNow``), then return the cleaned table.

    ``raw_root`` holds the landed raw rows as Parquet partitioned by
    ``source_file`` (so a merge reads only its own files); ``manifest_root``
    receives manifest files as runs commit."""

    def process(manifests: DataFrame, batch_id: int) -> None:
        complete = manifests.filter(F.coalesce(F.col("upload_complete"), F.lit(False)))
        files = complete.select(F.explode("files").alias("source_file"), F.lit(None).cast("string").alias("commit")).distinct()
        files.write.mode("append").parquet(f"{table_root.rstrip('/')}/{STATE_TABLE}/listed")
        merge_pending(spark, raw_root, table_root)

    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(manifest_root)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_pending(spark, raw_root, table_root)  # files that landed after their manifest
    return cleaned_from_state(_current_state(spark, table_root))


def default_checkpoint(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/streams/{name}"
