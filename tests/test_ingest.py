"""The incremental ingest when files are late, manifests are read again, or a merge breaks off."""

import datetime as dt

from pyspark.sql import functions as F

from sanitas.operators import cleaning
from sanitas.schemas import MANIFEST_SCHEMA
from sanitas.streaming import ingest
from sanitas.streaming.stage_events import dedupe_stage_event_stream


def area(spark, sf001, tmp_path, n=6):
    """The rows of a few landed files, and a function that lands, commits and ingests."""
    raw = spark.read.parquet(f"{sf001}/raw_inspections.parquet")
    files = [r[0] for r in raw.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").limit(n).collect()]

    def land(*names):
        raw.filter(F.col("source_file").isin(*names)).write.mode("append").partitionBy("source_file").parquet(f"{tmp_path}/raw")

    def commit(*names, complete=True):
        now = dt.datetime(2025, 1, 1)
        spark.createDataFrame([(1, now.date(), list(names), complete, now)], MANIFEST_SCHEMA).write.mode("append").parquet(f"{tmp_path}/manifests")

    def run(checkpoint="a"):
        return ingest.ingest_incremental(spark, f"{tmp_path}/raw", f"{tmp_path}/manifests", f"{tmp_path}/tables", f"{tmp_path}/{checkpoint}")

    def same(got, *names):
        expected = cleaning.cleaned_core(raw.filter(F.col("source_file").isin(*names)))
        return got.count() == expected.count() > 0 and got.exceptAll(expected).isEmpty()

    return files, land, commit, run, same


def test_late_files_and_new_checkpoint_folders_lose_nothing(spark, sf001, tmp_path):
    files, land, commit, run, same = area(spark, sf001, tmp_path)
    land(files[0], files[4])
    commit(files[0], files[1])
    commit(files[4], complete=False)
    assert same(run(), files[0])
    assert [r[0] for r in ingest.pending_files(spark, f"{tmp_path}/tables").collect()] == [files[1]]
    land(files[1])
    assert same(run(), *files[:2])  # no new manifest
    land(files[2])
    commit(files[2], "never-landed")
    assert same(run("b"), *files[:3])  # reads all manifests again
    land(files[3])
    commit(files[3])
    commit(files[4])
    assert same(run("c"), *files[:5]) and same(run("c"), *files[:5])


def test_a_merge_that_broke_off_is_done_again(spark, sf001, tmp_path, monkeypatch):
    files, land, commit, run, same = area(spark, sf001, tmp_path, 3)
    land(*files)
    commit(*files[:2])
    assert same(run(), *files[:2])
    commit(files[2])
    log = ingest._log
    monkeypatch.setattr(ingest, "COMMITS", "commit string, part int, path string, broken long")  # writing the log entry fails
    try:
        run()
    except Exception:
        pass
    monkeypatch.undo()
    assert log is ingest._log and same(run(), *files)


def test_accepted_events_outlive_their_checkpoint(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/stage_events.parquet")
    middle = events.agg(F.percentile_approx("ts", 0.5)).head()[0]
    for part, checkpoint in ((events.filter(F.col("ts") <= middle), "a"), (events.filter(F.col("ts") > middle), "b")):
        part.write.mode("append").parquet(f"{tmp_path}/events")
        got = dedupe_stage_event_stream(spark, f"{tmp_path}/events", f"{tmp_path}/tables", f"{tmp_path}/{checkpoint}")
    assert got.count() == events.select("date", "event").distinct().count()
    assert got.join(events, ["date", "event"]).filter(events.ts < got.ts).count() == 0


def test_a_merge_leaves_one_file_in_each_small_partition(spark, sf001, tmp_path):
    files, land, commit, run, same = area(spark, sf001, tmp_path)
    land(*files)
    commit(*files)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many tasks, as with much data
    try:
        assert same(run(), *files)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = [p.parent for p in (tmp_path / "tables").glob("ingest_state/state/*/*/*.parquet")]
    assert folders and len(folders) == len(set(folders))
