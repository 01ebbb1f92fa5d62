"""The table of cleaned batches, and chunk metrics from hand-written fetch attempts."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from sanitas.operators import monitoring
from sanitas.schemas import PAGE_FETCH_SCHEMA
from sanitas.sources.tables import PART, write_parts


def test_loading_a_batch_again_replaces_its_rows_only(spark, tmp_path):
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], f"{PART} string, x int")
    assert write_parts(first, "t", str(tmp_path)).count() == 3
    files = {p: os.path.getmtime(p) for p in glob.glob(f"{tmp_path}/t/parts/**/*.parquet", recursive=True)}
    again = spark.createDataFrame([("a", 9, "new")], f"{PART} string, x int, y string")
    got = write_parts(again, "t", str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(3, None), (9, "new")]
    assert all(os.path.getmtime(p) == at for p, at in files.items())
    assert write_parts(first.limit(0), "t", str(tmp_path)).count() == 2
    assert write_parts(first.limit(0), "none", str(tmp_path)).columns == ["x"]


def test_many_parts_share_few_files(spark, tmp_path):
    many = spark.range(500).select(F.col("id").alias(PART), F.col("id").alias("x"))
    assert write_parts(many, "t", str(tmp_path)).count() == 500
    assert len(glob.glob(f"{tmp_path}/t/parts/**/*.parquet", recursive=True)) < 100
    again = spark.createDataFrame([(None, -1), (7, -7)], f"{PART} long, x long")
    assert write_parts(again, "t", str(tmp_path)).agg(F.count("*"), F.sum("x")).head() == (500 + 1, sum(range(500)) - 7 - 7 - 1)


def test_chunk_metrics_take_the_first_success_and_all_time(spark):
    at = [dt.datetime(2025, 1, 1, 0, m, tzinfo=dt.timezone.utc) for m in range(9)]
    rows = [
        (3, 1, 0, 3, 900, 9, 1.5, False, False, False, at[3]), (2, 1, 0, 2, 1000, 10, 2.0, True, False, True, at[2]), (1, 1, 0, 1, 0, 0, None, False, True, False, at[5]),
        (4, 1, 1000, 1, 0, 0, None, True, True, True, at[1]),
    ]
    got = monitoring.chunk_metrics_from_pages(spark.createDataFrame(rows, PAGE_FETCH_SCHEMA)).drop("timestamp").orderBy("offset").collect()
    assert [tuple(r) for r in got] == [(1, 0, 990, 10, 3.5, True, False, True), (1, 1000, 0, 0, None, False, True, False)]
