"""Landing-area round trips in a fresh temporary folder."""

import glob
import os
import tempfile

from pyspark.sql import functions as F
from sanitas.sources.tables import current, publish
from sanitas.schemas import RAW_FEED_SCHEMA


def _feed(spark, n):
    rows = [tuple([f"{1000000 + i}"] + [f"v{i}"] * (len(RAW_FEED_SCHEMA.fields) - 1)) for i in range(n)]
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)


def test_publish_versions_never_overwrite(spark):
    root = tempfile.mkdtemp(prefix="sanitas-table-")
    a = publish(spark.range(3), "n", root)
    b = publish(spark.range(5), "n", root)
    assert a.count() == 3 and b.count() == 5 and current(spark, "n", root).count() == 5


def test_service_cleaner_job_writes_thirty_columns_idempotently(spark, sf0001):
    from sanitas.plans import operations
    first = operations.clean_inspections(spark, sf0001)
    assert len(first.columns) == 30
    n = first.count()
    again = operations.clean_inspections(spark, sf0001)
    assert again.count() == n
    assert again.select("inspection_id").distinct().count() == n


def test_cut_lineage_without_checkpoint_folder_writes_a_table(spark, monkeypatch, tmp_path):
    from sanitas.sources.tables import cut_lineage
    df = spark.range(50).withColumn("y", F.col("id") * 2)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr("sanitas.sources.tables.work_root", lambda spark: str(tmp_path))
    out = cut_lineage(df)
    assert out.count() == 50 and sorted(out.columns) == ["id", "y"]
    plan = out._jdf.queryExecution().analyzed().toString()
    assert "Range" not in plan  # read back from the written table, not recomputed
