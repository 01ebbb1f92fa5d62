"""Results follow the tables as they are: new files, session time zones, odd numbers, empty tables."""

import datetime as dt

from sanitas.operators import monitoring
from sanitas.plans import inspections
from sanitas.sources.tables import publish


def test_second_call_sees_newly_landed_rows(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/raw_inspections.parquet")
    path = f"{tmp_path}/raw_inspections.parquet"
    first = rows.filter("inspection_id < '2300000'")
    first.write.parquet(path)
    assert inspections.raw(spark, str(tmp_path)).count() == first.count()
    rows.filter("inspection_id >= '2300000' or inspection_id is null").write.mode("append").parquet(path)
    assert inspections.raw(spark, str(tmp_path)).count() == rows.count()


def test_panel_range_is_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    first = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    schema = ("run_id long, offset long, timestamp timestamp, gcs_write_skipped boolean, fetch_skipped boolean, "
              "rows_extracted long, rows_dropped long, chunk_duration_seconds double")
    rows = [(1, 0, first, False, True, 5, 0, 1.0), (2, 0, first - dt.timedelta(seconds=1), False, True, 5, 0, 1.0)]
    try:
        for z in ("America/Chicago", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert [r.run_id for r in monitoring.chunk_panels(spark.createDataFrame(rows, schema)).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_durations_are_finite(spark):
    df = spark.createDataFrame([("o", "d", "e", v) for v in ("1e999", "-1e999", "NaN", " 2.5 ", None)],
                               "origin string, date string, event string, duration string")
    assert [r.duration_seconds for r in monitoring.stage_durations(df).collect()] == [2.5]


def test_empty_partitioned_table_reads_back(spark):
    df = spark.createDataFrame([], "a int, day string")
    got = publish(df, "nothing", partition_by=["day"])
    assert got.columns == ["a", "day"] and got.count() == 0
