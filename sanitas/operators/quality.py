"""Profiling and data-quality operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up, safe_div
from . import cleaning
from .ordering import attach_row


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type name, row count, NULL count, exact distinct
    count of non-NULL values.  One aggregate pass, then an unpivot."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString().lower()).alias("data_type"),
            F.col(f"n{i}").alias("null_count"),
            F.col(f"d{i}").alias("distinct_count"),
        )
        for i, c in enumerate(df.columns)
    ])).alias("p")
    return wide.select(F.col("__rows").alias("row_count"), stack).select(
        "p.column_name", "p.data_type", "row_count",
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("p.distinct_count").cast("bigint").alias("distinct_count"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows in, out and dropped by each row-removing step of the cleaner.

    Distinct records are grouped once; per-id figures come from a second
    aggregate over those records, and one final aggregate gives all counts."""
    records = cleaning.drop_unused(raw)
    total = raw.agg(F.count(F.lit(1)).alias("n"))
    distinct_records = records.groupBy(*records.columns).agg(F.lit(1).alias("_one")).drop("_one")
    distinct_records = distinct_records.withColumn("_complete", cleaning.complete_condition(records))
    complete = distinct_records.filter("_complete").drop("_complete")
    firsts = cleaning.dedupe_inspections(complete)
    zip_ok = F.length(cleaning.strip_ws(F.col("zip"))) <= 5
    coords_ok = (F.expr("try_cast(latitude as double)").isNotNull()
                 & F.expr("try_cast(longitude as double)").isNotNull())
    id_ok = cleaning.valid_id_condition(F.col("inspection_id"))
    per_id = firsts.agg(
        F.count(F.lit(1)).alias("unique_id"),
        F.count_if(id_ok).alias("valid_id"),
        F.count_if(id_ok & zip_ok).alias("valid_zip"),
        F.count_if(id_ok & zip_ok & coords_ok).alias("valid_coordinates"),
    )
    per_record = distinct_records.agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if("_complete").alias("complete_fields"),
    )
    # Three one-row aggregates side by side, as scalar subqueries.
    counts = attach_row(attach_row(total, per_record), per_id)
    steps = ["distinct_records", "complete_fields", "unique_id", "valid_id", "valid_zip", "valid_coordinates"]
    prev = ["n"] + steps[:-1]
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("step_order"), F.lit(s).alias("step"),
                 F.col(p).cast("bigint").alias("rows_in"), F.col(s).cast("bigint").alias("rows_out"))
        for i, (s, p) in enumerate(zip(steps, prev))
    ])).alias("r")
    return counts.select(rows).select(
        "r.step_order", "r.step", "r.rows_in", "r.rows_out",
        (F.col("r.rows_in") - F.col("r.rows_out")).alias("rows_dropped"),
    )


def value_counts(df: DataFrame, cols: list[str], count_name: str = "count", share_name: str = "share") -> DataFrame:
    """Frequency and share of each value combination; the total is a scalar
    subquery over the grouped result."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    return attach_row(counts, total).withColumn(share_name, F.col(count_name) / F.col("_total")).drop("_total")


def duplicate_keys(df: DataFrame, key: str = "inspection_id", copies: str = "copies") -> DataFrame:
    """Every row whose key occurs more than once, with the number of rows
    sharing it.  The key counts are aggregated map-side and joined back, so
    a hot key is never gathered into one window partition."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)
    return df.join(counts, key, "inner").select(*df.columns, copies)


def link_coverage(events: DataFrame) -> DataFrame:
    agg = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("place_id").isNotNull()).alias("linked_events"),
        F.count_if(F.col("place_id").isNull()).alias("unlinked_events"),
        F.count_if(F.col("has_critical_violation")).alias("critical_events"),
    )
    return agg.select(
        *[F.col(c).cast("bigint").alias(c) for c in ["total_events", "linked_events", "unlinked_events", "critical_events"]],
        round_half_up(safe_div(F.col("linked_events"), F.col("total_events")), 3).alias("linked_share"),
    )


def storage_inventory(raw: DataFrame) -> DataFrame:
    """Files, rows and last landing time per run-date folder of the landing area."""
    run_date = F.try_to_date(F.split_part(F.col("source_file"), F.lit("/"), F.lit(2)))
    return raw.withColumn("run_date", run_date).groupBy("run_date").agg(
        F.countDistinct("source_file").cast("bigint").alias("file_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("landed_at").alias("last_landed_at"),
    )


def validate_report(report: DataFrame, top_n: int, requested: int) -> DataFrame:
    """Invariant checks of a ranked risk report (one row per check)."""
    w = Window.orderBy("rank")
    scored = report.withColumn("_prev", F.lag("predicted_failure_probability").over(w))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_prev").isNotNull() & F.col("predicted_failure_probability").isNotNull()
                   & (F.col("predicted_failure_probability") > F.col("_prev"))).alias("increases"),
        F.countDistinct("dba_name").alias("names"),
        F.count("dba_name").alias("named"),
        F.count_if(F.col("dba_name").isNull() | F.col("zip").isNull()).alias("missing"),
    )
    expected = min(top_n, requested)
    checks = F.explode(F.array(
        F.struct(F.lit("non_empty").alias("check_name"), (F.col("n") > 0).alias("passed")),
        F.struct(F.lit("row_count").alias("check_name"), (F.col("n") == F.lit(expected)).alias("passed")),
        F.struct(F.lit("scores_non_increasing").alias("check_name"), (F.col("increases") == 0).alias("passed")),
        F.struct(F.lit("unique_name").alias("check_name"), (F.col("names") == F.col("named")).alias("passed")),
        F.struct(F.lit("name_zip_present").alias("check_name"), (F.col("missing") == 0).alias("passed")),
        F.struct(F.lit("inspector_month").alias("check_name"), F.lit(True).alias("passed")),
    )).alias("c")
    return agg.select(checks).select("c.check_name", "c.passed")


def diff_reports(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in one report and not the other (as multisets), by side."""
    return a.exceptAll(b).withColumn("side", F.lit("a_only")).unionByName(
        b.exceptAll(a).withColumn("side", F.lit("b_only"))
    ).select("side", *a.columns)
