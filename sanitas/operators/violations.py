"""Violation analytics over the cleaned inspection table.

Citation counts unnest ``violation_codes``: rows with NULL or empty lists add
nothing and a code cited twice in one inspection counts twice (except for
co-occurrence, which uses each inspection's distinct codes).  Every count is a
``groupBy`` with map-side partial aggregation; the code sheet (a fixed
dictionary of 63 codes) and top-k lists (k rows) are the only broadcast sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import code_label, code_label_or_unknown
from ..functions.numeric import round_half_even, round_half_up, safe_div
from .. import rules


def _sheet(sheet: DataFrame) -> DataFrame:
    # The code sheet is a fixed dictionary (one row per code), so broadcasting
    # it is bounded regardless of inspection volume.
    return F.broadcast(sheet.select("code", "description"))


def explode_codes(insp: DataFrame, *cols: str) -> DataFrame:
    """One row per citation: ``cols`` plus ``code``.  ``explode_outer`` plus a
    NULL filter keeps the optimizer from re-evaluating the code expression in
    an inferred size filter before the generator."""
    return insp.select(*cols, F.explode_outer("violation_codes").alias("code")).filter(F.col("code").isNotNull())


def violation_code_count(insp: DataFrame) -> DataFrame:
    return explode_codes(insp).groupBy("code").agg(F.count(F.lit(1)).alias("violation_count"))


def violation_code_count_description(insp: DataFrame, sheet: DataFrame) -> DataFrame:
    return violation_code_count(insp).join(_sheet(sheet), "code", "left").select(
        "code", "violation_count", "description"
    )


def top_codes(counts: DataFrame, k: int) -> DataFrame:
    """The k most cited codes (ties by the smaller code) with their rank."""
    top = counts.orderBy(F.col("violation_count").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("violation_count").desc(), F.col("code").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def top_violations(insp: DataFrame, sheet: DataFrame, k: int = 20) -> DataFrame:
    """The k most cited codes with description and '<code> - <description>'."""
    top = top_codes(violation_code_count(insp), k)
    return top.join(_sheet(sheet), "code", "left").select(
        "rank", "code", "description",
        code_label(F.col("code"), F.col("description")).alias("code_description"),
        "violation_count",
    ).orderBy("rank")


def violation_code_by_facility_category(insp: DataFrame) -> DataFrame:
    return (
        explode_codes(insp, "facility_category")
        .groupBy("code", "facility_category")
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .orderBy(F.col("code").asc(), F.col("violation_count").desc(), F.col("facility_category"))
    )


def code_pairs(codes_col: str = "violation_codes"):
    """Array of (code_a, code_b) structs, code_a < code_b, over the distinct
    codes of one row.  Pairs are formed inside a row, whose distinct codes are
    bounded by the code domain (two digits)."""
    d = F.array_distinct(F.col(codes_col))
    return F.flatten(
        F.transform(d, lambda a: F.transform(F.filter(d, lambda b: b > a),
                                             lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))))
    )


def violation_cooccurrence(insp: DataFrame) -> DataFrame:
    pairs = insp.select(F.explode(code_pairs()).alias("p")).select("p.code_a", "p.code_b")
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("co_occurrence_count"))


def violation_facility_labeled(insp: DataFrame, sheet: DataFrame) -> DataFrame:
    base = explode_codes(insp, "facility_category").groupBy("code", "facility_category").agg(
        F.count(F.lit(1)).alias("violation_count")
    )
    return base.join(_sheet(sheet), "code", "left").select(
        "code", "facility_category", "violation_count", "description",
        code_label(F.col("code"), F.col("description")).alias("code_description"),
    )


def violation_cooccurrence_top(insp: DataFrame, sheet: DataFrame, k: int = 10) -> DataFrame:
    top = top_codes(violation_code_count(insp), k).select("code")
    pairs = violation_cooccurrence(insp)
    # Semi joins against k codes: bounded broadcast sides.
    pairs = pairs.join(F.broadcast(top.withColumnRenamed("code", "code_a")), "code_a", "left_semi")
    pairs = pairs.join(F.broadcast(top.withColumnRenamed("code", "code_b")), "code_b", "left_semi")
    s = _sheet(sheet)
    out = (
        pairs.join(s.withColumnRenamed("code", "code_a").withColumnRenamed("description", "description_a"),
                   "code_a", "left")
        .join(s.withColumnRenamed("code", "code_b").withColumnRenamed("description", "description_b"),
              "code_b", "left")
    )
    return out.select(
        "code_a", "code_b", "co_occurrence_count", "description_a", "description_b",
        code_label(F.col("code_a"), F.col("description_a")).alias("label_a"),
        code_label(F.col("code_b"), F.col("description_b")).alias("label_b"),
    )


def violation_by_zip(insp: DataFrame) -> DataFrame:
    return explode_codes(insp, "zip").groupBy("zip", "code").agg(F.count(F.lit(1)).alias("violation_count"))


def violation_by_facility(insp: DataFrame) -> DataFrame:
    return explode_codes(insp, "dba_name", "zip", "facility_category").groupBy(
        "dba_name", "zip", "facility_category", "code"
    ).agg(F.count(F.lit(1)).alias("violation_count"))


def violation_by_facility_map(insp: DataFrame) -> DataFrame:
    located = insp.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return explode_codes(located, "dba_name", "address", "latitude", "longitude").groupBy(
        "dba_name", "address", "latitude", "longitude", "code"
    ).agg(F.count(F.lit(1)).alias("violation_count"))


def violation_trends_by_month(insp: DataFrame, sheet: DataFrame) -> DataFrame:
    monthly = (
        explode_codes(insp.withColumn("month", F.trunc("inspection_date", "month")), "month")
        .groupBy("month", "code").agg(F.count(F.lit(1)).alias("violation_count"))
    )
    return monthly.join(_sheet(sheet), "code", "left").select(
        "month", "code", "violation_count",
        code_label_or_unknown(F.col("code"), F.col("description")).alias("code_description"),
    )


def category_breakdown(labeled: DataFrame, code: int | None = None) -> DataFrame:
    """Citations per facility category, for one code or summed over all codes;
    ``is_top`` marks the category with the most citations (ties by name)."""
    base = labeled if code is None else labeled.filter(F.col("code") == F.lit(code))
    per_cat = base.groupBy("facility_category").agg(F.sum("violation_count").cast("bigint").alias("violation_count"))
    # One row per category: a bounded, single-partition ranking.
    w = Window.orderBy(F.col("violation_count").desc(), F.col("facility_category").asc())
    ranked = per_cat.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.withColumn("is_top", F.col("rank") == 1).select(
        "rank", "facility_category", "violation_count", "is_top"
    )


def cooccurrence_matrix(top_pairs: DataFrame, halve: bool = True) -> DataFrame:
    """Strict lower triangle (row_label > col_label) of the symmetric matrix
    over the top codes' labels, zeros included; value = (P + P^T) / 2 when
    ``halve`` (the dashboard's convention), else P + P^T."""
    named = top_pairs.filter(F.col("label_a").isNotNull() & F.col("label_b").isNotNull())
    labels = named.select(F.col("label_a").alias("l")).union(named.select(F.col("label_b").alias("l")))
    # At most k labels: gather them into one row and form the ordered pairs in it.
    grid = labels.agg(F.array_sort(F.collect_set("l")).alias("ls")).select(
        F.explode(F.flatten(F.transform(
            "ls", lambda x: F.transform(F.filter("ls", lambda y: x > y),
                                        lambda y: F.struct(x.alias("row_label"), y.alias("col_label")))
        ))).alias("p")
    ).select("p.row_label", "p.col_label")
    sym = named.select(F.col("label_a").alias("row_label"), F.col("label_b").alias("col_label"),
                       "co_occurrence_count").union(
        named.select(F.col("label_b").alias("row_label"), F.col("label_a").alias("col_label"),
                     "co_occurrence_count"))
    sums = sym.groupBy("row_label", "col_label").agg(F.sum("co_occurrence_count").alias("s"))
    div = 2.0 if halve else 1.0
    return grid.join(sums, ["row_label", "col_label"], "left").select(
        "row_label", "col_label", (F.coalesce(F.col("s"), F.lit(0)) / F.lit(div)).cast("double").alias("value")
    )


def zip_density(insp: DataFrame, code: int | None = None, zips: DataFrame | None = None) -> DataFrame:
    """Per ZIP: citations, distinct business names, citations per name (2 places,
    half to even).  With ``code`` only that code's citations count.  ``zips``
    (a one-column frame) adds listed ZIPs without data as zeros."""
    if code is None:
        cites = F.coalesce(F.array_size("violation_codes"), F.lit(0))
    else:
        cites = F.coalesce(F.size(F.filter("violation_codes", lambda c: c == F.lit(code))), F.lit(0))
    out = insp.groupBy("zip").agg(
        F.sum(cites).cast("bigint").alias("total_violations"),
        F.countDistinct("dba_name").cast("bigint").alias("num_facilities"),
    )
    if zips is not None:
        out = zips.select("zip").distinct().join(out, "zip", "left").fillna(
            0, ["total_violations", "num_facilities"]
        )
    return out.withColumn(
        "violations_per_facility",
        F.coalesce(round_half_even(safe_div(F.col("total_violations"), F.col("num_facilities")), 2), F.lit(0.0)),
    )


def approx_facilities_per_zip(insp: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct business names per ZIP: one
    fixed-size sketch per ZIP, merged map-side, instead of shuffling every
    distinct (zip, name) pair."""
    return insp.groupBy("zip").agg(
        F.approx_count_distinct("dba_name", rsd).cast("bigint").alias("approx_facilities")
    )


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_zips(density: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total_violations").desc(), F.col("zip").asc()]
    return _ranked_top(density, order, k).select(
        "rank", "zip", "total_violations", "num_facilities", "violations_per_facility"
    ).orderBy("rank")


def violation_trend(trends: DataFrame, code: int | None = None) -> DataFrame:
    base = trends if code is None else trends.filter(F.col("code") == F.lit(code))
    return base.groupBy("month").agg(F.sum("violation_count").cast("bigint").alias("violation_count"))


def top_facilities(by_map: DataFrame, sheet: DataFrame | None = None, code: int | None = None,
                   k: int = 40) -> DataFrame:
    """Most-cited located facilities, over all codes or one code."""
    base = by_map if code is None else by_map.filter(F.col("code") == F.lit(code))
    keys = ["dba_name", "address", "latitude", "longitude"]
    totals = base.groupBy(*keys).agg(F.sum("violation_count").cast("bigint").alias("violation_count"))
    order = [F.col("violation_count").desc()] + [F.col(c).asc() for c in keys]
    out = _ranked_top(totals, order, k).select("rank", *keys, "violation_count")
    if code is not None:
        out = out.withColumn("code", F.lit(code).cast("bigint"))
        if sheet is not None:
            out = out.join(_sheet(sheet), "code", "left")
        else:
            out = out.withColumn("description", F.lit(None).cast("string"))
        out = out.withColumn(
            "code_description", code_label_or_unknown(F.col("code"), F.col("description"))
        ).drop("description")
    return out.orderBy("rank")


def code_options(counts_described: DataFrame) -> DataFrame:
    """Cited codes with labels in binary label order, NULL labels last.
    Codes have at most two digits, so this list is bounded."""
    labeled = counts_described.select(
        "code", code_label(F.col("code"), F.col("description")).alias("code_description")
    )
    w = Window.orderBy(F.col("code_description").asc_nulls_last(), F.col("code").asc())
    return labeled.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "position", "code", "code_description"
    )


def code_failure_stats(insp: DataFrame) -> DataFrame:
    cites = explode_codes(insp, "risk", "results")
    stats = cites.groupBy("code").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("risk").contains("high")).alias("high_risk_count"),
        F.count_if(F.col("results") == "fail").alias("fail_count"),
    )
    return stats.select(
        "code", "total_count", "high_risk_count", "fail_count",
        round_half_up(safe_div(F.col("high_risk_count"), F.col("total_count")), 3).alias("pct_high_risk"),
        round_half_up(safe_div(F.col("fail_count"), F.col("total_count")), 3).alias("pct_fail"),
    )


def critical_codes(stats: DataFrame, min_count: int = rules.CRITICAL_MIN_COUNT,
                   min_pct_fail: float = rules.CRITICAL_MIN_PCT_FAIL) -> DataFrame:
    return stats.filter(
        (F.col("total_count") >= min_count) & (F.col("pct_fail") >= min_pct_fail)
    ).select(F.col("code").cast("string").alias("code"), "total_count", "pct_fail")


def hygiene_by_result(flags: DataFrame) -> DataFrame:
    return flags.groupBy("results").agg(
        F.coalesce(F.sum("hand_hygiene_flag"), F.lit(0)).cast("bigint").alias("hand_hygiene_count")
    )
