"""Per-entity visit histories: prior counts and rates, next-visit labels,
gaps, lags, calendar features, target rates and tiers.

Visits of an entity are ordered by inspection date, then inspection id, which
makes every window a total order.  The entity is a parameter (a place id for
linked events, a business name for cleaned inspections).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions.numeric import safe_div
from .ordering import attach_row, running_within, shifted


def visit_window(entity: str) -> Window:
    return Window.partitionBy(entity).orderBy(F.col("inspection_date").asc(), F.col("inspection_id").asc())


def fail_flag(result: Column) -> Column:
    return F.when(result == "fail", 1).otherwise(0).cast("bigint")


def visit_positions(df: DataFrame, entity: str, sums: list[str] = ()) -> DataFrame:
    """``_pos``: 0-based position of each visit within its entity by
    (inspection_date, inspection_id), plus prior sums of ``sums``.  Buckets are
    visit days, so even an entity holding a large share of all visits is
    ranked in many small pieces (see ``ordering.running_within``)."""
    day = F.coalesce(F.datediff(F.col("inspection_date"), F.lit("1970-01-01").cast("date")), F.lit(-10 ** 6))
    order = [F.col("inspection_date").asc(), F.col("inspection_id").asc()]
    return running_within(df, [entity], day, order, list(sums), "_pos")


def history_features(events: DataFrame, entity: str = "place_id", drop_first: bool = True) -> DataFrame:
    """Prior-visit counts, sums and rates per visit; each entity's first visit
    is dropped (its ratios would divide by zero)."""
    df = events.select(
        "inspection_id", entity, "inspection_date",
        fail_flag(F.col("result")).alias("fail"),
        F.coalesce(F.col("has_critical_violation").cast("bigint"), F.lit(0)).alias("_crit"),
        F.coalesce(F.col("num_violations"), F.lit(0)).cast("bigint").alias("_viol"),
    )
    df = visit_positions(df, entity, ["_crit", "_viol", "fail"])
    df = df.select(
        "inspection_id", entity, "inspection_date", "fail",
        (F.col("_pos") + 1).alias("inspection_number"),
        F.col("_pos").alias("total_prior_inspections"),
        F.col("_crit_before").cast("bigint").alias("prior_critical_violations"),
        F.col("_viol_before").cast("bigint").alias("prior_total_violations"),
        F.col("fail_before").cast("bigint").alias("prior_failures"),
    )
    df = df.withColumns({
        "avg_prior_violations_per_inspection": safe_div(F.col("prior_total_violations"), F.col("total_prior_inspections")),
        "fail_rate": safe_div(F.col("prior_failures"), F.col("total_prior_inspections")),
    })
    if drop_first:
        df = df.filter(F.col("inspection_number") > 1)
    return df.select(
        "inspection_id", entity, "inspection_date", "fail", "inspection_number", "total_prior_inspections",
        "prior_critical_violations", "prior_total_violations", "avg_prior_violations_per_inspection",
        "prior_failures", "fail_rate",
    )


def next_outcome_labels(events: DataFrame, entity: str = "place_id") -> DataFrame:
    """Whether the next visit fails / has a critical violation; last visits drop."""
    pos = visit_positions(events.select("inspection_id", entity, "inspection_date", "result",
                                        "has_critical_violation"), entity)
    nxt = shifted(pos, [entity], "_pos", ["inspection_id", "result", "has_critical_violation"], 1, "_next")
    return nxt.filter(F.col("inspection_id_next").isNotNull()).select(
        "inspection_id", entity,
        fail_flag(F.col("result_next")).alias("future_fail"),
        F.when(F.col("has_critical_violation_next"), 1).otherwise(0).cast("bigint").alias("future_has_critical_violation"),
    )


def days_since_last(events: DataFrame, entity: str = "place_id") -> DataFrame:
    """Days since the previous visit; first visits get the median gap of the
    whole table (an exact, partially aggregated percentile over integer gaps)."""
    pos = visit_positions(events.select("inspection_id", entity, "inspection_date"), entity)
    prev = shifted(pos, [entity], "_pos", ["inspection_date"], -1, "_prev")
    gaps = prev.select("inspection_id", entity,
                       F.datediff("inspection_date", "inspection_date_prev").cast("double").alias("gap"))
    med = gaps.agg(F.median("gap").alias("_median"))
    out = attach_row(gaps, med)
    return out.select("inspection_id", entity, F.coalesce("gap", "_median").alias("days_since_last"))


def lag_features(df: DataFrame, cols=None, lags=(1, 2), entity: str = "dba_name") -> DataFrame:
    """Lags of the sequence columns, days since each lagged visit and the
    change in violation count; rows lacking any lag are dropped."""
    cols = rules.SEQUENCE_COLUMNS if cols is None else cols
    base = visit_positions(df.select("inspection_id", entity, "inspection_date", *[c for c in cols if c != entity]), entity)
    out = base
    for n in lags:
        out = shifted(out, [entity], "_pos", [*cols, "inspection_date"], -n, f"_lag{n}")
        out = out.withColumn(f"days_since_lag{n}", F.datediff("inspection_date", f"inspection_date_lag{n}"))
    out = out.withColumn("violation_count_diff", F.col("violation_count") - F.col("violation_count_lag1"))
    lag_cols = [f"{c}_lag{n}" for n in lags for c in cols] + [f"days_since_lag{n}" for n in lags]
    keep = ["inspection_id", entity, "inspection_date", *[c for c in cols if c != entity]]
    for n in lags:
        keep += [f"{c}_lag{n}" for c in cols] + [f"days_since_lag{n}"]
    return out.dropna(subset=lag_cols).select(*keep, "violation_count_diff")


def _next_codes_label(df: DataFrame, codes, name: str, entity: str, drop_last: bool) -> DataFrame:
    base = df.filter(F.col("violation_codes").isNotNull()).select("inspection_id", entity, "inspection_date",
                                                                   "violation_codes")
    pos = visit_positions(base, entity)
    nxt = shifted(pos, [entity], "_pos", ["violation_codes"], 1, "_next")
    arr = F.array(*[F.lit(c).cast("bigint") for c in codes])
    out = nxt.select(
        "inspection_id", entity,
        F.coalesce(F.arrays_overlap(F.col("violation_codes_next"), arr), F.lit(False)).cast("bigint").alias(name),
        F.col("violation_codes_next").isNotNull().alias("_has_next"),
    )
    if drop_last:
        out = out.filter("_has_next")
    return out.drop("_has_next")


def next_code_label(df: DataFrame, code: int = 38, entity: str = "dba_name") -> DataFrame:
    return _next_codes_label(df, [code], f"next_has_violation_{code}", entity, drop_last=True)


def next_any_violation_label(df: DataFrame, entity: str = "dba_name", drop_last: bool = False) -> DataFrame:
    tracked = sorted(set(rules.FLAG_CODES).union(*[set(g) for _, g in rules.FLAG_GROUPS]))
    return _next_codes_label(df, tracked, "next_any_violation", entity, drop_last)


def next_critical_label(df: DataFrame, entity: str = "dba_name", drop_last: bool = False) -> DataFrame:
    return _next_codes_label(df, rules.NEXT_CRITICAL_CODES, "next_critical", entity, drop_last)


def calendar_type_features(df: DataFrame) -> DataFrame:
    m = F.month("inspection_date")
    season = (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
              .when(m.isin(6, 7, 8), "summer").when(m.isin(9, 10, 11), "fall"))
    t = F.col("inspection_type")
    return df.select(
        "inspection_id", m.cast("bigint").alias("month"), season.alias("season"),
        F.coalesce(F.lower(t).contains("complaint"), F.lit(False)).cast("bigint").alias("is_complaint"),
        F.coalesce(t.rlike(r"(?i)re[- ]?inspection"), F.lit(False)).cast("bigint").alias("is_reinspection"),
    )


def group_target_rate(df: DataFrame, label: Column, key: str = "zip", fit_on: DataFrame | None = None,
                      name: str = "fail_rate") -> DataFrame:
    """Mean label per key.  ``fit_on`` (rows with the label) fixes the rates,
    so they can be fitted on training rows only and attached elsewhere."""
    src = df if fit_on is None else fit_on
    return src.groupBy(key).agg(F.count(F.lit(1)).alias("inspection_count"), F.avg(label.cast("double")).alias(name))


def violation_tiers(df: DataFrame, entity: str = "dba_name") -> DataFrame:
    """Tier entities by total violations at the interpolated tertiles
    (right-closed); equal totals always share a tier."""
    totals = df.groupBy(entity).agg(
        F.coalesce(F.sum("violation_count"), F.lit(0)).cast("bigint").alias("total_violations")
    )
    # Exact interpolated quantiles; edges rounded to 9 places so that a third
    # that lands a hair below an integer still compares equal to it.
    edges = totals.agg(F.percentile(F.col("total_violations").cast("double"), F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("q"))
    edges = edges.select(F.round(F.col("q")[0], 9).alias("q1"), F.round(F.col("q")[1], 9).alias("q2"))
    j = attach_row(totals, edges)
    tier = (F.when(F.col("total_violations") <= F.col("q1"), "low")
            .when(F.col("total_violations") <= F.col("q2"), "medium").otherwise("high"))
    return j.select(entity, "total_violations", tier.alias("tier"))
