"""Evaluation of scores against labels.  Every metric starts from an
aggregate (per distinct score, per threshold bucket or per class), so the rows
are reduced map-side before anything is ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions.numeric import round_half_even, zero_div
from .ordering import attach_row, suffix_sums


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def threshold_sweep(scored: DataFrame, label: str = "fail", score: str = "vote",
                    lo: int = 30, hi: int = 69) -> DataFrame:
    """F1 at thresholds lo/100 .. hi/100; ``is_best`` marks the smallest t
    with the largest F1.  Each row falls in the bucket of the largest
    threshold it reaches (exact comparisons against k/100), then counts are
    accumulated over the few buckets."""
    v = F.col(score)
    k0 = F.floor(v * 100).cast("int")
    k = (F.when((k0 + 1) / F.lit(100.0) <= v, k0 + 1).when(k0 / F.lit(100.0) > v, k0 - 1).otherwise(k0))
    k = F.least(k, F.lit(hi))
    per = scored.withColumn("_k", F.when(k >= lo, k).otherwise(F.lit(lo - 1))).groupBy("_k").agg(
        F.sum(F.col(label)).alias("_pos"), F.count(F.lit(1)).alias("_all"))
    grid = scored.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("_t"))
    tot = per.agg(F.sum("_pos").alias("P"))
    # At most (hi - lo + 2) buckets: a bounded single-partition window.
    cum = grid.join(per, grid["_t"] == per["_k"], "left").select("_t", F.coalesce("_pos", F.lit(0)).alias("_pos"),
                                                                    F.coalesce("_all", F.lit(0)).alias("_all"))
    w = Window.orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = cum.select("_t", F.sum("_pos").over(w).alias("tp"), F.sum("_all").over(w).alias("pp"))
    j = attach_row(cum, tot)
    prec = zero_div(F.col("tp"), F.col("pp"))
    rec = zero_div(F.col("tp"), F.col("P"))
    out = j.select((F.col("_t") / F.lit(100.0)).alias("threshold"), prec.alias("precision"), rec.alias("recall"))
    out = out.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    wb = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return out.withColumn("is_best", F.row_number().over(wb) == 1)


def confusion_counts(scored: DataFrame, actual: str = "fail", predicted: str = "prediction") -> DataFrame:
    return scored.agg(
        F.count_if((F.col(actual) == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((F.col(actual) == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((F.col(actual) == 1) & (F.col(predicted) == 0)).alias("fn"),
        F.count_if((F.col(actual) == 0) & (F.col(predicted) == 0)).alias("tn"),
    )


def confusion_matrix(scored: DataFrame, actual: str = "fail", predicted: str = "prediction") -> DataFrame:
    c = confusion_counts(scored, actual, predicted)
    cells = F.explode(F.array(
        F.struct(F.lit(0).cast("bigint").alias("actual"), F.lit(0).cast("bigint").alias("predicted"), F.col("tn").alias("row_count")),
        F.struct(F.lit(0).cast("bigint").alias("actual"), F.lit(1).cast("bigint").alias("predicted"), F.col("fp").alias("row_count")),
        F.struct(F.lit(1).cast("bigint").alias("actual"), F.lit(0).cast("bigint").alias("predicted"), F.col("fn").alias("row_count")),
        F.struct(F.lit(1).cast("bigint").alias("actual"), F.lit(1).cast("bigint").alias("predicted"), F.col("tp").alias("row_count")),
    )).alias("m")
    return c.select(cells).select("m.actual", "m.predicted", F.col("m.row_count").cast("bigint").alias("row_count"))


def classification_report(scored: DataFrame, actual: str = "fail", predicted: str = "prediction") -> DataFrame:
    c = confusion_counts(scored, actual, predicted)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = zero_div(tp, tp + fp), zero_div(tp, tp + fn)
    p0, r0 = zero_div(tn, tn + fn), zero_div(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    nul = F.lit(None).cast("double")
    def row(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.alias("support"))

    rows = F.explode(F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", zero_div(p0 * s0 + p1 * s1, n), zero_div(r0 * s0 + r1 * s1, n),
            zero_div(f1_0 * s0 + f1_1 * s1, n), n),
        row("accuracy", nul, nul, zero_div(tp + tn, n), n),
        row("balanced_accuracy", nul, nul, (r0 + r1) / 2, n),
    )).alias("r")
    return c.select(rows).select("r.label", "r.precision", "r.recall", "r.f1",
                                 F.col("r.support").cast("bigint").alias("support"))


def _per_score(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        F.sum(1 - F.col(label)).cast("bigint").alias("neg"),
    )


def _totals_join(df: DataFrame, per: DataFrame) -> DataFrame:
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return attach_row(df, tot)


def roc_curve(scored: DataFrame, label: str = "fail", score: str = "vote") -> DataFrame:
    """(fpr, tpr) at every distinct score, predicting positive at score >= s."""
    per = _per_score(scored, label, score)
    cum = _totals_join(suffix_sums(per, "threshold", ["pos", "neg"]), per)
    return cum.select("threshold", F.try_divide(F.col("neg_ge").cast("double"), F.col("N").cast("double")).alias("fpr"),
                      F.try_divide(F.col("pos_ge").cast("double"), F.col("P").cast("double")).alias("tpr"))


def pr_curve(scored: DataFrame, label: str = "fail", score: str = "vote") -> DataFrame:
    per = _per_score(scored, label, score)
    cum = _totals_join(suffix_sums(per, "threshold", ["pos", "neg"]), per)
    return cum.select("threshold",
                      (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
                      F.try_divide(F.col("pos_ge").cast("double"), F.col("P").cast("double")).alias("recall"))


def roc_auc(scored: DataFrame, label: str = "fail", score: str = "vote") -> DataFrame:
    """P(score of a positive > score of a negative), ties counting one half:
    each distinct score adds pos * (negatives strictly below + neg / 2)."""
    per = _per_score(scored, label, score)
    cum = _totals_join(suffix_sums(per, "threshold", ["neg"]), per)
    below = F.col("N") - F.col("neg_ge")
    contrib = F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2)
    agg = cum.agg(F.sum(contrib).alias("_s"), F.max("P").alias("P"), F.max("N").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("roc_auc"))


def tier_outcomes(tiers: DataFrame, label: str = "fail") -> DataFrame:
    per = tiers.groupBy("tier", "tier_rank").agg(F.count(F.lit(1)).alias("row_count"),
                                                 F.avg(F.col(label).cast("double")).alias("fail_share"))
    per = attach_row(per, per.agg(F.sum("row_count").alias("_total")))
    return per.select("tier", "tier_rank", "row_count", (F.col("row_count") / F.col("_total")).alias("share_of_rows"),
                      "fail_share", (F.lit(1.0) - F.col("fail_share")).alias("pass_share")).orderBy("tier_rank")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate: NULL for fewer than two rows or a constant side."""
    xd, yd = x.cast("double"), y.cast("double")
    cov = F.covar_samp(xd, yd)
    den = F.stddev_samp(xd) * F.stddev_samp(yd)
    return F.when((F.count(F.lit(1)) >= 2) & (den > 0), cov / den)


def feature_correlations(df: DataFrame, features=None, targets=("future_fail", "future_has_critical_violation"),
                         names=("r_future_fail", "r_future_critical")) -> DataFrame:
    features = rules.HISTORY_FEATURES if features is None else features
    agg = df.agg(*[pearson(F.col(f), F.col(t)).alias(f"{f}__{n}") for f in features for t, n in zip(targets, names)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{n}").alias(n) for n in names]) for f in features
    ])).alias("r")
    return agg.select(rows).select("r.feature", *[f"r.{n}" for n in names])


def score_histogram(scored: DataFrame, score: str = "vote", bins: int = 30) -> DataFrame:
    rng = scored.agg(F.min(score).alias("_mn"), F.max(score).alias("_mx"))
    rng = rng.select(F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    j = attach_row(scored.select(score), rng)
    b = F.least(F.floor((F.col(score) - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("bigint")
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = scored.sparkSession.range(bins).select(F.col("id").alias("bin"))
    grid = attach_row(grid, rng)
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower_edge"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper_edge"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )


def _long_features(df: DataFrame, features: list[str], group: str) -> DataFrame:
    return df.select(group, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("p")).select(group, "p.feature", "p.value")


def compare_risk_groups(df: DataFrame, score: str = "vote3", features=None, high: float = 0.75,
                        low: float = 0.4) -> DataFrame:
    features = rules.HISTORY_FEATURES if features is None else features
    g = F.when(F.col(score) > high, "high").when(F.col(score) < low, "low")
    tagged = df.withColumn("risk_group", g).filter(F.col("risk_group").isNotNull())
    long = _long_features(tagged, features, "risk_group")
    return long.groupBy("risk_group", "feature").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("value").alias("mean"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select("risk_group", "feature", "row_count", "mean", F.col("_q")[0].alias("q25"),
             F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"))


def error_analysis(df: DataFrame, actual: str = "future_fail", score: str = "vote3", threshold: float = 0.5,
                   features=None) -> DataFrame:
    features = rules.HISTORY_FEATURES if features is None else features
    pred = (F.col(score) >= threshold).cast("int")
    a = F.col(actual)
    tag = (F.when((a == 1) & (pred == 1), "TP").when((a == 0) & (pred == 0), "TN")
           .when((a == 0) & (pred == 1), "FP").otherwise("FN"))
    return df.withColumn("tag", tag).groupBy("tag").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[round_half_even(F.avg(F.col(f).cast("double")), 2).alias(f"mean_{f}") for f in features],
    )


def rates(tp: int, fp: int, fn: int, tn: int) -> tuple[float, float, float, float, float]:
    """Accuracy, then precision, recall and F1 of class 1, then balanced accuracy; 0 where a ratio has no denominator."""
    def share(a: float, b: float) -> float:
        return a / b if b else 0.0

    return share(tp + tn, tp + fp + fn + tn), share(tp, tp + fp), share(tp, tp + fn), share(2 * tp, 2 * tp + fp + fn), (share(tp, tp + fn) + share(tn, tn + fp)) / 2
