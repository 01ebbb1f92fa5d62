"""Score combination: soft vote, decision tiers, routing and risk zones, and
deterministic stand-in scores for checking everything downstream of a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.numeric import round_half_even
from .history import fail_flag
from .ordering import attach_row


def stand_in_scores(cleaned: DataFrame) -> DataFrame:
    """Per inspection: fail label and six scores (o * m mod 1000) / 1000 with
    o the numeric id, plus the two- and three-model votes."""
    o = F.col("inspection_id").cast("bigint")
    cols = {name: ((o * F.lit(m)) % 1000).cast("double") / 1000.0 for name, m in rules.STAND_IN_MULTIPLIERS}
    df = cleaned.select("inspection_id", fail_flag(F.col("results")).alias("fail"), *[v.alias(k) for k, v in cols.items()])
    return df.withColumns({
        "vote": (F.col("score_lr") + F.col("score_xgb")) / 2,
        "vote3": (F.col("score_lr") + F.col("score_rf") + F.col("score_xgb")) / 3,
    })


def soft_vote(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))


def tier_rank(tier: Column) -> Column:
    return (F.when(tier == "confident_fail", 1).when(tier == "conditional_pass", 2)
            .when(tier == "pass", 3)).cast("bigint")


def decision_tiers(scored: DataFrame, vote: str = "vote", second: str = "score_second",
                   threshold: float = rules.DEFAULT_DECISION_THRESHOLD,
                   confirm: float = rules.DEFAULT_CONFIRM_THRESHOLD) -> DataFrame:
    v = F.col(vote)
    tier = (F.when(v < threshold, "pass").when(F.col(second) >= confirm, "confident_fail")
            .otherwise("conditional_pass"))
    return scored.withColumns({
        "prediction": (v >= threshold).cast("bigint"),
        "tier": tier,
    }).withColumn("tier_rank", tier_rank(F.col("tier")))


def risk_zone(p: Column) -> Column:
    return (F.when(p >= rules.RISK_ZONE_HIGH, "high").when(p >= rules.RISK_ZONE_MEDIUM, "medium")
            .otherwise("low"))


def route_scores(scored: DataFrame, median: Column, vote: str = "vote3", low: str = "score_low",
                 high: str = "score_high") -> DataFrame:
    """Low specialist below the median vote, else high; zone from the raw
    probability, then the shown probability is rounded (half to even)."""
    below = F.col(vote) < median
    raw = F.when(below, F.col(low)).otherwise(F.col(high))
    return scored.withColumns({
        "specialist": F.when(below, "low").otherwise("high"),
        "probability_raw": raw,
    }).withColumns({
        "risk_zone": risk_zone(F.col("probability_raw")),
        "predicted_failure_probability": round_half_even(F.col("probability_raw"), 2),
    })


def route_by_median(scored: DataFrame, vote: str = "vote3", fit_on: DataFrame | None = None) -> DataFrame:
    """route_scores with the exact median vote of ``fit_on`` (default: all rows)."""
    src = scored if fit_on is None else fit_on
    med = src.agg(F.median(vote).alias("_median"))
    j = attach_row(scored, med)
    return route_scores(j, F.col("_median"), vote).drop("_median")
