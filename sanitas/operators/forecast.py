"""What a visit tells about the next one at the same business.

Features come from the visit itself and from visits on earlier days, never from later ones.
Rates over groups, such as ZIP codes, are fitted on the training rows alone.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import has_any
from . import models as M
from .history import calendar_type_features, fail_flag, visit_positions
from .ordering import attach_row, shifted

#: Rows that a group's rate counts as having besides its own, at the overall rate.
PRIOR_ROWS = 20
RATE_GROUPS = ["zip", "facility_category", "inspection_type"]
CATEGORIES = ["risk", "season"]


def next_visits(cleaned: DataFrame, labels: dict[str, list[int]], entity: str = "dba_name") -> DataFrame:
    """Every visit with violation codes, its features and what the next visit of its business brings.

    ``labels`` gives the codes that each label looks for.  ``next_<label>`` is 1 or 0, and NULL on a
    business's last visit; ``next_date`` is the next visit's date.  Visits are ordered by date, then id.
    The cleaned table must have ``facility_category``."""
    now = [f"now_{name}" for name in labels]
    visits = cleaned.filter(F.col("violation_codes").isNotNull()).select(
        "inspection_id", entity, "inspection_date", "zip", "facility_category", "inspection_type", "risk",
        F.col("violation_count").cast("double").alias("violations"), fail_flag(F.col("results")).alias("failed"),
        *[has_any(F.col("violation_codes"), codes).alias(f"now_{name}") for name, codes in labels.items()])
    counted = ["violations", "failed", *now]
    # one row a day, so that even a chain with a large share of all visits has few rows in its window
    days = visits.groupBy(entity, "inspection_date").agg(F.count("*").alias("visits"), *[F.sum(c).alias(c) for c in counted])
    order = Window.partitionBy(entity).orderBy("inspection_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("visits").over(earlier), F.lit(0))
    past = days.select(entity, "inspection_date", n.alias("earlier_visits"), F.datediff("inspection_date", F.lag("inspection_date").over(order)).alias("days_since"),
                       *[(F.coalesce(F.sum(c).over(earlier), F.lit(0)) / F.greatest(n, F.lit(1))).alias(f"earlier_{c}") for c in counted])
    following = shifted(visit_positions(visits, entity), [entity], "_pos", ["inspection_date", *now], 1, "_next")
    named = following.withColumnsRenamed({"inspection_date_next": "next_date", **{f"{c}_next": c.replace("now_", "next_") for c in now}})
    return named.drop("_pos").join(past, [entity, "inspection_date"], "left").join(calendar_type_features(cleaned), "inspection_id")


def numeric_features(rows: DataFrame) -> list[str]:
    """The names of the numeric features that ``next_visits`` gives."""
    return ["violations", "failed", "days_since", "is_complaint", "is_reinspection", *[c for c in rows.columns if c.startswith(("now_", "earlier_"))]]


def with_group_rates(rows: DataFrame, training: Column, label: str) -> DataFrame:
    """Add ``rate_<group>``: the label's mean among the training rows of the same ZIP code, facility category and
    inspection type, drawn towards the overall mean where a group has few of them."""
    train = rows.filter(training)
    out = attach_row(rows, train.agg(F.coalesce(F.avg(label), F.lit(0.5)).alias("_all")))
    for group in RATE_GROUPS:
        sums = train.groupBy(group).agg(F.sum(label).alias("_pos"), F.count("*").alias("_n"))
        out = out.join(sums, group, "left").withColumn(
            f"rate_{group}", (F.coalesce("_pos", F.lit(0)) + PRIOR_ROWS * F.col("_all")) / (F.coalesce("_n", F.lit(0)) + PRIOR_ROWS)).drop("_pos", "_n")
    return out.drop("_all")


def fit_forecast(rows: DataFrame, training: Column, label: str) -> tuple[DataFrame, PipelineModel | None, list[str]]:
    """Learn ``label`` from the training rows and give the other rows a ``probability`` of 1.

    Returns those rows, the model and its numeric features in order.  Where the training rows hold one class or
    none there is nothing to fit: every probability is then (positives + 1) / (rows + 2), and the model is None."""
    numeric = [*numeric_features(rows), *[f"rate_{g}" for g in RATE_GROUPS]]
    ready = with_group_rates(rows, training, label).withColumn("_train", F.coalesce(training, F.lit(False)))
    ready = ready.withColumns({c: M.finite_or_zero(F.col(c)) for c in numeric})
    train, others = ready.filter("_train"), ready.filter("not _train")
    count = train.agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("pos")).head()
    if not 0 < count.pos < count.n:
        return others.withColumn("probability", F.lit((count.pos + 1) / (count.n + 2))), None, numeric
    estimator = M.logistic(label, None, 1.0 / count.n, 200).setStandardization(True)
    model = M.fit_pipeline(train, numeric, CATEGORIES, estimator)
    return M.score(model, others, "p").withColumnRenamed("p", "probability"), model, numeric
