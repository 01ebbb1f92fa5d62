"""Forecasts of what a business's next inspection brings, and how well they have done."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..operators import features as T, forecast as P, models as M
from ..operators.evaluation import rates, roc_auc
from ..sources.tables import cut_lineage, dataset_root, new_version_id, publish
from .history import full_cleaned

HYGIENE = {"hygiene_violation": rules.HAND_HYGIENE_CODES}
#: Visits whose next visit is before this day are learnt from.
LEARN_BEFORE = "2024-01-01"


def hygiene_visits(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(P.next_visits(full_cleaned(spark, root), HYGIENE))


def hand_hygiene_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each business's next inspection brings a hand-hygiene violation.

    Besides the open forecasts, whose label is NULL, the result has the visits since the start of 2024, by
    which the forecast can be judged.  The model is saved with its feature order, the forecasts as a table."""
    rows = hygiene_visits(spark, root)
    scored, model, numeric = P.fit_forecast(rows, F.col("next_date") < F.lit(LEARN_BEFORE).cast("date"), "next_hygiene_violation")
    base = dataset_root(spark, root)
    if model is not None:
        meta = {"numeric": numeric, "categorical": P.CATEGORIES, "learnt_before": LEARN_BEFORE}
        M.save_bundle({"logistic": model}, meta, f"{base}/models/hand_hygiene/version={new_version_id()}")
    return publish(scored.select("inspection_id", "dba_name", "inspection_date", "next_hygiene_violation", "probability"), "hand_hygiene_forecast", base)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The hand-hygiene forecast of every year, learnt from the years before it alone, against what happened.

    A visit belongs to the year of the next visit.  All probabilities go to a table."""
    rows = hygiene_visits(spark, root).filter("next_hygiene_violation is not null").withColumn("year", F.year("next_date").cast("bigint"))
    years = [r[0] for r in rows.filter("year is not null").select("year").distinct().orderBy("year").collect()]  # as many as there are calendar years
    base, results = dataset_root(spark, root), []
    for year in years[1:]:
        scored, _, _ = P.fit_forecast(rows.filter(F.col("year") <= year), F.col("year") < year, "next_hygiene_violation")
        results.append(scored.select("inspection_id", "year", F.col("next_hygiene_violation").alias("fail"), F.col("probability").alias("vote")))
    if not results:
        return spark.createDataFrame([], BACKTEST)
    written = results[0]
    for more in results[1:]:
        written = written.unionByName(more)
    written = publish(written, "hand_hygiene_backtest", base)
    label, hit = F.col("fail") == 1, F.col("vote") >= 0.5
    counts = written.groupBy("year").agg(F.count("*").alias("n"), F.count_if(label).alias("pos"), F.count_if(label & hit).alias("tp"), F.count_if(~label & hit).alias("fp")).orderBy("year").collect()
    sizes = {r.year: (r.n, r.pos) for r in rows.filter("year is not null").groupBy("year").agg(F.count("*").alias("n"), F.sum("next_hygiene_violation").alias("pos")).collect()}
    out = []
    for r in counts:
        n, pos = (sum(sizes[y][k] for y in years if y < r.year) for k in (0, 1))
        auc = roc_auc(written.filter(F.col("year") == r.year)).head()[0] if 0 < r.pos < r.n else None
        out.append((r.year, n, pos, r.n, r.pos, r.tp, r.fp, *rates(r.tp, r.fp, r.pos - r.tp, r.n - r.pos - r.fp)[:4], auc))
    return spark.createDataFrame(out, BACKTEST)


BACKTEST = """year bigint, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, true_positives bigint,
    false_positives bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"""


#: What the next visit may bring: code 38, a critical violation, or any that the cleaned table flags.
NEXT_VISIT = {"code_38": [38], "critical": rules.NEXT_CRITICAL_CODES, "any": sorted({*rules.FLAG_CODES, *(c for _, group in rules.FLAG_GROUPS for c in group)})}
COMPARISON = """label string, model string, test_rows bigint, test_positives bigint, accuracy double, precision double, recall double,
    f1 double, balanced_accuracy double, roc_auc double, best boolean"""


def next_visit_model_comparison(spark: SparkSession, root: str, trees: int = 100) -> DataFrame:
    """Four kinds of model on each next-visit label, fitted on the same 70 % of the visits and judged on the same 15 %."""
    visits = cut_lineage(P.next_visits(full_cleaned(spark, root), NEXT_VISIT).filter("next_date is not null or next_any is not null"))
    tasks = []
    for name in NEXT_VISIT:
        label = f"next_{name}"
        split = T.stratified_split(visits.select("inspection_id", label), label=label).select("inspection_id", "split")
        rows = P.with_group_rates(visits.join(split, "inspection_id"), F.col("split") == "train", label)
        numeric = [*P.numeric_features(visits), *[f"rate_{g}" for g in P.RATE_GROUPS]]
        rows = cut_lineage(rows.withColumns({c: M.finite_or_zero(F.col(c)) for c in numeric}))
        tasks += [(name, model, rows, numeric) for model in ("boosted", "forest", "logistic", "neural_network")]

    def judged(task: tuple) -> tuple:
        name, kind, rows, numeric = task
        label = f"next_{name}"
        train, test = (rows.filter(F.col("split") == part) for part in ("train", "test"))
        seen, held = (part.agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("pos")).head() for part in (train, test))
        if not (0 < seen.pos < seen.n and 0 < held.pos < held.n):
            return (name, kind, held.n, held.pos, *[None] * 6)
        train, n = M.in_few_partitions(M.with_class_weights(train, label))
        if kind == "neural_network":
            model = M.fit_neural_network(train, numeric, P.CATEGORIES, label)
        else:
            estimators = {"boosted": M.boosted(label, "weight", trees=trees, depth=4, rate=0.05), "forest": M.forest(label, "weight", trees=trees),
                          "logistic": M.logistic(label, "weight", 1.0 / n, 1000).setStandardization(True)}
            model = M.fit_pipeline(train, numeric, P.CATEGORIES, estimators[kind])
        train.unpersist()
        scored = cut_lineage(M.score(model, test, "vote").select(F.col(label).alias("fail"), "vote"))
        hit, positive = F.col("vote") >= 0.5, F.col("fail") == 1
        counts = scored.agg(*[F.count_if(c) for c in (positive & hit, ~positive & hit, positive & ~hit, ~positive & ~hit)]).head()
        return name, kind, held.n, held.pos, *rates(*counts), roc_auc(scored).head()[0]

    with ThreadPool(6) as pool:  # small jobs of several fits share the cluster
        out = pool.map(inheritable_thread_target(spark)(judged), tasks)
    best = {name: max((r for r in out if r[0] == name and r[7] is not None), key=lambda r: r[7], default=None) for name in NEXT_VISIT}  # tasks are in order of the models' names
    return spark.createDataFrame([(*r, r is best[r[0]]) for r in out], COMPARISON)
