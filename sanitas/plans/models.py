"""Model jobs: the two-stage pass/fail classifier, the routed next-visit
risk ensemble, next-visit violation models, tuning, cross-validation and the
end-to-end report jobs."""

from __future__ import annotations

import datetime as _dt

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..operators import features as T, history as W, models as M, reports as R, scoring as S
from ..operators.evaluation import rates, roc_auc
from ..sources.landing import write_csv_report
from ..sources.tables import cut_lineage, dataset_root, new_version_id, publish
from .history import full_cleaned, history_features, next_outcome_labels
from .linking import profiles, training

#: Trees of every forest and boosted model.
TREES = 100
PASS_FAIL_NUMERIC = [
    "num_violations", "has_critical_violation", "rating", "price_level", "user_ratings_total", "zip_num",
    "is_cafe", "is_bar", "is_bakery", "is_meal_takeaway", "is_meal_delivery", "is_night_club",
]
PASS_FAIL_CATEGORICAL = ["inspection_type", "risk", "business_status"]


def pass_fail_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Training rows with the fail label, imputed numbers and the seeded split."""
    t = training(spark, root).withColumn("fail", W.fail_flag(F.col("result")))
    t = T.impute_median(t)
    t = t.withColumns({
        "has_critical_violation": F.col("has_critical_violation").cast("double"),
        "zip_num": F.expr("try_cast(zip as double)"),
    })
    for c in PASS_FAIL_NUMERIC:
        t = t.withColumn(c, M.finite_or_zero(F.col(c)))
    split = T.stratified_split(t.select("inspection_id", "fail"), seed=seed).select("inspection_id", "split")
    # Model fits run many jobs over these rows: materialise them once in the
    # shared checkpoint folder, which also cuts the cleaning-and-linking lineage.
    return cut_lineage(t.join(split, "inspection_id"))


def fit_boosted_vote(train: DataFrame, seed: int = 42, trees: int = TREES) -> PipelineModel:
    return M.fit_pipeline(train, PASS_FAIL_NUMERIC, PASS_FAIL_CATEGORICAL, M.boosted("fail", "w_boost", trees=trees, depth=6, rate=0.1, seed=seed))


def fit_two_stage(rows: DataFrame, folder: str, seed: int = 42, trees: int = TREES) -> dict:
    """Fit the logistic + boosted vote on train, tune the threshold on
    validation, fit the confirmer on all of validation's predicted fails, save."""
    train = M.with_class_weights(rows.filter(F.col("split") == "train"), "fail", "balanced", "w_bal")
    train, n = M.in_few_partitions(M.with_class_weights(train, "fail", "boost", "w_boost"))
    lr = M.fit_pipeline(train, PASS_FAIL_NUMERIC, PASS_FAIL_CATEGORICAL,
                        M.logistic("fail", "w_bal", 1.0 / max(n, 1), max_iter=1000))
    gbt = fit_boosted_vote(train, seed, trees)
    val = rows.filter(F.col("split") == "validation")
    vs = M.score(gbt, M.score(lr, val, "p_lr"), "p_gbt").withColumn("vote", (F.col("p_lr") + F.col("p_gbt")) / 2)
    threshold = M.best_threshold(vs, "fail", "vote")
    flagged = vs.filter(F.col("vote") >= threshold)
    second = M.fit_pipeline(flagged.drop("p_lr", "p_gbt", "vote"), PASS_FAIL_NUMERIC, PASS_FAIL_CATEGORICAL,
                            M.logistic("fail", None, 0.0, max_iter=1000))
    meta = {"numeric": PASS_FAIL_NUMERIC, "categorical": PASS_FAIL_CATEGORICAL, "threshold": threshold,
            "confirm": rules.DEFAULT_CONFIRM_THRESHOLD, "seed": seed}
    M.save_bundle({"logistic": lr, "boosted": gbt, "second": second}, meta, folder)
    train.unpersist()
    return meta


def score_two_stage(folder: str, rows: DataFrame) -> DataFrame:
    models, meta = M.load_bundle(folder, ["logistic", "boosted", "second"])
    s = M.score(models["logistic"], rows, "p_lr")
    s = M.score(models["boosted"], s, "p_gbt")
    s = M.score(models["second"], s, "score_second")
    s = s.withColumn("vote", (F.col("p_lr") + F.col("p_gbt")) / 2)
    return S.decision_tiers(s, "vote", "score_second", meta["threshold"], meta["confirm"])


def _model_folder(spark: SparkSession, root: str, name: str) -> str:
    return f"{dataset_root(spark, root)}/models/{name}/version={new_version_id()}"


def two_stage_pass_fail_model(spark: SparkSession, root: str) -> DataFrame:
    rows = pass_fail_rows(spark, root)
    folder = _model_folder(spark, root, "two_stage")
    fit_two_stage(rows, folder)
    scored = score_two_stage(folder, rows.filter(F.col("split") == "test"))
    return scored.select("inspection_id", "fail", "vote", "prediction", "tier")


def feature_importance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    rows = pass_fail_rows(spark, root)
    folder = _model_folder(spark, root, "two_stage")
    fit_two_stage(rows, folder)
    models, _ = M.load_bundle(folder, ["logistic"])
    top = M.top_coefficients(models["logistic"], rows, k)
    return spark.createDataFrame(top, "rank bigint, feature string, coefficient double, importance double")


RISK_FEATURES = rules.HISTORY_FEATURES + [f"is_{t}" for t in rules.PLACE_FLAG_TYPES] + ["zip_num"]


def linked_visits(spark: SparkSession, root: str) -> DataFrame:
    """What histories, labels and place flags are made of, cleaned and linked once for all of them."""
    return cut_lineage(training(spark, root).select(
        "inspection_id", "place_id", "inspection_date", "result", "has_critical_violation", "num_violations",
        *[f"is_{t}" for t in rules.PLACE_FLAG_TYPES], F.expr("try_cast(zip as double)").alias("zip_num")))


def with_place_flags(history: DataFrame, visits: DataFrame) -> DataFrame:
    """History rows with their place's flags and numeric ZIP, all features finite."""
    rows = history.join(visits.select("inspection_id", *[f"is_{t}" for t in rules.PLACE_FLAG_TYPES], "zip_num"), "inspection_id")
    return rows.withColumns({c: M.finite_or_zero(F.col(c)) for c in RISK_FEATURES})


def risk_rows(visits: DataFrame, seed: int = 42) -> DataFrame:
    """History rows of linked visits with next-visit labels, place flags and numeric ZIP, split."""
    h = W.history_features(visits).join(W.next_outcome_labels(visits).drop("place_id"), "inspection_id")
    rows = cut_lineage(with_place_flags(h, visits))  # the split reads them several times
    split = T.stratified_split(rows.select("inspection_id", "future_fail"), label="future_fail", seed=seed)
    return cut_lineage(rows.join(split.select("inspection_id", "split"), "inspection_id"))


def fit_routed_models(rows: DataFrame, seed: int = 42, trees: int = TREES) -> tuple[dict[str, PipelineModel], float]:
    """The three voting models, a specialist for each side of their median vote, and that median."""
    train, n = M.in_few_partitions(M.with_class_weights(rows, "future_fail", "balanced", "w"))
    boosted = M.boosted("future_fail", "w", trees=trees, depth=6, seed=seed)
    kinds = {"logistic": M.logistic("future_fail", "w", 1.0 / max(n, 1), 1000), "forest": M.forest("future_fail", "w", trees=trees, depth=30, seed=seed), "boosted": boosted}
    models = M.fit_together({name: (train, kind) for name, kind in kinds.items()}, RISK_FEATURES)
    voted = _vote(models, train).drop("p_logistic", "p_forest", "p_boosted").persist()  # every fit reads its rows several times
    median = float(voted.agg(F.median("vote3")).head()[0])
    halves = {"low": voted.filter(F.col("vote3") < median).drop("vote3"), "high": voted.filter(F.col("vote3") >= median).drop("vote3")}
    models |= M.fit_together({name: (train if own.isEmpty() else own, boosted.copy()) for name, own in halves.items()}, RISK_FEATURES)
    voted.unpersist()
    train.unpersist()
    return models, median


def fit_routed(rows: DataFrame, folder: str, seed: int = 42) -> dict:
    models, median = fit_routed_models(rows.filter(F.col("split") == "train"), seed)
    meta = {"features": RISK_FEATURES, "median": median, "seed": seed}
    M.save_bundle(models, meta, folder)
    return meta


def _vote(models: dict, df: DataFrame) -> DataFrame:
    s = df
    for name in ("logistic", "forest", "boosted"):
        s = M.score(models[name], s, f"p_{name}")
    return s.withColumn("vote3", (F.col("p_logistic") + F.col("p_forest") + F.col("p_boosted")) / 3)


def score_routed(folder: str, rows: DataFrame) -> DataFrame:
    models, meta = M.load_bundle(folder, ["logistic", "forest", "boosted", "low", "high"])
    return route(models, meta["median"], rows)


def route(models: dict, median: float, rows: DataFrame) -> DataFrame:
    """Score each row by the specialist of its side of the median vote."""
    s = _vote(models, rows)
    s = M.score(models["low"], s, "score_low")
    s = M.score(models["high"], s, "score_high")
    return S.route_scores(s, F.lit(median), "vote3", "score_low", "score_high")


def routed_risk_model(spark: SparkSession, root: str) -> DataFrame:
    rows = risk_rows(linked_visits(spark, root))
    folder = _model_folder(spark, root, "routed")
    fit_routed(rows, folder)
    scored = score_routed(folder, rows.filter(F.col("split") == "test"))
    return scored.select("inspection_id", "future_fail", "predicted_failure_probability", "risk_zone")


def cross_validate_models(spark: SparkSession, root: str) -> DataFrame:
    h = history_features(spark, root).join(next_outcome_labels(spark, root).drop("place_id"), "inspection_id")
    folds = T.stratified_folds(training(spark, root).select("inspection_id", W.fail_flag(F.col("result")).alias("fail")))
    rows = cut_lineage(h.join(folds.select("inspection_id", "fold"), "inspection_id"))
    out = M.cross_validate(rows, rules.HISTORY_FEATURES, "future_fail")
    return spark.createDataFrame(out, "fold string, accuracy double, precision double, recall double, f1 double, "
                                      "balanced_accuracy double")


def next_visit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sequence rows per business name: lags, calendar features, ZIP fail rate
    (fitted on the row's own split's training part) and violation tier, with
    the three next-visit labels."""
    # lags, labels and tiers read the visits many times: clean them once
    base = cut_lineage(full_cleaned(spark, root).filter(F.col("violation_codes").isNotNull())
                       .select("inspection_id", "dba_name", "inspection_date", "violation_codes", *rules.SEQUENCE_COLUMNS))
    lags = W.lag_features(base)
    cal = W.calendar_type_features(base)
    labels = (W.next_any_violation_label(base, drop_last=True)
              .join(W.next_critical_label(base, drop_last=True).drop("dba_name"), "inspection_id")
              .join(W.next_code_label(base).drop("dba_name"), "inspection_id", "left"))
    # a visit's tier counts its business's violations up to that visit
    so_far = W.visit_positions(base.select("inspection_id", "dba_name", "inspection_date", "violation_count"), "dba_name", ["violation_count"])
    tiers = W.violation_tiers(so_far.select("inspection_id", (F.col("violation_count_before") + F.col("violation_count")).alias("violation_count")), "inspection_id")
    rows = lags.join(cal, "inspection_id").join(labels.drop("dba_name"), "inspection_id").join(tiers, "inspection_id")
    rows = rows.withColumn("zip_num", F.expr("try_cast(zip as double)"))
    return cut_lineage(rows)


def next_visit_violation_model(spark: SparkSession, root: str, category: str | None = None,
                               tier: str | None = None) -> DataFrame:
    """One balanced logistic model per next-visit label (optionally for one
    facility category or tier); held-out ROC AUC and accuracy per label."""
    rows = next_visit_rows(spark, root)
    if category is not None:
        rows = rows.filter(F.col("facility_category") == category)
    if tier is not None:
        rows = rows.filter(F.col("tier") == tier)
    numeric = ["violation_count_lag1", "violation_count_lag2", "days_since_lag1", "days_since_lag2",
               "violation_count_diff", "has_violation_7_lag1", "has_supervision_violation_lag1",
               "has_violation_38_lag1", "month", "is_complaint", "is_reinspection", "zip_num", "total_violations"]
    categorical = ["season", "facility_category_lag1", "risk_lag1", "inspection_type_lag1"]

    def judged(label: str) -> tuple:
        data = rows.filter(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
        data = data.withColumns({c: M.finite_or_zero(F.col(c)) for c in numeric})
        split = T.stratified_split(data.select("inspection_id", label), label=label).select("inspection_id", "split")
        data = cut_lineage(data.join(split, "inspection_id"))
        rate = W.group_target_rate(data, F.col(label), "zip", fit_on=data.filter(F.col("split") == "train"),
                                   name="zip_rate").drop("inspection_count")
        data2 = data.join(rate, "zip", "left").withColumn("zip_rate", M.finite_or_zero(F.col("zip_rate")))
        train, n = M.in_few_partitions(M.with_class_weights(data2.filter(F.col("split") == "train"), label))
        if train.select(label).distinct().count() < 2:  # nothing to tell apart
            return label, data2.filter(F.col("split") == "test").count(), None, None
        model = M.fit_pipeline(train, numeric + ["zip_rate"], categorical,
                               M.logistic(label, "weight", 1.0 / max(n, 1), 1000))
        train.unpersist()
        test = cut_lineage(M.score(model, data2.filter(F.col("split") == "test"), "p").select(label, "p"))
        auc = roc_auc(test.select(F.col(label).cast("bigint").alias("fail"), F.col("p").alias("vote"))).collect()[0][0]
        acc_row = test.agg(F.count(F.lit(1)).alias("n"),
                           F.avg(((F.col("p") >= 0.5).cast("double") == F.col(label)).cast("double")).alias("a")).collect()[0]
        return label, int(acc_row["n"]), auc, acc_row["a"]

    results = M.side_by_side(judged, ["next_any_violation", "next_critical", "next_has_violation_38"])
    return spark.createDataFrame(results, "label string, test_rows bigint, roc_auc double, accuracy double")


def grid_search_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree grid search for the next-visit critical label; one row
    per setting with its mean three-fold F1 and the refitted best marked."""
    rows = next_visit_rows(spark, root).filter(F.col("next_critical").isNotNull())
    feats = ["violation_count_lag1", "violation_count_lag2", "days_since_lag1", "days_since_lag2",
             "violation_count_diff", "month", "is_complaint", "is_reinspection", "zip_num"]
    data = rows.select(*[M.finite_or_zero(F.col(c)).alias(c) for c in feats],
                       F.col("next_critical").cast("double").alias("label"))
    data = cut_lineage(data)
    best, results = M.grid_search_boosted(data, feats, "label")
    top = max(results, key=lambda r: (r[3], -r[0], -r[1], -r[2]))
    out = [(t, d, r, f1, (t, d, r) == top[:3]) for t, d, r, f1 in results]
    return spark.createDataFrame(out, "trees int, depth int, rate double, mean_f1 double, is_best boolean")


def decision_report_job(spark: SparkSession, root: str, inspector_id: str = "1", n: int = 100, seed: int = 42,
                        report_date: str | None = None) -> DataFrame:
    """Sample n inspections by seed, score them with the two-stage model,
    tier them, attach profile metadata and write the ordered CSV report."""
    rows = pass_fail_rows(spark, root)
    folder = _model_folder(spark, root, "two_stage")
    fit_two_stage(rows, folder)
    ids = T.seeded_sample(rows, "inspection_id", n, seed)
    scored = score_two_stage(folder, rows.join(ids, "inspection_id", "left_semi"))
    tiers_ = scored.select("inspection_id", "tier", S.tier_rank(F.col("tier")).alias("tier_rank"))
    report = R.decision_report(tiers_, training(spark, root), profiles(spark, root))
    date = report_date or _dt.date.today().strftime("%m-%d-%Y")
    name = rules.DECISION_REPORT_NAME.format(inspector=inspector_id, date=date, seed=seed)
    path = write_csv_report(report, f"{dataset_root(spark, root)}/reports/{new_version_id()}/{name}",
                            ["report_position"])
    return spark.read.option("header", "true").schema(report.schema).csv(path).orderBy("report_position")


def risk_report_job(spark: SparkSession, root: str, inspector_id: str = "insp_a", tag: str = "2023_11",
                    n: int = 30, top_n: int = 50, seed: int = 42) -> DataFrame:
    """Sample n places by seed, build their history features, score them with
    the routed ensemble, rank them, write the CSV and the per-run scoring table."""
    prof = profiles(spark, root)
    places = cut_lineage(T.seeded_sample(prof, "place_id", n, seed))
    visits = linked_visits(spark, root)
    folder = _model_folder(spark, root, "routed")
    fit_routed(risk_rows(visits), folder)
    requested = prof.join(places, "place_id", "left_semi")
    # Score every visit of the requested places (their own history only).
    events = visits.join(places, "place_id", "left_semi")
    scored = score_routed(folder, with_place_flags(W.history_features(events), events))
    base = dataset_root(spark, root)
    publish(scored.select("inspection_id", "place_id", "vote3", "specialist", "probability_raw",
                          "predicted_failure_probability", "risk_zone"), f"risk_scores_{inspector_id}_{tag}", base)
    report = R.risk_report(scored, requested, top_n)
    name = rules.RISK_REPORT_NAME.format(inspector=inspector_id, tag=tag)
    path = write_csv_report(report, f"{base}/reports/{new_version_id()}/{name}", ["rank"])
    return spark.read.option("header", "true").schema(report.schema).csv(path).orderBy("rank")


def _boosted_part(spark: SparkSession, root: str, trees: int) -> tuple[DataFrame, PipelineModel, str]:
    """The pass/fail rows, the boosted model of their training part, and the folder that it is saved in."""
    rows = pass_fail_rows(spark, root)
    folder = _model_folder(spark, root, "boosted_pass_fail")
    train, _ = M.in_few_partitions(M.with_class_weights(rows.filter(F.col("split") == "train"), "fail", "boost", "w_boost"))
    M.save_bundle({"boosted": fit_boosted_vote(train, trees=trees)}, {"numeric": PASS_FAIL_NUMERIC, "categorical": PASS_FAIL_CATEGORICAL}, folder)
    train.unpersist()
    return rows, M.load_bundle(folder, ["boosted"])[0]["boosted"], folder


def explain_scores_summary(spark: SparkSession, root: str, trees: int = TREES) -> DataFrame:
    """What each feature contributes to the boosted pass/fail model's margins of the held-out rows, by exact Shapley values."""
    rows, boosted, folder = _boosted_part(spark, root, trees)
    fitted, weights = M.tree_tables(boosted.stages[-1], f"{folder}/boosted_trees")
    test = PipelineModel(stages=boosted.stages[:-1]).transform(rows.filter(F.col("split") == "test"))
    explained = M.explain_scores(test.select("inspection_id", vector_to_array("features").alias("x")), fitted, weights)
    return M.contribution_summary(cut_lineage(explained), M.feature_names(boosted, rows))


def explain_scores(spark: SparkSession, root: str) -> DataFrame:
    """The features of the boosted pass/fail model by their mean absolute contribution (rank 1 = most influential)."""
    return explain_scores_summary(spark, root).select("rank", "feature", "mean_abs_contribution")


def boosted_feature_importance(spark: SparkSession, root: str, trees: int = TREES) -> DataFrame:
    """The ten features with the largest shares of the boosted pass/fail model's gain."""
    rows, boosted, _ = _boosted_part(spark, root, trees)
    return spark.createDataFrame(M.top_gains(boosted, M.feature_names(boosted, rows)), "rank bigint, feature string, importance double")


def cross_validate_routed_ensemble(spark: SparkSession, root: str, trees: int = TREES) -> DataFrame:
    """Five-fold cross-validation of the routed ensemble: fits, median and specialists see only the other folds."""
    visits = linked_visits(spark, root)
    folds = T.stratified_folds(visits.select("inspection_id", W.fail_flag(F.col("result")).alias("fail")))
    rows = cut_lineage(risk_rows(visits).join(folds.select("inspection_id", "fold"), "inspection_id"))

    def judged(k: int) -> tuple:
        models, median = fit_routed_models(rows.filter(F.col("fold") != k), trees=trees)
        hit, label = F.col("probability_raw") >= 0.5, F.col("future_fail") == 1
        scored = route(models, median, rows.filter(F.col("fold") == k))
        counts = scored.agg(*[F.count_if(c) for c in (label & hit, ~label & hit, ~label & ~hit, label & ~hit)]).head()
        return str(k), *counts, *summary(*counts)

    def summary(tp: int, fp: int, tn: int, fn: int) -> tuple:
        accuracy, precision, recall, f1, balanced = rates(tp, fp, fn, tn)
        return accuracy, balanced, precision, recall, f1

    with ThreadPool(5) as pool:  # the folds' many small jobs share the cluster
        out = pool.map(inheritable_thread_target(spark)(judged), range(5))
    means = tuple(sum(r[i] for r in out) / 5 for i in range(5, 10))
    return spark.createDataFrame([*out, ("mean", None, None, None, None, *means)], ROUTED_FOLDS)


ROUTED_FOLDS = """fold string, true_positives bigint, false_positives bigint, true_negatives bigint, false_negatives bigint,
    accuracy double, balanced_accuracy double, precision double, recall double, f1 double"""
