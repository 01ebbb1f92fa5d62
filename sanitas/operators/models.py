"""Model training and scoring with Spark MLlib.

Fitted models are ``PipelineModel``s saved next to a small JSON document with
the feature order and fitted thresholds; scoring reloads them.  Only fitted
constants (a threshold, a median, class counts) are brought to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import treeshap
from .evaluation import classification_report, threshold_sweep
from .ordering import attach_row


def finite_or_zero(c: Column) -> Column:
    """NULL, NaN and infinities become 0 (the scorer's alignment rule)."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(0.0)).otherwise(d)


def align_features(df: DataFrame, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Select ``names`` in model order (missing columns are 0), zeroing non-finite values."""
    cols = [finite_or_zero(F.col(n) if n in df.columns else F.lit(0.0)).alias(n) for n in names]
    return df.select(*keep, *cols)


def with_class_weights(df: DataFrame, label: str, scheme: str = "balanced", col: str = "weight") -> DataFrame:
    """``balanced``: n / (2 n_class); ``boost``: positives weigh n_neg / n_pos."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label)).alias("_pos"))
    j = attach_row(df, counts)
    pos, n = F.col("_pos").cast("double"), F.col("_n").cast("double")
    if scheme == "balanced":
        w = F.when(F.col(label) == 1, n / (2 * pos)).otherwise(n / (2 * (n - pos)))
    else:
        w = F.when(F.col(label) == 1, (n - pos) / pos).otherwise(F.lit(1.0))
    return j.withColumn(col, w).drop("_n", "_pos")


def positive_probability(df: DataFrame, name: str, prob_col: str = "probability") -> DataFrame:
    return df.withColumn(name, vector_to_array(F.col(prob_col))[1])


def _stages(numeric: list[str], categorical: list[str], estimator) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    ohe = [OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=True) for c in categorical] if categorical else []
    asm = VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    return Pipeline(stages=[*idx, *ohe, asm, estimator])


def logistic(label: str, weight: str | None, reg: float, max_iter: int = 100) -> LogisticRegression:
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=max_iter, regParam=reg,
                            elasticNetParam=0.0, standardization=False)
    if weight:
        lr.setWeightCol(weight)
    return lr


def forest(label: str, weight: str | None, trees: int = 100, depth: int = 12, seed: int = 42) -> RandomForestClassifier:
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed,
                                cacheNodeIds=True)  # deep trees needn't travel to the rows at every level
    if weight:
        rf.setWeightCol(weight)
    return rf


def boosted(label: str, weight: str | None, trees: int = 100, depth: int = 6, rate: float = 0.1,
            seed: int = 42) -> GBTClassifier:
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=rate,
                        subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=seed)
    if weight:
        gbt.setWeightCol(weight)
    return gbt


def fit_neural_network(train: DataFrame, numeric: list[str], categorical: list[str], label: str, hidden: tuple[int, ...] = (128, 64),
                       max_iter: int = 100, seed: int = 42) -> PipelineModel:
    """A multilayer perceptron on standardised features."""
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    ready = _stages(numeric, categorical, scaler)
    ready.getStages()[-2].setOutputCol("raw")
    ready = ready.fit(train)
    width = len(ready.transform(train.limit(1)).head()["features"])
    network = MultilayerPerceptronClassifier(labelCol=label, featuresCol="features", layers=[width, *hidden, 2], maxIter=max_iter, seed=seed)
    return PipelineModel(stages=[*ready.stages, network.fit(ready.transform(train))])


def in_few_partitions(train: DataFrame, rows: int = 50_000, most: int = 1_000_000) -> tuple[DataFrame, int]:
    """The training rows, kept in memory in partitions of about ``rows`` rows, and their number.

    Trees take a job for every level, so near-empty partitions cost more than the fit itself.  Each partition
    also sends statistics of all nodes, so there are no more partitions than cores until they hold ``most`` rows."""
    n = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.coalesce(min(n // rows + 1, max(cores, n // most + 1))).persist(), n


def fit_pipeline(train: DataFrame, numeric: list[str], categorical: list[str], estimator) -> PipelineModel:
    return _stages(numeric, categorical, estimator).fit(train)


def fit_together(fits: dict[str, tuple[DataFrame, Estimator]], numeric: list[str]) -> dict[str, PipelineModel]:
    """Fit an estimator on its rows for each name, all at the same time."""
    return dict(zip(fits, side_by_side(lambda fit: fit_pipeline(fit[0], numeric, [], fit[1]), fits.values()), strict=True))


def side_by_side(work: Callable, items: Collection) -> list:
    """The results of ``work`` on each item, all at the same time.

    Models take very many small jobs, which leave most of the cluster idle when they run one by one."""
    spark = SparkSession.builder.getOrCreate()
    with ThreadPool(len(items)) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items)


def score(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    out = model.transform(df)
    out = positive_probability(out, name)
    return out.drop("features", "raw", "rawPrediction", "probability", "prediction",
                    *[c for c in out.columns if c.endswith("__idx") or c.endswith("__vec")])


def save_bundle(models: dict[str, PipelineModel], meta: dict, folder: str) -> None:
    """Models under ``folder/<name>`` and their metadata as JSON."""
    side_by_side(lambda item: item[1].write().save(f"{folder}/{item[0]}"), models.items())
    spark = SparkSession.builder.getOrCreate()
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1) \
        .write.text(f"{folder}/_meta")


def load_bundle(folder: str, names: list[str]) -> tuple[dict[str, PipelineModel], dict]:
    spark = SparkSession.builder.getOrCreate()
    meta = json.loads(spark.read.text(f"{folder}/_meta").collect()[0][0])
    return dict(zip(names, side_by_side(lambda n: PipelineModel.load(f"{folder}/{n}"), names), strict=True)), meta


def best_threshold(scored: DataFrame, label: str, vote: str) -> float:
    """The lowest threshold with the best F1 on 0.30-0.69 (a fitted constant)."""
    row = threshold_sweep(scored.select(F.col(label).alias("fail"), F.col(vote).alias("vote"))) \
        .filter("is_best").select("threshold").collect()
    return float(row[0][0]) if row else 0.5


def feature_names(model: PipelineModel, df: DataFrame) -> list[str]:
    """Names of the assembled feature vector's slots, in order."""
    out = model.transform(df.limit(1))
    attrs = out.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    slots = []
    for group in attrs.values():
        slots.extend(group)
    return [a["name"] for a in sorted(slots, key=lambda a: a["idx"])]


def top_coefficients(model: PipelineModel, df: DataFrame, k: int = 10) -> list[tuple[int, str, float, float]]:
    coefs = list(model.stages[-1].coefficients.toArray())
    names = feature_names(model, df)
    ranked = sorted(zip(names, coefs), key=lambda t: (-abs(t[1]), t[0]))[:k]
    return [(i + 1, n, float(c), float(abs(c))) for i, (n, c) in enumerate(ranked)]


def cross_validate(df: DataFrame, features: list[str], label: str, fold_col: str = "fold", k: int = 5,
                   max_iter: int = 1000) -> list[tuple]:
    """Per fold: fit a balanced logistic model on the other folds (weights
    from those folds only) and evaluate on the fold."""
    rows = []
    for f in range(k):
        train = with_class_weights(df.filter(F.col(fold_col) != f), label)
        test = df.filter(F.col(fold_col) == f)
        n = train.count()
        m = fit_pipeline(train, features, [], logistic(label, "weight", 1.0 / max(n, 1), max_iter))
        scored = m.transform(test).select(F.col(label).alias("fail"), F.col("prediction").cast("bigint").alias("prediction"))
        rep = {r["label"]: r for r in classification_report(scored).collect()}
        rows.append((str(f), rep["accuracy"]["f1"], rep["1"]["precision"], rep["1"]["recall"], rep["1"]["f1"],
                     rep["balanced_accuracy"]["f1"]))
    mean = tuple(sum(r[i] for r in rows) / k for i in range(1, 6))
    rows.append(("mean", *mean))
    return rows


def grid_search_boosted(train: DataFrame, features: list[str], label: str, trees=(100, 200), depths=(4, 6, 8),
                        rates=(0.01, 0.05, 0.1), folds: int = 3, seed: int = 42, parallelism: int = 8):
    """Three-fold grid search of boosted trees by positive-class F1; the
    best setting is refitted on all rows."""
    gbt = boosted(label, None, seed=seed)
    pipe = _stages(features, [], gbt)
    grid = (ParamGridBuilder().addGrid(gbt.maxIter, list(trees)).addGrid(gbt.maxDepth, list(depths))
            .addGrid(gbt.stepSize, list(rates)).build())
    ev = MulticlassClassificationEvaluator(labelCol=label, metricName="fMeasureByLabel", metricLabel=1.0)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, seed=seed,
                        parallelism=parallelism)
    model = cv.fit(train)
    results = []
    for params, metric in zip(grid, model.avgMetrics):
        p = {k.name: v for k, v in params.items()}
        results.append((int(p["maxIter"]), int(p["maxDepth"]), float(p["stepSize"]), float(metric)))
    return model.bestModel, results


def tree_tables(gbt_model, folder: str) -> tuple[list[dict], list[float]]:
    """The fitted trees of a boosted model as node arrays, read back from the
    model's own saved Parquet data (bounded by trees x nodes, a fitted
    constant), with the tree weights."""
    spark = SparkSession.builder.getOrCreate()
    gbt_model.write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    # treesMetadata holds (tree id, tree metadata JSON, tree weight) as positional columns.
    meta = spark.read.parquet(f"{folder}/treesMetadata")
    weights = {r[0]: float(r[2]) for r in meta.select(*meta.columns[:3]).collect()}
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        t = {"left": [-1] * n, "right": [-1] * n, "feature": [0] * n, "threshold": [0.0] * n,
             "categories": [None] * n, "value": [0.0] * n, "cover": [0.0] * n}
        for r in rows:
            i = r["id"]
            t["left"][i], t["right"][i] = r["leftChild"], r["rightChild"]
            t["value"][i] = float(r["prediction"])
            stats = r["impurityStats"]
            t["cover"][i] = float(stats[0]) if stats else float(r["rawCount"])
            sp = r["split"]
            if r["leftChild"] >= 0:
                t["feature"][i] = sp["featureIndex"]
                vals = list(sp["leftCategoriesOrThreshold"])
                if sp["numCategories"] < 0:
                    t["threshold"][i] = float(vals[0])
                else:
                    t["categories"][i] = {float(v) for v in vals}
        trees.append(t)
    return trees, [weights[t] for t in sorted(by_tree)]


def explain_scores(features: DataFrame, trees: list[dict], weights: list[float], key: str = "inspection_id",
                   vector: str = "x") -> DataFrame:
    """Per-row Shapley contributions to the boosted model's margin
    (sum of weighted tree outputs): one array per row plus the margin and the
    base value, so that base + sum(contributions) = margin.  Rows are
    explained in Arrow batches on the executors; the trees travel with the
    function (their size is fixed by the fitted model)."""
    base = sum(w * treeshap.expected_value(t) for t, w in zip(trees, weights))

    def explain(batches):
        ensemble = [(w, treeshap.leaves(t)) for t, w in zip(trees, weights)]
        for pdf in batches:
            contributions, margins = treeshap.explained(ensemble, np.array(pdf[vector].tolist(), float).reshape(len(pdf), -1))
            yield pd.DataFrame({key: pdf[key], "contributions": list(contributions), "margin": margins, "base": base})

    schema = f"{key} string, contributions array<double>, margin double, base double"
    return features.select(key, vector).mapInPandas(explain, schema)


def contribution_summary(explained: DataFrame, names: list[str]) -> DataFrame:
    """Per feature its mean absolute and mean signed contribution, with ranks, and the mean shift of the margin."""
    lookup = explained.sparkSession.createDataFrame(list(enumerate(names)), "pos int, feature string")
    long = explained.select(F.posexplode("contributions").alias("pos", "c"))
    means = long.groupBy("pos").agg(F.avg(F.abs("c")).alias("mean_abs_contribution"), F.avg("c").alias("mean_contribution"))
    means = attach_row(lookup.join(means, "pos", "left").fillna(0.0), explained.agg(F.coalesce(F.avg(F.col("margin") - F.col("base")), F.lit(0.0)).alias("margin_shift")))
    order = Window.orderBy(F.desc("mean_abs_contribution"), "feature")  # over one row for each feature of the model
    return means.select("feature", "mean_abs_contribution", "mean_contribution", F.row_number().over(order).cast("bigint").alias("rank"), "margin_shift")


def top_gains(model: PipelineModel, names: list[str], k: int = 10) -> list[tuple[int, str, float]]:
    """Rank, name and share of the trees' total gain of the k most important features of a fitted tree ensemble."""
    shares = model.stages[-1].featureImportances.toArray()
    ranked = sorted(zip(names, map(float, shares), strict=True), key=lambda t: (-t[1], t[0]))[:k]
    return [(i, name, share) for i, (name, share) in enumerate(ranked, 1)]
