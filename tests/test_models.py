"""Model fits on rows with a planted signal: scores in [0, 1], held-out AUC
above chance, identical scores after save and load."""

import random
import tempfile

from pyspark.sql import functions as F

from sanitas.operators import evaluation as X, models as M


def _planted(spark, n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.random(), rnd.random()
        y = 1 if a + 0.3 * rnd.random() > 0.8 else 0
        rows.append((f"{i:07d}", a, b, rnd.choice(["x", "y", "z"]), float(y), i % 5))
    return spark.createDataFrame(rows, "inspection_id string, a double, b double, kind string, label double, fold int")


def test_logistic_and_boosted_learn_and_reload(spark):
    df = _planted(spark)
    train, test = df.filter(F.col("fold") != 0), df.filter(F.col("fold") == 0)
    train = M.with_class_weights(train, "label")
    lr = M.fit_pipeline(train, ["a", "b"], ["kind"], M.logistic("label", "weight", 1.0 / 480))
    gbt = M.fit_pipeline(train, ["a", "b"], ["kind"], M.boosted("label", "weight", trees=10, depth=3))
    folder = tempfile.mkdtemp(prefix="sanitas-model-") + "/bundle"
    M.save_bundle({"lr": lr, "gbt": gbt}, {"features": ["a", "b", "kind"]}, folder)
    loaded, meta = M.load_bundle(folder, ["lr", "gbt"])
    assert meta["features"] == ["a", "b", "kind"]
    for name, m in (("lr", lr), ("gbt", gbt)):
        s1 = M.score(m, test, "p").select("inspection_id", "p")
        s2 = M.score(loaded[name], test, "p").select("inspection_id", "p")
        assert s1.exceptAll(s2).count() == 0
        vals = [r["p"] for r in s1.collect()]
        assert all(0.0 <= v <= 1.0 for v in vals)
        scored = M.score(m, test, "vote").select(F.col("label").cast("bigint").alias("fail"), "vote")
        assert X.roc_auc(scored).collect()[0][0] > 0.7


def test_cross_validation_keeps_folds_apart(spark):
    df = _planted(spark)
    rows = M.cross_validate(df, ["a", "b"], "label", k=5)
    assert [r[0] for r in rows] == ["0", "1", "2", "3", "4", "mean"]
    for r in rows:
        assert all(0.0 <= v <= 1.0 for v in r[1:])
    assert rows[-1][5] > 0.6


def test_top_coefficients_are_ranked(spark):
    df = M.with_class_weights(_planted(spark), "label")
    lr = M.fit_pipeline(df, ["a", "b"], ["kind"], M.logistic("label", "weight", 0.001))
    top = M.top_coefficients(lr, df, 3)
    assert [t[0] for t in top] == [1, 2, 3]
    assert top[0][1] == "a"
    assert top[0][3] >= top[1][3] >= top[2][3]


def test_training_partitions_grow_with_cores_not_rows(spark):
    df, cores = spark.range(0, 1000, 1, 100), spark.sparkContext.defaultParallelism
    parts = []
    for rows, most in ((1000, 1000), (10, 1000), (10, 20)):
        train, n = M.in_few_partitions(df, rows, most)
        assert n == train.count() == 1000
        parts.append(train.rdd.getNumPartitions())
        train.unpersist()
    assert parts == [2, min(cores, 100), max(51, min(cores, 100))]
