"""TreeSHAP against brute-force Shapley values and against the margin."""

import itertools
import math
import random

import numpy as np

from sanitas.functions import treeshap
from sanitas.operators import models as M


def _cond_expect(tree, x, subset, node=0):
    """E[f(x) | x_S] under the tree's cover-weighted path distribution."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    f = tree["feature"][node]
    l, r = tree["left"][node], tree["right"][node]
    if f in subset:
        nxt = l if x[f] <= tree["threshold"][node] else r
        return _cond_expect(tree, x, subset, nxt)
    c = tree["cover"]
    return (c[l] * _cond_expect(tree, x, subset, l) + c[r] * _cond_expect(tree, x, subset, r)) / c[node]


def _brute(tree, x, n):
    phi = [0.0] * n
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                wgt = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += wgt * (_cond_expect(tree, x, set(s) | {i}) - _cond_expect(tree, x, set(s)))
    return phi


def _random_tree(rnd, n_features, depth):
    t = {"left": [], "right": [], "feature": [], "threshold": [], "categories": [], "value": [], "cover": []}

    def build(d):
        i = len(t["left"])
        for k in t:
            t[k].append(None)
        if d == depth or rnd.random() < 0.2:
            t["left"][i] = t["right"][i] = -1
            t["feature"][i], t["threshold"][i], t["categories"][i] = 0, 0.0, None
            t["value"][i] = rnd.uniform(-1, 1)
            t["cover"][i] = float(rnd.randint(1, 20))
            return i
        t["feature"][i] = rnd.randrange(n_features)
        t["threshold"][i] = rnd.uniform(0, 1)
        t["categories"][i] = None
        t["value"][i] = 0.0
        t["left"][i] = build(d + 1)
        t["right"][i] = build(d + 1)
        t["cover"][i] = t["cover"][t["left"][i]] + t["cover"][t["right"][i]]
        return i

    build(0)
    return t


def test_treeshap_matches_brute_force():
    rnd = random.Random(1)
    for _ in range(20):
        n = 4
        tree = _random_tree(rnd, n, 4)
        rows = np.array([[rnd.random() for _ in range(n)] for _ in range(5)])
        contributions, margins = treeshap.explained([(1.0, treeshap.leaves(tree))], rows)
        for x, phi, margin in zip(rows, contributions, margins):
            assert np.allclose(phi, _brute(tree, x, n), atol=1e-9)
            assert abs(margin - _cond_expect(tree, x, set(range(n)))) < 1e-9
            assert abs(treeshap.expected_value(tree) + phi.sum() - margin) < 1e-9


def test_categories_split_as_sets():
    tree = {"left": [1, -1, -1], "right": [2, -1, -1], "feature": [0, 0, 0], "threshold": [0.0] * 3, "categories": [{1.0, 3.0}, None, None],
            "value": [0.0, 1.0, -1.0], "cover": [4.0, 3.0, 1.0]}
    contributions, margins = treeshap.explained([(2.0, treeshap.leaves(tree))], np.array([[1.0], [2.0], [3.0]]))
    assert margins.tolist() == [2.0, -2.0, 2.0] and contributions.ravel().tolist() == [1.0, -3.0, 1.0]


def test_boosted_model_contributions_sum_to_margin(spark):
    rnd = random.Random(2)
    rows = [(f"{i:07d}", rnd.random(), rnd.random(), float(rnd.random() > 0.6)) for i in range(300)]
    df = spark.createDataFrame(rows, "inspection_id string, a double, b double, label double")
    model = M.fit_pipeline(df, ["a", "b"], [], M.boosted("label", None, trees=5, depth=3))
    import tempfile
    trees, weights = M.tree_tables(model.stages[-1], tempfile.mkdtemp(prefix="sanitas-trees-") + "/t")
    from pyspark.ml.functions import vector_to_array
    feats = model.transform(df).select("inspection_id", vector_to_array("features").alias("x"),
                                       vector_to_array("rawPrediction")[1].alias("raw"))
    out = M.explain_scores(feats, trees, weights).join(feats.select("inspection_id", "raw"), "inspection_id")
    for r in out.limit(50).collect():
        assert abs(r["base"] + sum(r["contributions"]) - r["margin"]) < 1e-9
        assert abs(r["margin"] - r["raw"]) < 1e-6
    summary = M.contribution_summary(M.explain_scores(feats, trees, weights), ["a", "b"]).orderBy("rank").collect()
    assert {r.feature for r in summary} == {"a", "b"} and [r.rank for r in summary] == [1, 2]
    assert abs(sum(r.mean_contribution for r in summary) - summary[0].margin_shift) < 1e-9
