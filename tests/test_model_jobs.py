"""Model jobs with few trees: their columns, and that metrics are what they claim."""

import os

from sanitas.plans import forecasts, models


def test_routed_ensemble_over_folds(spark, sf001):
    got = {r.fold: r for r in models.cross_validate_routed_ensemble(spark, sf001, trees=2).collect()}
    assert got.keys() == {*"01234", "mean"}
    for name in ("accuracy", "balanced_accuracy", "precision", "recall", "f1"):
        assert abs(got["mean"][name] - sum(got[k][name] for k in "01234") / 5) < 1e-12
    r = got["2"]
    assert abs(r.accuracy - (r.true_positives + r.true_negatives) / sum(r[1:5])) < 1e-12


def test_shapley_summary_adds_up(spark, sf001):
    got = models.explain_scores_summary(spark, sf001, trees=3).orderBy("rank").collect()
    assert set(models.PASS_FAIL_NUMERIC) < {r.feature for r in got} and [r.rank for r in got] == list(range(1, len(got) + 1))
    assert abs(sum(r.mean_contribution for r in got) - got[0].margin_shift) < 1e-6
    assert all(r.mean_abs_contribution >= abs(r.mean_contribution) - 1e-12 for r in got)


def test_model_comparison(spark, sf001):
    got = forecasts.next_visit_model_comparison(spark, sf001, trees=2).collect()
    assert {(r.label, r.model) for r in got} == {(a, b) for a in ("any", "code_38", "critical") for b in ("boosted", "forest", "logistic", "neural_network")}
    for label in ("any", "code_38", "critical"):
        own = [r for r in got if r.label == label]
        best = [r for r in own if r.best]
        assert len({(r.test_rows, r.test_positives) for r in own}) == len(best) == 1 and best[0].f1 == max(r.f1 for r in own)
