"""Next-visit features that see no later visit, and the forecast jobs."""

import datetime as dt

from pyspark.sql import functions as F

from sanitas.operators import forecast as P
from sanitas.plans import forecasts, inspections
from sanitas.sources.tables import current, dataset_root

SCHEMA = ("inspection_id string, dba_name string, inspection_date date, zip string, facility_category string, inspection_type string, "
          "risk string, results string, violation_codes array<bigint>, violation_count bigint")


def visits(spark, *rows):
    """Made-up visits: id, business, day of the year, codes."""
    return spark.createDataFrame([(i, name, dt.date(2023, 1, 1) + dt.timedelta(day), "60601", "restaurant", "canvass", "high", "pass", codes, len(codes or []))
                                  for i, name, day, codes in rows], SCHEMA)


ROWS = [("1", "a", 0, [5]), ("2", "a", 3, [1, 9]), ("3", "a", 3, [2]), ("4", "a", 9, []), ("5", "b", 1, [61]), ("6", "a", 5, None)]


def test_labels_and_history(spark):
    got = {r.inspection_id: r for r in P.next_visits(visits(spark, *ROWS), {"h": [5, 9, 61]}).collect()}
    assert {i: r.next_h for i, r in got.items()} == {"1": 1, "2": 0, "3": 0, "4": None, "5": None}
    assert [(got[i].earlier_visits, got[i].earlier_now_h, got[i].days_since) for i in "1234"] == [(0, 0, None), (1, 1, 3), (1, 1, 3), (3, 2 / 3, 6)]


def test_a_later_visit_changes_no_earlier_feature(spark):
    def features(rows):
        found = P.next_visits(visits(spark, *rows), {"h": [5, 9, 61]})
        return {r.inspection_id: r for r in found.select("inspection_id", *P.numeric_features(found)).collect()}

    before, after = features(ROWS), features([(i, n, d, [5, 9, 61] if i == "4" else c) for i, n, d, c in ROWS])
    assert before["4"] != after["4"] and all(before[i] == after[i] for i in "1235")


def test_one_class_gives_a_constant(spark):
    rows = P.next_visits(visits(spark, *ROWS), {"h": [99]})
    for condition, expected in ((F.col("inspection_id") < "3", 1 / 4), (F.lit(False), 1 / 2)):
        scored, model, _ = P.fit_forecast(rows, condition, "next_h")
        assert model is None and {r.probability for r in scored.collect()} == {expected}


def test_hygiene_forecast(spark, sf001):
    got = forecasts.hand_hygiene_forecast(spark, sf001).collect()
    cleaned = inspections.cleaned(spark, sf001).filter("violation_codes is not null")
    open_forecasts = [r.dba_name for r in got if r.next_hygiene_violation is None]
    assert len(open_forecasts) == len(set(open_forecasts)) == cleaned.select("dba_name").distinct().count()
    assert len(got) > len(open_forecasts) and all(0 <= r.probability <= 1 for r in got)
    assert current(spark, "hand_hygiene_forecast", dataset_root(spark, sf001)).count() == len(got)


def test_backtest_counts_add_up(spark, sf001):
    got = forecasts.forecast_backtest(spark, sf001).orderBy("year").collect()
    assert len(got) > 5
    for before, r in zip(got, got[1:]):
        assert (r.train_rows, r.train_positives) == (before.train_rows + before.test_rows, before.train_positives + before.test_positives)
    for r in got:
        tn = r.test_rows - r.test_positives - r.false_positives
        assert abs(r.accuracy - (r.true_positives + tn) / r.test_rows) < 1e-12 and r.true_positives <= r.test_positives
