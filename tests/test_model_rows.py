"""Rows that the risk models learn from."""

import datetime

from sanitas import rules
from sanitas.plans import models


def test_linked_visits_are_stored_before_their_many_uses(spark, sf001):
    visits = models.linked_visits(spark, sf001)
    assert not any("raw_inspections" in f for f in visits.inputFiles())
    assert visits.count() > 0


def test_risk_rows_of_three_visits(spark):
    flags = [f"is_{t}" for t in rules.PLACE_FLAG_TYPES]
    visits = spark.createDataFrame(
        [(str(k), "p", datetime.date(2024, k, 1), result, False, k, *[True] * len(flags), None) for k, result in enumerate(("fail", "pass", "fail"), 1)],
        f"inspection_id string, place_id string, inspection_date date, result string, has_critical_violation boolean, num_violations bigint, {', '.join(f'{c} boolean' for c in flags)}, zip_num double")
    (row,) = models.risk_rows(visits).collect()  # the first visit has no history, the last no next visit
    assert (row.inspection_id, row.prior_failures, row.prior_total_violations, row.future_fail, row.zip_num) == ("2", 1.0, 1.0, 1, 0.0)
    assert all(row[c] == 1.0 for c in flags)


def test_next_visit_rows_clean_the_records_once(spark, sf0001, monkeypatch):
    stored, cut = [], models.cut_lineage
    monkeypatch.setattr(models, "cut_lineage", lambda rows: stored.append(rows) or cut(rows))
    assert "next_critical" in models.next_visit_rows(spark, sf0001).columns
    assert [any("raw_inspections" in f for f in rows.inputFiles()) for rows in stored] == [True, False]
