"""Linking, history, features, scoring and report operators on small
hand-built frames, checked against plain-Python statements of the rules."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from sanitas.operators import evaluation as X, features as T, history as W, linking as L
from sanitas.operators import monitoring as I, ordering, scoring as S, violations as V
from sanitas.schemas import LOOKUP_RESPONSE_SCHEMA


def test_event_codes_are_strings_and_null_gives_empty(spark):
    df = spark.createDataFrame(
        [("1", "37. a - comments: x | 08. b | x. no | 5 bad", "fail", dt.date(2020, 1, 1), "canvass", "high"),
         ("2", None, "pass", dt.date(2020, 1, 1), "canvass", "high")],
        "inspection_id string, violations string, results string, inspection_date date, "
        "inspection_type string, risk string")
    ev = {r["inspection_id"]: r for r in L.build_events(df).collect()}
    assert ev["1"]["violation_codes"] == ["37", "08", "5 bad"] and ev["1"]["num_violations"] == 3
    assert ev["1"]["has_critical_violation"] is False
    assert ev["2"]["violation_codes"] == [] and ev["2"]["num_violations"] == 0


def _resp(q, body, t):
    return (q, json.dumps(body) if isinstance(body, dict) else body, dt.datetime(2025, 1, 1, 0, 0, t))


def test_place_profiles_rules(spark):
    ok = {"status": "OK", "results": [{"place_id": "P1", "name": "Cafe", "formatted_address":
                                       "12345 S Main St, Chicago, IL 60628, USA", "rating": 4.5,
                                       "price_level": 2, "user_ratings_total": 51,
                                       "types": ["restaurant", "cafe"]}]}
    short = {"status": "OK", "results": [{"place_id": "P2", "formatted_address": "Chicago, IL",
                                          "types": ["restaurant"]}]}
    notrest = {"status": "OK", "results": [{"place_id": "P3", "types": ["store"]}]}
    rows = [_resp("cafe one 60601", ok, 1), _resp("bar two 60602", short, 1), _resp("x 60603", notrest, 1),
            _resp("y 60604", '{"status": "OK", "results": [', 1), _resp("z 60605", {"status": "ZERO_RESULTS"}, 1)]
    prof = {r["place_id"]: r for r in L.build_place_profiles(spark.createDataFrame(rows, LOOKUP_RESPONSE_SCHEMA)).collect()}
    assert set(prof) == {"P1", "P2"}
    assert prof["P1"]["zip"] == "12345" and prof["P1"]["address"] == "12345 S Main St"
    assert prof["P1"]["dba_name"] == "cafe one" and prof["P1"]["category"] == "cafe"
    assert prof["P1"]["popularity_category"] == "medium_popularity" and prof["P1"]["price_category"] == "medium"
    assert prof["P2"]["address"] is None and prof["P2"]["zip"] == "60602"
    assert prof["P2"]["popularity_category"] == "unknown" and prof["P2"]["category"] == "full_service"


def test_popularity_edges(spark):
    df = spark.createDataFrame([(50,), (51,), (200,), (201,), (None,)], "user_ratings_total bigint") \
        .withColumn("types", F.array(F.lit("restaurant"))).withColumn("price_level", F.lit(None).cast("bigint"))
    got = [r[0] for r in L.classify_places(df).select("popularity_category").collect()]
    assert got == ["low_popularity", "medium_popularity", "medium_popularity", "high_popularity", "unknown"]


def test_type_list_parsing(spark):
    vals = ["['restaurant', 'bar']", '["cafe"]', "nan", "", None, "[restaurant", "restaurant;bar", "[]",
            "[' a ' , \"b\"]"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(L.parse_type_list(F.col("t"))).collect()]
    assert got == [["restaurant", "bar"], ["cafe"], [], [], [], [], [], [], ["a", "b"]]


def test_backfill_fills_only_missing(spark):
    events = spark.createDataFrame([("1", "KEEP"), ("2", None), ("3", None)], "inspection_id string, place_id string")
    cleaned = spark.createDataFrame([("1", "a", "x", "60601"), ("2", "A", "X", "60601"), ("3", "b", "y", "60601")],
                                    "inspection_id string, dba_name string, address string, zip string")
    prof = spark.createDataFrame([("P9", "a", "x", "60601"), ("P1", "a", "X", "60601")],
                                 "place_id string, dba_name string, address string, zip string")
    got = dict(L.backfill_place_ids(events, cleaned, prof).collect())
    assert got == {"1": "KEEP", "2": "P1", "3": None}


def _visits(spark, rows):
    return spark.createDataFrame(rows, "inspection_id string, place_id string, inspection_date date, result string, "
                                       "has_critical_violation boolean, num_violations bigint")


def test_history_and_next_labels(spark):
    d = dt.date
    ev = _visits(spark, [("1", "p", d(2020, 1, 1), "fail", True, 2), ("2", "p", d(2020, 2, 1), "pass", False, 0),
                         ("3", "p", d(2020, 3, 1), "fail", False, 1)])
    h = {r["inspection_id"]: r for r in W.history_features(ev).collect()}
    assert set(h) == {"2", "3"}
    assert h["2"]["fail_rate"] == 1.0 and h["2"]["prior_critical_violations"] == 1
    assert h["3"]["total_prior_inspections"] == 2 and h["3"]["avg_prior_violations_per_inspection"] == 1.0
    nl = {r["inspection_id"]: r for r in W.next_outcome_labels(ev).collect()}
    assert set(nl) == {"1", "2"} and nl["2"]["future_fail"] == 1 and nl["1"]["future_fail"] == 0


def test_days_since_last_uses_median_gap(spark):
    d = dt.date
    ev = _visits(spark, [("1", "p", d(2020, 1, 1), "pass", False, 0), ("2", "p", d(2020, 1, 11), "pass", False, 0),
                         ("3", "p", d(2020, 1, 31), "pass", False, 0), ("4", "q", d(2020, 1, 1), "pass", False, 0)])
    got = dict(W.days_since_last(ev).select("inspection_id", "days_since_last").collect())
    assert got == {"1": 15.0, "2": 10.0, "3": 20.0, "4": 15.0}


def test_violation_tiers_share_ties(spark):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate([1, 2, 2, 2, 5, 9])],
                               "dba_name string, violation_count bigint")
    got = [r["tier"] for r in W.violation_tiers(df).orderBy("total_violations", "dba_name").collect()]
    assert got == ["low", "low", "low", "low", "high", "high"]


def test_decision_tiers_and_routing(spark):
    df = spark.createDataFrame([(0.24, 0.9), (0.25, 0.49), (0.25, 0.5)], "vote double, score_second double")
    assert [r["tier"] for r in S.decision_tiers(df).collect()] == ["pass", "conditional_pass", "confident_fail"]
    r = spark.createDataFrame([(0.9, 0.2, 0.745), (0.1, 0.748, 0.0), (0.5, 0.0, 0.75)],
                              "vote3 double, score_low double, score_high double")
    out = S.route_scores(r, F.lit(0.5)).collect()
    assert (out[0]["specialist"], out[0]["predicted_failure_probability"], out[0]["risk_zone"]) == ("high", 0.74, "medium")
    assert (out[1]["specialist"], out[1]["predicted_failure_probability"], out[1]["risk_zone"]) == ("low", 0.75, "medium")
    assert (out[2]["specialist"], out[2]["risk_zone"]) == ("high", "high")


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_roc_auc_and_curve_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "vote double, fail bigint")
    assert abs(X.roc_auc(df).collect()[0][0] - _brute_auc(rows)) < 1e-12
    P = sum(y for _, y in rows)
    for r in X.roc_curve(df).collect():
        tp = sum(1 for s, y in rows if y == 1 and s >= r["threshold"])
        assert abs(r["tpr"] - tp / P) < 1e-12


def test_threshold_sweep_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1000) / 1000, rnd.randint(0, 1)) for _ in range(400)] + [(0.3, 1), (0.69, 0)]
    df = spark.createDataFrame(rows, "vote double, fail bigint")
    got = {round(r["threshold"], 2): r for r in X.threshold_sweep(df).collect()}
    best = None
    for k in range(30, 70):
        t = k / 100
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        fn = sum(1 for s, y in rows if s < t and y == 1)
        p = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
        assert abs(got[t]["f1"] - f1) < 1e-12
        if best is None or f1 > best[1]:
            best = (t, f1)
    assert [t for t, r in got.items() if r["is_best"]] == [best[0]]


def test_global_rank_matches_sort(spark):
    rnd = random.Random(11)
    rows = [(f"{rnd.randint(0, 9999999):07d}", rnd.randint(1, 3), rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "inspection_id string, tier_rank int, num_violations int").dropDuplicates(["inspection_id"])
    bucket = F.col("tier_rank") * 100000 + (99 - F.col("num_violations")) * 1000 + F.substring("inspection_id", 1, 3).cast("int")
    order = [F.col("tier_rank"), F.col("num_violations").desc(), F.col("inspection_id")]
    got = [r["inspection_id"] for r in ordering.global_row_number(df, bucket, order).orderBy("position").collect()]
    exp = [r["inspection_id"] for r in df.orderBy(*order).collect()]
    assert got == exp


def test_stratified_split_sizes_and_determinism(spark):
    rows = [(f"{i:07d}", 1 if i % 4 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "inspection_id string, fail bigint")
    a = T.stratified_split(df)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("fail", "split").count().collect()}
    for cls, n in ((0, 1500), (1, 500)):
        assert abs(counts[(cls, "train")] - 0.7 * n) <= 1
        assert abs(counts[(cls, "validation")] - 0.15 * n) <= 1
        assert abs(counts[(cls, "test")] - 0.15 * n) <= 1
    b = T.stratified_split(df.repartition(7))
    assert a.exceptAll(b).count() == 0
    c = T.stratified_split(df, seed=7)
    assert a.exceptAll(c).count() > 0
    folds = T.stratified_folds(df)
    for cls in (0, 1):
        s = [r[0] for r in folds.filter(F.col("fail") == cls).groupBy("fold").count().select("count").collect()]
        assert max(s) - min(s) <= 1


def test_seeded_sample_is_stable(spark):
    df = spark.createDataFrame([(f"{i:07d}",) for i in range(300)], "inspection_id string")
    a = {r[0] for r in T.seeded_sample(df, "inspection_id", 50, 42).collect()}
    b = {r[0] for r in T.seeded_sample(df.repartition(5), "inspection_id", 50, 42).collect()}
    c = {r[0] for r in T.seeded_sample(df, "inspection_id", 50, 43).collect()}
    assert a == b and len(a) == 50 and a != c


def test_cooccurrence_counts_distinct_codes(spark):
    df = spark.createDataFrame([("1", [3, 3, 5]), ("2", [5, 3]), ("3", None), ("4", [7])],
                               "inspection_id string, violation_codes array<bigint>")
    assert {(r[0], r[1]): r[2] for r in V.violation_cooccurrence(df).collect()} == {(3, 5): 2}
    assert dict(V.violation_code_count(df).collect()) == {3: 3, 5: 2, 7: 1}


def test_stage_durations_keep_finite_numbers(spark):
    ev = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "a", "x", "2025-01-01", " 1.5 "), (2, dt.datetime(2025, 1, 1, 0, 1), "a", "x", "2025-01-01", "9"),
         (3, dt.datetime(2025, 1, 1), "b", "x", "2025-01-01", "n/a"), (4, dt.datetime(2025, 1, 1), "c", "x", "2025-01-01", "NaN"),
         (5, dt.datetime(2025, 1, 1), "d", "x", "2025-01-01", None)],
        "event_id bigint, ts timestamp, event string, origin string, date string, duration string")
    acc = I.dedupe_stage_events(ev)
    assert sorted(r["event_id"] for r in acc.collect()) == [1, 3, 4, 5]
    assert [(r["event"], r["duration_seconds"]) for r in I.stage_durations(acc).collect()] == [("a", 1.5)]


def test_approx_facilities_within_bound(spark, sf001):
    from sanitas.plans import inspections as P
    approx = dict(P.approx_facilities_per_zip(spark, sf001).collect())
    exact = {r["zip"]: r["num_facilities"] for r in P.zip_density(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for z, n in exact.items():
        assert abs(approx[z] - n) <= max(1, 0.05 * n)
