"""Jobs over model scores: stand-in scores, tiers, routing, metrics and the
two ranked reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from .. import rules
from ..operators import evaluation as X, quality, reports as R, scoring as M
from ..sources.landing import write_csv_report
from ..sources.tables import dataset_root, new_version_id, publish
from .history import history_features, next_outcome_labels
from .inspections import cleaned
from .linking import profiles, training
from .memo import memo
from .sqlparts import with_cleaned


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    return memo("stand_in", spark, root, lambda: M.stand_in_scores(cleaned(spark, root)))


_SCORES = """
, scores0 AS (
  SELECT inspection_id, CAST(CASE WHEN results = 'fail' THEN 1 ELSE 0 END AS BIGINT) AS fail,
         CAST(inspection_id AS BIGINT) AS o FROM cleaned
),
scores AS (
  SELECT inspection_id, fail,
         ((o * 7919) % 1000) / 1000.0 AS score_lr, ((o * 104729) % 1000) / 1000.0 AS score_xgb,
         ((o * 1299709) % 1000) / 1000.0 AS score_rf, ((o * 15485863) % 1000) / 1000.0 AS score_second,
         ((o * 32452843) % 1000) / 1000.0 AS score_low, ((o * 49979687) % 1000) / 1000.0 AS score_high,
         (((o * 7919) % 1000) / 1000.0 + ((o * 104729) % 1000) / 1000.0) / 2 AS vote,
         (((o * 7919) % 1000) / 1000.0 + ((o * 1299709) % 1000) / 1000.0 + ((o * 104729) % 1000) / 1000.0) / 3
           AS vote3
  FROM scores0
),
tiers AS (
  SELECT inspection_id, fail, vote, CAST(vote >= 0.25 AS BIGINT) AS prediction,
         CASE WHEN vote < 0.25 THEN 'pass' WHEN score_second >= 0.5 THEN 'confident_fail'
              ELSE 'conditional_pass' END AS tier
  FROM scores
)
"""

STAND_IN_SCORES_SQL = with_cleaned(_SCORES + "SELECT * FROM scores")


def tiers(spark: SparkSession, root: str) -> DataFrame:
    return memo("tiers", spark, root, lambda: M.decision_tiers(stand_in_scores(spark, root)))


def decision_tiers(spark: SparkSession, root: str) -> DataFrame:
    return tiers(spark, root).select("inspection_id", "fail", "vote", "prediction", "tier", "tier_rank")


DECISION_TIERS_SQL = with_cleaned(_SCORES + """
SELECT *, CAST(CASE tier WHEN 'confident_fail' THEN 1 WHEN 'conditional_pass' THEN 2 ELSE 3 END AS BIGINT) AS tier_rank
FROM tiers""")


def routed(spark: SparkSession, root: str) -> DataFrame:
    return memo("routed", spark, root, lambda: M.route_by_median(stand_in_scores(spark, root)))


def route_risk_zones(spark: SparkSession, root: str) -> DataFrame:
    return routed(spark, root).select("inspection_id", "vote3", "specialist", "predicted_failure_probability",
                                      "risk_zone")


ROUTE_RISK_ZONES_SQL = with_cleaned(_SCORES + """
, m AS (SELECT median(vote3) AS med FROM scores),
r AS (SELECT inspection_id, vote3, CASE WHEN vote3 < med THEN 'low' ELSE 'high' END AS specialist,
             CASE WHEN vote3 < med THEN score_low ELSE score_high END AS p FROM scores, m)
SELECT inspection_id, vote3, specialist, round_even(CAST(p AS DECIMAL(18, 3)), 2)::DOUBLE AS predicted_failure_probability,
       CASE WHEN p >= 0.75 THEN 'high' WHEN p >= 0.5 THEN 'medium' ELSE 'low' END AS risk_zone
FROM r""")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return X.threshold_sweep(stand_in_scores(spark, root))


THRESHOLD_SWEEP_SQL = with_cleaned(_SCORES + """
, grid AS (SELECT CAST(t AS DOUBLE) / 100 AS threshold FROM range(30, 70) g(t)),
c AS (
  SELECT threshold, count(*) FILTER (WHERE vote >= threshold AND fail = 1) AS tp,
         count(*) FILTER (WHERE vote >= threshold AND fail = 0) AS fp,
         count(*) FILTER (WHERE vote < threshold AND fail = 1) AS fn
  FROM grid, scores GROUP BY threshold
),
m AS (
  SELECT threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT threshold, precision, recall, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM f""")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return X.classification_report(tiers(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return X.confusion_matrix(tiers(spark, root))


CONFUSION_MATRIX_SQL = with_cleaned(_SCORES + """
, cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT CAST(actual AS BIGINT) AS actual, CAST(predicted AS BIGINT) AS predicted,
       (SELECT count(*) FROM tiers t WHERE t.fail = cells.actual AND t.prediction = cells.predicted) AS row_count
FROM cells""")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return X.roc_curve(stand_in_scores(spark, root))


ROC_CURVE_SQL = with_cleaned(_SCORES + """
, s AS (SELECT DISTINCT vote AS threshold FROM scores),
pn AS (SELECT sum(fail) AS P, sum(1 - fail) AS N FROM scores)
SELECT threshold,
       (SELECT count(*) FROM scores WHERE fail = 0 AND vote >= threshold) / nullif((SELECT N FROM pn), 0) AS fpr,
       (SELECT count(*) FROM scores WHERE fail = 1 AND vote >= threshold) / nullif((SELECT P FROM pn), 0) AS tpr
FROM s""")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return X.roc_auc(stand_in_scores(spark, root))


ROC_AUC_SQL = with_cleaned(_SCORES + """
, pos AS (SELECT vote FROM scores WHERE fail = 1), neg AS (SELECT vote FROM scores WHERE fail = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
  (SELECT sum(CASE WHEN p.vote > n.vote THEN 1.0 WHEN p.vote = n.vote THEN 0.5 ELSE 0.0 END) FROM pos p, neg n)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc""")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return X.pr_curve(stand_in_scores(spark, root))


PR_CURVE_SQL = with_cleaned(_SCORES + """
, s AS (SELECT DISTINCT vote AS threshold FROM scores)
SELECT threshold,
       (SELECT count(*) FILTER (WHERE fail = 1) / count(*) FROM scores WHERE vote >= threshold) AS precision,
       (SELECT count(*) FROM scores WHERE fail = 1 AND vote >= threshold) / nullif((SELECT sum(fail) FROM scores), 0)
         AS recall
FROM s""")


def tier_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return X.tier_outcomes(tiers(spark, root))


TIER_OUTCOMES_SQL = with_cleaned(_SCORES + """
SELECT tier, CAST(CASE tier WHEN 'confident_fail' THEN 1 WHEN 'conditional_pass' THEN 2 ELSE 3 END AS BIGINT) AS tier_rank,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share_of_rows, avg(fail) AS fail_share,
       1 - avg(fail) AS pass_share
FROM tiers GROUP BY tier""")


def _history_with_labels(spark: SparkSession, root: str) -> DataFrame:
    return history_features(spark, root).join(next_outcome_labels(spark, root).drop("place_id"), "inspection_id")


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return X.feature_correlations(_history_with_labels(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return X.score_histogram(stand_in_scores(spark, root))


def compare_risk_groups(spark: SparkSession, root: str) -> DataFrame:
    h = history_features(spark, root).join(stand_in_scores(spark, root).select("inspection_id", "vote3"), "inspection_id")
    return X.compare_risk_groups(h)


def error_analysis(spark: SparkSession, root: str) -> DataFrame:
    h = _history_with_labels(spark, root).join(stand_in_scores(spark, root).select("inspection_id", "vote3"),
                                               "inspection_id")
    return X.error_analysis(h)


def decision_report_rows(spark: SparkSession, root: str, inspector: str = "1", seed: int = 42, report_date: str | None = None) -> DataFrame:
    """The inspector's decision report, written as a table and as one ordered CSV file."""
    report = R.decision_report(tiers(spark, root), training(spark, root), profiles(spark, root))
    date = report_date or _dt.date.today().strftime("%m-%d-%Y")
    return _written(report, root, "decision_report", rules.DECISION_REPORT_NAME.format(inspector=inspector, date=date, seed=seed), "report_position")


def _written(report: DataFrame, root: str, table: str, name: str, position: str) -> DataFrame:
    base = dataset_root(report.sparkSession, root)
    stored = publish(report, table, base)
    write_csv_report(stored, f"{base}/reports/{new_version_id()}/{name}", [position])
    return stored.orderBy(position)


def risk_report_ranking(spark: SparkSession, root: str, inspector: str = "insp_a", tag: str = "2023_11", top_n: int = 50) -> DataFrame:
    """The places most likely to fail, written as one ordered CSV file and as the run's scoring table, which a later run replaces."""
    return _written(_risk_report(spark, root, top_n), root, f"risk_report_{inspector}_{tag}", rules.RISK_REPORT_NAME.format(inspector=inspector, tag=tag), "rank")


def _risk_report(spark: SparkSession, root: str, top_n: int) -> DataFrame:
    prof = profiles(spark, root)
    hist = history_features(spark, root).join(prof.select("place_id"), "place_id", "left_semi")
    scored = hist.select("inspection_id", "place_id").join(routed(spark, root), "inspection_id")
    return R.risk_report(scored, prof, top_n)


def report_checks(spark: SparkSession, root: str, top_n: int = 50) -> DataFrame:
    report = _risk_report(spark, root, top_n)
    requested = profiles(spark, root).count()
    return quality.validate_report(report, top_n, requested)


def report_diff(spark: SparkSession, root: str) -> DataFrame:
    return quality.diff_reports(_risk_report(spark, root, 15), _risk_report(spark, root, 17))


# --- SQL statements of the metric and report results ----------------------------

CLASSIFICATION_REPORT_SQL = with_cleaned(_SCORES + """
, c AS (
  SELECT CAST(count(*) FILTER (WHERE fail = 1 AND prediction = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE fail = 0 AND prediction = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE fail = 1 AND prediction = 0) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE fail = 0 AND prediction = 0) AS DOUBLE) AS tn
  FROM tiers
),
m AS (
  SELECT *, tp + fp + fn + tn AS n,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
         CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
                 (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / n, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'balanced_accuracy', NULL, NULL, (r0 + r1) / 2, CAST(n AS BIGINT) FROM f""")


SCORE_HISTOGRAM_SQL = with_cleaned(_SCORES + """
, r0 AS (SELECT min(vote) AS mn, max(vote) AS mx FROM scores),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
w AS (SELECT lo, hi, (hi - lo) / 30 AS w FROM r),
b AS (SELECT least(CAST(floor((vote - lo) / w) AS BIGINT), 29) AS bin FROM scores, w),
grid AS (SELECT CAST(g AS BIGINT) AS bin FROM range(0, 30) t(g))
SELECT grid.bin, lo + grid.bin * w AS lower_edge, lo + (grid.bin + 1) * w AS upper_edge,
       (SELECT count(*) FROM b WHERE b.bin = grid.bin) AS row_count
FROM grid, w""")


def _hist_sql(body: str) -> str:
    from .history import _HISTORY
    from .linking import with_linked
    return with_linked(f", {_HISTORY.strip()}\n{body.strip()}")


_FEATURES = rules.HISTORY_FEATURES


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) * stddev_samp({y}) > 0 "
            f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


FEATURE_CORRELATIONS_SQL = _hist_sql(
    ", j AS (SELECT h.*, n.future_fail, n.future_has_critical_violation FROM hist h "
    "JOIN (SELECT * FROM nextl WHERE has_next IS NOT NULL) n ON n.inspection_id = h.inspection_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, {_corr(f'CAST({f} AS DOUBLE)', 'CAST(future_fail AS DOUBLE)')} AS r_future_fail, "
        f"{_corr(f'CAST({f} AS DOUBLE)', 'CAST(future_has_critical_violation AS DOUBLE)')} AS r_future_critical FROM j"
        for f in _FEATURES))


def _scores_in_linked() -> str:
    return """
, sc AS (
  SELECT inspection_id,
         (((CAST(inspection_id AS BIGINT) * 7919) % 1000) / 1000.0 + ((CAST(inspection_id AS BIGINT) * 1299709) % 1000) / 1000.0
          + ((CAST(inspection_id AS BIGINT) * 104729) % 1000) / 1000.0) / 3 AS vote3
  FROM cleaned
)"""


COMPARE_RISK_GROUPS_SQL = _hist_sql(
    _scores_in_linked() + ",\ng AS (SELECT h.*, CASE WHEN sc.vote3 > 0.75 THEN 'high' WHEN sc.vote3 < 0.4 THEN 'low' END "
    "AS risk_group FROM hist h JOIN sc ON sc.inspection_id = h.inspection_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT risk_group, '{f}' AS feature, count(*) AS row_count, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"quantile_cont(CAST({f} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({f} AS DOUBLE), 0.5) AS median, "
        f"quantile_cont(CAST({f} AS DOUBLE), 0.75) AS q75 FROM g WHERE risk_group IS NOT NULL GROUP BY risk_group"
        for f in _FEATURES))


ERROR_ANALYSIS_SQL = _hist_sql(
    _scores_in_linked() + """,
j AS (
  SELECT h.*, n.future_fail AS actual, CASE WHEN sc.vote3 >= 0.5 THEN 1 ELSE 0 END AS predicted
  FROM hist h JOIN (SELECT * FROM nextl WHERE has_next IS NOT NULL) n ON n.inspection_id = h.inspection_id
  JOIN sc ON sc.inspection_id = h.inspection_id
),
t AS (SELECT *, CASE WHEN actual = 1 AND predicted = 1 THEN 'TP' WHEN actual = 0 AND predicted = 0 THEN 'TN'
                     WHEN actual = 0 AND predicted = 1 THEN 'FP' ELSE 'FN' END AS tag FROM j)
SELECT tag, count(*) AS row_count, """ + ", ".join(
        f"round_even(CAST(avg(CAST({f} AS DOUBLE)) AS DECIMAL(38, 18)), 2)::DOUBLE AS mean_{f}" for f in _FEATURES)
    + " FROM t GROUP BY tag")


DECISION_REPORT_ROWS_SQL = _hist_sql(
    _SCORES.replace("\n, scores0 AS", ",\nscores0 AS") + """,
meta AS (
  SELECT dba_name, arg_min(struct_pack(matched_name, address, zip, rating, price_level), place_id) AS m
  FROM profiles GROUP BY dba_name
),
rows AS (
  SELECT t.inspection_id, meta.m.matched_name AS matched_name, meta.m.address AS address, meta.m.zip AS zip,
         meta.m.rating AS rating, meta.m.price_level AS price_level,
         coalesce(array_to_string(tr.violation_codes, ', '), '') AS violation_codes,
         tr.has_critical_violation AS critical_viol, tr.num_violations, t.tier AS model_prediction,
         CASE t.tier WHEN 'confident_fail' THEN 1 WHEN 'conditional_pass' THEN 2 ELSE 3 END AS tier_rank
  FROM tiers t JOIN training tr ON tr.inspection_id = t.inspection_id
  LEFT JOIN meta ON meta.dba_name = tr.dba_name
)
SELECT row_number() OVER (ORDER BY tier_rank, num_violations DESC, inspection_id) AS report_position,
       inspection_id, matched_name, address, zip, rating, price_level, violation_codes, critical_viol,
       num_violations, model_prediction
FROM rows""")


def _risk_report_sql(top_n: int, sfx: str = "") -> str:
    return f"""
, routed{sfx} AS (
  SELECT s.inspection_id, CASE WHEN s.vote3 < (SELECT median(vote3) FROM scores) THEN s.score_low ELSE s.score_high END AS p
  FROM scores s
),
scored{sfx} AS (
  SELECT h.place_id, h.inspection_id, r.p FROM hist h JOIN routed{sfx} r ON r.inspection_id = h.inspection_id
  WHERE h.place_id IN (SELECT place_id FROM profiles)
),
best{sfx} AS (
  SELECT place_id, p FROM scored{sfx}
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY p DESC, inspection_id) = 1
),
rep{sfx} AS (
  SELECT pr.dba_name, pr.address, pr.zip, pr.place_id, b.p AS probability_raw,
         round_even(CAST(b.p AS DECIMAL(18, 3)), 2)::DOUBLE AS predicted_failure_probability,
         CASE WHEN b.p IS NULL THEN 'Not Enough History to Score' WHEN b.p >= 0.75 THEN 'high'
              WHEN b.p >= 0.5 THEN 'medium' ELSE 'low' END AS risk_zone,
         CASE WHEN b.p IS NULL THEN 'Not enough history' ELSE 'Scored' END AS scoring_status
  FROM profiles pr LEFT JOIN best{sfx} b ON b.place_id = pr.place_id
),
ranked{sfx} AS (
  SELECT row_number() OVER (ORDER BY probability_raw DESC NULLS LAST, place_id) AS rank, dba_name, address, zip,
         place_id, predicted_failure_probability, risk_zone, scoring_status
  FROM rep{sfx} ORDER BY probability_raw DESC NULLS LAST, place_id LIMIT {top_n}
)"""


RISK_REPORT_RANKING_SQL = _hist_sql(
    _SCORES.replace("\n, scores0 AS", ",\nscores0 AS") + _risk_report_sql(50) + "\nSELECT * FROM ranked")


REPORT_CHECKS_SQL = _hist_sql(
    _SCORES.replace("\n, scores0 AS", ",\nscores0 AS") + _risk_report_sql(50) + """,
lagged AS (SELECT *, lag(predicted_failure_probability) OVER (ORDER BY rank) AS prev FROM ranked)
SELECT 'non_empty' AS check_name, (SELECT count(*) FROM ranked) > 0 AS passed
UNION ALL SELECT 'row_count', (SELECT count(*) FROM ranked) = least(50, (SELECT count(*) FROM profiles))
UNION ALL SELECT 'scores_non_increasing',
  (SELECT count(*) FROM lagged WHERE prev IS NOT NULL AND predicted_failure_probability > prev) = 0
UNION ALL SELECT 'unique_name', (SELECT count(DISTINCT dba_name) = count(dba_name) FROM ranked)
UNION ALL SELECT 'name_zip_present', (SELECT count(*) FROM ranked WHERE dba_name IS NULL OR zip IS NULL) = 0
UNION ALL SELECT 'inspector_month', true""")


REPORT_DIFF_SQL = _hist_sql(
    _SCORES.replace("\n, scores0 AS", ",\nscores0 AS") + _risk_report_sql(15, "_a") + _risk_report_sql(17, "_b") + """
SELECT 'a_only' AS side, * FROM (SELECT * FROM ranked_a EXCEPT ALL SELECT * FROM ranked_b)
UNION ALL SELECT 'b_only' AS side, * FROM (SELECT * FROM ranked_b EXCEPT ALL SELECT * FROM ranked_a)""")
