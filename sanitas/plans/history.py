"""Jobs over visit histories: per place (linked training rows) and per
business name (cleaned inspections)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..operators import cleaning, features as T, history as W
from .inspections import cleaned, raw
from .memo import memo
from .linking import training, with_linked
from .sqlparts import with_cleaned


def history_features(spark: SparkSession, root: str) -> DataFrame:
    return memo("history", spark, root, lambda: W.history_features(training(spark, root)))


_HISTORY = """
visits AS (
  SELECT *, CAST(CASE WHEN result = 'fail' THEN 1 ELSE 0 END AS BIGINT) AS fail FROM training
),
hist0 AS (
  SELECT inspection_id, place_id, inspection_date, fail,
         row_number() OVER w AS inspection_number,
         coalesce(count(*) OVER p, 0) AS total_prior_inspections,
         coalesce(sum(CAST(has_critical_violation AS BIGINT)) OVER p, 0) AS prior_critical_violations,
         coalesce(sum(num_violations) OVER p, 0) AS prior_total_violations,
         coalesce(sum(fail) OVER p, 0) AS prior_failures
  FROM visits
  WINDOW w AS (PARTITION BY place_id ORDER BY inspection_date, inspection_id),
         p AS (PARTITION BY place_id ORDER BY inspection_date, inspection_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
hist AS (
  SELECT inspection_id, place_id, inspection_date, fail, inspection_number,
         CAST(total_prior_inspections AS BIGINT) AS total_prior_inspections,
         CAST(prior_critical_violations AS BIGINT) AS prior_critical_violations,
         CAST(prior_total_violations AS BIGINT) AS prior_total_violations,
         prior_total_violations / total_prior_inspections AS avg_prior_violations_per_inspection,
         CAST(prior_failures AS BIGINT) AS prior_failures,
         prior_failures / total_prior_inspections AS fail_rate
  FROM hist0 WHERE inspection_number > 1
),
nextl AS (
  SELECT inspection_id, place_id,
         CAST(CASE WHEN lead(result) OVER w = 'fail' THEN 1 ELSE 0 END AS BIGINT) AS future_fail,
         CAST(CASE WHEN lead(has_critical_violation) OVER w THEN 1 ELSE 0 END AS BIGINT)
           AS future_has_critical_violation,
         lead(1) OVER w AS has_next
  FROM training
  WINDOW w AS (PARTITION BY place_id ORDER BY inspection_date, inspection_id)
)
"""

HISTORY_FEATURES_SQL = with_linked(f", {_HISTORY.strip()}\nSELECT * FROM hist")


def next_outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    return memo("next_outcome", spark, root, lambda: W.next_outcome_labels(training(spark, root)))


NEXT_OUTCOME_LABELS_SQL = with_linked(f""", {_HISTORY.strip()}
SELECT inspection_id, place_id, future_fail, future_has_critical_violation FROM nextl WHERE has_next IS NOT NULL""")


def days_since_last(spark: SparkSession, root: str) -> DataFrame:
    return W.days_since_last(training(spark, root))


DAYS_SINCE_LAST_SQL = with_linked("""
, gaps AS (
  SELECT inspection_id, place_id,
         CAST(inspection_date - lag(inspection_date) OVER (PARTITION BY place_id ORDER BY inspection_date, inspection_id)
              AS DOUBLE) AS gap
  FROM training
)
SELECT inspection_id, place_id, coalesce(gap, (SELECT median(gap) FROM gaps)) AS days_since_last FROM gaps
""")


def full_cleaned(spark: SparkSession, root: str) -> DataFrame:
    return memo("full_cleaned", spark, root, lambda: cleaning.clean_inspections(raw(spark, root)))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    base = full_cleaned(spark, root).filter(F.col("violation_codes").isNotNull())
    return W.lag_features(base)


def next_code_label(spark: SparkSession, root: str) -> DataFrame:
    return W.next_code_label(cleaned(spark, root))


def _next_label_sql(name: str, codes, drop_last: bool) -> str:
    arr = ", ".join(str(c) for c in codes)
    where = "WHERE nxt IS NOT NULL" if drop_last else ""
    return with_cleaned(f"""
, seq AS (
  SELECT inspection_id, dba_name,
         lead(violation_codes) OVER (PARTITION BY dba_name ORDER BY inspection_date, inspection_id) AS nxt
  FROM cleaned WHERE violation_codes IS NOT NULL
)
SELECT inspection_id, dba_name, CAST(coalesce(list_has_any(nxt, [{arr}]), false) AS BIGINT) AS {name}
FROM seq {where}
""")


NEXT_CODE_LABEL_SQL = _next_label_sql("next_has_violation_38", [38], True)


def next_any_violation_label(spark: SparkSession, root: str) -> DataFrame:
    return W.next_any_violation_label(cleaned(spark, root))


NEXT_ANY_VIOLATION_LABEL_SQL = _next_label_sql(
    "next_any_violation",
    sorted(set(rules.FLAG_CODES).union(*[set(g) for _, g in rules.FLAG_GROUPS])), False)


def next_critical_label(spark: SparkSession, root: str) -> DataFrame:
    return W.next_critical_label(cleaned(spark, root))


NEXT_CRITICAL_LABEL_SQL = _next_label_sql("next_critical", rules.NEXT_CRITICAL_CODES, False)


def calendar_type_features(spark: SparkSession, root: str) -> DataFrame:
    return W.calendar_type_features(cleaned(spark, root))


CALENDAR_TYPE_FEATURES_SQL = with_cleaned("""
SELECT inspection_id, CAST(month(inspection_date) AS BIGINT) AS month,
       CASE WHEN month(inspection_date) IN (12, 1, 2) THEN 'winter' WHEN month(inspection_date) IN (3, 4, 5) THEN 'spring'
            WHEN month(inspection_date) IN (6, 7, 8) THEN 'summer' WHEN month(inspection_date) IN (9, 10, 11) THEN 'fall'
       END AS season,
       CAST(coalesce(contains(lower(inspection_type), 'complaint'), false) AS BIGINT) AS is_complaint,
       CAST(coalesce(regexp_matches(inspection_type, '(?i)re[- ]?inspection'), false) AS BIGINT) AS is_reinspection
FROM cleaned
""")


def zip_fail_rate(spark: SparkSession, root: str) -> DataFrame:
    c = cleaned(spark, root)
    return W.group_target_rate(c, W.fail_flag(F.col("results")), "zip")


ZIP_FAIL_RATE_SQL = with_cleaned("""
SELECT zip, count(*) AS inspection_count, avg(CASE WHEN results = 'fail' THEN 1.0 ELSE 0.0 END) AS fail_rate
FROM cleaned GROUP BY zip
""")


def violation_tiers(spark: SparkSession, root: str) -> DataFrame:
    return W.violation_tiers(cleaned(spark, root))


VIOLATION_TIERS_SQL = with_cleaned("""
, totals AS (SELECT dba_name, CAST(coalesce(sum(violation_count), 0) AS BIGINT) AS total_violations
             FROM cleaned GROUP BY dba_name),
edges AS (SELECT round(quantile_cont(total_violations, 1/3), 9) AS q1,
                 round(quantile_cont(total_violations, 2/3), 9) AS q2 FROM totals)
SELECT dba_name, total_violations,
       CASE WHEN total_violations <= q1 THEN 'low' WHEN total_violations <= q2 THEN 'medium' ELSE 'high' END AS tier
FROM totals, edges
""")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return T.impute_median(training(spark, root)).select(
        "inspection_id", "rating", "user_ratings_total", "price_level")


IMPUTE_MEDIAN_SQL = with_linked("""
, t AS (SELECT inspection_id, CAST(rating AS DOUBLE) AS rating, CAST(user_ratings_total AS DOUBLE) AS user_ratings_total,
               CAST(CASE WHEN price_level = -1 THEN NULL ELSE price_level END AS DOUBLE) AS price_level FROM training)
SELECT inspection_id, coalesce(rating, (SELECT median(rating) FROM t)) AS rating,
       coalesce(user_ratings_total, (SELECT median(user_ratings_total) FROM t)) AS user_ratings_total,
       coalesce(price_level, (SELECT median(price_level) FROM t)) AS price_level
FROM t
""")


def _labeled_training(spark: SparkSession, root: str) -> DataFrame:
    return training(spark, root).select(
        "inspection_id", W.fail_flag(F.col("result")).alias("fail"))


def classification_features(spark: SparkSession, root: str) -> DataFrame:
    return T.classification_features(training(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return T.stratified_split(_labeled_training(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return T.stratified_folds(_labeled_training(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return T.class_weights(_labeled_training(spark, root))


CLASS_WEIGHTS_SQL = with_linked("""
, l AS (SELECT CAST(CASE WHEN result = 'fail' THEN 1 ELSE 0 END AS BIGINT) AS fail FROM training),
c AS (SELECT fail, count(*) AS row_count FROM l GROUP BY fail)
SELECT fail, row_count, (SELECT count(*) FROM l) / (2.0 * row_count) AS balanced_weight,
       CASE WHEN fail = 1 THEN (SELECT count(*) FROM l WHERE fail = 0) / (SELECT count(*) FROM l WHERE fail = 1)
            ELSE 1.0 END AS boost_weight
FROM c
""")


def standardize_history(spark: SparkSession, root: str) -> DataFrame:
    h = history_features(spark, root)
    z = T.standardize(h, h, rules.HISTORY_FEATURES)
    return z.select("inspection_id", *[f"z_{c}" for c in rules.HISTORY_FEATURES])


def seeded_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    return T.seeded_sample(training(spark, root), "inspection_id", n, seed)


def _standardize_sql() -> str:
    cols = rules.HISTORY_FEATURES
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}" for c in cols)
    zs = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS z_{c}" for c in cols)
    return with_linked(f", {_HISTORY.strip()},\nst AS (SELECT {stats} FROM hist)\nSELECT inspection_id, {zs} FROM hist, st")


STANDARDIZE_HISTORY_SQL = _standardize_sql()


def _lag_sql() -> str:
    cols = rules.SEQUENCE_COLUMNS
    w = "OVER (PARTITION BY dba_name ORDER BY inspection_date, inspection_id)"
    lags = []
    for n in (1, 2):
        lags += [f"lag({c}, {n}) {w} AS {c}_lag{n}" for c in cols]
        lags.append(f"CAST(inspection_date - lag(inspection_date, {n}) {w} AS INTEGER) AS days_since_lag{n}")
    lag_cols = [f"{c}_lag{n}" for n in (1, 2) for c in cols] + ["days_since_lag1", "days_since_lag2"]
    keep = ["inspection_id", "dba_name", "inspection_date", *cols]
    for n in (1, 2):
        keep += [f"{c}_lag{n}" for c in cols] + [f"days_since_lag{n}"]
    return with_cleaned(f"""
, seq AS (
  SELECT inspection_id, dba_name, inspection_date, zip, facility_category, inspection_type, risk, violation_count,
         CAST(list_contains(violation_codes, 7) AS BIGINT) AS has_violation_7,
         CAST(list_has_any(violation_codes, [1, 2]) AS BIGINT) AS has_supervision_violation,
         CAST(list_contains(violation_codes, 38) AS BIGINT) AS has_violation_38
  FROM cleaned WHERE violation_codes IS NOT NULL
),
lagged AS (SELECT *, {", ".join(lags)} FROM seq)
SELECT {", ".join(keep)}, violation_count - violation_count_lag1 AS violation_count_diff
FROM lagged WHERE {" AND ".join(f"{c} IS NOT NULL" for c in lag_cols)}
""")


LAG_FEATURES_SQL = _lag_sql()
