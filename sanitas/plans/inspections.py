"""Jobs over the cleaned inspection table: the cleaner itself and the
violation dashboard questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, quality, violations as V
from ..sources.tables import read_table
from .memo import memo
from .sqlparts import with_cleaned


def raw(spark: SparkSession, root: str) -> DataFrame:
    return memo("raw", spark, root, lambda: read_table(spark, root, "raw_inspections"))


def code_sheet(spark: SparkSession, root: str) -> DataFrame:
    return memo("code_sheet", spark, root, lambda: read_table(spark, root, "code_sheet"))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return memo("cleaned", spark, root, lambda: cleaning.cleaned_core(raw(spark, root)))


def cleaned_with_categories(spark: SparkSession, root: str) -> DataFrame:
    return memo("cleaned_cat", spark, root, lambda: cleaning.categorize_facility(cleaned(spark, root)))


# --- the cleaner ---------------------------------------------------------------

def cleaned_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Core of the cleaner: one cleaned row per valid inspection id."""
    return cleaned(spark, root)


CLEANED_INSPECTIONS_SQL = with_cleaned("""
SELECT inspection_id, dba_name, facility_type, risk, address, city, state, zip, inspection_date, inspection_type,
       results, violations, latitude, longitude, violation_codes, violation_count
FROM cleaned
""")


def facility_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned inspection with its facility category."""
    return cleaned_with_categories(spark, root).select(
        "inspection_id", "facility_type", "facility_category"
    )


FACILITY_CATEGORIES_SQL = with_cleaned(
    "SELECT inspection_id, facility_type, facility_category FROM cleaned"
)


def strict_text_values(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.strict_text_values(raw(spark, root))


def violation_flags(spark: SparkSession, root: str) -> DataFrame:
    from ..functions.codes import FLAG_NAMES
    return cleaning.violation_flags(cleaned(spark, root)).select("inspection_id", *FLAG_NAMES)


def _flag_sql() -> str:
    from .. import rules
    cols = [
        f"CAST(list_contains(violation_codes, {c}) AS BIGINT) AS has_violation_{c}"
        for c in rules.FLAG_CODES
    ]
    for name, group in rules.FLAG_GROUPS:
        arr = ", ".join(str(g) for g in group)
        cols.append(f"CAST(list_has_any(violation_codes, [{arr}]) AS BIGINT) AS has_{name}_violation")
    return "SELECT inspection_id, " + ", ".join(cols) + " FROM cleaned"


VIOLATION_FLAGS_SQL = with_cleaned(_flag_sql())


def hand_hygiene_flags(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.hand_hygiene_flag(cleaned(spark, root)).select(
        "inspection_id", "results", "hand_hygiene_flag"
    )


HAND_HYGIENE_FLAGS_SQL = with_cleaned("""
SELECT inspection_id, results,
       CAST(list_has_any(violation_codes, [5, 9, 10, 33, 34, 36, 61]) AS BIGINT) AS hand_hygiene_flag
FROM cleaned
""")


def clean_inspections_strict(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_inspections_strict(raw(spark, root))


# --- violation analytics -----------------------------------------------------------

def violation_code_count(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_code_count(cleaned(spark, root))


VIOLATION_CODE_COUNT_SQL = with_cleaned(
    "SELECT code, count(*) AS violation_count FROM cites GROUP BY code"
)


def violation_code_count_description(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_code_count_description(cleaned(spark, root), code_sheet(spark, root))


VIOLATION_CODE_COUNT_DESCRIPTION_SQL = with_cleaned("""
SELECT c.code, c.violation_count, s.description
FROM (SELECT code, count(*) AS violation_count FROM cites GROUP BY code) c
LEFT JOIN code_sheet s ON s.code = c.code
""")


def top_violations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most cited violation codes with their descriptions."""
    return V.top_violations(cleaned(spark, root), code_sheet(spark, root), k)


TOP_VIOLATIONS_SQL = with_cleaned("""
SELECT row_number() OVER (ORDER BY c.violation_count DESC, c.code) AS rank,
       c.code, s.description, CAST(c.code AS VARCHAR) || ' - ' || s.description AS code_description,
       c.violation_count
FROM (SELECT code, count(*) AS violation_count FROM cites GROUP BY code) c
LEFT JOIN code_sheet s ON s.code = c.code
ORDER BY c.violation_count DESC, c.code
LIMIT 20
""")


def violation_code_by_facility_category(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_code_by_facility_category(cleaned_with_categories(spark, root))


VIOLATION_CODE_BY_FACILITY_CATEGORY_SQL = with_cleaned("""
SELECT code, facility_category, count(*) AS violation_count FROM cites GROUP BY code, facility_category
""")


def violation_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_cooccurrence(cleaned(spark, root))


_PAIRS = """
pairs AS (
  SELECT a.inspection_id, a.code AS code_a, b.code AS code_b
  FROM (SELECT DISTINCT inspection_id, code FROM cites) a
  JOIN (SELECT DISTINCT inspection_id, code FROM cites) b
    ON a.inspection_id = b.inspection_id AND a.code < b.code
),
cooc AS (SELECT code_a, code_b, count(*) AS co_occurrence_count FROM pairs GROUP BY code_a, code_b)
"""

VIOLATION_COOCCURRENCE_SQL = with_cleaned(f""", {_PAIRS.strip()}
SELECT * FROM cooc""")


def violation_facility_labeled(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_facility_labeled(cleaned_with_categories(spark, root), code_sheet(spark, root))


VIOLATION_FACILITY_LABELED_SQL = with_cleaned("""
SELECT c.code, c.facility_category, c.violation_count, s.description,
       CAST(c.code AS VARCHAR) || ' - ' || s.description AS code_description
FROM (SELECT code, facility_category, count(*) AS violation_count FROM cites GROUP BY code, facility_category) c
LEFT JOIN code_sheet s ON s.code = c.code
""")


def violation_cooccurrence_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return V.violation_cooccurrence_top(cleaned(spark, root), code_sheet(spark, root), k)


_TOP10 = """
top10 AS (
  SELECT code FROM (SELECT code, count(*) AS n FROM cites GROUP BY code)
  ORDER BY n DESC, code LIMIT 10
),
ctop AS (
  SELECT p.code_a, p.code_b, p.co_occurrence_count, sa.description AS description_a,
         sb.description AS description_b,
         CAST(p.code_a AS VARCHAR) || ' - ' || sa.description AS label_a,
         CAST(p.code_b AS VARCHAR) || ' - ' || sb.description AS label_b
  FROM cooc p
  LEFT JOIN code_sheet sa ON sa.code = p.code_a
  LEFT JOIN code_sheet sb ON sb.code = p.code_b
  WHERE p.code_a IN (SELECT code FROM top10) AND p.code_b IN (SELECT code FROM top10)
)
"""

VIOLATION_COOCCURRENCE_TOP_SQL = with_cleaned(f""", {_PAIRS.strip()}, {_TOP10.strip()}
SELECT * FROM ctop""")


def cooccurrence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return V.cooccurrence_matrix(violation_cooccurrence_top(spark, root))


COOCCURRENCE_MATRIX_SQL = with_cleaned(f""", {_PAIRS.strip()}, {_TOP10.strip()},
named AS (SELECT * FROM ctop WHERE label_a IS NOT NULL AND label_b IS NOT NULL),
labels AS (SELECT label_a AS l FROM named UNION SELECT label_b FROM named),
sym AS (
  SELECT label_a AS x, label_b AS y, co_occurrence_count AS n FROM named
  UNION ALL SELECT label_b, label_a, co_occurrence_count FROM named
)
SELECT r.l AS row_label, c.l AS col_label,
       CAST(coalesce((SELECT sum(n) FROM sym WHERE x = r.l AND y = c.l), 0) AS DOUBLE) / 2 AS value
FROM labels r JOIN labels c ON r.l > c.l""")


def violation_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_by_zip(cleaned(spark, root))


VIOLATION_BY_ZIP_SQL = with_cleaned(
    "SELECT zip, code, count(*) AS violation_count FROM cites GROUP BY zip, code"
)


def violation_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_by_facility(cleaned_with_categories(spark, root))


VIOLATION_BY_FACILITY_SQL = with_cleaned("""
SELECT dba_name, zip, facility_category, code, count(*) AS violation_count
FROM cites GROUP BY dba_name, zip, facility_category, code
""")


def violation_by_facility_map(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_by_facility_map(cleaned(spark, root))


VIOLATION_BY_FACILITY_MAP_SQL = with_cleaned("""
SELECT dba_name, address, latitude, longitude, code, count(*) AS violation_count
FROM cites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY dba_name, address, latitude, longitude, code
""")


def violation_trends_by_month(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_trends_by_month(cleaned(spark, root), code_sheet(spark, root))


VIOLATION_TRENDS_BY_MONTH_SQL = with_cleaned("""
SELECT m.month, m.code, m.violation_count,
       CAST(m.code AS VARCHAR) || ' - ' || coalesce(s.description, 'Unknown') AS code_description
FROM (SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month, code, count(*) AS violation_count
      FROM cites GROUP BY 1, 2) m
LEFT JOIN code_sheet s ON s.code = m.code
""")


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return V.category_breakdown(violation_facility_labeled(spark, root))


def zip_density(spark: SparkSession, root: str) -> DataFrame:
    return V.zip_density(cleaned(spark, root))


_DENSITY = """
density AS (
  SELECT zip, CAST(sum(coalesce(violation_count, 0)) AS BIGINT) AS total_violations,
         count(DISTINCT dba_name) AS num_facilities,
         round_even(CAST(sum(coalesce(violation_count, 0)) AS DECIMAL(38, 10))
                    / count(DISTINCT dba_name), 2)::DOUBLE AS violations_per_facility
  FROM cleaned GROUP BY zip
)
"""

ZIP_DENSITY_SQL = with_cleaned(f""", {_DENSITY.strip()}
SELECT * FROM density""")


def top_zips(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return V.top_zips(zip_density(spark, root), k)


TOP_ZIPS_SQL = with_cleaned(f""", {_DENSITY.strip()}
SELECT row_number() OVER (ORDER BY total_violations DESC, zip) AS rank, zip, total_violations,
       num_facilities, violations_per_facility
FROM density ORDER BY total_violations DESC, zip LIMIT 5""")


def approx_facilities_per_zip(spark: SparkSession, root: str) -> DataFrame:
    return V.approx_facilities_per_zip(cleaned(spark, root))


def violation_trend(spark: SparkSession, root: str) -> DataFrame:
    return V.violation_trend(violation_trends_by_month(spark, root))


VIOLATION_TREND_SQL = with_cleaned("""
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS violation_count
FROM cites GROUP BY 1
""")


def top_facilities(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    return V.top_facilities(violation_by_facility_map(spark, root), k=k)


TOP_FACILITIES_SQL = with_cleaned("""
SELECT row_number() OVER (ORDER BY violation_count DESC, dba_name, address, latitude, longitude) AS rank,
       dba_name, address, latitude, longitude, violation_count
FROM (SELECT dba_name, address, latitude, longitude, count(*) AS violation_count
      FROM cites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      GROUP BY dba_name, address, latitude, longitude)
ORDER BY violation_count DESC, dba_name, address, latitude, longitude LIMIT 40
""")


def code_options(spark: SparkSession, root: str) -> DataFrame:
    return V.code_options(violation_code_count_description(spark, root))


CODE_OPTIONS_SQL = with_cleaned("""
SELECT row_number() OVER (ORDER BY code_description NULLS LAST, code) AS position, code, code_description
FROM (SELECT c.code, CAST(c.code AS VARCHAR) || ' - ' || s.description AS code_description
      FROM (SELECT DISTINCT code FROM cites) c LEFT JOIN code_sheet s ON s.code = c.code)
""")


def code_failure_stats(spark: SparkSession, root: str) -> DataFrame:
    return V.code_failure_stats(cleaned(spark, root))


_STATS = """
stats AS (
  SELECT code, count(*) AS total_count,
         count(*) FILTER (WHERE contains(risk, 'high')) AS high_risk_count,
         count(*) FILTER (WHERE results = 'fail') AS fail_count
  FROM cites GROUP BY code
),
shares AS (
  SELECT *, round(CAST(high_risk_count AS DECIMAL(38, 10)) / total_count, 3)::DOUBLE AS pct_high_risk,
         round(CAST(fail_count AS DECIMAL(38, 10)) / total_count, 3)::DOUBLE AS pct_fail
  FROM stats
)
"""

CODE_FAILURE_STATS_SQL = with_cleaned(f""", {_STATS.strip()}
SELECT * FROM shares""")


def critical_codes(spark: SparkSession, root: str) -> DataFrame:
    return V.critical_codes(code_failure_stats(spark, root))


CRITICAL_CODES_SQL = with_cleaned(f""", {_STATS.strip()}
SELECT CAST(code AS VARCHAR) AS code, total_count, pct_fail FROM shares
WHERE total_count >= 100 AND pct_fail >= 0.7""")


def hygiene_by_result(spark: SparkSession, root: str) -> DataFrame:
    return V.hygiene_by_result(hand_hygiene_flags(spark, root))


HYGIENE_BY_RESULT_SQL = with_cleaned("""
SELECT results, CAST(coalesce(sum(CAST(list_has_any(violation_codes, [5, 9, 10, 33, 34, 36, 61]) AS BIGINT)), 0) AS BIGINT)
       AS hand_hygiene_count
FROM cleaned GROUP BY results
""")


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_counts(cleaned(spark, root), ["results"], count_name="inspection_count",
                                share_name="share")


RESULT_COUNTS_SQL = with_cleaned("""
SELECT results, count(*) AS inspection_count, count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY results
""")


CATEGORY_BREAKDOWN_SQL = with_cleaned("""
, c AS (SELECT facility_category, count(*) AS violation_count FROM cites GROUP BY facility_category)
SELECT row_number() OVER (ORDER BY violation_count DESC, facility_category) AS rank, facility_category,
       violation_count, row_number() OVER (ORDER BY violation_count DESC, facility_category) = 1 AS is_top
FROM c
""")


def _strict_sql() -> str:
    from .sqlparts import WS, strip
    # Unicode white space as Java's (?U)\s sees it, and word characters.
    uws = r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
    word = r"\p{L}\p{M}\p{Nd}\p{Pc}"

    def strict(c: str) -> str:
        no_punct = f"regexp_replace(lower({strip(c)}), '[^{word}{uws}]', '', 'g')"
        return strip(f"regexp_replace({no_punct}, '{WS}+', ' ', 'g')")

    cols = ", ".join(f"{strict(c)} AS {c}" for c in [
        "dba_name", "facility_type", "risk", "address", "city", "state", "inspection_type", "results", "violations"])
    return f"SELECT inspection_id, {cols} FROM raw_inspections"


STRICT_TEXT_VALUES_SQL = _strict_sql()


def _strict_cleaner_sql() -> str:
    from .. import rules
    from .sqlparts import _NOT_NULL, strip
    from .sqlparts import _category_case as category_case
    # Unicode white space as Java's (?U)\s sees it, word characters, and the
    # white space collapsed between words.
    uws = r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
    word = r"\p{L}\p{M}\p{Nd}\p{Pc}"
    from .sqlparts import WS

    def strict(c: str) -> str:
        no_punct = f"regexp_replace(lower({strip(c)}), '[^{word}{uws}]', '', 'g')"
        return strip(f"regexp_replace({no_punct}, '{WS}+', ' ', 'g')")

    target = rules.STRICT_CITY_TARGET
    # Longest common subsequence with the fixed target: the longest of its
    # subsequences that the value contains (as a '.*'-joined pattern).
    subseq = (f"(SELECT max(bit_count(CAST(m AS BIGINT))) FROM range(1, {2 ** len(target)}) t(m) "
              f"WHERE regexp_matches(city, array_to_string(list_transform(list_filter(range(0, {len(target)}), "
              f"lambda p: (m >> p) & 1 = 1), lambda p: substr('{target}', p + 1, 1)), '.*')))")
    ratio = f"(200.0 * coalesce({subseq}, 0) / (length(city) + {len(target)}))"
    alias = " ".join(f"WHEN city = '{k}' THEN '{v}'" for k, v in rules.STRICT_CITY_ALIASES.items())
    types = " ".join(f"WHEN contains(t, '{k}') THEN '{v}'" for k, v in rules.STRICT_INSPECTION_TYPES)
    risk = "CASE " + " ".join(f"WHEN r = '{k}' THEN '{v}'" for k, v in rules.RISK_MAP.items()) + " ELSE r END"
    hh = ", ".join(str(c) for c in rules.HAND_HYGIENE_CODES_NOTEBOOK)
    texts = ["dba_name", "facility_type", "address", "city", "state", "inspection_type", "results", "violations"]
    return f"""
WITH complete AS (
  SELECT inspection_id, dba_name, facility_type, risk, address, city, state, zip,
         inspection_date, inspection_type, results, violations, latitude, longitude
  FROM raw_inspections
  WHERE {_NOT_NULL} AND (violations IS NOT NULL OR results IN ('Pass', 'Pass w/ Conditions'))
),
firsts AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (
    PARTITION BY inspection_id
    ORDER BY coalesce(try_cast(substr(inspection_date, 1, 10) AS DATE), DATE '9999-12-31'),
             dba_name, facility_type, risk, address, city, state, zip, inspection_date,
             inspection_type, results, violations NULLS FIRST, latitude, longitude) = 1
),
valid AS (
  SELECT *, regexp_replace({strip('zip')}, '[^0-9]', '', 'g') AS z,
         try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
  FROM firsts WHERE regexp_full_match(inspection_id, '[0-9]{{7}}')
),
normed AS (
  SELECT inspection_id, {", ".join(f"{strict(c)} AS {c}" for c in texts)}, {strict('risk')} AS r,
         lpad(z, 5, '0') AS zip, try_cast(substr(inspection_date, 1, 10) AS DATE) AS inspection_date,
         round(lat, 5) AS latitude, round(lon, 5) AS longitude
  FROM valid
  WHERE length(z) <= 5 AND lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
fixed AS (
  SELECT *,
         CASE WHEN city IS NULL OR city = '' THEN city WHEN city = '{target}' THEN city {alias}
              WHEN {ratio} >= {rules.STRICT_CITY_CUTOFF} THEN '{target}' ELSE city END AS city_fixed,
         {strip('lower(inspection_type)')} AS t,
         list_transform(list_filter(list_slice(string_split(coalesce(violations, ''), ' '), 1,
                                               len(string_split(coalesce(violations, ''), ' ')) - 1),
                                    lambda p: regexp_full_match(p, '[0-9]{{1,2}}')),
                        lambda p: CAST(p AS BIGINT)) AS codes
  FROM normed
)
SELECT inspection_id, dba_name, facility_type, {risk} AS risk, address, city_fixed AS city, state, zip,
       inspection_date,
       CASE {types} ELSE replace(t, ' ', '_') END AS inspection_type,
       replace({strip('lower(results)')}, ' ', '_') AS results, violations, latitude, longitude,
       {category_case(strip('lower(facility_type)'), rules.STRICT_FACILITY_CATEGORIES)} AS facility_category,
       codes AS violation_codes, CAST(len(codes) AS BIGINT) AS violation_count,
       CAST(list_has_any(codes, [{hh}]) AS BIGINT) AS hand_hygiene_flag
FROM fixed
"""


CLEAN_INSPECTIONS_STRICT_SQL = _strict_cleaner_sql()
