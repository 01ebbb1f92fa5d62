"""Shared SQL fragments (DuckDB dialect) from which the SQL statements of the
jobs are assembled.  They restate the cleaning rules in SQL, independently of
the DataFrame code."""

from .. import rules

# White space as Python's str.strip() sees it, in RE2 syntax.
WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm(x: str) -> str:
    return f"translate({strip(f'lower({x})')}, chr(10) || chr(9) || '/-', '    ')"


def _category_case(col: str, table) -> str:
    parts = []
    for cat, kws in table:
        cond = " OR ".join(f"contains({col}, '{k}')" for k in kws)
        parts.append(f"WHEN {cond} THEN '{cat}'")
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'unknown' " + " ".join(parts) + " ELSE 'unknown' END"


FACILITY_CATEGORY_CASE = _category_case("lower(facility_type)", rules.FACILITY_CATEGORIES)

_NOT_NULL = " AND ".join(
    f"{c} IS NOT NULL" for c in [
        "inspection_id", "dba_name", "facility_type", "risk", "address", "city", "state", "zip",
        "inspection_date", "inspection_type", "results", "latitude", "longitude",
    ]
)

_RISK_CASE = "CASE " + " ".join(f"WHEN r = '{k}' THEN '{v}'" for k, v in rules.RISK_MAP.items()) + " ELSE r END"

_OPTS = ", ".join(f"('{o}')" for o in rules.CITY_OPTIONS)
# Longest spelling that can reach the cutoff: 2M / (n + L) >= cutoff with M <= L.
_MAX_LEN = int(max(len(o) for o in rules.CITY_OPTIONS) * (2 / rules.CITY_CUTOFF - 1))

# City spellings snapped to the canonical options by Ratcliff-Obershelp
# similarity: the recursion repeatedly takes the longest common substring
# (earliest in the option, then earliest in the spelling) of a pair of
# segments and recurses on the parts left and right of it; the ratio is
# 2 * (matched characters) / (total length).
_CITY_CTE = f"""
city_src AS (SELECT DISTINCT city AS c FROM normed),
city_cand AS (SELECT DISTINCT {strip('c')} AS b FROM city_src WHERE length({strip('c')}) BETWEEN 1 AND {_MAX_LEN}),
city_opts(a) AS (VALUES {_OPTS}),
city_pairs AS (SELECT b, a FROM city_cand, city_opts),
city_m AS (
  SELECT p.b, p.a, CAST(ri.i AS BIGINT) AS i, CAST(rj.j AS BIGINT) AS j, CAST(rk.k AS BIGINT) AS k
  FROM city_pairs p, range(0, {_MAX_LEN}) ri(i), range(0, {_MAX_LEN}) rj(j), range(1, {_MAX_LEN + 1}) rk(k)
  WHERE ri.i + rk.k <= length(p.a) AND rj.j + rk.k <= length(p.b)
    AND substr(p.a, ri.i + 1, rk.k) = substr(p.b, rj.j + 1, rk.k)
),
city_seg(b, a, alo, ahi, blo, bhi, k) AS (
  SELECT b, a, CAST(0 AS BIGINT), CAST(length(a) AS BIGINT), CAST(0 AS BIGINT), CAST(length(b) AS BIGINT),
         CAST(0 AS BIGINT) FROM city_pairs
  UNION ALL
  SELECT b, a, c.alo, c.ahi, c.blo, c.bhi, c.k FROM (
    SELECT s.b, s.a, unnest([
             struct_pack(alo := s.alo, ahi := m.i, blo := s.blo, bhi := m.j, k := m.k),
             struct_pack(alo := m.i + m.k, ahi := s.ahi, blo := m.j + m.k, bhi := s.bhi, k := CAST(0 AS BIGINT))]) AS c,
           row_number() OVER (PARTITION BY s.b, s.a, s.alo, s.ahi, s.blo, s.bhi ORDER BY m.k DESC, m.i, m.j) AS rn
    FROM city_seg s JOIN city_m m ON m.b = s.b AND m.a = s.a AND m.i >= s.alo AND m.i + m.k <= s.ahi
                                 AND m.j >= s.blo AND m.j + m.k <= s.bhi
  ) WHERE rn = 1
),
city_ratio AS (SELECT b, a, 2.0 * sum(k) / (length(a) + length(b)) AS r FROM city_seg GROUP BY b, a),
city_best AS (SELECT b, arg_max(a, r) AS a, max(r) AS r FROM city_ratio GROUP BY b),
city_fix AS (
  SELECT c, CASE WHEN city_best.r >= {rules.CITY_CUTOFF} THEN city_best.a ELSE {strip('c')} END AS fixed
  FROM city_src LEFT JOIN city_best ON city_best.b = {strip('c')}
)"""

# The cleaned inspection core.
CLEANED_CTE = f"""
complete AS (
  SELECT inspection_id, dba_name, facility_type, risk, address, city, state, zip,
         inspection_date, inspection_type, results, violations, latitude, longitude
  FROM raw_inspections
  WHERE {_NOT_NULL}
    AND (violations IS NOT NULL OR results IN ('Pass', 'Pass w/ Conditions'))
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
  SELECT *, {strip('zip')} AS z,
         try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
  FROM firsts
  WHERE regexp_full_match(inspection_id, '[0-9]{{7}}')
),
normed AS (
  SELECT inspection_id,
         {norm('dba_name')} AS dba_name, {norm('facility_type')} AS facility_type,
         {norm('risk')} AS r, {norm('address')} AS address, {norm('city')} AS city,
         {norm('state')} AS state, lpad(z, 5, '0') AS zip,
         try_cast(substr(inspection_date, 1, 10) AS DATE) AS inspection_date,
         replace({norm('inspection_type')}, 'license reinspection', 'license') AS inspection_type,
         replace({norm('results')}, 'pass w conditions', 'pass_w_conditions') AS results,
         {norm('violations')} AS violations,
         round(lat, 5) AS latitude, round(lon, 5) AS longitude
  FROM valid
  WHERE length(z) <= 5 AND lat IS NOT NULL AND lon IS NOT NULL
),
{_CITY_CTE.strip()},
cleaned AS (
  SELECT inspection_id, dba_name, facility_type, {_RISK_CASE} AS risk, address,
         coalesce(city_fix.fixed, normed.city) AS city, state, zip,
         inspection_date, inspection_type, results, violations, latitude, longitude,
         list_transform(regexp_extract_all(violations, '(?:^|\\|)[\\t\\n\\x{{0b}}\\f\\r ]*([0-9]{{1,2}})\\.', 1),
                        lambda x: CAST(x AS BIGINT)) AS violation_codes,
         CAST(len(list_transform(regexp_extract_all(violations, '(?:^|\\|)[\\t\\n\\x{{0b}}\\f\\r ]*([0-9]{{1,2}})\\.', 1),
                        lambda x: CAST(x AS BIGINT))) AS BIGINT) AS violation_count,
         {_category_case('facility_type', rules.FACILITY_CATEGORIES)} AS facility_category
  FROM normed LEFT JOIN city_fix ON city_fix.c = normed.city
),
cites AS (
  SELECT c.*, unnest(violation_codes) AS code FROM cleaned c
)
"""


def with_cleaned(body: str) -> str:
    """A result statement over the cleaned CTE."""
    return f"WITH RECURSIVE {CLEANED_CTE.strip()}\n{body.strip()}\n"


COMMITTED_RAW_CTE = """
committed_raw AS (
  SELECT * FROM raw_inspections
  WHERE source_file IN (SELECT unnest(files) FROM manifests WHERE upload_complete IS TRUE)
)"""


def with_cleaned_committed(body: str) -> str:
    """A result statement over the cleaned CTE built from committed raw rows only."""
    cte = CLEANED_CTE.strip().replace("FROM raw_inspections", "FROM committed_raw")
    return f"WITH RECURSIVE {COMMITTED_RAW_CTE.strip()},\n{cte}\n{body.strip()}\n"
