"""Jobs that link inspections to restaurant places and build the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import linking as L, quality
from ..sources.tables import current, dataset_root, publish, read_table
from .inspections import cleaned
from .memo import memo
from .sqlparts import CLEANED_CTE, with_cleaned


def events(spark: SparkSession, root: str) -> DataFrame:
    return memo("events", spark, root, lambda: L.build_events(cleaned(spark, root)))


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return memo("profiles", spark, root,
                lambda: L.build_place_profiles(read_table(spark, root, "place_responses")))


def linked_events(spark: SparkSession, root: str) -> DataFrame:
    return memo("linked", spark, root, lambda: L.backfill_place_ids(
        events(spark, root), cleaned(spark, root), profiles(spark, root)))


def training(spark: SparkSession, root: str) -> DataFrame:
    return memo("training", spark, root, lambda: L.training_data(linked_events(spark, root), profiles(spark, root)))


def build_events(spark: SparkSession, root: str) -> DataFrame:
    """Inspection events, written as the events table."""
    return publish(events(spark, root), "inspection_events", dataset_root(spark, root))


_EVENTS = """
ev AS (
  SELECT inspection_id, CAST(NULL AS VARCHAR) AS place_id, inspection_date, inspection_type, results AS result,
         coalesce(list_transform(
           list_filter(list_transform(string_split(violations, '|'), lambda p: trim(p)),
                       lambda p: regexp_matches(p, '^[0-9]')),
           lambda p: split_part(p, '.', 1)), []) AS violation_codes,
         risk
  FROM cleaned
),
events AS (
  SELECT inspection_id, place_id, inspection_date, inspection_type, result, violation_codes,
         CAST(len(violation_codes) AS BIGINT) AS num_violations,
         list_has_any(violation_codes, ['8', '9', '10', '11', '12', '13', '14', '16', '17', '18', '19', '20',
           '21', '22', '23', '25', '26', '27', '29', '30', '35', '40', '42', '47', '49', '50', '53', '55', '57',
           '60', '75', '80']) AS has_critical_violation,
         risk
  FROM ev
)
"""

BUILD_EVENTS_SQL = with_cleaned(f""", {_EVENTS.strip()}
SELECT * FROM events""")


def build_place_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles from the landed place responses.  Places the profile table
    does not hold yet are appended to it as a new version (earlier
    corrections of known places stay); the job returns the profiles built
    from the responses."""
    new = profiles(spark, root)
    base = dataset_root(spark, root)
    existing = current(spark, "place_profiles", base)
    table = new if existing is None else existing.unionByName(
        new.join(existing.select("place_id"), "place_id", "left_anti"))
    publish(table, "place_profiles", base)
    return new


_PROFILES = r"""
latest AS (
  SELECT lower(query) AS query, body, fetched_at FROM place_responses
  QUALIFY row_number() OVER (PARTITION BY lower(query) ORDER BY fetched_at DESC, body DESC) = 1
),
pfirsts AS (
  SELECT query, fetched_at, j->>'$.status' AS status, j->'$.results[0]' AS r
  FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM latest)
),
hits AS (
  SELECT query, fetched_at, r, CAST(json_extract(r, '$.types') AS VARCHAR[]) AS types
  FROM pfirsts
  WHERE status = 'OK' AND r IS NOT NULL
    AND coalesce(list_contains(CAST(json_extract(r, '$.types') AS VARCHAR[]), 'restaurant'), false)
),
prof0 AS (
  SELECT r->>'$.place_id' AS place_id,
         CASE WHEN contains(query, ' ') THEN regexp_extract(query, '^(.*) [^ ]*$', 1) ELSE '' END AS dba_name,
         r->>'$.name' AS matched_name,
         CASE WHEN len(string_split(r->>'$.formatted_address', ',')) >= 3
              THEN trim(string_split(r->>'$.formatted_address', ',')[1]) END AS address,
         regexp_extract(query, '[^ ]*$') AS old_zip,
         nullif(regexp_extract(r->>'$.formatted_address', '\b([0-9]{5})\b', 1), '') AS found_zip,
         TRY_CAST(r->>'$.rating' AS DOUBLE) AS rating,
         TRY_CAST(r->>'$.price_level' AS BIGINT) AS price_level,
         TRY_CAST(r->>'$.user_ratings_total' AS BIGINT) AS user_ratings_total,
         r->>'$.business_status' AS business_status,
         types, fetched_at, query
  FROM hits
),
prof1 AS (
  SELECT * FROM prof0 WHERE place_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at, query) = 1
),
profiles AS (
  SELECT place_id, dba_name, matched_name, address,
         CASE WHEN address IS NOT NULL AND found_zip IS NOT NULL THEN found_zip ELSE old_zip END AS zip,
         rating, price_level, user_ratings_total, business_status, types,
         CASE WHEN types IS NULL OR len(types) = 0 THEN 'unknown'
              WHEN list_has_any(types, ['bar', 'liquor_store', 'night_club']) THEN 'bar/alcohol'
              WHEN list_has_any(types, ['meal_delivery', 'meal_takeaway']) THEN 'takeout'
              WHEN list_contains(types, 'bakery') THEN 'bakery'
              WHEN list_contains(types, 'cafe') THEN 'cafe'
              ELSE 'full_service' END AS category,
         CASE WHEN price_level IS NULL THEN 'unknown' WHEN price_level <= 1 THEN 'low'
              WHEN price_level = 2 THEN 'medium' ELSE 'high' END AS price_category,
         CASE WHEN user_ratings_total IS NULL THEN 'unknown' WHEN user_ratings_total <= 50 THEN 'low_popularity'
              WHEN user_ratings_total <= 200 THEN 'medium_popularity' ELSE 'high_popularity' END
           AS popularity_category
  FROM prof1
)
"""

BUILD_PLACE_PROFILES_SQL = f"WITH {_PROFILES.strip()}\nSELECT * FROM profiles\n"


def backfill_place_ids(spark: SparkSession, root: str) -> DataFrame:
    """Events with place ids filled by name, address and ZIP, written as a
    new version of the events table."""
    return publish(linked_events(spark, root), "inspection_events", dataset_root(spark, root))


_LINKED = """
matches AS (
  SELECT c.inspection_id, min(p.place_id) AS pid
  FROM cleaned c JOIN profiles p
    ON lower(c.dba_name) = lower(p.dba_name) AND lower(c.address) = lower(p.address) AND c.zip = p.zip
  GROUP BY c.inspection_id
),
linked AS (
  SELECT e.inspection_id, coalesce(e.place_id, m.pid) AS place_id, e.inspection_date, e.inspection_type,
         e.result, e.violation_codes, e.num_violations, e.has_critical_violation, e.risk
  FROM events e LEFT JOIN matches m ON m.inspection_id = e.inspection_id
)
"""

_TRAINING = """
training AS (
  SELECT l.*, p.dba_name, p.rating, p.price_level, p.user_ratings_total, p.business_status, p.zip,
         CAST(coalesce(list_contains(p.types, 'cafe'), false) AS BIGINT) AS is_cafe,
         CAST(coalesce(list_contains(p.types, 'bar'), false) AS BIGINT) AS is_bar,
         CAST(coalesce(list_contains(p.types, 'bakery'), false) AS BIGINT) AS is_bakery,
         CAST(coalesce(list_contains(p.types, 'meal_takeaway'), false) AS BIGINT) AS is_meal_takeaway,
         CAST(coalesce(list_contains(p.types, 'meal_delivery'), false) AS BIGINT) AS is_meal_delivery,
         CAST(coalesce(list_contains(p.types, 'night_club'), false) AS BIGINT) AS is_night_club
  FROM linked l LEFT JOIN profiles p ON p.place_id = l.place_id
  WHERE l.place_id IS NOT NULL
)
"""

LINKED_CTE = f"{CLEANED_CTE.strip()},\n{_EVENTS.strip()},\n{_PROFILES.strip()},\n{_LINKED.strip()},\n{_TRAINING.strip()}"


def with_linked(body: str) -> str:
    """A result statement over the cleaned, event, profile, linked and training CTEs."""
    return f"WITH RECURSIVE {LINKED_CTE}\n{body.strip()}\n"


BACKFILL_PLACE_IDS_SQL = with_linked("SELECT * FROM linked")


def training_data(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's training table (replaced on every run)."""
    return publish(training(spark, root), "training_data", dataset_root(spark, root))


TRAINING_DATA_SQL = with_linked("SELECT * FROM training")


def link_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.link_coverage(linked_events(spark, root))


LINK_COVERAGE_SQL = with_linked("""
SELECT count(*) AS total_events, count(place_id) AS linked_events,
       count(*) - count(place_id) AS unlinked_events,
       count(*) FILTER (WHERE has_critical_violation) AS critical_events,
       CASE WHEN count(*) > 0 THEN round(CAST(count(place_id) AS DECIMAL(38, 10)) / count(*), 3)::DOUBLE END
         AS linked_share
FROM linked
""")


def parsed_type_fixes(spark: SparkSession, root: str) -> DataFrame:
    return L.parsed_type_fixes(read_table(spark, root, "type_fixes"))


def repair_types(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with corrected types, written as a new profile table version."""
    repaired = L.repair_types(profiles(spark, root), parsed_type_fixes(spark, root))
    return publish(repaired, "place_profiles", dataset_root(spark, root))


def unique_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return L.unique_restaurants(cleaned(spark, root))


UNIQUE_RESTAURANTS_SQL = with_cleaned("""
SELECT DISTINCT dba_name, address, zip, state FROM cleaned
WHERE facility_type = 'restaurant' AND dba_name IS NOT NULL AND address IS NOT NULL AND zip IS NOT NULL
  AND state IS NOT NULL
""")


def attach_review_lookup(spark: SparkSession, root: str) -> DataFrame:
    return L.attach_review_lookup(read_table(spark, root, "review_responses"))


def review_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.review_category_counts(attach_review_lookup(spark, root))


_TYPE_FIXES = r"""
fixes AS (
  SELECT place_id, types, fixed_at FROM type_fixes
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fixed_at DESC, types DESC NULLS LAST) = 1
),
parsed AS (
  SELECT place_id,
         CASE WHEN coalesce(regexp_full_match(types,
                '\s*\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*,?\s*\]\s*'), false)
              THEN list_transform(regexp_extract_all(types, '(''[^'']*''|"[^"]*")', 1),
                                  lambda p: trim(substr(p, 2, length(p) - 2)))
              ELSE CAST([] AS VARCHAR[]) END AS types,
         fixed_at
  FROM fixes
)
"""

PARSED_TYPE_FIXES_SQL = f"WITH {_TYPE_FIXES.strip()}\nSELECT * FROM parsed\n"

REPAIR_TYPES_SQL = (f"WITH {_PROFILES.strip()},\n{_TYPE_FIXES.strip()}\n"
                    "SELECT p.place_id, p.dba_name, p.matched_name, p.address, p.zip, p.rating, p.price_level, "
                    "p.user_ratings_total, p.business_status, CASE WHEN f.place_id IS NOT NULL THEN f.types "
                    "ELSE p.types END AS types, p.category, p.price_category, p.popularity_category\n"
                    "FROM profiles p LEFT JOIN parsed f ON f.place_id = p.place_id\n")

_REVIEWS = r"""
rlatest AS (
  SELECT lower(query) AS query, body FROM review_responses
  QUALIFY row_number() OVER (PARTITION BY lower(query) ORDER BY fetched_at DESC, body DESC) = 1
),
rfirst AS (
  SELECT query, j->'$.businesses[0]' AS b
  FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM rlatest)
),
reviews AS (
  SELECT CASE WHEN contains(query, ' ') THEN regexp_extract(query, '^(.*) [^ ]*$', 1) ELSE '' END AS dba_name,
         regexp_extract(query, '[^ ]*$') AS zip,
         b->>'$.id' AS business_id, TRY_CAST(b->>'$.rating' AS DOUBLE) AS rating,
         coalesce(b->>'$.price', 'N/A') AS price, TRY_CAST(b->>'$.review_count' AS BIGINT) AS review_count,
         coalesce(list_transform(CAST(json_extract(b, '$.categories') AS JSON[]), lambda c: c->>'$.title'),
                  CAST([] AS VARCHAR[])) AS categories
  FROM rfirst WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
)
"""

ATTACH_REVIEW_LOOKUP_SQL = f"WITH {_REVIEWS.strip()}\nSELECT * FROM reviews\n"

REVIEW_CATEGORY_COUNTS_SQL = f"""WITH {_REVIEWS.strip()},
t AS (SELECT unnest(categories) AS title FROM reviews),
c AS (SELECT title, count(*) AS restaurant_count FROM t WHERE title IS NOT NULL GROUP BY title)
SELECT row_number() OVER (ORDER BY restaurant_count DESC, title) AS rank, title, restaurant_count
FROM c ORDER BY restaurant_count DESC, title LIMIT 20
"""


def restaurant_place_lookup(spark: SparkSession, root: str) -> DataFrame:
    return L.restaurant_place_lookup(cleaned(spark, root), read_table(spark, root, "place_responses"))


RESTAURANT_PLACE_LOOKUP_SQL = with_cleaned("""
, latest AS (
  SELECT lower(query) AS query, body FROM place_responses
  QUALIFY row_number() OVER (PARTITION BY lower(query) ORDER BY fetched_at DESC, body DESC) = 1
),
places AS (
  SELECT query, CASE WHEN j->>'$.status' = 'OK' THEN j->'$.results[0]' END AS r
  FROM (SELECT query, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM latest)
),
restaurants AS (SELECT DISTINCT dba_name, address, zip, state FROM cleaned WHERE facility_type = 'restaurant')
SELECT dba_name, address, zip, state, r->>'$.place_id' AS place_id, r->>'$.name' AS matched_name,
       r->>'$.formatted_address' AS formatted_address, TRY_CAST(r->>'$.rating' AS DOUBLE) AS rating,
       TRY_CAST(r->>'$.price_level' AS BIGINT) AS price_level, TRY_CAST(r->>'$.user_ratings_total' AS BIGINT) AS user_ratings_total,
       r->>'$.business_status' AS business_status, CAST(json_extract(r, '$.types') AS VARCHAR[]) AS types
FROM restaurants LEFT JOIN places ON query = lower(dba_name || ' ' || zip)
WHERE r IS NULL OR coalesce(list_contains(CAST(json_extract(r, '$.types') AS VARCHAR[]), 'restaurant'), false)
""")


def outcomes_by_review_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.outcomes_by_review_profile(cleaned(spark, root), attach_review_lookup(spark, root))


OUTCOMES_BY_REVIEW_PROFILE_SQL = with_cleaned(f""", {_REVIEWS.strip()},
v AS (
  SELECT c.dba_name, c.zip, c.results = 'fail' AS failed, r.dba_name IS NOT NULL AS matched, r.price, r.rating, r.categories
  FROM cleaned c LEFT JOIN reviews r ON r.dba_name = c.dba_name AND r.zip = c.zip WHERE facility_type = 'restaurant'
),
s AS (
  SELECT 'match' AS attribute, CASE WHEN matched THEN 'matched' ELSE 'unmatched' END AS value, * FROM v
  UNION ALL SELECT 'price', price, * FROM v
  UNION ALL SELECT 'rating', CAST(CAST(floor(rating) AS BIGINT) AS VARCHAR), * FROM v
  UNION ALL SELECT 'category', unnest(list_distinct(categories)), * FROM v
)
SELECT attribute, value, count(DISTINCT (dba_name, zip)) AS restaurants, count(*) AS inspections,
       count(*) FILTER (WHERE failed) AS failed_inspections, count(*) FILTER (WHERE failed) / count(*) AS fail_share
FROM s WHERE value IS NOT NULL GROUP BY attribute, value
""")
