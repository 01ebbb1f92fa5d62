"""Jobs over the landing area and the operational logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, monitoring as I, quality
from ..sources import landing
from ..sources.tables import PART, dataset_root, publish, read_table, write_parts
from .inspections import raw


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_columns(raw(spark, root))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.cleaning_audit(raw(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(raw(spark, root))


DUPLICATE_KEYS_SQL = """
SELECT r.*, c.copies FROM raw_inspections r
JOIN (SELECT inspection_id, count(*) AS copies FROM raw_inspections GROUP BY inspection_id HAVING count(*) > 1) c
  ON c.inspection_id = r.inspection_id
"""


def storage_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.storage_inventory(raw(spark, root))


STORAGE_INVENTORY_SQL = """
SELECT try_cast(split_part(source_file, '/', 2) AS DATE) AS run_date, count(DISTINCT source_file) AS file_count,
       count(*) AS row_count, max(landed_at) AS last_landed_at
FROM raw_inspections GROUP BY 1
"""


def ingest_committed_raw(spark: SparkSession, root: str) -> DataFrame:
    """Committed raw rows tagged with their run, written as the landing table
    partitioned by run date."""
    manifests = read_table(spark, root, "manifests")
    committed = landing.committed_rows(raw(spark, root), manifests)
    return publish(committed, "landing_raw", dataset_root(spark, root), partition_by=["run_date"])


INGEST_COMMITTED_RAW_SQL = """
WITH files AS (
  SELECT f AS source_file, min(run_id) AS run_id
  FROM (SELECT run_id, unnest(files) AS f FROM manifests WHERE upload_complete IS TRUE)
  GROUP BY f
),
runs AS (
  SELECT f.source_file, f.run_id, min(m.run_date) AS run_date
  FROM files f JOIN manifests m ON m.run_id = f.run_id AND m.upload_complete IS TRUE
   AND list_contains(m.files, f.source_file)
  GROUP BY f.source_file, f.run_id
)
SELECT r.*, u.run_id, u.run_date FROM raw_inspections r JOIN runs u ON u.source_file = r.source_file
"""


def chunk_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.chunk_summary(read_table(spark, root, "chunk_metrics"))


def chunk_panels(spark: SparkSession, root: str) -> DataFrame:
    return I.chunk_panels(read_table(spark, root, "chunk_metrics"))


CHUNK_PANELS_SQL = """
SELECT run_id, "offset", "timestamp", CAST(CASE WHEN gcs_write_skipped THEN 1 ELSE 0 END AS BIGINT) AS write_failure,
       CAST(CASE WHEN fetch_skipped THEN 1 ELSE 0 END AS BIGINT) AS fetch_failure,
       rows_extracted, rows_dropped, chunk_duration_seconds
FROM chunk_metrics
WHERE "timestamp" >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def stage_events_batch(spark: SparkSession, root: str) -> DataFrame:
    return I.dedupe_stage_events(read_table(spark, root, "stage_events"))


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return I.stage_durations(stage_events_batch(spark, root))


def clean_inspections(spark: SparkSession, root: str) -> DataFrame:
    """The service cleaner end to end: committed raw rows to the thirty-column
    table, written as NDJSON and Parquet with manifests, then appended to the
    cleaned table by run date (idempotent per run)."""
    base = dataset_root(spark, root)
    committed = landing.committed_rows(raw(spark, root), read_table(spark, root, "manifests"))
    table = cleaning.clean_inspections(committed)
    return landing.write_and_append_cleaned(table, base)


def _profile_sql() -> str:
    from ..schemas import RAW_SCHEMA
    parts = []
    for f in RAW_SCHEMA.fields:
        c = f'"{f.name}"'
        parts.append(f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                     f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM raw_inspections")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()


def _audit_sql() -> str:
    from .sqlparts import with_cleaned
    return with_cleaned("""
, rec AS (SELECT DISTINCT inspection_id, dba_name, facility_type, risk, address, city, state, zip, inspection_date,
                 inspection_type, results, violations, latitude, longitude FROM raw_inspections),
n AS (
  SELECT (SELECT count(*) FROM raw_inspections) AS n0, (SELECT count(*) FROM rec) AS n1,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM complete)) AS n2,
         (SELECT count(DISTINCT inspection_id) FROM complete) AS n3,
         (SELECT count(*) FROM valid) AS n4,
         (SELECT count(*) FROM valid WHERE length(z) <= 5) AS n5,
         (SELECT count(*) FROM cleaned) AS n6
)
SELECT CAST(s AS BIGINT) AS step_order, step, rows_in, rows_out, rows_in - rows_out AS rows_dropped FROM (
  SELECT 1 AS s, 'distinct_records' AS step, n0 AS rows_in, n1 AS rows_out FROM n
  UNION ALL SELECT 2, 'complete_fields', n1, n2 FROM n
  UNION ALL SELECT 3, 'unique_id', n2, n3 FROM n
  UNION ALL SELECT 4, 'valid_id', n3, n4 FROM n
  UNION ALL SELECT 5, 'valid_zip', n4, n5 FROM n
  UNION ALL SELECT 6, 'valid_coordinates', n5, n6 FROM n)
""")


CLEANING_AUDIT_SQL = _audit_sql()

CHUNK_SUMMARY_SQL = """
SELECT run_id, "offset", rows_extracted, rows_dropped, chunk_duration_seconds, delay_applied, fetch_skipped,
       gcs_write_skipped, "timestamp", attempts
FROM (
  SELECT *, count(*) OVER (PARTITION BY run_id, "offset") AS attempts,
         row_number() OVER (PARTITION BY run_id, "offset"
           ORDER BY "timestamp" DESC, rows_extracted DESC NULLS LAST, rows_dropped DESC NULLS LAST,
                    chunk_duration_seconds DESC NULLS LAST, delay_applied DESC NULLS LAST,
                    fetch_skipped DESC NULLS LAST, gcs_write_skipped DESC NULLS LAST) AS rn
  FROM chunk_metrics
) WHERE rn = 1
"""

_ACCEPTED = """
accepted AS (
  SELECT event_id, ts, event, origin, date, duration FROM stage_events
  QUALIFY row_number() OVER (PARTITION BY date, event ORDER BY ts, event_id) = 1
)
"""

STAGE_DURATIONS_SQL = f"""
WITH {_ACCEPTED.strip()},
t AS (SELECT *, trim(duration, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS d FROM accepted)
SELECT origin, date, event, CAST(d AS DOUBLE) AS duration_seconds FROM t
WHERE regexp_full_match(d, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""


def _service_table_sql() -> str:
    from .. import rules
    from .sqlparts import with_cleaned_committed
    flags = [f"CAST(list_contains(violation_codes, {c}) AS BIGINT) AS has_violation_{c}" for c in rules.FLAG_CODES]
    flags += [f"CAST(list_has_any(violation_codes, [{', '.join(str(g) for g in grp)}]) AS BIGINT) AS has_{n}_violation"
              for n, grp in rules.FLAG_GROUPS]
    return with_cleaned_committed(
        "SELECT inspection_id, dba_name, facility_type, risk, address, city, state, zip, inspection_date, "
        "inspection_type, results, violations, latitude, longitude, violation_codes, violation_count, "
        f"facility_category, {', '.join(flags)} FROM cleaned")


CLEAN_INSPECTIONS_SQL = _service_table_sql()


def load_cleaned_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each run date's committed rows, cleaned by themselves, as a part of one growing table.  Loading
    a date again replaces its part and touches no other."""
    committed = landing.committed_rows(raw(spark, root), read_table(spark, root, "manifests"))
    batches = cleaning.cleaned_core(committed, batch=("run_date",))
    return write_parts(batches.withColumn(PART, F.col("run_date").cast("string")), "cleaned_batches", dataset_root(spark, root))


def chunk_metrics_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Chunk metrics rebuilt from the log of page fetches and put into the metrics table, run by run."""
    metrics = I.chunk_metrics_from_pages(read_table(spark, root, "page_fetches"))
    return write_parts(metrics.withColumn(PART, F.col("run_id")), "chunk_metrics", dataset_root(spark, root))


CHUNK_METRICS_FROM_PAGES_SQL = """
WITH firsts AS (
  SELECT * FROM page_fetches WHERE NOT fetch_skipped
  QUALIFY row_number() OVER (PARTITION BY run_id, "offset" ORDER BY attempt, fetch_id) = 1
),
chunks AS (
  SELECT run_id, "offset", sum(seconds) AS seconds, max(logged_at) AS "timestamp" FROM page_fetches GROUP BY ALL
)
SELECT c.run_id, c."offset", coalesce(f.rows_received - f.rows_dropped, 0) AS rows_extracted,
       coalesce(f.rows_dropped, 0) AS rows_dropped, c.seconds AS chunk_duration_seconds,
       coalesce(f.delay_applied, false) AS delay_applied, f.run_id IS NULL AS fetch_skipped,
       coalesce(f.write_skipped, false) AS gcs_write_skipped, c."timestamp"
FROM chunks c LEFT JOIN firsts f ON f.run_id = c.run_id AND f."offset" = c."offset"
"""


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """The health of every landing run date."""
    return I.run_status(read_table(spark, root, "manifests"), read_table(spark, root, "landed_files").select("path", "landed_at"), read_table(spark, root, "stage_events"))


RUN_STATUS_SQL = """
WITH listed AS (SELECT DISTINCT run_date, unnest(files) AS path FROM manifests WHERE upload_complete),
folders AS (
  SELECT CASE WHEN regexp_full_match(split_part(path, '/', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(split_part(path, '/', 2) AS DATE) END AS run_date, path, landed_at FROM landed_files
),
ev AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS run_date, event, ts
  FROM stage_events
),
dates AS (SELECT run_date FROM manifests UNION SELECT run_date FROM folders UNION SELECT run_date FROM ev),
found AS (
  SELECT d.run_date,
    (SELECT count(DISTINCT run_id) FROM manifests m WHERE m.run_date = d.run_date) AS runs,
    (SELECT count(DISTINCT run_id) FROM manifests m WHERE m.run_date = d.run_date AND upload_complete) AS complete_runs,
    (SELECT count(*) FROM listed l WHERE l.run_date = d.run_date) AS listed_files,
    (SELECT count(*) FROM listed l WHERE l.run_date = d.run_date AND path NOT IN (SELECT path FROM landed_files)) AS absent_files,
    (SELECT count(*) FROM folders f WHERE f.run_date = d.run_date AND path NOT IN (SELECT path FROM listed)) AS uncommitted_files,
    (SELECT max(landed_at) FROM folders f WHERE f.run_date = d.run_date) AS last_landed_at,
    (SELECT min(ts) FROM ev WHERE ev.run_date = d.run_date AND event = 'extractor_completed') AS extractor_completed_at,
    (SELECT min(ts) FROM ev WHERE ev.run_date = d.run_date AND event = 'cleaner_completed') AS cleaner_completed_at,
    (SELECT min(ts) FROM ev WHERE ev.run_date = d.run_date AND event = 'loader_completed') AS loader_completed_at
  FROM dates d WHERE d.run_date IS NOT NULL
)
SELECT *, CASE WHEN extractor_completed_at IS NULL THEN 'extractor' WHEN cleaner_completed_at IS NULL THEN 'cleaner'
               WHEN loader_completed_at IS NULL THEN 'loader' END AS waiting_for
FROM found
"""
