"""Declared schemas.  Raw feed fields are all text, exactly as the feed sends
them; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)

RAW_FEED_FIELDS = [
    "inspection_id", "dba_name", "aka_name", "license_", "facility_type", "risk", "address",
    "city", "state", "zip", "inspection_date", "inspection_type", "results", "violations",
    "latitude", "longitude", "location",
]

RAW_FEED_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_FEED_FIELDS])

RAW_SCHEMA = StructType(
    RAW_FEED_SCHEMA.fields
    + [StructField("source_file", StringType()), StructField("landed_at", TimestampType())]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

MANIFEST_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("run_date", DateType()),
    StructField("files", ArrayType(StringType())),
    StructField("upload_complete", BooleanType()),
    StructField("written_at", TimestampType()),
])

CHUNK_METRICS_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("offset", LongType()),
    StructField("rows_extracted", LongType()),
    StructField("rows_dropped", LongType()),
    StructField("chunk_duration_seconds", DoubleType()),
    StructField("delay_applied", BooleanType()),
    StructField("fetch_skipped", BooleanType()),
    StructField("gcs_write_skipped", BooleanType()),
    StructField("timestamp", TimestampType()),
])

LANDED_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("content", StringType()),
    StructField("landed_at", TimestampType()),
])

PAGE_FETCH_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("run_id", LongType()),
    StructField("offset", LongType()),
    StructField("attempt", LongType()),
    StructField("rows_received", LongType()),
    StructField("rows_dropped", LongType()),
    StructField("seconds", DoubleType()),
    StructField("delay_applied", BooleanType()),
    StructField("fetch_skipped", BooleanType()),
    StructField("write_skipped", BooleanType()),
    StructField("logged_at", TimestampType()),
])

STAGE_EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("event", StringType()),
    StructField("origin", StringType()),
    StructField("date", StringType()),
    StructField("duration", StringType()),
])

LOOKUP_RESPONSE_SCHEMA = StructType([
    StructField("query", StringType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
])

TYPE_FIX_SCHEMA = StructType([
    StructField("place_id", StringType()),
    StructField("types", StringType()),
    StructField("fixed_at", TimestampType()),
])

CODE_SHEET_SCHEMA = StructType([
    StructField("code", LongType()),
    StructField("description", StringType()),
])

TABLE_SCHEMAS = {
    "raw_inspections": RAW_SCHEMA,
    "manifests": MANIFEST_SCHEMA,
    "landed_files": LANDED_FILE_SCHEMA,
    "chunk_metrics": CHUNK_METRICS_SCHEMA,
    "page_fetches": PAGE_FETCH_SCHEMA,
    "stage_events": STAGE_EVENT_SCHEMA,
    "place_responses": LOOKUP_RESPONSE_SCHEMA,
    "review_responses": LOOKUP_RESPONSE_SCHEMA,
    "type_fixes": TYPE_FIX_SCHEMA,
    "code_sheet": CODE_SHEET_SCHEMA,
}

# Cleaned inspection core (sixteen columns) and the service table (thirty).
CLEANED_CORE_COLUMNS = [
    "inspection_id", "dba_name", "facility_type", "risk", "address", "city", "state", "zip",
    "inspection_date", "inspection_type", "results", "violations", "latitude", "longitude",
    "violation_codes", "violation_count",
]

# Place profile columns.
PROFILE_COLUMNS = [
    "place_id", "dba_name", "matched_name", "address", "zip", "rating", "price_level",
    "user_ratings_total", "business_status", "types", "category", "price_category",
    "popularity_category",
]

# Inspection event columns.
EVENT_COLUMNS = [
    "inspection_id", "place_id", "inspection_date", "inspection_type", "result",
    "violation_codes", "num_violations", "has_critical_violation", "risk",
]

PLACE_RESULT_SCHEMA = (
    "struct<status:string, results:array<struct<place_id:string, name:string, "
    "formatted_address:string, rating:double, price_level:bigint, user_ratings_total:bigint, "
    "business_status:string, types:array<string>>>>"
)

REVIEW_RESULT_SCHEMA = (
    "struct<businesses:array<struct<id:string, name:string, rating:double, price:string, "
    "review_count:bigint, categories:array<struct<title:string>>>>, total:bigint>"
)
