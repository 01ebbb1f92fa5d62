"""Enrichment and entity linking: inspection events, place profiles from
landed lookup responses, place-id backfill, the training table and review
lookups.  Lookups are joins against landed response tables, never calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.codes import event_codes
from ..functions.text import strip_ws
from ..schemas import EVENT_COLUMNS, PLACE_RESULT_SCHEMA, PROFILE_COLUMNS, REVIEW_RESULT_SCHEMA
from .cleaning import dedupe_by_key


def build_events(cleaned: DataFrame, critical=None) -> DataFrame:
    """One event per cleaned inspection: string codes read from item headers,
    their count, a critical flag and an empty place id."""
    critical = rules.CRITICAL_CODES if critical is None else critical
    codes = event_codes(F.col("violations"))
    crit = F.array(*[F.lit(c) for c in critical])
    return cleaned.select(
        "inspection_id",
        F.lit(None).cast("string").alias("place_id"),
        "inspection_date", "inspection_type",
        F.col("results").alias("result"),
        codes.alias("violation_codes"),
        F.size(codes).cast("bigint").alias("num_violations"),
        F.coalesce(F.arrays_overlap(codes, crit), F.lit(False)).alias("has_critical_violation"),
        "risk",
    )


def unique_restaurants(cleaned: DataFrame, batch: int | None = None, size: int = 1000) -> DataFrame:
    """Distinct restaurants (name, address, ZIP, state), sorted by name and
    address; ``batch`` selects one page of ``size`` for paced lookups."""
    out = (
        cleaned.filter(F.col("facility_type") == "restaurant")
        .select("dba_name", "address", "zip", "state").dropna().distinct()
        .orderBy("dba_name", "address", "zip", "state")
    )
    if batch is not None:
        out = out.offset(batch * size).limit(size)
    return out


def _latest(q: DataFrame) -> DataFrame:
    """Latest-fetched response per query (ties: the larger body)."""
    packed = F.struct(F.col("fetched_at"), F.col("body"))
    return q.groupBy("query").agg(F.max(packed).alias("_l")).select(
        "query", F.col("_l.body").alias("body"), F.col("_l.fetched_at").alias("fetched_at")
    )


def split_query(query: Column) -> tuple[Column, Column]:
    """'<name> <zip>' -> (name, zip): the text before the last space and the last word."""
    name = F.when(query.contains(" "), F.regexp_extract(query, r"^(.*) [^ ]*$", 1)).otherwise(F.lit(""))
    last = F.substring_index(query, " ", -1)
    return name, last


def parse_address(address: Column, old_zip: Column) -> tuple[Column, Column]:
    """Street: first comma part (trimmed) when the address has three or more
    parts, else NULL.  ZIP: first five-digit word when the street is known and
    one exists, else the old ZIP.  A five-digit house number is read as the
    ZIP, as the place service's own parser does."""
    parts = F.split(address, ",")
    street = F.when(F.size(parts) >= 3, strip_ws(F.element_at(parts, 1)))
    found = F.nullif(F.regexp_extract(address, r"\b(\d{5})\b", 1), F.lit(""))
    z = F.when(street.isNotNull() & found.isNotNull(), found).otherwise(old_zip)
    return street, z


def classify_places(df: DataFrame) -> DataFrame:
    """Category from types, price and popularity classes (NULL -> 'unknown')."""
    t = F.col("types")

    def has(v):
        return F.array_contains(t, v)

    def any_of(vs):
        return F.arrays_overlap(t, F.array(*[F.lit(v) for v in vs]))

    category = (
        F.when(t.isNull() | (F.size(t) == 0), "unknown")
        .when(any_of(rules.PLACE_BAR_TYPES), "bar/alcohol")
        .when(any_of(rules.PLACE_TAKEOUT_TYPES), "takeout")
        .when(has("bakery"), "bakery")
        .when(has("cafe"), "cafe")
        .otherwise("full_service")
    )
    p = F.col("price_level")
    price = F.when(p.isNull(), "unknown").when(p <= 1, "low").when(p == 2, "medium").otherwise("high")
    r = F.col("user_ratings_total")
    pop = (F.when(r.isNull(), "unknown").when(r <= 50, "low_popularity")
           .when(r <= 200, "medium_popularity").otherwise("high_popularity"))
    return df.withColumns({"category": category, "price_category": price, "popularity_category": pop})


def build_place_profiles(responses: DataFrame) -> DataFrame:
    """One profile per place from the latest response of each query: its
    first result when the body parses, the status is OK and the result is a
    restaurant."""
    latest = _latest(responses.withColumn("query", F.lower("query")))
    parsed = latest.withColumn("j", F.from_json("body", PLACE_RESULT_SCHEMA))
    first = F.try_element_at(F.col("j.results"), F.lit(1))
    hits = parsed.select("query", "fetched_at", F.col("j.status").alias("status"), first.alias("r")).filter(
        (F.col("status") == "OK") & F.col("r").isNotNull() & F.coalesce(F.array_contains("r.types", "restaurant"), F.lit(False))
    )
    name, old_zip = split_query(F.col("query"))
    street, z = parse_address(F.col("r.formatted_address"), old_zip)
    prof = hits.select(
        F.col("r.place_id").alias("place_id"),
        name.alias("dba_name"),
        F.col("r.name").alias("matched_name"),
        street.alias("address"),
        z.alias("zip"),
        F.col("r.rating").alias("rating"),
        F.col("r.price_level").alias("price_level"),
        F.col("r.user_ratings_total").alias("user_ratings_total"),
        F.col("r.business_status").alias("business_status"),
        F.col("r.types").alias("types"),
        "fetched_at", "query",
    ).filter(F.col("place_id").isNotNull())
    first_seen = dedupe_by_key(prof, "place_id", [F.col("fetched_at"), F.col("query")])
    return classify_places(first_seen).select(*PROFILE_COLUMNS)


def parse_type_list(col: Column) -> Column:
    """Parse a list literal of quoted strings ("['a', 'b']" or '["a"]') into
    ARRAY<STRING>, quotes removed and elements stripped; anything else
    (NULL, empty, 'nan', a missing bracket, bare words) gives []."""
    item = r"""(?:'[^']*'|"[^"]*")"""
    full = rf"^\s*\[\s*(?:{item}(?:\s*,\s*{item})*)?\s*,?\s*\]\s*$"
    pieces = F.regexp_extract_all(col, F.lit(rf"({item})"), 1)
    items = F.transform(pieces, lambda p: strip_ws(F.substring(p, F.lit(2), F.length(p) - 2)))
    return F.when(F.coalesce(col.rlike(full), F.lit(False)), items).otherwise(F.array().cast("array<string>"))


def parsed_type_fixes(fixes: DataFrame) -> DataFrame:
    """The latest correction per place, parsed."""
    latest = fixes.groupBy("place_id").agg(F.max(F.struct("fixed_at", "types")).alias("l"))
    return latest.select("place_id", parse_type_list(F.col("l.types")).alias("types"),
                         F.col("l.fixed_at").alias("fixed_at"))


def repair_types(profiles: DataFrame, parsed_fixes: DataFrame) -> DataFrame:
    """Replace types by the current correction where one exists."""
    fx = parsed_fixes.select("place_id", F.col("types").alias("_fixed"), F.lit(True).alias("_hit"))
    out = profiles.join(fx, "place_id", "left")
    return out.withColumn("types", F.when(F.col("_hit"), F.col("_fixed")).otherwise(F.col("types"))) \
        .select(*profiles.columns)


def backfill_place_ids(events: DataFrame, cleaned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill only NULL place ids: the smallest place whose lower-cased name,
    lower-cased address and ZIP equal the inspection's."""
    keys = ["_n", "_a", "zip"]
    insp = cleaned.select("inspection_id", F.lower("dba_name").alias("_n"), F.lower("address").alias("_a"), "zip")
    prof = profiles.select("place_id", F.lower("dba_name").alias("_n"), F.lower("address").alias("_a"), "zip") \
        .dropna(subset=keys)
    # Several places can share a key: reduce them to the smallest id first,
    # so the join emits at most one match per inspection.
    prof = prof.groupBy(*keys).agg(F.min("place_id").alias("_pid"))
    matched = insp.join(prof, keys, "inner").groupBy("inspection_id").agg(F.min("_pid").alias("_pid"))
    out = events.join(matched, "inspection_id", "left")
    return out.withColumn("place_id", F.coalesce(F.col("place_id"), F.col("_pid"))).select(*events.columns)


def place_type_flags(types: Column) -> list[Column]:
    return [
        F.coalesce(F.array_contains(types, t), F.lit(False)).cast("bigint").alias(f"is_{t}")
        for t in rules.PLACE_FLAG_TYPES
    ]


def training_data(linked_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Linked events with their place's profile attributes and type flags."""
    prof = profiles.select(
        "place_id", "dba_name", "rating", "price_level", "user_ratings_total", "business_status",
        "zip", "types",
    )
    out = linked_events.filter(F.col("place_id").isNotNull()).join(prof, "place_id", "left")
    return out.select(
        *EVENT_COLUMNS, "dba_name", "rating", "price_level", "user_ratings_total", "business_status",
        "zip", *place_type_flags(F.col("types")),
    )


def attach_review_lookup(responses: DataFrame) -> DataFrame:
    """First business of the latest review-search response per name and ZIP."""
    latest = _latest(responses.withColumn("query", F.lower("query")))
    parsed = latest.withColumn("j", F.from_json("body", REVIEW_RESULT_SCHEMA))
    first = F.try_element_at(F.col("j.businesses"), F.lit(1))
    rows = parsed.select("query", first.alias("b")).filter(F.col("b").isNotNull())
    name, z = split_query(F.col("query"))
    return rows.select(
        name.alias("dba_name"), z.alias("zip"),
        F.col("b.id").alias("business_id"),
        F.col("b.rating").alias("rating"),
        F.coalesce(F.col("b.price"), F.lit("N/A")).alias("price"),
        F.col("b.review_count").alias("review_count"),
        F.coalesce(F.transform("b.categories", lambda c: c["title"]), F.array().cast("array<string>")).alias("categories"),
    )


def review_category_counts(reviews: DataFrame, k: int = 20) -> DataFrame:
    from .violations import _ranked_top
    counts = reviews.select(F.explode("categories").alias("title")).groupBy("title").agg(
        F.count(F.lit(1)).alias("restaurant_count")
    )
    order = [F.col("restaurant_count").desc(), F.col("title").asc()]
    return _ranked_top(counts, order, k).select("rank", "title", "restaurant_count").orderBy("rank")


PLACE_FIELDS = ["formatted_address", "rating", "price_level", "user_ratings_total", "business_status", "types"]


def restaurant_place_lookup(cleaned: DataFrame, responses: DataFrame) -> DataFrame:
    """Every distinct restaurant with the place that its name and ZIP were looked up as.

    The first result of the latest response counts.  A restaurant without a usable response or
    result stays, with NULLs; one whose first result isn't a restaurant is left out."""
    restaurants = cleaned.filter(F.col("facility_type") == "restaurant").select("dba_name", "address", "zip", "state").distinct()
    latest = _latest(responses.withColumn("query", F.lower("query"))).withColumn("j", F.from_json("body", PLACE_RESULT_SCHEMA))
    places = latest.select("query", F.when(F.col("j.status") == "OK", F.try_element_at("j.results", F.lit(1))).alias("r"))
    looked_up = restaurants.withColumn("query", F.lower(F.concat_ws(" ", "dba_name", "zip"))).join(places, "query", "left")
    kept = looked_up.filter(F.col("r").isNull() | F.coalesce(F.array_contains("r.types", "restaurant"), F.lit(False)))
    return kept.select("dba_name", "address", "zip", "state", F.col("r.place_id").alias("place_id"), F.col("r.name").alias("matched_name"), *[F.col(f"r.{c}").alias(c) for c in PLACE_FIELDS])


def outcomes_by_review_profile(cleaned: DataFrame, reviews: DataFrame) -> DataFrame:
    """Restaurants, inspections and failures by whether a restaurant is on the review site, and by its price, stars and categories there."""
    found = reviews.select("dba_name", "zip", "rating", "price", F.array_distinct("categories").alias("categories"), F.lit(True).alias("matched"))
    visits = cleaned.filter(F.col("facility_type") == "restaurant").select("dba_name", "zip", (F.col("results") == "fail").alias("failed"))
    # counted per restaurant first, so that a chain's visits are few rows before the join
    per = visits.groupBy("dba_name", "zip").agg(F.count("*").alias("n"), F.count_if("failed").alias("fails")).join(found, ["dba_name", "zip"], "left")

    def segment(attribute: str, value: Column) -> Column:
        return F.struct(F.lit(attribute).alias("attribute"), value.alias("value"))

    segments = F.concat(
        F.array(segment("match", F.when(F.col("matched"), "matched").otherwise("unmatched")), segment("price", F.col("price")), segment("rating", F.floor("rating").cast("string"))),
        F.coalesce(F.transform("categories", lambda c: segment("category", c)), F.array()),
    )
    return per.select(F.explode(segments).alias("s"), "n", "fails").select("s.*", "n", "fails").filter("value is not null").groupBy("attribute", "value").agg(
        F.count("*").alias("restaurants"), F.sum("n").alias("inspections"), F.sum("fails").alias("failed_inspections"), (F.sum("fails") / F.sum("n")).alias("fail_share"))
