"""The inspection cleaner, one operator per step.

The service cleaner is, in order: drop unused feed columns and repeated
records; drop incomplete rows; keep one row per inspection id; keep valid ids;
normalise text; fix city spellings and risk labels; categorise the facility;
rewrite inspection types and results; clean ZIP codes and coordinates; read
violation codes and derive flags.  Each step is a lazy transformation, so the
whole cleaner is one plan.  The only exchange is the one that groups rows by
inspection id, and it is preceded by a map-side combine, so repeated records
and hot ids are reduced before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import codes as fcodes
from ..functions.similarity import indel_ratio, snap_to_options
from ..functions.text import (
    first_keyword_category, first_substring_rule, map_exact, normalize_text,
    normalize_text_strict, replace_literal, strip_ws,
)

FEED_COLUMNS = [
    "inspection_id", "dba_name", "facility_type", "risk", "address", "city", "state", "zip",
    "inspection_date", "inspection_type", "results", "violations", "latitude", "longitude",
]


def drop_unused(df: DataFrame) -> DataFrame:
    """Keep the fourteen feed columns the cleaner uses (drops carried feed
    columns and landing columns)."""
    return df.select(*FEED_COLUMNS)


def drop_and_distinct(df: DataFrame) -> DataFrame:
    """Drop unused columns, then whole-row repeats."""
    return drop_unused(df).distinct()


def complete_condition(df: DataFrame) -> Column:
    """True for rows with no NULL outside ``violations`` and, when
    ``violations`` is NULL, a raw result of exactly 'Pass' or 'Pass w/ Conditions'."""
    cond = None
    for c in df.columns:
        if c == "violations":
            continue
        nn = F.col(c).isNotNull()
        cond = nn if cond is None else (cond & nn)
    return cond & (F.col("violations").isNotNull() | F.col("results").isin(*rules.PASSING_RESULTS))


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.filter(complete_condition(df))


def dedupe_by_key(df: DataFrame, key: str | list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the row that is smallest by ``order_by``, then by all
    other columns (a total order, so the survivor is deterministic).

    Implemented as ``min(struct(...))`` per key: an aggregate that combines
    map-side before its exchange, so a key held by very many rows is reduced
    to one row per map task before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*order_fields, *[F.col(c) for c in others])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def earliest_date_order() -> list[Column]:
    """Earliest parsed inspection date first; unparsable dates last."""
    return [F.coalesce(parse_date(F.col("inspection_date")), F.lit("9999-12-31").cast("date"))]


def dedupe_inspections(df: DataFrame) -> DataFrame:
    """One row per inspection_id, the earliest inspection_date."""
    return dedupe_by_key(df, "inspection_id", earliest_date_order())


def valid_id_condition(col: Column, digits: int = 7) -> Column:
    return col.rlike(rf"^[0-9]{{{digits}}}\z")


def valid_ids(df: DataFrame, digits: int = 7) -> DataFrame:
    """Keep ids of exactly ``digits`` ASCII digits (no surrounding white space)."""
    return df.filter(valid_id_condition(F.col("inspection_id"), digits))


def normalize_text_columns(df: DataFrame, cols=None, style: str = "service") -> DataFrame:
    cols = rules.TEXT_COLUMNS if cols is None else cols
    fn = normalize_text if style == "service" else normalize_text_strict
    return df.withColumns({c: fn(F.col(c)) for c in cols if c in df.columns})


def fix_city(df: DataFrame, style: str = "service") -> DataFrame:
    """Snap misspelt city names.  Service: best of 'chicago'/'berwyn' by
    Ratcliff-Obershelp ratio >= 0.8.  Strict: indel ratio >= 70 to 'chicago',
    plus the known alias 'chicagochicago'."""
    city = F.col("city")
    if style == "service":
        # Hyphens have become spaces by now.  Each Arrow batch scores its distinct
        # spellings once, inside the projection: no shuffle by a value that nearly all rows share.
        return df.withColumn("city", snap_to_options(strip_ws(city), rules.CITY_OPTIONS, rules.CITY_CUTOFF))
    target = rules.STRICT_CITY_TARGET
    alias = map_exact(city, rules.STRICT_CITY_ALIASES)
    fixed = (
        F.when(city.isNull() | (city == ""), city)
        .when(city == target, city)
        .when(alias != city, alias)
        .when(indel_ratio(city, target) >= rules.STRICT_CITY_CUTOFF, F.lit(target))
        .otherwise(city)
    )
    return df.withColumn("city", fixed)


def map_risk(df: DataFrame) -> DataFrame:
    """'risk 1 high' -> 'high' etc.; other values pass through."""
    return df.withColumn("risk", map_exact(F.col("risk"), rules.RISK_MAP))


def categorize_facility(df: DataFrame, style: str = "service") -> DataFrame:
    table = rules.FACILITY_CATEGORIES if style == "service" else rules.STRICT_FACILITY_CATEGORIES
    ft = F.lower(F.col("facility_type")) if style == "service" else strip_ws(F.lower(F.col("facility_type")))
    return df.withColumn("facility_category", first_keyword_category(ft, table))


def standardize_inspection_type(df: DataFrame, style: str = "service") -> DataFrame:
    col = F.col("inspection_type")
    if style == "service":
        for needle, repl in rules.INSPECTION_TYPE_REWRITES:
            col = replace_literal(col, needle, repl)
        return df.withColumn("inspection_type", col)
    val = strip_ws(F.lower(col))
    return df.withColumn(
        "inspection_type",
        first_substring_rule(val, rules.STRICT_INSPECTION_TYPES, F.replace(val, F.lit(" "), F.lit("_"))),
    )


def standardize_results(df: DataFrame, style: str = "service") -> DataFrame:
    col = F.col("results")
    if style == "service":
        for needle, repl in rules.RESULT_REWRITES:
            col = replace_literal(col, needle, repl)
        return df.withColumn("results", col)
    return df.withColumn("results", F.replace(strip_ws(F.lower(col)), F.lit(" "), F.lit("_")))


def clean_zip(df: DataFrame, digits_only: bool = False) -> DataFrame:
    """Strip, (optionally delete non-digits,) zero-fill to five; rows whose
    ZIP is longer than five characters are dropped.  Long values are rejected
    before padding, since lpad would otherwise truncate them."""
    z = strip_ws(F.col("zip"))
    if digits_only:
        z = F.regexp_replace(z, r"[^0-9]", "")
    return df.withColumn("zip", z).filter(F.length("zip") <= 5).withColumn("zip", F.lpad("zip", 5, "0"))


def clean_coordinates(df: DataFrame, bounds: bool = False) -> DataFrame:
    """Lenient cast to double ('NaN' stays NaN), drop unparsable, round to 5 places."""
    lat = F.expr("try_cast(latitude as double)")
    lon = F.expr("try_cast(longitude as double)")
    out = df.withColumns({"latitude": lat, "longitude": lon}).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    if bounds:
        out = out.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return out.withColumns({"latitude": F.round("latitude", 5), "longitude": F.round("longitude", 5)})


def parse_date(col: Column) -> Column:
    """DATE of the first ten characters (YYYY-MM-DD); unparsable gives NULL."""
    return F.try_to_date(F.substring(col, 1, 10))


def parse_inspection_date(df: DataFrame) -> DataFrame:
    return df.withColumn("inspection_date", parse_date(F.col("inspection_date")))


def tokenize_violations(df: DataFrame, tokenizer: str = "headers", null_as_empty: bool = False) -> DataFrame:
    """violation_codes (text order, repeats kept) and violation_count.
    ``headers`` reads item headers; ``tokens`` reads every free-standing 1-2
    digit number.  NULL text gives NULL codes unless ``null_as_empty``."""
    text = F.col("violations")
    if null_as_empty:
        text = F.coalesce(text, F.lit(""))
    codes = fcodes.codes_from_text(text, tokenizer)
    return df.withColumn("violation_codes", codes).withColumn(
        "violation_count", F.array_size("violation_codes").cast("bigint")
    )


def violation_flags(df: DataFrame) -> DataFrame:
    """Seven per-code and six per-group 0/1 flags; NULL codes give NULL flags."""
    return df.select("*", *fcodes.flag_columns(F.col("violation_codes")))


def hand_hygiene_flag(df: DataFrame, codes=None) -> DataFrame:
    codes = rules.HAND_HYGIENE_CODES if codes is None else codes
    return df.withColumn("hand_hygiene_flag", fcodes.has_any(F.col("violation_codes"), codes))


def cleaned_core(raw: DataFrame, tokenizer: str = "headers", batch: tuple[str, ...] = ()) -> DataFrame:
    """Raw records -> the sixteen-column cleaned inspection table (one row per
    valid inspection id).  With ``batch`` columns, which come first, the rows of
    each of their values are cleaned by themselves."""
    df = drop_incomplete(raw.select(*batch, *FEED_COLUMNS))
    # Whole-row repeats do not change which row is smallest per id, so the
    # distinct step folds into the per-id aggregate (no extra exchange).
    df = dedupe_by_key(df, [*batch, "inspection_id"], earliest_date_order())
    df = valid_ids(df)
    df = clean_zip(df)
    df = clean_coordinates(df)
    df = normalize_text_columns(df)
    df = fix_city(df)
    df = map_risk(df)
    df = standardize_inspection_type(df)
    df = standardize_results(df)
    df = parse_inspection_date(df)
    df = tokenize_violations(df, tokenizer)
    from ..schemas import CLEANED_CORE_COLUMNS
    return df.select(*batch, *CLEANED_CORE_COLUMNS)


def clean_inspections(raw: DataFrame, tokenizer: str = "headers") -> DataFrame:
    """The service cleaner's thirty-column table: the cleaned core plus the
    facility category and the thirteen violation flags."""
    core = cleaned_core(raw, tokenizer)
    return violation_flags(categorize_facility(core))


def clean_inspections_strict(raw: DataFrame) -> DataFrame:
    """Notebook variant: strict text, indel-ratio city fix, rule-based types,
    underscore results, digit-only ZIPs, coordinate bounds, ``tokens`` codes
    (item headers lose their punctuation under strict normalisation) and the
    notebook's hand-hygiene flag."""
    df = drop_incomplete(drop_unused(raw))
    df = dedupe_inspections(df)
    df = valid_ids(df)
    df = clean_zip(df, digits_only=True)
    df = clean_coordinates(df, bounds=True)
    df = normalize_text_columns(df, style="strict")
    df = fix_city(df, style="strict")
    df = map_risk(df)
    df = categorize_facility(df, style="strict")
    df = standardize_inspection_type(df, style="strict")
    df = standardize_results(df, style="strict")
    df = parse_inspection_date(df)
    df = tokenize_violations(df, "tokens", null_as_empty=True)
    df = hand_hygiene_flag(df, rules.HAND_HYGIENE_CODES_NOTEBOOK)
    return df


def strict_text_values(raw: DataFrame) -> DataFrame:
    """Every raw record (repeats kept) with the nine text fields strictly normalised."""
    return raw.select(
        "inspection_id", *[normalize_text_strict(F.col(c)).alias(c) for c in rules.TEXT_COLUMNS]
    )
