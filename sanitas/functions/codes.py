"""Violation-code expressions: tokenisers, flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules
from .text import strip_ws

# Code at the start of an item: text start or after '|', optional white
# space, one or two digits, then '.'.
HEADER_PATTERN = r"(?:^|\|)\s*(\d{1,2})\."
# Any one- or two-digit number with white space (or text start) before it and
# white space after it.
TOKEN_PATTERN = r"(?:^|\s)(\d{1,2})(?=\s)"


def codes_from_text(col: Column, tokenizer: str = "headers") -> Column:
    """ARRAY<BIGINT> of codes in text order, repeats kept; NULL text gives NULL."""
    pattern = {"headers": HEADER_PATTERN, "tokens": TOKEN_PATTERN}[tokenizer]
    return F.transform(
        F.regexp_extract_all(col, F.lit(pattern), 1), lambda x: x.cast("bigint")
    )


def event_codes(col: Column) -> Column:
    """ARRAY<STRING> of item codes: split on '|', strip each part, keep parts
    starting with a digit, take the text before the first '.'.  NULL gives []."""
    parts = F.transform(F.split(col, r"\|"), strip_ws)
    kept = F.filter(parts, lambda p: p.rlike(r"^[0-9]"))
    codes = F.transform(kept, lambda p: F.substring_index(p, ".", 1))
    return F.coalesce(codes, F.array().cast("array<string>"))


def has_any(codes: Column, values) -> Column:
    """1 when ``codes`` contains any of ``values``, 0 otherwise, NULL for NULL."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.arrays_overlap(codes, arr).cast("bigint")


def flag_columns(codes: Column) -> list[Column]:
    """The thirteen 0/1 flag columns (seven codes, six groups)."""
    out = [has_any(codes, [c]).alias(f"has_violation_{c}") for c in rules.FLAG_CODES]
    out += [has_any(codes, group).alias(f"has_{name}_violation") for name, group in rules.FLAG_GROUPS]
    return out


FLAG_NAMES = [f"has_violation_{c}" for c in rules.FLAG_CODES] + [
    f"has_{name}_violation" for name, _ in rules.FLAG_GROUPS
]


def code_label(code: Column, description: Column) -> Column:
    """'<code> - <description>'; NULL when the description is NULL."""
    return F.concat(code.cast("string"), F.lit(" - "), description)


def code_label_or_unknown(code: Column, description: Column) -> Column:
    """'<code> - <description>' with 'Unknown' for a missing description."""
    return F.concat(code.cast("string"), F.lit(" - "), F.coalesce(description, F.lit("Unknown")))
