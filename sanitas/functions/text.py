"""Text expressions: whitespace stripping and the two normalisation styles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Java's \s alone misses the
# separators 0x1c-0x1f and the Unicode spaces).
WS_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


# The same characters listed one by one, for trimming without a regex.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (not only spaces, unlike trim).
    A character-set trim: linear, no regular expression."""
    return F.btrim(col, F.lit(WS_CHARS))


def normalize_text(col: Column) -> Column:
    """Service normalisation: lower-case, strip, then newline, tab, '/' and '-'
    each become a space.  Punctuation and runs of spaces are kept."""
    return F.translate(strip_ws(F.lower(col)), "\n\t/-", "    ")


def normalize_text_strict(col: Column) -> Column:
    """Strict normalisation: strip, lower-case, delete every character that is
    neither a Unicode word character nor white space, collapse white space to
    one space and strip again."""
    no_punct = F.regexp_replace(F.lower(strip_ws(col)), r"(?U)[^\w\s]", "")
    return strip_ws(F.regexp_replace(no_punct, rf"(?U){WS_CLASS}+", " "))


def first_keyword_category(col: Column, rules, default: str = "unknown") -> Column:
    """First category of ``rules`` (ordered (category, keywords) pairs) with a
    keyword contained in ``col``; NULL or empty text and no hit give ``default``."""
    expr = None
    for category, keywords in rules:
        if not keywords:
            continue
        hit = None
        for kw in keywords:
            c = col.contains(kw)
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(expr.otherwise(F.lit(default)))


def first_substring_rule(col: Column, rules, fallback: Column) -> Column:
    """First ``(needle, value)`` of ``rules`` whose needle ``col`` contains,
    else ``fallback``."""
    expr = None
    for needle, value in rules:
        cond = col.contains(needle)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(fallback)


def map_exact(col: Column, mapping: dict) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    expr = None
    for key, value in mapping.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(col)


def replace_literal(col: Column, needle: str, replacement: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(col, F.lit(needle), F.lit(replacement))
