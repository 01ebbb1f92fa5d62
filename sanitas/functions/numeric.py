"""Numeric expressions with exact, engine-independent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, exact decimal halves to the even digit.

    Goes through DECIMAL so that 0.745 (stored as 0.74499999...) is treated as
    the decimal it prints as."""
    return F.bround(col.cast("decimal(38,18)"), places).cast("double")


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, exact decimal halves away from zero."""
    return F.round(col.cast("decimal(38,18)"), places).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_div(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))
