"""String similarity used to snap misspelt city names to canonical ones.

Two measures are offered:

* Ratcliff-Obershelp (``difflib``): the service cleaner's measure.  It has no
  native Spark equivalent, so it runs in an Arrow-batched pandas UDF that scores
  each distinct value of a batch once; city columns have very few distinct
  values, so the Python cost stays per-batch, not per-row.
* Indel ratio, 100 * 2 * LCS / (len(a) + len(b)) with LCS the longest common
  subsequence: the strict cleaner's measure.  Against a fixed short target it
  is a small dynamic programme that runs natively with higher-order functions.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def closest_option(value: str | None, options: list[str], cutoff: float) -> str | None:
    """Best option with Ratcliff-Obershelp ratio >= cutoff, else the value."""
    if not value:
        return value
    match = difflib.get_close_matches(value, options, n=1, cutoff=cutoff)
    return match[0] if match else value


def snap_to_options(col: Column, options: list[str], cutoff: float) -> Column:
    """Replace each value by its closest option at or above ``cutoff``.

    The UDF body only uses the standard library and pandas, so it ships to the
    Python workers by value and needs nothing of this package installed there."""
    opts = list(options)

    @pandas_udf("string")
    def _snap(values: pd.Series) -> pd.Series:
        import difflib as _difflib

        def best(v):
            if not v:
                return v
            m = _difflib.get_close_matches(v, opts, n=1, cutoff=cutoff)
            return m[0] if m else v

        return values.map({v: best(v) for v in values.dropna().unique()})

    return _snap(col)


def indel_ratio(col: Column, target: str) -> Column:
    """Indel similarity (0-100) of ``col`` to the literal ``target``.

    One DP row of len(target)+1 cells is folded over the characters of the
    value; cell j holds the LCS length of the prefix read so far and target[:j].
    """
    m = len(target)
    tgt = F.array(*[F.lit(ch) for ch in target])
    chars = F.filter(F.split(col, ""), lambda c: c != "")
    init = F.array_repeat(F.lit(0), m + 1)

    def step(prev, ch):
        # Build the new row left to right: new[0] = 0, new[j] depends on new[j-1].
        def cell(row, j):
            diag = F.element_at(prev, j)          # prev[j-1] (1-based element_at)
            up = F.element_at(prev, j + 1)        # prev[j]
            left = F.element_at(row, j)           # new[j-1]
            val = F.when(F.element_at(tgt, j) == ch, diag + 1).otherwise(F.greatest(left, up))
            return F.concat(row, F.array(val))

        return F.aggregate(F.sequence(F.lit(1), F.lit(m)), F.array(F.lit(0)), cell)

    lcs = F.element_at(F.aggregate(chars, init, step), m + 1)
    total = F.size(chars) + F.lit(m)
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.when(total == 0, F.lit(100.0)).otherwise(F.lit(200.0) * lcs / total)
    )
