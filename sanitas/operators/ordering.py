"""Exact global ranks and running sums without a single-partition window.

A window with no PARTITION BY moves every row to one task.  These helpers
instead cut the order into buckets with a coarse key that sorts the same way
as the full order (a prefix of it, or a range of a uniform hash), count the
rows per bucket, turn the counts into offsets over the small bucket table, and
add each bucket's offset to a window that runs inside the bucket only.  The
bucket table has one row per bucket, so broadcasting it is bounded by the
bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 4096


def uniform_hash(seed: int, key: Column) -> Column:
    """A seeded 64-bit hash of ``key``; equal for equal (seed, key) on any
    partitioning or row order."""
    return F.xxhash64(F.lit(seed), key)


def hash_bucket(h: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Range bucket of a 64-bit hash: buckets sort like the hashes do (the
    conversion to double is monotone)."""
    u = h.cast("double") / F.lit(18446744073709551616.0) + F.lit(0.5)
    return F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")


def ranked_within(
    df: DataFrame,
    group_cols: list[str],
    bucket: Column,
    order: list[Column],
    rank_col: str = "_rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based rank of each row within ``group_cols`` under ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group."""
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wg = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(wg), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_bn").over(Window.partitionBy(*group_cols)))
    keep = [*group_cols, "_bucket", "_off"] + ([size_col] if size_col else [])
    joined = b.join(F.broadcast(offsets.select(*keep)), [*group_cols, "_bucket"], "inner")
    wl = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    return joined.withColumn(rank_col, (F.col("_off") + F.row_number().over(wl) - 1).cast("bigint")) \
        .drop("_bucket", "_off")


def running_within(
    df: DataFrame,
    group_cols: list[str],
    bucket: Column,
    order: list[Column],
    sums: list[str] = (),
    rank_col: str = "_pos",
    broadcast_offsets: bool = False,
) -> DataFrame:
    """0-based rank within ``group_cols`` under ``order`` plus, for each
    column of ``sums``, its sum over the strictly earlier rows
    (``<col>_before``).

    A window partitioned by the group alone would put a hot group (a chain
    holding a large share of all rows) into one task.  Here each group is cut
    into buckets that sort like ``order`` (e.g. the visit date); only the
    bucket totals are accumulated per group (a group has at most one row per
    bucket), and the row-level windows run per (group, bucket)."""
    sums = list(sums)
    b = df.withColumn("_bucket", bucket)
    tot = b.groupBy(*group_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{c}") for c in sums])
    wg = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*group_cols, "_bucket", F.coalesce(F.sum("_bn").over(wg), F.lit(0)).alias("_off"),
                      *[F.coalesce(F.sum(f"_bs_{c}").over(wg), F.lit(0)).alias(f"_off_{c}") for c in sums])
    if broadcast_offsets:
        offs = F.broadcast(offs)
    j = b.join(offs, [*group_cols, "_bucket"], "inner")
    wl = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    prior = wl.rowsBetween(Window.unboundedPreceding, -1)
    out = j.withColumn(rank_col, (F.col("_off") + F.row_number().over(wl) - 1).cast("bigint"))
    for c in sums:
        out = out.withColumn(f"{c}_before", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(prior), F.lit(0)))
    return out.drop("_bucket", "_off", *[f"_off_{c}" for c in sums])


def shifted(df: DataFrame, keys: list[str], pos: str, cols: list[str], by: int, suffix: str) -> DataFrame:
    """Attach ``cols`` of the row ``by`` positions later (negative: earlier)
    in the same group, as ``<col><suffix>`` (NULL when there is none).  An
    equi-join on (group, position): keys are unique per row, so no group,
    however large, lands in a single task."""
    other = df.select(*keys, (F.col(pos) - F.lit(by)).alias(pos), *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return df.join(other, [*keys, pos], "left")


def global_row_number(df: DataFrame, bucket: Column, order: list[Column], col: str = "position") -> DataFrame:
    """1-based position of every row in ``order`` (``bucket`` coarsens it)."""
    out = ranked_within(df.withColumn("_g", F.lit(0)), ["_g"], bucket, order, "_r")
    return out.withColumn(col, F.col("_r") + 1).drop("_g", "_r")


def suffix_sums(df: DataFrame, score: str, cols: list[str], buckets: int = 1024,
                lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """For one row per distinct ``score``: the sums of ``cols`` over all rows
    with score >= this one (``<col>_ge``), computed bucket-wise."""
    width = (hi - lo) / buckets
    bucket = F.least(F.greatest(F.floor((F.col(score) - F.lit(lo)) / F.lit(width)), F.lit(0)),
                     F.lit(buckets - 1)).cast("int")
    b = df.withColumn("_bucket", bucket)
    tot = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wa = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a bounded single-partition window.
    offs = tot.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(wa), F.lit(0)).alias(f"_o_{c}") for c in cols])
    j = b.join(F.broadcast(offs), "_bucket", "inner")
    wl = Window.partitionBy("_bucket").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.sum(c).over(wl)).alias(f"{c}_ge") for c in cols],
    )


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The aggregate becomes a scalar subquery (computed once, reused for every
    field), so no join of any kind is planned."""
    row = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[row[c].alias(c) for c in one_row.columns])
