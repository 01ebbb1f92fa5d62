"""Feature preparation and seeded sampling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from .ordering import attach_row, hash_bucket, ranked_within, uniform_hash


def impute_median(df: DataFrame, cols=("rating", "user_ratings_total", "price_level")) -> DataFrame:
    """price_level -1 becomes NULL; NULLs get the exact interpolated median."""
    cols = list(cols)
    base = df.withColumn("price_level", F.when(F.col("price_level") == -1, F.lit(None)).otherwise(F.col("price_level"))) \
        if "price_level" in cols else df
    base = base.withColumns({c: F.col(c).cast("double") for c in cols})
    meds = base.agg(*[F.median(c).alias(f"_med_{c}") for c in cols])
    out = attach_row(base, meds)
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols}).drop(*[f"_med_{c}" for c in cols])


def fit_one_hot(df: DataFrame, cols: list[str], drop_first: bool = True) -> dict[str, list[str]]:
    """Vocabulary per categorical column (sorted distinct non-NULL values,
    without the first when ``drop_first``).  Categories are bounded, so the
    fitted vocabulary is a small driver-side constant."""
    rows = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("val")) for c in cols
    ])).alias("p")).select("p.col", "p.val").dropna().distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["col"]].append(r["val"])
    for c in cols:
        vals = sorted(vocab[c])
        vocab[c] = vals[1:] if drop_first else vals
    return vocab


def apply_one_hot(df: DataFrame, vocab: dict[str, list[str]], keep: list[str] | None = None) -> DataFrame:
    """``<col>_<value>`` 0/1 columns for the fitted vocabulary; NULL gives zeros."""
    extra = []
    for c, vals in vocab.items():
        for v in vals:
            extra.append(F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("bigint"), F.lit(0)).alias(f"{c}_{v}"))
    base = [x for x in df.columns if x not in vocab] if keep is None else keep
    return df.select(*base, *extra)


def clean_feature_name(name: str) -> str:
    """Parentheses, white space and '-' to '_', runs collapsed, ends stripped, lower case."""
    s = re.sub(r"[()\s\-]", "_", name)
    s = re.sub(r"_+", "_", s).strip("_")
    return s.lower()


def prune_and_rename(df: DataFrame, protect: tuple[str, ...] = ("inspection_id", "fail")) -> DataFrame:
    """Drop columns with at most one distinct non-NULL value (one min/max
    aggregate), then clean the remaining names."""
    cand = [c for c in df.columns if c not in protect]
    stats = df.agg(*[F.min(c).alias(f"mn{i}") for i, c in enumerate(cand)],
                   *[F.max(c).alias(f"mx{i}") for i, c in enumerate(cand)]).collect()[0]
    keep = [c for i, c in enumerate(cand)
            if stats[f"mn{i}"] is not None and stats[f"mn{i}"] != stats[f"mx{i}"]]
    cols = [c for c in df.columns if c in protect or c in keep]
    return df.select(*[F.col(c).alias(clean_feature_name(c)) if c not in protect else F.col(c) for c in cols])


def classification_features(training: DataFrame) -> DataFrame:
    """The pass/fail model's wide table: fail label, imputed numbers, place
    flags, complaint flag, one-hot type, risk and status; constant columns
    pruned, names cleaned."""
    df = training.withColumn("fail", F.when(F.col("result") == "fail", 1).otherwise(0).cast("bigint"))
    df = impute_median(df)
    df = df.filter(F.col("business_status") == "OPERATIONAL")
    df = df.withColumn("is_complaint_based",
                       F.coalesce(F.col("inspection_type").isin(*rules.COMPLAINT_TYPES), F.lit(False)).cast("bigint"))
    df = df.withColumn("zip", F.expr("try_cast(zip as double)"))
    df = df.withColumn("has_critical_violation", F.col("has_critical_violation").cast("bigint"))
    df = df.drop("place_id", "inspection_date", "result", "dba_name", "violation_codes")
    cats = ["inspection_type", "risk", "business_status"]
    vocab = fit_one_hot(df, cats)
    wide = apply_one_hot(df, vocab)
    return prune_and_rename(wide)


def stratified_split(df: DataFrame, label: str = "fail", key: str = "inspection_id", seed: int = 42,
                     fractions=(0.70, 0.15, 0.15)) -> DataFrame:
    """Train/validation/test per class: rows ranked by a seeded hash of the key
    within their class, cut at the cumulative fractions."""
    h = uniform_hash(seed, F.col(key))
    r = ranked_within(df.withColumn("_h", h), [label], hash_bucket(F.col("_h")),
                      [F.col("_h"), F.col(key)], "_r", "_n")
    c1 = F.floor(F.col("_n") * F.lit(fractions[0]) + F.lit(0.5))
    c2 = F.floor(F.col("_n") * F.lit(fractions[0] + fractions[1]) + F.lit(0.5))
    split = F.when(F.col("_r") < c1, "train").when(F.col("_r") < c2, "validation").otherwise("test")
    return r.withColumn("split", split).drop("_h", "_r", "_n")


def stratified_folds(df: DataFrame, label: str = "fail", key: str = "inspection_id", seed: int = 42,
                     k: int = 5) -> DataFrame:
    """Fold = hash rank within class modulo k: sizes differ by at most one."""
    h = uniform_hash(seed, F.col(key))
    r = ranked_within(df.withColumn("_h", h), [label], hash_bucket(F.col("_h")), [F.col("_h"), F.col(key)], "_r")
    return r.withColumn("fold", (F.col("_r") % k).cast("bigint")).drop("_h", "_r")


def class_weights(df: DataFrame, label: str = "fail") -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    tot = counts.agg(
        F.sum("row_count").alias("_n"),
        F.sum(F.when(F.col(label) == 0, F.col("row_count"))).alias("_neg"),
        F.sum(F.when(F.col(label) == 1, F.col("row_count"))).alias("_pos"),
    )
    j = attach_row(counts, tot)
    return j.select(
        label, "row_count",
        (F.col("_n") / (F.lit(2.0) * F.col("row_count"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.try_divide(F.col("_neg").cast("double"), F.col("_pos").cast("double")))
        .otherwise(F.lit(1.0)).alias("boost_weight"),
    )


def standardize(train: DataFrame, df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """(x - mean) / population std, fitted on ``train``; zero std gives 0."""
    stats = train.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = attach_row(df, stats)
    z = {f"{prefix}{c}": F.when(F.col(f"_s_{c}") == 0, F.lit(0.0))
         .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")) for c in cols}
    return j.withColumns(z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, distinct keys) distinct keys, chosen by a seeded hash:
    a top-n, so each partition keeps n candidates and the driver merges them."""
    keys = df.select(key).distinct()
    return keys.orderBy(uniform_hash(seed, F.col(key)), F.col(key)).limit(n)
