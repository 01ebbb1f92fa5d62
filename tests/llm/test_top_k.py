"""Top-k search against brute force."""

import math
import random

from pyspark.sql import functions as F

from sanitas.llm.top_k import nearest_vectors, search


def brute_force(rows, asked, k=5):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, (i, q) in enumerate(good):
        if asked(i):
            scores = sorted(((-sum(x * y for x, y in zip(q, v, strict=False)), j) for b, (j, v) in enumerate(good) if a != b), key=lambda s: (s[0], s[1] is not None, s[1] or 0))
            found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(found, key=str)


def test_all_vectors(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest_vectors(spark, sf0001).collect()), key=str) == brute_force(rows, lambda i: i % 50 == 0)


def test_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(60)]
    rows += [(0, rows[0][1]), (0, rows[0][1]), (None, rows[3][1]), (70, None), (71, [1.0, None]), (72, [math.nan]), (73, [math.inf]), (74, []), (75, [0.5]), (76, [0.0] * 5)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, row int")
    got = sorted(map(tuple, search(df, F.col("vec_id") % 5 == 0).collect()), key=str)
    assert got == brute_force(rows, lambda i: i is not None and i % 5 == 0)
    few = df.where("vec_id in (1, 2, 70)")
    assert sorted(map(tuple, search(few, F.lit(True)).collect()), key=str) == brute_force([r for r in rows if r[0] in (1, 2, 70)], lambda i: True)
    assert search(df.limit(0), F.lit(True)).count() == 0


def test_copies_of_queries_are_not_broadcast(spark, sf0001):
    plan = nearest_vectors(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    met = [line for line in plan.splitlines() if "Join [vectors" in line and "slice" in line]
    assert met and all("SortMergeJoin" in line for line in met)
