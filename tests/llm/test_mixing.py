"""Targets and flows against brute force; draws against their quotas."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sanitas.llm.mixing import USE_COSTS, capped_targets, min_cost_flow, mix, mixed_documents


def test_capped_targets():
    assert capped_targets({"b": 100, "a": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    assert capped_targets({"a": 10, "b": 100, "c": 100}) == {"a": 30.0, "b": 120.0, "c": 60.0}
    assert capped_targets({}) == {}
    assert capped_targets({"a": 0, "b": 0}) == {"a": 0.0, "b": 0.0}
    many = capped_targets({f"s{k}": 10**k for k in range(9)})
    assert sum(many.values()) == pytest.approx(111_111_111) and all(many[f"s{k}"] <= 3 * 10**k for k in range(9))


def test_flow_is_largest_and_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        arcs = [("s", "a", rng.randint(0, 3), 0), ("s", "a", rng.randint(0, 3), 2), ("s", "b", rng.randint(0, 3), 1),
                ("a", "x", rng.randint(0, 3), 0), ("a", "y", rng.randint(0, 3), 0), ("b", "y", rng.randint(0, 3), 0),
                ("x", "t", rng.randint(0, 3), 0), ("y", "t", rng.randint(0, 3), 0)]
        best = (0, 0)
        for f in itertools.product(*(range(c + 1) for _, _, c, _ in arcs)):
            if f[0] + f[1] == f[3] + f[4] and f[2] == f[5] and f[3] == f[6] and f[4] + f[5] == f[7]:
                best = max(best, (f[6] + f[7], -2 * f[1] - f[2]))
        flow = min_cost_flow(arcs, "s", "t")
        assert (flow[6] + flow[7], -2 * flow[1] - flow[2]) == best


def test_taken_words_come_near_targets(spark, sf001):
    rows = mixed_documents(spark, sf001)
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert rows.where("taken > 3 * size or taken % greatest(size, 1) <> 0").count() == 0
    for r in rows.groupBy("source", "target", "source_size").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect():
        assert r.size == r.source_size
        assert abs(r.taken - r.target) <= max(10, 0.01 * r.target)
    assert rows.exceptAll(mixed_documents(spark, sf001)).count() == 0


def test_overlapping_and_odd_documents(spark, odd_docs):
    both = spark.range(3000).selectExpr(
        "id as doc_id", "repeat('w ', int(1 + id % 7)) as text", "case id % 3 when 0 then array('a') when 1 then array('a', 'b', 'b') else array('b', null) end as sources", "0 as part")
    drawn, quotas = mix(both)
    taken = {r.used_for: r.words for r in drawn.groupBy("used_for").agg(F.sum(F.col("uses") * F.col("size")).alias("words")).collect()}
    for r in quotas.collect():
        assert abs(taken[r.source] - r.target) <= 0.05 * r.target
    assert drawn.count() == 3000 and drawn.where(f"uses > {len(USE_COSTS)}").count() == 0
    odd = odd_docs.withColumn("sources", F.when(F.col("source").isNotNull(), F.array("source", "lang")))
    drawn, _ = mix(odd)
    assert drawn.count() == odd_docs.count() and drawn.where("used_for is null and uses > 0").count() <= 2
    assert mix(odd.limit(0))[0].count() == 0
