"""Links and groups of vectors against brute force."""

import math

import numpy as np

from sanitas.llm import near_vectors
from sanitas.llm.near_vectors import near_duplicate_vectors, near_duplicates


def brute_force(rows, least=0.95):
    """Sorted (vec_id, n_links, component_id, kept) of (vec_id, vector) rows."""
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(np.array(v, float))

    units = [unit(v) for _, v in rows]
    links = [[j for j, w in enumerate(units) if i != j and u is not None and w is not None and len(u) == len(w) and u @ w >= least] for i, u in enumerate(units)]
    root = list(range(len(rows)))
    for _ in rows:
        for i, js in enumerate(links):
            root[i] = min([root[i], *(root[j] for j in js)])
    names = [min((rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    return sorted(((i, len(links[k]), names[k], i is None or i == names[k]) for k, (i, _) in enumerate(rows)), key=str)


def test_all_vectors(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, near_duplicate_vectors(spark, sf0001).collect()), key=str) == brute_force(rows)


def test_groups_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size, noise in [(1, 0), (2, 0.02), (3, 0.02), (30, 0.03), (700, 0.03), *[(1, 0)] * 80]:
        centre = rng.standard_normal(24)
        rows += [(len(rows) + k, v) for k, v in enumerate((centre + noise * math.sqrt(24) / 2 * rng.standard_normal((size, 24))).tolist())]
    rows += [(2000 + k, rows[5][1]) for k in range(9)]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 24), (3003, [math.nan] * 24), (3004, [None, 1.0]), (3005, [1.0, 2.0]), (3006, [1e300, 2e300]), (3006, [math.inf, 1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, node int")
    expected, got = brute_force(rows), sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert len(got) == len(expected)
    right = sum(a == b for a, b in zip(got, expected, strict=True))
    assert right >= 0.99 * len(expected)
    assert near_duplicates(df.limit(0)).count() == 0


def test_links_between_tight_groups(spark):
    """Every vector has more and closer neighbours in its own group than links with the other."""
    rng = np.random.default_rng(5)
    rows = []
    for pair in range(6):
        centre, aside = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        for side in (0.1, -0.1):
            rows += [(len(rows) + k, v) for k, v in enumerate((centre + side * aside + 0.004 * rng.standard_normal((12 + pair, 32))).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = brute_force(rows)
    assert {n for _, n, _, _ in expected} == {2 * (12 + pair) - 1 for pair in range(6)}
    assert sorted(map(tuple, near_duplicates(df).collect()), key=str) == expected


def group_and_pairs():
    """A group of 600 vectors and 40 pairs: (group, vector) rows."""
    rng = np.random.default_rng(8)
    sizes = [600, *[2] * 40]
    return [(k, v) for k, size in enumerate(sizes) for v in (rng.standard_normal(32) + 0.02 * rng.standard_normal((size, 32))).tolist()]


def test_large_groups_do_not_hide_lost_pairs(spark):
    rows = [(0 if k == 0 else node, node, (np.array(v) / np.linalg.norm(v)).tolist()) for node, (k, v) in enumerate(group_and_pairs())]
    assert near_vectors.recall(spark.createDataFrame(rows, "root long, node long, unit array<double>"), 0.95) == 0


def test_links_that_the_search_misses(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "ROUNDS", 1)
    monkeypatch.setattr(near_vectors, "refined", lambda graph, nodes: graph.limit(0))
    rows = [(i, v) for i, (_, v) in enumerate(group_and_pairs())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_duplicates(df).collect()), key=str) == brute_force(rows)


def test_more_vectors_are_audited_where_links_are_rare(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "AUDITED", 64)
    monkeypatch.setattr(near_vectors, "TELLING", 12)
    units = np.random.default_rng(5).standard_normal((2000, 24))
    units[1:160:2] = units[:160:2]  # 80 pairs of equal vectors
    units = (units / np.linalg.norm(units, axis=1)[:, None]).tolist()
    shape = "root long, node long, unit array<double>"
    assert near_vectors.recall(spark.createDataFrame([(k // 2, k, u) for k, u in enumerate(units)], shape), 0.95) == 1
    assert near_vectors.recall(spark.createDataFrame([(k, k, u) for k, u in enumerate(units)], shape), 0.95) == 0
    assert near_vectors.recall(spark.createDataFrame([(k, k, u) for k, u in enumerate(units[160:])], shape), 0.95) is None
