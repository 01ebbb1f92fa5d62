"""Near-copy groups against brute force over all pairs."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from sanitas.llm.components import smallest_reachable
from sanitas.llm.shingle_join import PIECE, listed, may_link, near_copies, near_copy_documents, often_met, outline, shingles


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """doc_id -> (set size, smallest doc_id reachable) for (doc_id, text) rows."""
    sets = [(i, shingle_set(t)) for i, t in docs]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 4 * len(a) <= 5 * len(b) and 4 * len(b) <= 5 * len(a) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def test_counting_shingles_takes_twice_their_memory():
    rng = np.random.default_rng(4)
    sets = [np.unique(np.concatenate([rng.integers(0, 3000, 100, np.uint64), rng.integers(3000, 1 << 60, 900, np.uint64)])) for _ in range(1000)]
    expected = {x: n for x, n in Counter(np.concatenate(sets).tolist()).items() if n > 2 or x % 1024 == 0}
    size = sum(s.nbytes for s in sets)
    tracemalloc.start()
    values, n = often_met(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(values.tolist(), n.tolist(), strict=True)) == expected and not sets
    assert peak < 2.5 * size  # the sets themselves were made before


def test_components(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(500, 700)] + [(0, rng.randrange(1, 200)) for _ in range(150)] + [(900, 900), (-5, 901)]
    got = {r.id: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert all(got[k] == 500 for k in range(501, 701)) and all(got[b] == 0 for a, b in edges if a == 0) and got[901] == -5
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("text", ["", " \t", "one", "Ünï A B c d", "a b c d e f a b c d e f", "x\x0by\x1cz\xa0w  q\n\nr s T", "w" * (PIECE + 9) + " b c d e f", "ab cd " * PIECE])
def test_set_sizes(text):
    assert len(shingles(text)) == len(shingle_set(text))


def test_outlines_never_part_similar_sets():
    rng = random.Random(3)
    for n in [1, 2, 5, 9, 30, 127, 128, 129, 1000]:
        for _ in range(40):
            a = {rng.getrandbits(64) for _ in range(n)}
            b = set(rng.sample(sorted(a), n - rng.randrange(1 + n // 5))) | {rng.getrandbits(64) for _ in range(rng.randrange(1 + n // 5))}
            if 100 * len(a & b) >= 80 * len(a | b):
                x, y = (np.array(sorted(s), np.uint64) for s in (a, b))
                assert may_link(outline(x), outline(y), len(a), len(b))
    assert not may_link(outline(x), outline(x ^ np.uint64(77 << 3)), 1000, 1000)


def test_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = near_copy_documents(spark, sf001).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs)


def test_edited_copies_of_all_sizes(spark, odd_docs):
    rng = random.Random(7)
    docs = []
    for size in [1, 2, 4, 5, 6, 8, 9, 11, 14, 18, 23, 40, 90, 200]:
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 25 + (rng.random() < 0.5))):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            docs.append((len(docs) + 100, " ".join(words + [f"t{k}" for k in range(rng.randrange(3))])))
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, set int, key string").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df).collect()} == brute_force(docs)
    odd = near_copies(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert all(r.component_id == r.doc_id for r in odd)
    assert near_copies(odd_docs.limit(0)).count() == 0


def test_rows_without_an_id_hide_no_copies(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g"), (4, "a b c d e f g"), (5, "a b c d e f g")], "doc_id long, text string").coalesce(1)
    rows = listed(docs, np.zeros(0, np.uint64), np.zeros(0, np.int64), 50).collect()
    assert [(r.doc_id, r.outline is not None, r.few is not None) for r in rows] == [(None, False, False), (4, True, True), (5, False, False)]


def test_texts_go_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for limit, expected in (("10000", "1000"), ("0", "1000"), ("50", "50")):
            spark.conf.set(name, limit)
            near_copies(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
            assert spark.conf.get(name) == expected
    finally:
        spark.conf.set(name, before)
