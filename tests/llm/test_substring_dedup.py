"""Shared passages against a brute-force search for repeated word windows."""

import random
from collections import Counter

from sanitas.llm.substring_dedup import LEAST_BYTES, PIECE, chunk_ends, cut_out, remove_repeats


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def windows(texts, n=50):
    """Documents in which each run of n words stands."""
    found = Counter()
    for text in texts:
        w = (text or "").split()
        found.update({tuple(w[i : i + n]) for i in range(len(w) - n + 1)})
    return found


def test_chunks_resist_insertions():
    rng = random.Random(1)
    text = words(rng, 3000)
    own = {text[a:b] for a, b in zip([0, *chunk_ends(text.encode())], chunk_ends(text.encode()), strict=False)}
    moved = "Ünrelated start " + text[:7000] + " inserted " + text[7000:]
    ends = chunk_ends(moved.encode())
    again = [moved.encode()[a:b].decode() for a, b in zip([0, *ends], ends, strict=False)]
    assert "".join(again) == moved and sum(c in own for c in again) > 0.95 * len(again)
    assert min(map(len, again[:-1])) >= LEAST_BYTES
    long = words(rng, 400_000).encode()
    assert len(long) > 2 * PIECE and chunk_ends(long)[-1] == len(long)
    assert chunk_ends(b"") == []


def test_shared_passages_stay_once(spark):
    rng = random.Random(2)
    passages = [words(rng, rng.randint(55, 90)) for _ in range(20)]
    texts = [" ".join([words(rng, 60), *rng.sample(passages, 2), words(rng, 40)]) if k % 2 else words(rng, 120) for k in range(120)]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, elsewhere string")
    got = {r.doc_id: r.text for r in remove_repeats(df).collect()}
    assert len(got) == len(texts)
    assert all(got[k] == t for k, t in enumerate(texts) if k % 2 == 0), "clean documents stay as they are"
    assert max(windows(got.values()).values()) == 1, "no passage is left in two documents"
    left = " ".join(got.values())
    assert all(p in left for p in passages), "one copy of each passage is kept whole"


def test_phrases_that_never_stand_together_are_no_passage(spark):
    rng = random.Random(4)
    text = words(rng, 300)
    ends = chunk_ends(text.encode())
    phrases = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    others = [f"{words(rng, 60)} {p}{words(rng, 60)}" for p in phrases]
    df = spark.createDataFrame([*enumerate(others), (len(others), text)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(df).collect()} == dict(enumerate([*others, text]))


def test_repeats_within_a_text_go_but_the_first():
    text = words(random.Random(5), 60) + " "
    assert cut_out(text, set()) == text
    left = cut_out(text * 4, set())
    assert left.startswith(text) and len(left) < 1.5 * len(text)


def test_odd_rows(spark, odd_docs):
    text = words(random.Random(3), 80)
    odd = odd_docs.drop("source").union(spark.createDataFrame([(20, text, "en", 1), (20, text, "en", 1), (21, text, None, 2), (None, f"{text} {text}", None, 30)], "doc_id long, text string, lang string, id int"))
    got = remove_repeats(odd)
    assert got.columns == odd.columns and got.count() == odd.count()
    rows = got.collect()
    before = Counter((r.doc_id, r.text) for r in odd.collect() if r.doc_id not in (8, 21) and r.id != 30)
    assert Counter((r.doc_id, r.text) for r in rows if r.doc_id not in (8, 21) and r.id != 30) == before
    assert next(r.text for r in rows if r.doc_id == 21) == ""
    assert text in next(r.text for r in rows if r.id == 30 and r.doc_id is None)
    assert remove_repeats(odd.limit(0)).count() == 0
