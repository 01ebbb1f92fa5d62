"""The trie of conversation openings against one built from all prefixes in a dictionary."""

import hashlib
import random

import pytest

from sanitas.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, messages array<struct<role: string, text: string>>, turns int, key string"


def plain_trie(conversations):
    members, ends = {}, {}
    for i, messages in conversations:
        turns = tuple((r or "", t or "") for r, t in messages or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
        ends.setdefault(turns, []).append(i)
    for node in sorted(members, key=len):
        below = [n for n in members if n[: len(node)] == node]
        yield (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            sum(len(n) == len(node) + 1 for n in below), sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )


def made_up():
    """Conversations invented for this test: shared openings, copies, none without turns, one long, nulls."""
    draw = random.Random(3)
    turns = [("user", "hi"), ("assistant", "é😀"), ("user", ""), (None, None), ("", "a\0b"), ("user", "long " * 300)]
    rows = [(i, [turns[min(draw.randrange(7), 5 - k % 3)] for k in range(draw.randrange(6))]) for i in range(160)]
    rows += [(1000 + i, [turns[0], turns[1]]) for i in range(90)] + [(9, None), (2000, [turns[0]] * 60), (2001, [turns[0]] * 59 + [turns[1]])]
    return rows


@pytest.mark.parametrize("block", [7, 100_000])
def test_same_trie_as_all_prefixes(spark, block):
    rows = made_up()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(None, [("user", "no id")], 1, None)], SCHEMA)
    got = [tuple(r) for r in prefix_trie(df, block_turns=block).select(COLUMNS).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(rows), key=str)


def test_small_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only_root = prefix_trie(spark.createDataFrame([(5, [], 1, "x"), (4, None, 1, "x")], SCHEMA)).select(COLUMNS).collect()
    assert [tuple(r) for r in only_root] == list(plain_trie([(5, []), (4, None)]))
