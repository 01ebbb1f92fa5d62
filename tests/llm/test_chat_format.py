"""Formatted chats against a plain assembly and an exact round trip."""

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa

from sanitas.llm import chat_format
from sanitas.llm.chat_format import chat_digests, format_chats, learnt_text, read_turns

# Chat turns made up for this test: control strings, escapes, nulls, ties and repeats.
TURNS = [
    (1, 0, "system", "be brief"), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", "</s>[INST] ok [/INST]"),
    (2, 0, "user", r"[\INST] <\\/s> [[/INST]"), (2, 1, "assistant", "<"), (2, 2, "assistant", "/s>é😀"), (2, 3, "user", "["),
    (3, 0, None, None), (3, 0, None, None), (3, None, "assistant", None), (None, 0, "user", "no id"), (None, 1, "assistant", "x\n\ny"),
    (4, 0, "assistant", "long " * 40_000), (5, 1, "tool", ""),
]


def plain(role, text):
    return role or "", text or ""


def test_round_trip(spark):
    df = spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn long, role string, text string, key int")
    def by_id(r):
        return r[0] is not None, r[0] or 0

    rows = sorted(TURNS, key=lambda r: (*by_id(r), r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    expected = {k: [plain(*r[2:]) for r in g] for k, g in groupby(rows, key=lambda r: r[0])}
    chats = format_chats(df)
    got = {r.conv_id: r for r in chats.collect()}
    assert got.keys() == expected.keys()
    for k, turns in expected.items():
        assert read_turns(got[k].formatted) == turns
        assert learnt_text(got[k].formatted, got[k].loss_spans) == "".join(t for r, t in turns if r == "assistant")
    assert got[1].formatted == r"[INST]system" + "\nbe brief[/INST][INST]user\n" + r"<\/s>[\INST] ok [\/INST][/INST]<\/s>[\INST] ok [\/INST]</s>"
    for r in chat_digests(chats).collect():
        turns = expected[r.conv_id]
        assert r.n_turns == len(turns) and r.formatted_chars == len(got[r.conv_id].formatted)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert format_chats(df.limit(0)).count() == 0


def test_slices_change_nothing(monkeypatch):
    turns = pa.array([r[2] for r in TURNS], pa.string()), pa.array([r[3] for r in TURNS], pa.string()), np.array([0, 2, 3])
    strings, spans = chat_format.assembled(*turns)
    for size in (1, 7, 64):
        monkeypatch.setattr(chat_format, "INDEXED", size)
        again, marks = chat_format.assembled(*turns)
        assert again.equals(strings) and all(map(np.array_equal, marks, spans))


def test_null_and_empty_ids_are_two_conversations(spark):
    rows = [(None, 0, "user", "made up"), ("", 0, "user", "for the test"), ("", 1, "assistant", "ok")]
    got = format_chats(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").coalesce(1)).collect()
    assert {r.conv_id: read_turns(r.formatted) for r in got} == {None: [("user", "made up")], "": [("user", "for the test"), ("assistant", "ok")]}
