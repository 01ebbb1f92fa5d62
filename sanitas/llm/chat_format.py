"""Chat turns laid out as training strings, assembled as columns of bytes.

A turn of the assistant reads ``text</s>`` and any other ``[INST]role\\ntext[/INST]``.
The first character of a control string inside a role or text is followed by one
more backslash than it had, which reading back takes away again.  For a batch of
turns, the lengths of all segments give their places in the output; numpy indices
then copy headers, texts and trailers into one buffer that Arrow adopts as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT = "assistant"
CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")
#: A turn in the output: either a marked role and text, or the assistant's text.
TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|(.*?)</s>", re.DOTALL)
#: Strings that the segments of a turn are copied from, besides role and text.
FIXED = [b"[INST]", b"\n", b"[/INST]", b"</s>"]


def escaped(texts: pa.Array) -> pa.Array:
    """Texts without control strings, nulls as empty."""
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring_regex(texts, CONTROL)).as_py():
        texts = pc.replace_substring_regex(texts, CONTROL, r"\1\2\\\3")
    return texts


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def placed(lengths: np.ndarray) -> np.ndarray:
    """Offsets of segments of these lengths that lie end to end."""
    return np.concatenate([[0], np.cumsum(lengths)])


#: Output bytes whose places are computed at once; each takes some 24 bytes of memory meanwhile.
INDEXED = 1 << 20


def assembled(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, list[np.ndarray]]:
    """One string for each run of turns that starts at ``firsts``, and where the learnt texts lie in it, in bytes."""
    learnt = pc.fill_null(pc.equal(roles, LEARNT), False).to_numpy(zero_copy_only=False)
    roles, texts = escaped(pc.replace_substring(pc.fill_null(roles, ""), "\n", " ")), escaped(texts)
    source, starts, lengths = [], np.zeros((len(texts), 5), np.int64), np.zeros((len(texts), 5), np.int64)
    at = 0
    for column, strings in ((1, roles), (3, texts)):
        strings = strings.cast(pa.large_binary())
        offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
        values = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        starts[:, column], lengths[:, column] = at + offsets[:-1] - offsets[0], np.diff(offsets)
        source.append(values)
        at += len(values)
    source.append(np.frombuffer(b"".join(FIXED), np.uint8))
    fixed, sizes = at + placed([len(f) for f in FIXED])[:-1], np.array([len(f) for f in FIXED])
    lengths[learnt, 1] = 0
    for column, k in ((0, 0), (2, 1)):
        starts[:, column], lengths[:, column] = fixed[k], np.where(learnt, 0, sizes[k])
    trailer = np.where(learnt, 3, 2)
    starts[:, 4], lengths[:, 4] = fixed[trailer], sizes[trailer]
    ends = placed(lengths.ravel())
    # each output byte comes from its segment's start plus its place within the segment
    source, shifts, out = np.concatenate(source), starts.ravel() - ends[:-1], np.empty(ends[-1], np.uint8)
    for a in range(0, len(out), INDEXED):
        b = min(a + INDEXED, len(out))
        i, j = np.searchsorted(ends, a, side="right") - 1, np.searchsorted(ends, b)
        within = np.minimum(ends[i + 1 : j + 1], b) - np.maximum(ends[i:j], a)
        out[a:b] = source[np.repeat(shifts[i:j], within) + np.arange(a, b)]
    turn_starts = np.append(ends[:-1:5], ends[-1])
    bounds = np.append(turn_starts[firsts], ends[-1])
    strings = pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])
    begins, sizes = ends[3:-1:5], lengths[:, 3]
    spans = []
    for k, (a, b) in enumerate(zip(firsts, np.append(firsts[1:], len(texts)), strict=True)):
        own = np.flatnonzero(learnt[a:b]) + a
        spans.append(np.column_stack([begins[own] - bounds[k], sizes[own]]).ravel())
    return strings, spans


def format_chats(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One training string for each conversation, with the spans that carry loss.

    ``turns`` has ``turn``, ``role`` and ``text`` besides the id; rows are ordered by
    turn, equal turns by role and text.  Null roles and texts count as empty, line
    ends in a role as spaces, and rows with a null id form one conversation.
    Returns the id, ``formatted`` and ``loss_spans``: start and length in UTF-8
    bytes of each assistant text, one after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last conversation seen, which the next batch may continue
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if len(last := starts_of(held)) > 1:
                yield from chats(held.slice(0, last[-1]))
                held = held.slice(last[-1])
        if held is not None and held.num_rows:
            yield from chats(held)

    def starts_of(rows: pa.Table) -> np.ndarray:
        keys = rows.column("key").combine_chunks()
        return np.concatenate([[0], np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1]) if len(keys) else np.zeros(0, int)

    def chats(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows, firsts = rows.combine_chunks(), starts_of(rows)
        strings, spans = assembled(rows.column("role").combine_chunks(), rows.column("text").combine_chunks(), firsts)
        ids = rows.column("id").combine_chunks().take(pa.array(firsts))
        yield pa.RecordBatch.from_arrays([ids, strings.cast(pa.string()), pa.array(spans, pa.list_(pa.int64()))], ["id", "formatted", "loss_spans"])

    id_type = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("key"), "turn", "role", "text")
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "key", "role", "text")
    return ordered.mapInArrow(run, f"id {id_type}, formatted string, loss_spans array<long>").withColumnRenamed("id", id_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    return [(LEARNT, unescaped(m[3])) if m[3] is not None else (unescaped(m[1]), unescaped(m[2])) for m in TURN.finditer(formatted)]


def learnt_text(formatted: str, loss_spans: list[int]) -> str:
    """All text under the loss mask, as the assistant wrote it."""
    raw = formatted.encode()
    return "".join(unescaped(raw[a : a + n].decode()) for a, n in zip(loss_spans[::2], loss_spans[1::2], strict=True))


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turn count and digests of all turns and of the learnt text, read back from formatted conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns.append(read_turns(text))
                learnt.append(learnt_text(text, spans))
            whole = ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, turns), pa.int64()), pa.array(whole, pa.string()), pa.array(learnt, pa.string()), pa.array(map(len, batch.column(1).to_pylist()), pa.int64())], ["id", "n_turns", "turns", "learnt", "chars"])

    def digest(name: str) -> Column:
        return F.sha2(F.col(name).cast("binary"), 256)

    id_type = chats.schema[id_col].dataType.simpleString()
    read = chats.select(F.col(id_col).alias("id"), "formatted", "loss_spans").mapInArrow(run, f"id {id_type}, n_turns long, turns string, learnt string, chars long")
    return read.select(F.col("id").alias(id_col), "n_turns", digest("turns").alias("turns_sha256"), F.char_length("learnt").cast("long").alias("loss_chars"), digest("learnt").alias("loss_sha256"), F.col("chars").alias("formatted_chars"))
