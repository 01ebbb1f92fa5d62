"""The trie of conversation openings: which conversations start alike, how far, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening stand side by
side.  Tasks take them in blocks.  A sparse table of minima over the common lengths of
neighbours lets every prefix search to the left and to the right for the rows that share
it.  Counts over such an interval are differences of running sums.  An opening that
goes on in the next block is found there again, and the parts are added up; what two
blocks count twice is taken back where they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored

#: Turns of a block, unless a single conversation has more.
BLOCK_TURNS = 100_000
PART = pa.schema([
    ("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string()), ("ids", pa.string()),
    ("first_turns", pa.list_(pa.binary())), ("first_chars", pa.list_(pa.int64())), ("last_turns", pa.list_(pa.binary())),
])
PART_COLUMNS = """key binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long,
    ends string, ids string, first_turns array<binary>, first_chars array<long>, last_turns array<binary>"""


class RangeMinimum:
    """Minima over any range of an array, from a table of the minima over ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.rows, self.n = [values], len(values)
        while (width := 1 << len(self.rows)) <= self.n:
            last = self.rows[-1]
            self.rows.append(np.minimum(last[: self.n - width + 1], last[width // 2 : self.n - width // 2 + 1]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each ``first`` to each ``last``, both included."""
        out, level = np.empty(len(first), np.int64), np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(self.rows[k][first[own]], self.rows[k][last[own] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from each ``start`` while no value on the way is below ``least``.

        Value i stands between places i - 1 and i; ``step`` is 1 to the right and -1 to the left.
        """
        at = start.copy()
        for k in reversed(range(len(self.rows))):
            width, row = 1 << k, self.rows[k]
            first = at + 1 if step > 0 else at - width + 1  # of the values that a jump crosses
            fits = (first >= 1) & (first < len(row))
            at += step * width * (fits & (row[np.where(fits, first, 0)] >= least))
        return at


def chained(turns: list[bytes], path: list[bytes]) -> list[bytes]:
    """Keys of the prefixes that ``path`` (from the root on) grows into by further turns."""
    for turn in turns:
        path.append(hashlib.md5(path[-1] + turn).digest())
    return path


def common(a: list[bytes], b: list[bytes]) -> int:
    """Number of leading turns that two conversations share."""
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def block_nodes(ids: list[int], turns: list[list[bytes]], chars: np.ndarray) -> dict[str, list]:
    """The trie of a block of sorted conversations, in columns; ``chars`` has the code points of all turns in a row.

    The ids that end at a node stand in ``ends`` as a digest, or in ``ids`` as text where the block's
    neighbours may hold more of them.
    """
    n, lengths = len(ids), np.array([len(t) for t in turns])
    shared = np.array([-1, *(common(a, b) for a, b in pairwise(turns))])  # turns in common with the row above
    start = np.cumsum(lengths + 1) - lengths - 1  # each row has a prefix of 0, 1, ... all turns
    row = np.repeat(np.arange(n), lengths + 1)
    depth = np.arange(len(row)) - start[row]
    overlap = RangeMinimum(shared)
    first, last = overlap.reach(row, depth, -1), overlap.reach(row, depth, 1)
    total = np.concatenate([[0], np.cumsum(chars)])
    before = total[np.arange(len(row)) - row] - total[start - np.arange(n)][row]  # code points of the prefix
    again = np.cumsum(np.where(shared < 0, 0, before[start + np.maximum(shared, 0)]))
    leaf = np.cumsum(np.append(shared[1:], -1) < lengths)
    children = (lengths[row] > depth).astype(np.int64)
    branches = np.flatnonzero((shared >= 0) & (lengths > shared))
    np.add.at(children, start[first[start[branches] + shared[branches]]] + shared[branches], 1)

    own = np.flatnonzero(first == row)
    top, end, deep = row[own], last[own], depth[own]
    keys, path = [], [b""]
    for i, have in enumerate(shared.tolist()):
        path = chained(turns[i][max(have, 0) :], path[: max(have, 0) + 1])
        keys += path[have + 1 :]
    place = dict(zip(own.tolist(), range(len(own)), strict=True))
    ends: list[str | None] = [None] * len(own)
    runs = [list(g) for _, g in groupby(range(n), key=np.cumsum((shared != lengths) | (np.append(-1, lengths[:-1]) != lengths)).tolist().__getitem__)]
    open_runs = []
    for run in runs:
        text = ",".join(str(ids[i]) for i in run)
        node = place[int(start[run[0]] + lengths[run[0]])]
        if run[0] == 0 or run[-1] == n - 1:
            open_runs.append((keys[node], ids[run[0]], text))
        else:
            ends[node] = hashlib.sha256(text.encode()).hexdigest()
    parents = [None if d == 0 else keys[place[int(start[f] + d - 1)]] for f, d in zip(first[np.maximum(own - 1, 0)].tolist(), deep.tolist(), strict=True)]
    found = {
        "key": keys, "parent": parents, "depth": deep.tolist(), "n_convs": (end - top + 1).tolist(), "conv_id": RangeMinimum(np.array(ids)).between(top, end).tolist(),
        "n_children": children[own].tolist(), "n_leaves": (leaf[end] - np.where(top, leaf[top - 1], 0)).tolist(),
        "saved_tokens": (again[end] - again[top] - (end - top) * np.where(deep, before[own - 1], 0)).tolist(), "ends": ends, "ids": [None] * len(own),
    }
    for key, least, text in open_runs:
        for name in found:
            found[name].append({"key": key, "conv_id": least, "ids": text}.get(name))
    return found


def seam(last: list[bytes], turns: list[bytes], chars: list[int]) -> dict[str, list]:
    """What to add to the nodes that two neighbouring blocks share, given the last row of one and the first of the next."""
    shared = common(last, turns)
    total = np.concatenate([[0], np.cumsum(chars[:shared], dtype=np.int64)])
    depths = range(shared + 1)
    return {
        "key": chained(turns[:shared], [b""]), "depth": list(depths), "n_convs": [0] * (shared + 1),
        "n_children": [-(d < shared) for d in depths],  # the next opening was counted on both sides
        "n_leaves": [-(shared == len(last))] * (shared + 1),  # the last row goes on, so it was none
        "saved_tokens": [int(total[shared] - total[max(d - 1, 0)]) for d in depths],
    }


def as_batch(columns: dict[str, list]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in PART], schema=PART)


def trie_parts(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each block of a sorted partition, what joins them, and the partition's first and last row."""
    first = last = None
    for batch in batches:
        sizes = np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
        bounds = np.flatnonzero(np.diff(sizes // block_turns, prepend=-1))
        for a, b in pairwise([*bounds.tolist(), batch.num_rows]):
            ids, turns, chars = (c.slice(a, b - a) for c in batch.columns)
            turns, opening = turns.to_pylist(), chars[0].as_py()
            if last is None:
                first = {"conv_id": [ids[0].as_py()], "first_turns": [turns[0]], "first_chars": [opening]}
            else:
                yield as_batch(seam(last, turns[0], opening))
            yield as_batch(block_nodes(ids.to_pylist(), turns, chars.flatten().to_numpy()))
            last = turns[-1]
    if first:
        yield as_batch(first | {"last_turns": [last]})


def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield as_batch(seam(row["above"], row["first_turns"], row["first_chars"]))


def id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its pieces of text, which come in order; only one piece is held at a time."""
    held, digest = None, None
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != held:
                if digest:
                    yield pa.RecordBatch.from_pydict({"key": [held], "hashed": [digest.hexdigest()]})
                held, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [held], "hashed": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", messages_col: str = "messages", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns down to whole conversations.

    ``messages`` is an array of structs with ``role`` and ``text``.  Null roles and texts count as
    empty, a null array as no turns.  Conversations without an id are left out, and rows that
    share an id count one by one.  An empty table has no nodes.  Other columns are not read.

    Returns, besides a binary ``key`` and ``parent`` (the key above): ``conv_id``, the smallest id of
    the conversations that start so; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves`` and ``saved_tokens``, both over the subtree: how many of its nodes have no children,
    and the code points that need not be read again if each opening is read once; and ``ends_sha256``,
    a digest of the ids, in order and parted by commas, of the conversations that end here.
    """

    def digest(m: Column) -> Column:
        role, text = (F.coalesce(m[c], F.lit("")) for c in ("role", "text"))
        return F.unhex(F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary")))

    messages = F.coalesce(F.col(messages_col), F.array())
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(messages, digest).alias("turns"),
        F.transform(messages, lambda m: F.coalesce(F.char_length(m["text"]), F.lit(0)).cast("long")).alias("chars"),
    )
    # the id parts the copies of one conversation, however many there are
    ordered = stored(rows).repartitionByRange("turns", "id").sortWithinPartitions("turns", "id")
    parts = stored(ordered.mapInArrow(partial(trie_parts, block_turns=block_turns), PART_COLUMNS))

    edges = parts.where("first_turns is not null")
    above = F.lag("last_turns").over(Window.orderBy("first_turns", "conv_id"))  # over one row for each partition
    joints = edges.select("first_turns", "first_chars", above.alias("above")).where("above is not null").mapInArrow(seams, PART_COLUMNS)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.where("n_convs is not null").union(joints).groupBy("key").agg(F.max("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"))
    pieces = parts.where("ids is not null").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    hashed = pieces.select("key", "ids").mapInArrow(id_digests, "key binary, hashed string")
    nodes = stored(nodes.join(hashed, "key", "left").withColumn("ends_sha256", F.coalesce("hashed", "ends", F.sha2(F.lit("").cast("binary"), 256))).drop("hashed", "ends"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "key", "parent")
