"""Search for secrets in texts, through an inverted index of trigrams.

A rule's pattern is read once and turned into a condition on trigrams that every
match must hold, such as ``tok & oke & ken``.  Each task indexes its texts piece by
piece: for every trigram that a rule asks for, the rows that hold it.  Intersecting
and uniting these lists leaves few candidates, and only they are searched with the
pattern itself.  A rule without a mandatory trigram is tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as patterns
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import read_table, sized_slices


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of a group (0: of the whole match) for a match to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that name themselves, besides the general ones above.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_service", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@"),
)
#: Strings that one stretch of a pattern may stand for; a longer list ends the stretch.
MOST_STRINGS = 64

#: A condition on trigrams: one of them, or "and"/"or" with further conditions.  None holds for every text.
Condition = bytes | tuple[str, tuple] | None


def joined(kind: str, parts: list[Condition]) -> Condition:
    """Several conditions as one."""
    if kind == "or" and any(p is None for p in parts):
        return None
    parts = tuple(dict.fromkeys(p for p in parts if p is not None))
    return (kind, parts) if len(parts) > 1 else parts[0] if parts else None


def trigrams_of(text: bytes) -> Condition:
    return joined("and", [text[i : i + 3] for i in range(len(text) - 2)])


def strings_of(items: Sequence) -> set[bytes] | None:
    """All strings, with a-z for A-Z, that a part of a parsed pattern stands for, or None if they are many."""
    found = {b""}
    for kind, value in items:
        if kind is op.LITERAL:
            own = {chr(value).encode("utf-8", "surrogatepass").lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            own = {chr(v).encode("utf-8", "surrogatepass").lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            own = strings_of(value[3])
        elif kind is op.BRANCH:
            each = [strings_of(v) for v in value[1]]
            own = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            own = strings_of(value[2])
            own = own if own is None or value[0] else own | {b""}
        elif kind is op.AT:
            own = {b""}
        else:
            own = None
        if own is None or len(own) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def mandatory(items: Sequence) -> Condition:
    """The trigrams that every match of a parsed pattern holds."""
    clauses, stretch = [], {b""}

    def close() -> None:
        clauses.append(joined("or", [trigrams_of(s) for s in sorted(stretch)]))

    for item in items:
        kind, value = item
        own = strings_of([item])
        if own is not None:
            if len(own) * len(stretch) > MOST_STRINGS:
                close()
                stretch = {b""}
            stretch = {a + b for a, b in product(stretch, own)}
            continue
        close()
        stretch = {b""}
        if kind is op.SUBPATTERN:
            clauses.append(mandatory(value[3]))
        elif kind is op.BRANCH:
            clauses.append(joined("or", [mandatory(v) for v in value[1]]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
            clauses.append(mandatory(value[2]))
    close()
    return joined("and", clauses)


def trigram_condition(pattern: str) -> Condition:
    """What a text must hold, with a-z for A-Z, for the pattern to match it anywhere."""
    return mandatory(patterns.parse(pattern, re.ASCII))


def named(condition: Condition) -> set[bytes]:
    """The trigrams that a condition names."""
    if condition is None or isinstance(condition, bytes):
        return {condition} - {None}
    return set().union(*map(named, condition[1]))


def number(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


class TrigramIndex:
    """The rows of a piece of texts that hold each of the wanted trigrams."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        """``wanted`` tells for each of the 2 ** 24 trigrams whether to list it."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint32)
        grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = np.flatnonzero(wanted[grams]) if len(grams) else np.zeros(0, np.int64)
        ends = offsets[1:] - offsets[0]
        rows = np.searchsorted(ends, at, side="right")
        inside = at + 3 <= ends[rows]  # not across two texts
        pairs = np.unique((grams[at[inside]].astype(np.int64) << 32) | rows[inside])
        found, firsts = np.unique(pairs >> 32, return_index=True)
        self.all = np.arange(len(texts))
        self.postings = dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, firsts[1:]), strict=False))

    def rows(self, condition: Condition) -> np.ndarray:
        """The rows for which a condition holds."""
        if condition is None:
            return self.all
        if isinstance(condition, bytes):
            return self.postings.get(number(condition), self.all[:0])
        merge = np.intersect1d if condition[0] == "and" else np.union1d
        return reduce(merge, map(self.rows, condition[1]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text: the id and ``spans``, an array of kind, start and end.

    Matches of a rule are its leftmost ones that don't overlap; those whose group is too
    short are dropped.  Different rules may find overlapping spans.  Places count code
    points, the end excluded, and spans are ordered by start, then by the order of the rules.
    There is one row for each input row, repeated or not; null and empty texts have no
    spans, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conditions = [trigram_condition(r.pattern) for r in rules]
        searches = [re.compile(r.pattern, re.ASCII) for r in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[[number(t) for c in conditions for t in named(c)]] = True
        for batch in sized_slices(batches):
            texts = pc.fill_null(batch.column(1), "")
            index, found = TrigramIndex(texts, wanted), [[] for _ in range(len(texts))]
            for place, (rule, condition, search) in enumerate(zip(rules, conditions, searches, strict=True)):
                for row in index.rows(condition).tolist():
                    for match in search.finditer(texts[row].as_py()):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[row].append((match.start(), place, match.end()))
            spans = [[{"kind": rules[place].kind, "start": start, "end": end} for start, place, end in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["id", "spans"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: int, end: int>>").withColumnRenamed("id", id_col)


def listed(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(*kinds)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts of the general kinds, a digest of their places and all spans."""
    base = [r.kind for r in BASE_RULES]
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    counts = [F.size(F.filter("spans", of_kinds(kind))).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(listed(F.filter("spans", of_kinds(*base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed("spans").alias("spans"))
