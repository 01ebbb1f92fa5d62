"""Removal of passages that documents share, by content-defined chunks.

A gear hash rolls over the bytes of a text and ends a chunk after a word where some
of its bits are zero.  The ends follow from the last 16 bytes alone, so a passage
falls into the same chunks wherever it stands.  What is looked for elsewhere are pairs of
neighbouring chunks: a text isn't cut because each of its phrases stands somewhere, but
only where they stand together.  The document with the smallest id keeps a pair;
elsewhere, runs of pairs that are kept before are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .shared import mixed, read_table, stored

GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
#: One word end in four ends a chunk, but none that would be shorter than this many bytes.
CUT_BITS, LEAST_BYTES = np.uint32(3 << 14), 24
#: Bytes of repeated chunks in a row, about 18 words, from which they are cut out.
RUN_BYTES = 110
#: Texts are hashed in pieces of this many bytes.
PIECE = 1 << 20


def chunk_ends(raw: bytes) -> list[int]:
    """Where the chunks of a text end, in bytes; white space belongs to the word before it."""
    data, found = np.frombuffer(raw, np.uint8), []
    for at in range(0, len(data), PIECE):
        since = max(0, at - 15)
        piece = data[since : at + PIECE]
        rolled = GEAR[piece]
        for step in (1, 2, 4, 8):  # doubles the bytes that a hash covers, up to 16
            longer = rolled.copy()
            longer[step:] += rolled[:-step] << np.uint32(step)
            rolled = longer
        after = data[since + 1 : at + PIECE + 1]
        ends = np.flatnonzero((rolled[: len(after)] & CUT_BITS) == 0)
        # after white space, or before a character of a script that writes without it
        ends = ends[(piece[ends] == 32) | (piece[ends] == 10) | (after[ends] >= 0xE0)] + since + 1
        found.append(ends[ends > at])
    kept, last = [], 0
    for end in np.concatenate(found).tolist() if found else ():
        if end - last >= LEAST_BYTES:
            kept.append(end)
            last = end
    if len(raw) > last:
        kept.append(len(raw))
    return kept


def pairs(raw: bytes) -> list[tuple[int, int, int]]:
    """Start, end and digest of each two neighbouring chunks of a text; a lone chunk counts as a pair."""
    ends = chunk_ends(raw)
    bounds = zip([0, *ends[:-2]], ends[1:], strict=True) if len(ends) > 1 else [(0, end) for end in ends]
    return [(a, b, xxhash.xxh3_64_intdigest(raw[a:b].rstrip()) - (1 << 63)) for a, b in bounds]


def cut_out(text: str, elsewhere: set[int]) -> str:
    """The text without long runs of chunk pairs that stand in ``elsewhere`` or earlier in the text."""
    raw, first, out, kept = text.encode(), {}, [], 0
    start = end = 0  # of the present run of repeated pairs
    for k, (a, b, digest) in enumerate([*pairs(raw), (len(raw), len(raw), None)]):
        if digest is not None and (digest in elsewhere or k - first.setdefault(digest, k) > 1):  # a pair doesn't repeat itself by overlapping
            start, end = a if end <= a else start, b
            continue
        if end - start >= RUN_BYTES:
            out.append(raw[kept:start])
            kept = end
        start = end = 0
    return b"".join([*out, raw[kept:]]).decode()


def pair_digests(docs: DataFrame) -> DataFrame:
    """The distinct digests of each document's chunk pairs (digest, id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [np.unique(np.array([p[2] for p in pairs(t.as_py().encode())], np.int64)) for t in batch.column(1)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.repeat(ids, [len(f) for f in found]))], ["digest", "id"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(run, "digest long, id long")


@F.pandas_udf(StringType())
def without_repeats(texts: pd.Series, elsewhere: pd.Series) -> pd.Series:
    return pd.Series([t if t is None else cut_out(t, set(() if e is None else e)) for t, e in zip(texts, elsewhere, strict=True)], dtype=object)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``.

    A passage stays in the document with the smallest doc_id that has it, at its first
    place there.  Rows that share a doc_id count as one document.  Rows without an id are
    only freed of their own repeats; null texts stay null, and a text may end up empty.
    """
    found = stored(pair_digests(docs))
    shared = found.groupBy("digest").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper < last")
    again = found.join(shared, "digest").where("id > keeper").groupBy("id").agg(F.collect_set("digest").alias("elsewhere"))
    rows = docs.select(F.struct("*").alias("row"))
    known = rows.where("row.doc_id is not null").join(again, F.col("row.doc_id") == F.col("id"), "left").select("row", "elsewhere")
    unknown = rows.where("row.doc_id is null").select("row", F.lit(None).cast("array<long>").alias("elsewhere"))
    text = without_repeats(F.col("row.text"), F.col("elsewhere"))
    return known.unionByName(unknown).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the text that is left of it and its length before."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars_before"))
    return remove_repeats(docs).withColumn("chars_after", F.coalesce(F.char_length("text"), F.lit(0)))
