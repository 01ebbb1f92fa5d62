"""Alignment of the tokens of two tokenizers over the same texts.

Every token covers some bytes of its text.  An as-of merge finds, for the start of each
token, the token of the other side that covers it; both directions together give
all pairs that overlap.  Where a pair also ends together, both token sequences can be
cut, which parts a document into the smallest groups that stand for the same bytes.

Words recur, so a task remembers their tokens and encodes a word once.  No token of
either side goes on from a character into the space after it, so pieces that start
with a space can be encoded apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from re import compile as pattern

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .shared import read_table, shared_folder, sized_slices, tokenizer_file
from .word_bpe import byte_alphabet

#: Pieces that a task remembers.
MOST_PIECES = 300_000
#: Places where a piece starts, and texts in which not every space is such a place.
PIECE_START, RUNS = pattern(r"(?<=\S)(?= )"), pattern(r"\s ")
INTO_SPACE = pattern(r"\S ")


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Ragged:
    """Lists of token ids, and of their sizes in bytes, that are looked up many at a time."""

    def __init__(self) -> None:
        self.ids, self.sizes, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def extend(self, lists: list[list[int]], width: np.ndarray) -> None:
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, width[ids]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, lists), np.int64))])

    def take(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and sizes of these lists end to end, and the length of each list."""
        counts = np.diff(self.starts)[codes]
        at = spread(self.starts[codes], counts)
        return self.ids[at], self.sizes[at], counts


class PairEncoder:
    """Encodes texts, with a space before them, by a byte-level and by a piece tokenizer."""

    def __init__(self, byte_path: str, piece_path: str):
        self.bytewise, self.piecewise = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.bytewise.no_truncation()
        self.bytewise.no_padding()
        self.bytewise.encode_special_tokens = True
        self.letters = dict(enumerate(byte_alphabet()))
        back = {c: b for b, c in self.letters.items()}
        vocab = self.bytewise.get_vocab()
        self.byte_strings = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.byte_strings[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        model = self.piecewise
        self.piece_strings = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
        if any(INTO_SPACE.search(s.decode(errors="ignore")) for s in chain(self.byte_strings, self.piece_strings)):
            raise ValueError("a token goes on into the space after a word, so words can't be encoded apart")
        self.space = model.piece_to_id("▁")
        self.widths = [np.array([len(s) for s in strings]) for strings in (self.byte_strings, self.piece_strings)]
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.sides, self.whole = (Ragged(), Ragged()), np.zeros(0, bool)

    def by_bytes(self, piece: str) -> list[int]:
        if piece.isalpha():  # the rules for parting text leave a word whole
            return [t.id for t in self.bytewise.model.tokenize((" " + piece).encode().decode("latin-1").translate(self.letters))]
        return self.bytewise.encode(" " + piece, add_special_tokens=False).ids

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that follow a space."""
        new = [p for p in pieces if p not in self.codes]
        a = list(map(self.by_bytes, new))
        b = [ids or [self.space] for ids in self.piecewise.encode(new, num_threads=1)] if new else []
        texts = [(" " + p).encode() for p in new]
        same = [b"".join(map(self.byte_strings.__getitem__, x)) == t == b"".join(map(self.piece_strings.__getitem__, y)) for x, y, t in zip(a, b, texts, strict=True)]
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new)), strict=True))
        self.whole = np.concatenate([self.whole, np.array(same, bool)])
        for side, lists, width in zip(self.sides, (a, b), self.widths, strict=True):
            side.extend(lists, width)

    def encode(self, texts: list[str | None]) -> tuple[list[pd.DataFrame], np.ndarray]:
        """The tokens of both sides (doc, id, start, end) and which texts have any.

        Places are bytes within the text and the space before it.  A text that is null or empty,
        or that the tokens of a side don't spell out byte by byte, has none.
        """
        if len(self.codes) > MOST_PIECES:
            self.forget()
        pieces = [[] if not t else [p[1:] for p in PIECE_START.split(" " + t)] if t[0] == " " or RUNS.search(t) else t.split(" ") for t in texts]
        self.learn(set(chain.from_iterable(pieces)))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(pieces)), np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
        good = np.bincount(doc, minlength=len(texts)) > 0
        good[doc[~self.whole[codes]]] = False
        codes, doc = codes[good[doc]], doc[good[doc]]
        frames = []
        for side in self.sides:
            ids, sizes, counts = side.take(codes)
            of, ends = np.repeat(doc, counts), np.cumsum(sizes)
            starts = ends - sizes
            tokens = np.bincount(of, minlength=len(texts))
            base = starts[(np.cumsum(tokens) - tokens)[of]]
            frames.append(pd.DataFrame({"doc": of, "id": ids, "start": starts - base, "end": ends - base}))
        return frames, good


@lru_cache(maxsize=1)
def loaded(byte_path: str, piece_path: str) -> PairEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PairEncoder(byte_path, piece_path)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens (row numbers ``a`` and ``b``) of one document that share bytes.

    Both frames have doc, start and end, in order, and cover each of their documents from byte 0 on.
    Documents are keyed by the upper half of the merge key, so a token never meets another document's.
    """
    left, right = (pd.DataFrame({"at": (f["doc"].to_numpy() << 32) + f["start"].to_numpy(), name: np.arange(len(f))}) for f, name in ((a, "a"), (b, "b")))
    forth = pd.merge_asof(left, right, on="at")
    back = pd.merge_asof(right, left, on="at", allow_exact_matches=False)  # equal starts are found already
    back = back[back["a"].notna()]
    back = back[a["end"].to_numpy()[back["a"].to_numpy(np.int64)] > b["start"].to_numpy()[back["b"].to_numpy()]]
    back = back[a["doc"].to_numpy()[back["a"].to_numpy(np.int64)] == b["doc"].to_numpy()[back["b"].to_numpy()]]
    return pd.DataFrame({c: np.concatenate([forth[c].to_numpy(np.int64), back[c].to_numpy(np.int64)]) for c in ("a", "b")})


@lru_cache(maxsize=2)
def digits(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers of so many bits as rows of bytes, with room for a mark after them, and how many they are."""
    width = len(str(1 << bits))
    text = np.arange(1 << bits).astype(f"S{width}")
    rows = np.zeros((len(text), width + 1), np.uint8)
    rows[:, :width] = text.view(np.uint8).reshape(-1, width)
    return rows, np.count_nonzero(rows, axis=1)


def group_texts(a: pd.DataFrame, b: pd.DataFrame, cut_a: np.ndarray, cut_b: np.ndarray, n_docs: int) -> pa.Array:
    """For each document its groups, ``a1,a2|b1;a3|b2,b3``; the cuts tell which tokens end a group."""
    rows, length = digits(int(max(a["id"].max(), b["id"].max())).bit_length() if len(a) else 1)
    last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(b)) + (last_a + 1)[group_b]
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    ids[place_a], ids[place_b] = a["id"], b["id"]
    marks[place_a], marks[place_b] = np.where(cut_a, ord("|"), ord(",")), np.where(cut_b, ord(";"), ord(","))
    tokens = np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs)
    marks[np.cumsum(tokens)[tokens > 0] - 1] = 0  # nothing after the last group
    text = rows[ids]
    text[np.arange(len(ids)), length[ids]] = marks
    sizes = np.concatenate([[0], np.cumsum(length[ids] + (marks > 0))])
    bounds = sizes[np.concatenate([[0], np.cumsum(tokens)])]
    return pa.Array.from_buffers(pa.large_string(), n_docs, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text[text > 0])]).cast(pa.string())


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Runs of values, as many as the counts say, as little-endian unsigned 32-bit integers."""
    bounds = 4 * np.concatenate([[0], np.cumsum(counts)])
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(values.astype("<u4"))]).cast(pa.binary())


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of two tokenizers for each text, and how they stand to each other.

    ``byte_path`` names a byte-level tokenizer file (side a), ``piece_path`` a sentencepiece model
    (side b).  Both encode the text after a space, special tokens' strings as plain text.  Returns
    the id, ``n_a`` and ``n_b`` (tokens), ``n_overlaps`` (pairs of tokens that share bytes),
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``) and ``links_a`` and ``links_b``: the ids of the pairs that
    end together, as little-endian unsigned 32-bit integers.  There is one row for each input
    row; null and empty texts, and those that a tokenizer changes, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(byte_path, piece_path)
        for batch in sized_slices(batches, most=1 << 20):
            (a, b), _ = encoder.encode(batch.column(1).to_pylist())
            n, pairs = batch.num_rows, overlaps(a, b)
            together = a["end"].to_numpy()[pairs["a"]] == b["end"].to_numpy()[pairs["b"]]
            cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
            cut_a[pairs["a"][together]], cut_b[pairs["b"][together]] = True, True
            links = np.bincount(a["doc"][cut_a], minlength=n)
            counts = [np.bincount(x, minlength=n) for x in (a["doc"], b["doc"], a["doc"].to_numpy()[pairs["a"]])]
            columns = [*map(pa.array, (*counts, links)), group_texts(a, b, cut_a, cut_b, n), binaries(a["id"].to_numpy()[cut_a], links), binaries(b["id"].to_numpy()[cut_b], links)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_a", "n_b", "n_overlaps", "n_groups", "groups", "links_a", "links_b"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_overlaps long, n_groups long, groups string, links_a binary, links_b binary").withColumnRenamed("id", id_col)


def pair_codes(batch: pa.RecordBatch, first: int) -> np.ndarray:
    """The linked pairs of a batch, a's id in the upper half of each number."""
    a, b = (np.frombuffer(b"".join(batch.column(first + k).to_pylist()), "<u4").astype(np.int64) for k in (0, 1))
    return (a << 32) | b


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents join each pair of token ids: a, b, n.

    One token of such a pair ends in the other, so the pairs are at most as many as there are
    tokens that end in a token of the other side: the vocabularies bound them, not the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(pair_codes(batch, 0), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])

    return aligned.select("links_a", "links_b").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of the links.

    ``n_best`` counts the links whose pair is the most frequent one of its b token, ties included;
    ``count_sum`` adds up the pairs' counts.  The counts, which the vocabularies bound, go to every task.
    """
    known = counts.toPandas().astype("int64").sort_values(["a", "b"])
    codes, n = (known["a"].to_numpy() << 32) | known["b"].to_numpy(), known["n"].to_numpy()
    best = (n == known.groupby("b")["n"].transform("max").to_numpy()).astype(np.int64)
    kept = [c for c in aligned.columns if c not in ("links_a", "links_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(codes, pair_codes(batch, 0))
            bounds = np.cumsum([0, *(len(x) // 4 for x in batch.column(0).to_pylist())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[bounds]) for values in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    schema = aligned.select(kept).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.select("links_a", "links_b", *kept).mapInArrow(run, schema)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token groups and links of every document between the byte-level and the piece tokenizer."""
    docs = read_table(spark, sf_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    folder = shared_folder(spark)
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder).withColumn("n_links", F.col("n_groups"))
    return rate_links(aligned, link_counts(aligned))
