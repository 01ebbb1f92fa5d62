"""Token ids in compressed shard files that answer queries without being unpacked.

A shard keeps its tokens as a wavelet matrix: ids are numbered by falling
frequency, and each bit of that number becomes one plane, the rows of the next
plane being those with bit 0 followed by those with bit 1.  Planes are cut into
blocks that are compressed one by one, beside a running count of ones.  With
these, rank and select give single tokens, counts and positions by touching a
few blocks of each plane.  A shard is one value of a one-row Parquet file, so
Spark commits it like any other output and any store that Spark writes to will do.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .shared import Memo, in_slices, read_table, shared_folder, tokenizer_file
from .word_bpe import byte_alphabet

#: Bits of a plane that are compressed together.
BLOCK = 1 << 18
#: Tokens after which a shard is closed; one document is never split.
SHARD_TOKENS = 2_000_000
#: Marks that follow words; a byte-level tokenizer parts them from letters.
MARKS = ".,;:!?\n"
#: White space besides spaces and line ends.
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def packed(ones: np.ndarray) -> pa.BooleanArray:
    return pa.Array.from_buffers(pa.bool_(), len(ones), [None, pa.py_buffer(np.packbits(ones, bitorder="little"))])


def wavelet_shard(tokens: np.ndarray) -> bytes:
    """The shard file of an array of unsigned 16-bit token ids."""
    counts = np.bincount(tokens, minlength=1)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint16)
    number = np.zeros(len(counts), np.uint16)
    number[symbols] = np.arange(len(symbols))
    rows = number[tokens]
    planes, blocks, at = [], [], 0
    for bit in reversed(range(max(0, len(symbols) - 1).bit_length())):
        ones = packed(rows & (1 << bit) != 0)
        raw = memoryview(ones.buffers()[1])
        plane = {"zeros": len(rows) - (ones.true_count if len(rows) else 0), "ones": [0], "at": []}
        for k in range(0, len(rows), BLOCK):
            blocks.append(zstandard.compress(raw[k // 8 : (k + BLOCK) // 8], 1))
            plane["at"].append((at, len(blocks[-1])))
            plane["ones"].append(plane["ones"][-1] + ones.slice(k, BLOCK).true_count)
            at += len(blocks[-1])
        planes.append(plane)
        rows = pa.array(rows)
        rows = np.concatenate([rows.filter(pc.invert(ones)).to_numpy(), rows.filter(ones).to_numpy()])
    head = zstandard.compress(json.dumps({"n": len(tokens), "symbols": symbols.tolist(), "planes": planes}).encode())
    return struct.pack("<I", len(head)) + head + b"".join(blocks)


class WaveletShard:
    """Reads a shard file: tokens, counts and positions."""

    def __init__(self, data: bytes):
        size = struct.unpack_from("<I", data)[0]
        head = json.loads(zstandard.decompress(data[4 : 4 + size]))
        self.data, self.body = memoryview(data), 4 + size
        self.n, self.planes, self.symbols = head["n"], head["planes"], np.array(head["symbols"], np.uint16)
        self.block = lru_cache(maxsize=64)(self.unpacked)

    def __len__(self) -> int:
        return self.n

    def unpacked(self, plane: int, k: int) -> np.ndarray:
        at, size = self.planes[plane]["at"][k]
        raw = zstandard.decompress(self.data[self.body + at : self.body + at + size])
        return np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little", count=min(BLOCK, self.n - k * BLOCK))

    def rank(self, plane: int, i: int) -> int:
        """Ones before row i of a plane."""
        k, rest = divmod(i, BLOCK)
        return self.planes[plane]["ones"][k] + (int(np.count_nonzero(self.block(plane, k)[:rest])) if rest else 0)

    def select(self, plane: int, bit: int, j: int) -> int:
        """Row of the j-th one, or zero, of a plane."""
        before = np.array(self.planes[plane]["ones"])
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.n) - before
        k = int(np.searchsorted(before, j, side="right")) - 1
        return k * BLOCK + int(np.flatnonzero(self.block(plane, k) == bit)[j - before[k]])

    def token(self, i: int) -> int:
        number = 0
        for p, plane in enumerate(self.planes):
            bit, ones = int(self.block(p, i // BLOCK)[i % BLOCK]), self.rank(p, i)
            number, i = 2 * number + bit, plane["zeros"] + ones if bit else i - ones
        return int(self.symbols[number])

    def narrowed(self, token: int, start: int, end: int) -> tuple[int, int, int]:
        """The rows below the last plane that hold a token's occurrences in [start, end), and its number."""
        found = np.flatnonzero(self.symbols == token)
        if not len(found):
            return 0, 0, 0
        number = int(found[0])
        for p, plane in enumerate(self.planes):
            a, b = self.rank(p, start), self.rank(p, end)
            start, end = (plane["zeros"] + a, plane["zeros"] + b) if number >> (len(self.planes) - 1 - p) & 1 else (start - a, end - b)
        return start, end, number

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token among the tokens from start to before end."""
        first, last, _ = self.narrowed(token, start, self.n if end is None else end)
        return last - first

    def positions(self, token: int) -> Iterator[int]:
        """Places of a token, in rising order."""
        first, last, number = self.narrowed(token, 0, self.n)
        for i in range(first, last):
            for p in reversed(range(len(self.planes))):
                bit = number >> (len(self.planes) - 1 - p) & 1
                i = self.select(p, bit, i - bit * self.planes[p]["zeros"])
            yield i

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        rows = np.zeros(self.n, np.uint16)
        for p in reversed(range(len(self.planes))):
            ones = np.concatenate([self.unpacked(p, k) for k in range(len(self.planes[p]["at"]))]).view(bool)
            zeros, back = self.planes[p]["zeros"], np.empty_like(rows)
            back[np.flatnonzero(~ones)] = rows[:zeros]  # faster than masks where bits change often
            back[np.flatnonzero(ones)] = rows[zeros:] | np.uint16(1 << (len(self.planes) - 1 - p))
            rows = back
        return self.symbols[rows]


class ChunkEncoder:
    """A byte-level tokenizer that remembers the ids of the pieces between single spaces.

    No token of such a tokenizer spans the start of a run of white space, so pieces
    can be encoded apart.  Texts with other white space runs or special tokens are
    given to the tokenizer whole.  Single line ends part pieces too, so that words next
    to them are remembered one by one.  A piece that is a word goes straight to the
    tokenizer's model, as the rules for parting text leave it whole; marks after a word
    are encoded apart from it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Strings of texts that can't be parted at every space: runs of white space, other white space, special tokens.
        self.whole = ["  ", "\n ", *OTHER_SPACES, *special]
        self.letters = dict(enumerate(byte_alphabet()))
        self.later = Memo(lambda piece: self.piece(piece, " "), 900_000)
        self.first = Memo(lambda piece: self.piece(piece, ""), 100_000)
        self.marks = Memo(self.direct)
        self.line_end = self.direct("\n")

    def direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def piece(self, piece: str, before: str) -> bytes:
        """Ids of a piece that follows a space, which is then ``before``, or starts a line."""
        word = piece.rstrip(MARKS)
        if not word.isalpha():
            return self.direct(before + piece)
        if len(piece) > len(word):
            return (self.later if before else self.first)[word] + self.marks[piece[len(word) :]]
        tokens = self.model.tokenize((before + word).encode().decode("latin-1").translate(self.letters))
        return b"".join([t.id.to_bytes(2, "little") for t in tokens])

    def line(self, line: str) -> bytes:
        first, *rest = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 16-bit integers."""
        if any(s in text for s in self.whole):  # much faster than one pattern for all
            return self.direct(text)
        if "\n\n" in text or " \n" in text:  # runs of white space stay in one piece
            return self.line(text)
        return self.line_end.join(map(self.line, text.split("\n")))


@lru_cache(maxsize=1)
def loaded(path: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return ChunkEncoder(path)


SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, sizes array<long>, data binary"


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of all texts, in ascending doc_id order, as shard files in a new folder.

    Each document's ids are followed by ``end_id``.  A null text counts as empty,
    null doc_ids come first, and rows that share a doc_id are ordered by text.
    Shards are ordered by ``part`` and ``shard``; ids must fit in 16 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = loaded(tokenizer), TaskContext.get().partitionId()
        end, shard, held, ids, parts = np.array([end_id], "<u2").tobytes(), 0, 0, [], []

        def closed() -> pa.RecordBatch:
            row = [part, shard, held // 2, ids, [len(p) // 2 for p in parts], wavelet_shard(np.frombuffer(b"".join(parts), "<u2"))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], ["part", "shard", "n_tokens", "doc_ids", "sizes", "data"])

        for batch in in_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                parts.append(encoder.encode(text or "") + end)
                held += len(parts[-1])
                if held >= 2 * shard_tokens:
                    yield closed()
                    shard, held, ids, parts = shard + 1, 0, [], []
        if ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SHARDS).write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of shards: doc_id, start (ids before it), n_tokens and ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                base, doc_ids, sizes, data = (column[row] for column in batch.columns)
                ids = WaveletShard(data.as_py()).tokens().astype("<u4")
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(base.as_py() + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARDS).parquet(folder)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # over one short row a file
    base = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    placed = shards.join(base, ["part", "shard"]).select("base", "doc_ids", "sizes", "data")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as shard files and return what the files say of each document."""
    folder = shared_folder(spark)
    write_token_shards(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_shards(spark, folder)
