"""Byte-pair encoding of lower-cased words, and decoding back to vocabulary strings.

A word is merged with a priority queue of merge ranks over a doubly linked list
of symbols.  A merge leaves older queue entries behind; they are recognised by
the symbols that they name and skipped.  Decoding concatenates the vocabulary
strings of the ids, parted by one space, as a tokenizer file without a decoder
asks for.  Words recur, so each task remembers the ids of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import Memo, give_back, in_slices, limit_batches, read_table, sized_slices, tokenizer_file


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary strings.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file whose BPE marks word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = byte_alphabet()
        self.chunks = Memo(self.encode_chunk, 250_000)

    def merge(self, word: str) -> list[int]:
        """Ids of one word: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        rank_of = self.ranks.get
        queue = [(rank, i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):  # the new symbol has up to two new neighbours
                if k >= 0 and after[k] >= 0 and (rank := rank_of(pair := (symbols[k], symbols[after[k]]))) is not None:
                    heapq.heappush(queue, (rank, k, *pair))
        return [self.vocab[s] for s in symbols if s]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a piece of normalised text without white space, as little-endian 32-bit integers."""
        return b"".join(i.to_bytes(4, "little") for word in self.word.findall(chunk) for i in self.merge(word))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if "<" in text and len(parts := self.cut.split(text)) > 1:
            return b"".join(self.special[p].to_bytes(4, "little") if k % 2 else self.encode(p) for k, p in enumerate(parts))
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no separate form at the end of a word
        return b"".join(map(self.chunks.__getitem__, spaced(text.lower())))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


#: str.split() also parts words at these four, which are no white space in Unicode.
SEPARATORS = re.compile("[\x1c-\x1f]")
UNICODE_SPACE = regex.compile(r"\s+")


def spaced(text: str) -> list[str]:
    return UNICODE_SPACE.split(text) if SEPARATORS.search(text) else text.split()


def encode_words(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text and the text decoded from them.

    Returns the id column, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded``, one row per input row.  A null or empty text gives no ids and
    an empty string; other columns are not read.
    """

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(path)  # loads in a fraction of a second, and isn't held on to by this worker's next steps
        for batch in sized_slices(in_slices(batches)):
            ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
            decoded = [bpe.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    limit_batches(docs.sparkSession)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    coded = encode_words(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
