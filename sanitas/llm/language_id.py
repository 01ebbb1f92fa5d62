"""Language identification by compression.

Each language has a dictionary of sample text.  A document belongs to the
language whose dictionary lets zstandard store it in the fewest bytes.  Where the
best two sizes nearly agree, the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import give_back, in_slices, limit_batches, read_table

UNKNOWN = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")
#: The sample that a dictionary is made of: texts a language, bytes of each, bytes in all.
SAMPLE_TEXTS, TEXT_BYTES, DICTIONARY_BYTES = 64, 2_000, 112_000
#: Bytes compressed at a time, so that long documents lean on the dictionary and not on themselves.
BLOCK = 1024
LEVEL = 6
#: Relative gap between the best two sizes below which a document is rejected.
MARGIN = 0.002


def letters(text: str | None) -> bytes:
    """Lower-case words parted by single spaces; empty if the text has no letter."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip().encode()


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of sample text for each language of ``labelled`` (doc_id, text, lang).

    Takes the 64 texts a language whose hashed ids come first, 2,000 bytes of each:
    what reaches the driver is bounded by the number of languages, not of documents.
    Rows without text or language are left out.
    """
    rows = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
    chosen = rows.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS)
    # 64 ids a language go to the texts, and not the texts to the ids
    texts = rows.select("doc_id", "lang", F.substring("text", 1, TEXT_BYTES).alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])
    found: dict[str, list[bytes]] = {}
    for row in texts.orderBy("lang", "place", "text").collect():
        found.setdefault(row.lang, []).append(letters(row.text)[:TEXT_BYTES])
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in found.items()}


class Classifier:
    """Judges texts by the dictionaries that ``samples`` holds for each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.packers = []
        for lang, sample in sorted(samples.items()):
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.packers.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)))

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The language of a text, the relative gap between the best two sizes, and whether it is wide enough.

        A text that is null or has no letter is ``und`` with score 0 and not accepted.
        With a single language, every text with letters has score 1.
        """
        raw = letters(text)
        if not raw or not self.packers:
            return UNKNOWN, 0.0, False
        blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]
        sizes = sorted((sum(len(packer.compress(b)) for b in blocks), lang) for lang, packer in self.packers)
        margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin, margin >= MARGIN


def predict_language(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, ``lang_pred``, ``score`` and ``accepted``, as Classifier.judge has them.

    There is one row for each input row, repeated or not; other columns are not read."""

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in in_slices(batches):
            langs, scores, accepted = zip(*map(classifier.judge, batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def recognised(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, repeated ones too, with all columns, whose language is accepted.

    Rows whose text is null, empty or without a letter are dropped."""

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in in_slices(batches):
            yield batch.filter(pa.array([classifier.judge(t)[2] for t in batch.column(text_col).to_pylist()], pa.bool_()))

    limit_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """A quarter of the documents, by checksum of the id, that no dictionary is made from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = predict_language(docs, language_samples(docs.where(~held_out())))
    return predicted.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
