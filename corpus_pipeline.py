"""Turns raw documents into token ids for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the folder
of the input tables.  Every stage's result is written and read again, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.language_id import held_out, language_samples, recognised
from sanitas.llm.mixing import mix, repeated_as_drawn
from sanitas.llm.shared import read_table, stored, tokenizer_file
from sanitas.llm.shingle_join import without_near_copies
from sanitas.llm.substring_dedup import remove_repeats
from sanitas.llm.word_bpe import encode_words


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or whose language can't be told."""
    return recognised(docs, language_samples(docs.where(~held_out())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose shingles are at least 80 % alike."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has, and drop documents of which nothing is left."""
    left = remove_repeats(docs).where(r"text rlike '\\S'")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target share asks for."""
    drawn, _ = mix(docs.select("doc_id", "text", F.array("source").alias("sources")))
    return repeated_as_drawn(docs, drawn)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, and the text that they stand for."""
    return encode_words(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("identify language", identify_language),
    ("drop near-copies", drop_near_copies),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("encode text", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the documents table to token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
