"""Token totals by source, language and tokenizer version, kept up by signed changes.

A batch of inserts, deletes and revised counts is summed to one delta a key and
appended, then committed by a row that names it.  Totals are sums over the deltas
of committed batches, so a batch that is sent again, or that broke off before its
commit, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import in_slices
from .token_shards import loaded

KEY = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, n_docs long, n_tokens long, attempt string"
COMMITS = "batch string, attempt string"


def count_tokens(docs: DataFrame, path: str, version: str) -> DataFrame:
    """Tokens of every whole text: doc_id, source, lang, tokenizer (the given version), n_tokens; null texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(path)
        for batch in in_slices(batches):
            counts = [len(encoder.encode(t or "")) // 2 for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())], ["doc_id", *KEY, "n_tokens"])

    rows = docs.select("doc_id", "source", "lang", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, lang string, tokenizer string, n_tokens long")


class TokenRollup:
    """Totals in a folder that driver and executors share; a new folder starts at nothing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.deltas, self.commits = spark, f"{folder.rstrip('/')}/deltas", f"{folder.rstrip('/')}/commits"
        for path, schema in ((self.deltas, DELTAS), (self.commits, COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def committed(self) -> DataFrame:
        """One attempt for each committed batch: attempts at a batch hold the same changes."""
        return self.spark.read.schema(COMMITS).parquet(self.commits).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch unless it is committed already; returns whether it was new.

        ``changes`` has source, lang, tokenizer, ``change``, ``n_tokens`` and ``before``:
        an ``insert`` adds a document with n_tokens, a ``delete`` takes one away, and a
        ``revise`` puts n_tokens in the place of ``before``.  Null counts are 0, and other
        changes are an error.
        """
        if not self.committed().where(F.col("batch") == batch).isEmpty():
            return False
        known = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
        sign = F.coalesce(known, F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
        tokens = F.coalesce("n_tokens", F.lit(0))
        signed = changes.select(*KEY, sign.alias("sign"), F.when(F.col("change") == "revise", tokens - F.coalesce("before", F.lit(0))).otherwise(sign * tokens).alias("tokens"))
        attempt = uuid.uuid4().hex
        delta = signed.groupBy(*KEY).agg(F.sum("sign").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        delta.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(self.deltas)
        self.spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer version that has any."""
        rows = self.spark.read.schema(DELTAS).parquet(self.deltas).join(self.committed(), "attempt", "left_semi")
        sums = rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs <> 0 or n_tokens <> 0")
