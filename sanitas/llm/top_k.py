"""Exact inner-product search by a three-phase uniform threshold.

Vectors are cut into slices of dimensions, and every slice holds a list of partial
scores for each query.  The best entries of each list, scored in full, give a
total that the k-th result cannot fall below.  A better total needs a partial
score of at least that total divided by the number of slices in some list, so all
entries above this cutoff are collected, and their totals are resolved exactly.
Vectors and queries meet in blocks; only entries above the cutoff leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import read_table, stored

SLICES = 2
#: Rows of a block of vectors and of a block of queries, on average.
BLOCK, QUERY_BLOCK = 4096, 1024


def quantized(vector: str) -> Column:
    """floor(256 * x) of each component in double precision; null if the vector or a component isn't finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, values)


def in_blocks(rows: DataFrame, block: str, width: int) -> DataFrame:
    """One row for each block and slice, with the rows' keys, cutoffs and components side by side."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    cut = F.slice("values", F.col("slice") * width + 1, F.lit(width))
    packed = rows.withColumn("slice", parts).groupBy(block, "slice").agg(F.sort_array(F.collect_list(F.struct("row", "cutoff", cut.alias("part")))).alias("rows"))
    return packed.select(block, "slice", F.col("rows.row").alias(f"{block}_rows"), F.col("rows.cutoff").alias(f"{block}_cutoffs"), F.flatten("rows.part").alias(f"{block}_values"))


def matrix(values: pa.ListScalar, rows: int) -> np.ndarray:
    return values.values.to_numpy().reshape(rows, -1)


def partial_scores(k: int, wanted: bool):
    """Entries of the partial score lists of two blocks: the k best where there is no cutoff, else all that reach it.

    With ``wanted``, the entries at given places instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                one = {name: batch.column(name)[n] for name in batch.schema.names}
                queries, rows = one["queries_rows"].values.to_numpy(), one["vectors_rows"].values.to_numpy()
                scores = matrix(one["queries_values"], len(queries)) @ matrix(one["vectors_values"], len(rows)).T
                if wanted:
                    q = np.searchsorted(queries, one["wanted"].values.field("query").to_numpy())
                    r = np.searchsorted(rows, one["wanted"].values.field("row").to_numpy())
                else:
                    own = np.where(np.isin(queries, rows), np.searchsorted(rows, queries), -1)
                    scores[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf  # a query doesn't find itself
                    cutoffs = one["queries_cutoffs"].values.to_numpy(zero_copy_only=False).astype(float)
                    least = np.partition(scores, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
                    q, r = np.nonzero((scores >= np.where(np.isnan(cutoffs), least, cutoffs)[:, None]) & (scores > -np.inf))
                yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(rows[r]), pa.array(scores[q, r].astype(np.int64))], ["query", "row", "score"])

    return run


ENTRIES = "query long, row long, score long"


def best(scores: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k rows of highest integer inner product with each query row, found exactly.

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` holds are the
    queries, and each is compared with every row but itself.  Components x count as
    floor(256 * x), exact while totals stay below 2**53; shorter vectors are padded with
    zeros.  Rows whose vector is null or has a null or non-finite component take no part.
    Repeated rows are rows of their own.  Returns query_id, rank from 1, vec_id and score.
    """
    chosen = vectors.select("vec_id", quantized("embedding").alias("values"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(chosen.where("values is not null").withColumn("row", F.monotonically_increasing_id()))
    n, n_queries, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("values"))).first()
    width, blocks, query_blocks = -(-(longest or 1) // SLICES), n // BLOCK + 1, n_queries // QUERY_BLOCK + 1
    padded = F.concat("values", F.array_repeat(F.lit(0.0), F.lit(width * SLICES) - F.size("values")))
    rows = rows.withColumn("values", padded)
    place, query_place = F.pmod(F.xxhash64("row"), F.lit(blocks)), F.pmod(F.xxhash64("row"), F.lit(query_blocks))
    data = stored(in_blocks(rows.withColumns({"vectors": place, "cutoff": F.lit(None).cast("double")}), "vectors", width))
    queries = rows.where("is_query").withColumn("queries", query_place)
    names = rows.select("row", "vec_id")

    def met(queries: DataFrame) -> DataFrame:
        """Each block of queries beside each block of vectors, slice by slice.

        The queries, which are fewer, are copied to every block of vectors, so no task gets more than single blocks.
        All copies together are large, though their stored form is small: they are shuffled, never broadcast.
        """
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        return data.join(in_blocks(queries, "queries", width).withColumn("vectors", every).hint("merge"), ["vectors", "slice"])

    def resolved(pairs: DataFrame, met_blocks: DataFrame) -> DataFrame:
        """Full scores of pairs of query and row."""
        at = pairs.select("query", "row").distinct().withColumns({"vectors": place, "queries": F.pmod(F.xxhash64("query"), F.lit(query_blocks))})
        lists = at.groupBy("vectors", "queries").agg(F.collect_list(F.struct("query", "row")).alias("wanted"))
        parts = met_blocks.join(lists, ["vectors", "queries"]).mapInArrow(partial_scores(k, True), ENTRIES)
        return parts.groupBy("query", "row").agg(F.sum("score").alias("score")).join(names, "row")

    plain = met(queries.withColumn("cutoff", F.lit(None).cast("double")))
    first = resolved(plain.mapInArrow(partial_scores(k, False), ENTRIES), plain)
    # fewer than k first totals prove nothing, and every entry is collected
    floor = best(first, k).groupBy("query").agg(F.when(F.count("*") == k, F.min("score") / SLICES).otherwise(float("-inf")).alias("cutoff"))
    bounded = queries.join(floor.withColumnRenamed("query", "row"), "row", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    found = best(resolved(met(stored(bounded)).mapInArrow(partial_scores(k, False), ENTRIES), plain), k)
    asked = names.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return found.join(asked, "query").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all vectors."""
    return search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
