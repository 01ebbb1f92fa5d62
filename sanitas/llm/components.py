"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the same ids as each batch's edges: from every id to the smallest it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int, parent=parent) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        ids = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(map(root, ids), pa.int64())], ["a", "b"])


def settled(edges: DataFrame) -> bool:
    """Whether every id has one edge, to an id that has none."""
    if edges.groupBy("a").count().where("count > 1").isEmpty():
        return edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()
    return False


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each id in ``edges`` (a, b), the smallest id that links lead to: id, root.

    Ids that are the smallest of their component may be missing from the result.  Every
    step moves edges to smaller ids; the number of steps grows with the logarithm of the
    longest chain.  An id with very many edges costs no task more than its share.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").mapInArrow(forest, "a long, b long"))
    while not settled(edges):
        # larger neighbours of each id move to its smallest neighbour
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        # then each id and its smaller neighbours do
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(small.union(least).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))

