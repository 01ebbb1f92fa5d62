"""Near-duplicate vectors through a neighbour graph that refines itself.

Random hyperplanes put vectors into blocks, whose best pairs start the graph.  In
each round, every vector's neighbours are compared with one another, as neighbours of
neighbours are likely to be near, and keep the best they meet.  A sample of vectors
outside large groups, compared with all, tells what share of its links a vector has on
average; below the wanted recall, more rounds follow.  The sample grows until it has enough
links to tell.  If the rounds don't reach the recall, or links are so rare that such a sample
would take in half of all vectors, all groups are compared exactly.  Lists that hold nothing but links are too short for all of them.
Their vectors are therefore compared with those of other groups wherever the groups lie
close enough for a link, and links are counted over the whole group, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import smallest_reachable
from .shared import in_slices, read_table, stored

#: Neighbours that a vector keeps, and new ones that it is offered at each meeting.
NEIGHBOURS, OFFERS = 8, 3
#: Orders by hyperplanes, and vectors of a block.
TABLES, BLOCK = 4, 512
#: Blocks whose places are compared at once.
TILE = 4096
#: Vectors compared with all others at once to measure recall, and how many must turn out to have links.
AUDITED, TELLING = 4096, 100
#: The recall wanted, and the rounds after which groups are compared exactly instead.
RECALL, ROUNDS = 0.99, 6
PAIRS = "a long, b long, cosine double"


def stacked(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best partners of each member within its group of (node, vector)."""
    for batch in batches:
        found = []
        for group in batch.column(0):
            nodes, vectors = group.values.field("node").to_numpy(), stacked(group.values.field("vector"))
            cosines = vectors @ vectors.T
            cosines[nodes[:, None] == nodes] = -2
            n = min(OFFERS, len(nodes) - 1)
            if n > 0:
                best = np.argpartition(cosines, -n, axis=1)[:, -n:]
                found.append((np.repeat(nodes, n), nodes[best.ravel()], np.take_along_axis(cosines, best, axis=1).ravel()))
        if found:
            a, b, cosine = map(np.concatenate, zip(*found, strict=True))
            real = cosine > -2
            yield pa.RecordBatch.from_arrays([pa.array(a[real]), pa.array(b[real]), pa.array(cosine[real].astype(float))], ["a", "b", "cosine"])


def met(members: DataFrame, *by: str) -> DataFrame:
    return members.groupBy(*by).agg(F.collect_list(F.struct("node", "vector")).alias("members")).select("members").mapInArrow(meetings, PAIRS)


def nearest(pairs: DataFrame, key: str = "a", k: int = NEIGHBOURS) -> DataFrame:
    """The best pairs of each vector."""
    order = Window.partitionBy(key).orderBy(F.desc("cosine"), "a", "b")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def first_graph(nodes: DataFrame, n: int, width: int) -> DataFrame:
    planes = np.random.default_rng(0).standard_normal((TABLES, max(1, (n // BLOCK).bit_length()), width)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = stacked(batch.column(1))
            for table, normals in enumerate(planes):
                side = (vectors @ normals.T > 0) @ (1 << np.arange(len(normals)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side * TABLES + table)], ["node", "vector", "bucket"])

    dealt = nodes.mapInArrow(run, "node long, vector array<float>, bucket long")
    sizes = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = dealt.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("node", "bucket"), "parts"))
    return nearest(met(dealt, "bucket", "part").distinct())


def refined(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """The graph after each vector's neighbours, and those that it is a neighbour of, have met."""
    forward = graph.select(F.col("a").alias("host"), F.col("b").alias("node"))
    backward = nearest(graph, "b").select(F.col("b").alias("host"), F.col("a").alias("node"))
    own = nodes.select(F.col("node").alias("host"), "node")
    guests = forward.union(backward).union(own).distinct().join(nodes, "node")
    return nearest(graph.union(met(guests, "host")).groupBy("a", "b").agg(F.max("cosine").alias("cosine")))


def cosine(a: str, b: str) -> Column:
    """Inner product of two unit vectors in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def recall(members: DataFrame, least: float) -> float | None:
    """The share of its links that a vector's group holds, on average over a sample of members (root, node, unit).

    Every vector with links counts the same, and members of groups larger than a block are
    left out, so that large groups don't hide what small ones miss.  More vectors are drawn
    until enough have links.  The result is None if, at the rate found, that would take half of all.
    """
    large = members.groupBy("root").count().where(F.col("count") > BLOCK)
    small = members.join(F.broadcast(large), "root", "left_anti")
    rest, n = small.select("node", "root", "unit", F.xxhash64("node").alias("place")), members.count()
    audited, telling, shares = 0, 0, 0.0
    while telling < TELLING:
        if audited * TELLING > max(telling, 1) * n / 2 and audited:
            return None
        sample = rest.orderBy("place").limit(AUDITED).toArrow().combine_chunks()
        if len(sample):
            share, more = audit(sample, members, least)
            audited, telling, shares = audited + len(sample), telling + more, shares + share
            rest = rest.where(F.col("place") > sample["place"][-1].as_py())
        if len(sample) < AUDITED:  # these were all
            break
    return shares / telling if telling else 1.0


def audit(sample: pa.Table, members: DataFrame, least: float) -> tuple[float, int]:
    """Over the vectors of ``sample`` that have links: the sum of the shares that their groups hold, and their number."""
    keys, own, vectors = sample["node"].to_numpy(), sample["root"].to_numpy(), stacked(sample["unit"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, held = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for batch in in_slices(batches):
            nodes, roots = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            q, r = np.nonzero(vectors @ stacked(batch.column(2)).T >= least)
            other = keys[q] != nodes[r]
            links += np.bincount(q[other], minlength=len(keys))
            held += np.bincount(q[other & (own[q] == roots[r])], minlength=len(keys))
        some = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (keys, links, held)], ["node", "links", "held"])

    found = members.select("node", "root", "unit").mapInArrow(run, "node long, links long, held long")
    return tuple(found.groupBy("node").agg((F.sum("held") / F.sum("links")).alias("share")).agg(F.coalesce(F.sum("share"), F.lit(0.0)), F.count("*")).first())


def in_blocks(members: DataFrame) -> DataFrame:
    """The members (root, node, copies, unit) of each group in blocks: root, part, parts, rows."""
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = members.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    return placed.groupBy("root", "part", "parts").agg(F.collect_list(F.struct("node", "copies", "unit")).alias("rows"))


def balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The middle of each block (block, root, rows), and the widest angle between it and a member."""
    for batch in batches:
        middles, radii = [], []
        for rows in batch.column(2):
            units = stacked(rows.values.field("unit"))
            middle = units.sum(axis=0)
            length = np.linalg.norm(middle)
            middles.append(middle / length if length else units[0])
            radii.append(np.arccos(np.clip(units @ middles[-1], -1, 1)).max())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(middles, pa.list_(pa.float64())), pa.array(radii, pa.float64())], ["block", "root", "middle", "radius"])


def close_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """The pairs of blocks (a, b) of different groups that lie close enough for a link."""
    slack = acos(least) + 1e-6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch.column(0), batch.column(1), strict=True):
                theirs = theirs.values
                middles, radii, roots, names = stacked(theirs.field("middle")), *(theirs.field(c).to_numpy() for c in ("radius", "root", "block"))
                for k in range(0, len(mine.values), BLOCK):
                    some = mine.values.slice(k, BLOCK)
                    reach = some.field("radius").to_numpy() + slack
                    cosines = stacked(some.field("middle")) @ middles.T
                    i, j = np.nonzero(cosines >= np.cos(np.minimum(reach + radii.max(), np.pi))[:, None] - 1e-12)
                    near = (some.field("root").to_numpy()[i] != roots[j]) & (np.arccos(np.clip(cosines[i, j], -1, 1)) <= reach[i] + radii[j])
                    yield pa.RecordBatch.from_arrays([pa.array(some.field("block").to_numpy()[i[near]]), pa.array(names[j[near]])], ["a", "b"])

    found = stored(blocks.select("block", "root", "rows").mapInArrow(balls, "block long, root long, middle array<double>, radius double"))
    n = found.count() // TILE + 1
    tiles = stored(found.groupBy(F.pmod(F.xxhash64("block"), F.lit(n)).alias("tile")).agg(F.collect_list(F.struct("block", "root", "middle", "radius")).alias("balls")))
    asked = tiles.select(F.col("balls").alias("mine"), F.explode(F.sequence("tile", F.lit(n - 1).cast("long"))).alias("tile"))
    pairs = asked.join(tiles.withColumnRenamed("balls", "theirs"), "tile").select("mine", "theirs").mapInArrow(run, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def bridges(members: DataFrame, least: float) -> DataFrame:
    """All pairs of groups (a, b) with a link between their members (root, node, copies, unit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [bool((stacked(x.values.field("unit")) @ stacked(y.values.field("unit")).T >= least).any()) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    blocks = stored(in_blocks(members).withColumn("block", F.monotonically_increasing_id()))
    pairs = close_blocks(blocks, least)
    for c in "ab":
        pairs = pairs.join(blocks.select(F.col("block").alias(c), F.col("root").alias(f"root_{c}"), F.col("rows").alias(f"rows_{c}")), c)
    return pairs.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"), "rows_a", "rows_b").mapInArrow(run, "a long, b long")


def grouped(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The vectors with their group's smallest node, which ``links`` (a, b) lead to at once."""
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def link_counts(members: DataFrame, least: float) -> DataFrame:
    """How many vectors each member (root, node, copies, unit) of a group links with: node, n.

    Groups are cut into blocks, and every two blocks of a group meet in a row of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch.column(0), batch.column(1), strict=True):
                mine, theirs = mine.values, theirs.values
                linked = stacked(mine.field("unit")) @ stacked(theirs.field("unit")).T >= least
                linked |= mine.field("node").to_numpy()[:, None] == theirs.field("node").to_numpy()
                yield pa.RecordBatch.from_arrays([mine.field("node"), pa.array(linked @ theirs.field("copies").to_numpy())], ["node", "n"])

    blocks = stored(in_blocks(members))
    asked = blocks.select("root", F.col("rows").alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = asked.join(blocks.select("root", "part", F.col("rows").alias("theirs")), ["root", "part"])
    return pairs.select("mine", "theirs").mapInArrow(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``, and the groups they connect.

    ``vectors`` has vec_id and embedding.  Returns one row per row: vec_id, n_links (other
    rows linked directly), component_id (the smallest vec_id that links lead to) and kept
    (whether that is its own).  Vectors that are null, zero, or have a null or non-finite
    component link with nothing, nor do vectors of different lengths with each other's.
    Equal vectors are one node of the graph.  A null vec_id never names a group of others.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    top = F.array_max(F.transform("values", F.abs))  # dividing by it first keeps squares finite
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    good = F.coalesce(F.forall("values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (top > 0), F.lit(False))
    rows = vectors.select("vec_id", values.alias("values")).withColumn("scaled", F.when(good, F.transform("values", lambda x: x / top)))
    rows = stored(rows.select("vec_id", F.transform("scaled", lambda x: x / norm).alias("unit")))
    classes = rows.where("unit is not null").groupBy("unit").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()))
    found = [one_length(classes.where(F.size("unit") == width), n, width, least) for width, n in classes.groupBy(F.size("unit")).count().collect()]
    alone = rows.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for groups in found:
        alone = alone.union(rows.join(groups, "unit").select("vec_id", "n_links", F.coalesce("component_id", "vec_id")))
    return alone.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def one_length(classes: DataFrame, n: int, width: int, least: float) -> DataFrame:
    """Links and groups of distinct vectors of one length: unit, n_links, component_id."""
    nodes = stored(classes.select("node", F.col("unit").cast("array<float>").alias("vector")))
    units = classes.select("node", "unit")
    graph = stored(first_graph(nodes, n, width))
    links = graph.select("a", "b").limit(0)
    for _ in range(ROUNDS):
        graph = stored(refined(graph, nodes))
        near = graph.where(F.col("cosine") >= least - 1e-5).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for c in "ab":
            near = near.join(units.select(F.col("node").alias(c), F.col("unit").alias(f"unit_{c}")), c)
        # what was linked once stays so, even if closer vectors fill the lists
        links = smallest_reachable(links.union(near.where(cosine("unit_a", "unit_b") >= least).select("a", "b"))).toDF("a", "b")
        full = graph.where(F.col("cosine") >= least - 1e-5).groupBy("a").count().where(F.col("count") == NEIGHBOURS)
        crowded = grouped(classes, links).join(full, F.col("node") == F.col("a"), "left_semi")
        links = smallest_reachable(links.union(bridges(crowded, least))).toDF("a", "b")
        placed = stored(grouped(classes, links))
        share = recall(placed, least)
        if share is None or share >= RECALL:
            break
    if share is None or share < RECALL:
        placed = grouped(classes, smallest_reachable(links.union(bridges(placed, least))).toDF("a", "b"))
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    linked = placed.join(groups.where("n > 1").select("root"), "root").select("root", "node", "copies", "unit")
    counts = link_counts(linked, least)
    rows = placed.join(groups.drop("n"), "root").join(counts, "node", "left")
    return rows.select("unit", (F.coalesce("n", "copies") - 1).alias("n_links"), "component_id")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return near_duplicates(read_table(spark, sf_dir, "embeddings"))
