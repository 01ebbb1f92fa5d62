"""Mixing documents of overlapping sources to target shares.

Documents that belong to the same sources form one pattern.  A min-cost flow over
patterns and sources routes each pattern's words to the sources' quotas; a second
and third use of the same words costs more than a first, so repeats are spread
thinly.  Documents are then taken in a seeded order until each quota is filled.
Only sums by pattern reach Spark's driver.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterable, Sequence
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import read_table, stored

#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Cost of a word's first, second and third use; their number is the most uses.
USE_COSTS = (0, 1, 3)
#: Documents that are tried one by one where a quota ends, on average.
BUCKET = 4096


def capped_targets(sizes: dict, weights: Sequence[float] = WEIGHTS, most: float = len(USE_COSTS)) -> dict:
    """Words due to each source: all words shared by weight, none above ``most`` times the source's own.

    Sources are weighed in code-point order, null last.  What a cap cuts off is shared
    again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, islice(cycle(weights), len(order)), strict=True))
    targets, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else weight[s] * unit
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def min_cost_flow(arcs: Iterable[tuple], start: object, end: object) -> dict:
    """The largest flow of least cost: words on each arc (from, to, capacity, cost), in the arcs' order."""
    to, room, cost, out = [], [], [], {}
    for a, b, capacity, price in arcs:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(x, []).append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)
    while True:
        best, via, queue = {start: 0}, {}, deque([start])
        while queue:  # cheapest path with room left
            node = queue.popleft()
            for e in out.get(node, ()):
                if room[e] > 0 and best[node] + cost[e] < best.get(to[e], math.inf):
                    best[to[e]], via[to[e]] = best[node] + cost[e], e
                    if to[e] not in queue:
                        queue.append(to[e])
        if end not in via:
            return {e // 2: room[e + 1] for e in range(0, len(to), 2)}
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = to[via[node] ^ 1]
        step = min(room[e] for e in path)
        for e in path:
            room[e] -= step
            room[e ^ 1] += step


def routed(patterns: dict[str, int], targets: dict) -> list[tuple]:
    """How many words of each pattern serve each of its sources: (pattern, source, from, to, quota).

    ``from`` and ``to`` are the part of the pattern's documents, between 0 and 1, that serves the source.
    """
    arcs = [("start", ("p", p), words, price) for p, words in patterns.items() for price in USE_COSTS]
    links = [(p, s) for p in patterns for s in json.loads(p)]
    arcs += [(("p", p), ("s", s), len(USE_COSTS) * patterns[p], 0) for p, s in links]
    arcs += [(("s", s), "end", round(t), 0) for s, t in targets.items()]
    flow = min_cost_flow(arcs, "start", "end")
    words = {link: flow[len(USE_COSTS) * len(patterns) + k] for k, link in enumerate(links)}
    rows = []
    for p in patterns:
        own, at = json.loads(p), 0.0
        total = sum(words[p, s] for s in own)
        for s in own:
            share = words[p, s] / total if total else 1 / len(own)
            rows.append((p, s, at, 1.1 if s == own[-1] else at + share, words[p, s]))
            at += share
    return rows


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.xxhash64("text"))


def fitted(sizes: np.ndarray, left: int) -> np.ndarray:
    """Which sizes to take so that their sum comes near ``left`` from below.

    They are taken in order while they fit; then the one swap that fills most of the gap is made.
    """
    taken = np.zeros(len(sizes), bool)
    for k, size in enumerate(sizes):
        if size <= left:
            taken[k], left = True, left - size
    own, other = np.flatnonzero(taken), np.flatnonzero(~taken)
    if left and len(own) and len(other):
        own = own[np.argsort(sizes[own], kind="stable")]
        give = np.searchsorted(sizes[own], sizes[other] - left)  # the smallest that makes room
        other, give = other[give < len(own)], give[give < len(own)]
        if len(other) and (gain := sizes[other] - sizes[own[give]]).max() > 0:
            best = int(gain.argmax())
            taken[other[best]], taken[own[give[best]]] = True, False
    return taken


def fill(rows: pd.DataFrame) -> pd.DataFrame:
    """One more use of as many documents as fit into what is left of the quota, in drawn order."""
    rows = rows.sort_values(["draw", "size"], ignore_index=True)
    more = fitted(rows["size"].to_numpy(), int(rows["left"].iloc[0]))
    return rows.assign(uses=rows["uses"] + more)[["doc_id", "size", "used_for", "uses", "draw"]]


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw documents so that every source comes near its share of all words.

    ``docs`` has doc_id, text and ``sources``, an array that may hold several names,
    and null as a name of its own.  Returns one row per document (doc_id, size in words,
    ``used_for``: the source it serves, ``uses``: how often it is taken, at most three
    times, and its ``draw``), and one row per source (source, source_size, target).  A
    document without sources is not used.  The draw depends on seed, doc_id and text alone.
    """
    spark = docs.sparkSession
    pattern = F.coalesce(F.to_json(F.array_sort(F.array_distinct("sources"))), F.lit("[]"))
    rows = stored(docs.select("doc_id", word_count().alias("size"), pattern.alias("pattern"), draw(seed).alias("draw")))
    patterns = {r.pattern: r.words for r in rows.groupBy("pattern").agg(F.sum("size").alias("words")).orderBy("pattern").collect()}
    sizes: dict = {}
    for names, words in patterns.items():
        for source in json.loads(names):
            sizes[source] = sizes.get(source, 0) + words
    targets = capped_targets(sizes, weights)

    # a group is the part of a pattern's documents that serves one source
    parts = [(k, *row) for k, row in enumerate(routed(patterns, targets))]
    ranges = spark.createDataFrame([p[:5] for p in parts], "part int, pattern string, used_for string, low double, high double")
    share = F.pmod(F.xxhash64(F.lit("share"), "draw"), F.lit(1 << 30)) / (1 << 30)
    served = rows.withColumn("share", share).join(F.broadcast(ranges), "pattern", "left").where("part is null or share >= low and share < high")
    served = served.select("doc_id", "size", "draw", "part", "used_for")
    found = {r.part: r for r in served.groupBy("part").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    plan = []
    for part, *_, quota in parts:
        words, n = (found[part].words, found[part].n) if part in found else (0, 0)
        uses = min(len(USE_COSTS), quota // words) if words else 0
        plan.append((part, uses, quota - uses * words if uses < len(USE_COSTS) and words else 0, n // BUCKET + 1))
    placed = served.join(F.broadcast(spark.createDataFrame(plan, "part int, uses long, rest long, buckets long")), "part", "left")
    placed = placed.withColumn("bucket", F.pmod("draw", "buckets"))

    # whole buckets are taken while they fit into the rest; documents of the next one are tried in turn
    sums = placed.where("rest > 0").groupBy("part", "rest", "bucket").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    last = sums.withColumn("left", F.col("rest") - F.sum("words").over(order) + F.col("words")).where("left >= 0 and left < words")
    last = last.groupBy("part").agg(F.min("bucket").alias("last"), F.max("left").alias("left"))
    drawn = placed.join(F.broadcast(last), "part", "left")
    whole = drawn.where("last is null or bucket <> last").withColumn("uses", F.coalesce("uses", F.lit(0)) + F.when(F.col("bucket") < F.col("last"), 1).otherwise(0))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tried = drawn.where("bucket = last").groupBy("part").applyInPandas(fill, f"doc_id {id_type}, size long, used_for string, uses long, draw long")
    quotas = spark.createDataFrame([(s, sizes[s], t) for s, t in targets.items()], "source string, source_size long, target double")
    return whole.select("doc_id", "size", "used_for", "uses", "draw").unionByName(tried), quotas


def repeated_as_drawn(docs: DataFrame, drawn: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, with all columns."""
    uses = drawn.where("uses > 0").groupBy(F.col("draw").alias("drawn")).agg(F.max("uses").alias("uses"))
    rows = docs.select(F.struct("*").alias("row"), draw(seed).alias("place"))
    return rows.join(uses, F.col("place") == F.col("drawn")).select("row", F.explode(F.sequence(F.lit(1).cast("long"), "uses"))).select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    drawn, quotas = mix(docs)
    joined = drawn.join(F.broadcast(quotas), drawn.used_for.eqNullSafe(quotas.source))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"), "uses", "source")
