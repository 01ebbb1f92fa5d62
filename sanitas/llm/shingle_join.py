"""Groups of near-copies by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent.  Two sets that are similar enough then
share one of their first shingles, and also a pair of slightly more of them.  Small
sets are listed under such pairs, which few others have; large sets, which have
too many pairs, are looked up in lists of single shingles.  The size that parts the two
is where the estimated cost of both is least.  A shared shingle late in the order leaves
little else to share, which limits how large a partner found there may be; most
hopeless pairs are never formed.  Every candidate pair is then compared in
full, except where its documents are known to be linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import smallest_reachable
from .shared import give_back, in_slices, limit_batches, mixed, read_table, stored

WORDS, PERCENT = 5, 80
#: Sizes up to which listing under pairs of shingles is considered.
MOST_LIGHT = 100
#: At most this many shingles are held to be frequent and sent to all tasks.
MOST_FREQUENT = 500_000
#: One shingle in so many is counted everywhere, to estimate how long lists are.
SAMPLED = np.uint64(1024)
#: Documents that a shingle must have to count as frequent.
FREQUENT = 16
#: How many times one set of each list is compared with the others, before all that are still apart are.
HUBS = 2
#: Bits of the filter that says which documents may have near-copies.
FILTER_BITS = 1 << 26

#: Odd factors that tell a word's place in a shingle.
FACTORS = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
BREAK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Words are hashed as polynomials in this odd number, whose inverse undoes a word's place in the text.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 18


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def word_hashes(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8)
    outside = np.concatenate([[True], BREAK[data], [True]])
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    n = PIECE if len(data) <= PIECE else 1 << len(data).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * powers(BASE, n)[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(UNBASE, n)[starts])


def pieces(raw: bytes) -> Iterator[bytes]:
    """The text in parts of bounded size that end between words, unless a word is longer than that."""
    at = 0
    while len(raw) - at > PIECE:
        cut = raw.rfind(b" ", at + 1, at + PIECE)
        cut = cut if cut > 0 else raw.find(b" ", at + PIECE)
        if cut < 0:
            break
        yield raw[at:cut]
        at = cut
    yield raw[at:]


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of five words, or of all its words if they are fewer.

    Words are parted by ASCII white space, and A-Z count as a-z, which is how bytes are lower-cased.
    """
    words = np.concatenate([word_hashes(piece) for piece in pieces((text or "").encode().lower())])
    n = min(WORDS, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    runs = words[: len(words) - n + 1] * FACTORS[0]
    for k in range(1, n):
        runs += words[k : len(words) - n + 1 + k] * FACTORS[k]
    runs = np.sort(mixed(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def digest(tokens: np.ndarray) -> int:
    return int(mixed(mixed(tokens + np.uint64(1)).sum(keepdims=True) + np.uint64(len(tokens)))[0].astype(np.int64))


def outline(tokens: np.ndarray) -> bytes:
    """A bit for each shingle's place, at least one place a shingle; shingles at one place cancel out.

    Every place where the outlines of two sets differ stands for a shingle that only one of them has.
    """
    size = max(8, 1 << (len(tokens) - 1).bit_length())
    places = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(places.astype(bool), bitorder="little").tobytes()


def may_link(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    """False if the outlines alone show that two sets are too different."""
    rows = [np.frombuffer(x, np.uint8) for x in (a, b)]
    while len(rows[0]) != len(rows[1]):  # fold the longer one
        k = int(len(rows[1]) > len(rows[0]))
        half = len(rows[k]) // 2
        rows[k] = rows[k][:half] ^ rows[k][half:]
    different = int(np.bitwise_count(rows[0] ^ rows[1]).sum())
    # J = (n - d) / (n + d), with n shingles in both sets together and d in only one
    return 100 * (size_a + size_b - different) >= PERCENT * (size_a + size_b + different)


def often_met(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that three or more of the sets have or that are sampled, and how many sets have them.

    Empties ``sets``: all shingles of a task are a large array, of which no more than two are held at a time.
    """
    tokens = np.concatenate(sets)
    sets.clear()
    tokens.sort()
    told = tokens % SAMPLED == 0
    told[:-2] |= tokens[2:] == tokens[:-2]
    told[1:] &= tokens[1:] != tokens[:-1]
    at = np.flatnonzero(told)
    return tokens[at], np.searchsorted(tokens, tokens[at], "right") - at


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts over all documents: shingles that a task met three times or that are sampled (kind 0), and set sizes (kind 1)."""

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, held = [], np.zeros(MOST_LIGHT + 1, np.int64), 0

        def rows(kind: int, values: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)), pa.array(values.astype(np.int64)), pa.array(n)], ["kind", "value", "n"])

        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                sets.append(shingles(text))
                held += len(sets[-1])
                sizes[min(len(sets[-1]), MOST_LIGHT)] += 1
            if held > 6_000_000:
                yield rows(0, *often_met(sets))
                held = 0
        if held:
            yield rows(0, *often_met(sets))
        yield rows(1, np.arange(MOST_LIGHT), sizes[:-1])

    return docs.select("text").mapInArrow(run, "kind int, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))


def first_places(size: int, common: int) -> int:
    """How many of a set's first shingles hold ``common`` that a similar set has among its own first ones."""
    return size - ceil(size * PERCENT / 100) + common


def boundary(sizes: dict[int, int], list_length: float) -> int:
    """The size up to which sets are listed under pairs, where the estimated work is least.

    Pairs cost one row each; single shingles one row, and a look at their list.  Sets
    just below the boundary are listed both ways, for larger ones to find them.
    """

    def cost(most: int) -> float:
        pairs = sum(n * comb(first_places(s, 2), 2) for s, n in sizes.items() if 1 < s <= most)
        return pairs + sum(n * first_places(s, 1) * (1 + list_length) for s, n in sizes.items() if s > most * PERCENT / 100)

    return min(range(1, MOST_LIGHT), key=cost)


def largest_partner(size: int, common: np.ndarray) -> np.ndarray:
    """How large a similar set can be that has at most ``common`` shingles in common with one of ``size``."""
    return (100 + PERCENT) * common // PERCENT - size


def keys(tokens: np.ndarray, frequent: np.ndarray, order: np.ndarray, light: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a set is listed under: keys that few sets can have, and keys made of frequent shingles alone.

    Each of the two is followed by the largest size of a similar set whose first common
    shingles are those of the key.  ``frequent`` is sorted, and ``order`` has the places
    of its shingles from rare to frequent.
    """
    at = np.searchsorted(frequent, tokens)
    known = frequent[np.minimum(at, len(frequent) - 1)] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    rare = len(tokens) - int(known.sum())
    tokens = np.concatenate([tokens[~known], tokens[known][np.argsort(order[at[known]])]])
    found = tokens[: first_places(len(tokens), 1)] if len(tokens) > light * PERCENT / 100 or len(tokens) == 1 else tokens[:0]
    reach = largest_partner(len(tokens), len(tokens) - np.arange(len(found)))
    lists = [found[:rare], reach[:rare], found[rare:], reach[rare:]]
    if 1 < len(tokens) <= light:
        places = np.array(list(combinations(range(first_places(len(tokens), 2)), 2)))
        pairs = tokens[places]
        pairs = mixed(mixed(pairs.min(axis=1)) + pairs.max(axis=1))
        reach, own = largest_partner(len(tokens), len(tokens) - places[:, 1] + 1), places[:, 0] < rare
        lists = [np.concatenate(x) for x in zip(lists, [pairs[own], reach[own], pairs[~own], reach[~own]], strict=True)]
    return lists[0].view(np.int64), lists[1], lists[2].view(np.int64), lists[3]


def listed(docs: DataFrame, frequent: np.ndarray, order: np.ndarray, light: int) -> DataFrame:
    """Each document's set: doc_id, n_shingles, ``set`` (a digest of it), and its outline and keys where a task first meets the set with a doc_id."""

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_slices(batches):
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            digests = [digest(s) for s in sets]
            lists = []
            for owned, name, tokens in zip(batch.column(0).is_valid().to_pylist(), digests, sets, strict=True):
                lists.append((None,) * 4 if not owned or name in seen or not len(tokens) else keys(tokens, frequent, order, light))
                if owned and len(seen) < 1_000_000:  # a set that is listed twice does no harm
                    seen.add(name)
            outlines = [None if keyed[0] is None else outline(s) for keyed, s in zip(lists, sets, strict=True)]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()), pa.array(outlines, pa.binary())]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in zip(*lists, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "set", "outline", "few", "few_reach", "many", "many_reach"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set long, outline binary, few array<long>, few_reach array<long>, many array<long>, many_reach array<long>")


def full_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The whole sets (set, tokens) of the documents whose ids are in ``chosen``, and perhaps of some more.

    A filter of fixed size tells tasks which documents are meant, so that other texts are passed over.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    places = chosen.select(bit.alias("bit")).select(F.shiftright("bit", 5).alias("word"), F.expr("shiftleft(1L, cast(bit % 32 as int))").alias("bits"))
    words = places.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 32, np.uint32)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.column(1).to_numpy()
            sets = [shingles(t) for t in batch.column(0).filter(pa.array(filled[at >> 5] >> (at & 31) & 1 == 1)).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([digest(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set", "tokens"])

    rows = docs.where("doc_id is not null").select("text", F.col("doc_id").cast("long").alias("doc_id")).select("text", bit.alias("bit"))
    return rows.mapInArrow(run, "set long, tokens array<long>")


def screened(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of sets (a, b) whose sizes and outlines let them be similar enough."""

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(2, 6)]
            yield batch.select(["a", "b"]).filter(pa.array([may_link(*row) for row in zip(*columns, strict=True)], pa.bool_()))

    for c in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(c), F.col("outline").alias(f"of_{c}"), F.col("n_shingles").alias(f"n_{c}")), c)
    near = f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)"
    return pairs.where(near).select("a", "b", "of_a", "of_b", "n_a", "n_b").mapInArrow(run, "a long, b long")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of sets (a, b) that are similar enough, by all of their shingles."""

    @give_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one, other = (sets.select(F.col("set").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def candidate_lists(sets: DataFrame) -> DataFrame:
    """Keys that several sets are listed under: key, set, size and reach, the largest size of a partner found there.

    Keys with a rare shingle have short lists, which one pass over sorted rows finds;
    lists under frequent shingles alone may be long and are found by counting first.
    Sets for which no other of their list can be a partner by size are left out.
    """

    def keyed(c: str) -> DataFrame:
        rows = sets.where(F.size(c) > 0).select("set", F.col("n_shingles").cast("int").alias("size"), F.explode(F.arrays_zip(c, f"{c}_reach")).alias("at"))
        return rows.select(F.col(f"at.{c}").alias("key"), "set", "size", F.col(f"at.{c}_reach").cast("int").alias("reach"))

    few, many = keyed("few"), keyed("many")
    ends = {"n": F.count("*"), "least": F.min("size"), "most": F.max("reach")}
    short = few.withColumns({name: end.over(Window.partitionBy("key")) for name, end in ends.items()})
    long = many.join(many.groupBy("key").agg(*[end.alias(name) for name, end in ends.items()]).where("n > 1"), "key")
    return short.where("n > 1").unionByName(long).where("reach >= least and size <= most").select("key", "set", "size", "reach")


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of at least 80 % similarity connect.

    Returns one row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to.  Documents without words link with nothing, and
    rows without a doc_id have no component_id.  Equal sets are one node of the graph, so
    exact copies are never paired with each other.
    """
    limit_batches(docs.sparkSession)
    counts = stored(corpus_counts(docs))
    sizes = {r.value: r.n for r in counts.where("kind = 1").collect()}
    sampled = counts.where(f"kind = 0 and n < {FREQUENT} and pmod(value, {SAMPLED}) = 0")
    length = sampled.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
    frequent = counts.where(f"kind = 0 and n >= {FREQUENT}").orderBy(F.desc("n"), "value").limit(MOST_FREQUENT).toArrow()
    tokens = frequent["value"].to_numpy().view(np.uint64)
    by_value = np.argsort(tokens)
    found = stored(listed(docs, tokens[by_value], len(tokens) - by_value, boundary(sizes, length or 1.0)))

    linkable = found.where("doc_id is not null and n_shingles > 0")
    lists = stored(candidate_lists(linkable).withColumn("root", F.col("set")))
    outlines = linkable.where("outline is not null").select("set", "outline", "n_shingles").dropDuplicates(["set"])
    links = None
    for turn in range(HUBS + 1):
        # only lists whose sets aren't all linked yet can add to the groups; first the set with the widest reach is their hub, then any
        rank = F.struct(F.col("reach") / F.col("size") if turn == 0 else F.lit(0.0), F.xxhash64("set", F.lit(turn)))
        hub = F.max_by(F.struct("set", "size", "reach"), rank).alias("hub")
        ends = lists.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), hub).where("low < high")
        lists = stored(lists.join(ends, "key").select("key", "set", "size", "reach", "root", "hub"))
        if lists.isEmpty():
            break
        if turn < HUBS:  # one set of each list against the others
            pairs = lists.where("set <> hub.set and size <= hub.reach and hub.size <= reach").select(F.least("set", "hub.set").alias("a"), F.greatest("set", "hub.set").alias("b"))
        else:  # all that is left
            left, right = (lists.select("key", F.col("set").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("root", "size", "reach")]) for c in "ab")
            pairs = left.join(right, "key").where("a < b and root_a <> root_b and size_a <= reach_b and size_b <= reach_a").select("a", "b")
        pairs = stored(screened(pairs.distinct(), outlines))
        wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        chosen = linkable.groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set")
        new = compared(pairs, full_sets(docs, chosen))
        links = stored(new if links is None else links.union(new))
        roots = smallest_reachable(links)
        lists = lists.drop("root", "hub").join(roots, lists["set"] == roots["id"], "left").withColumn("root", F.coalesce("root", "set")).drop("id")
    rows = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set")).alias("set"))
    if links is not None:
        rows = rows.join(roots, rows["set"] == roots["id"], "left").select("doc_id", "n_shingles", F.coalesce("root", "set").alias("set"))
    rows = stored(rows)
    first = rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, "set", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near-copies, with all columns: the one of smallest doc_id.

    Of rows that share a doc_id one stays.  Rows without a doc_id all stay.
    """
    first = near_copies(docs).where("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), F.xxhash64("text").alias("digest"))
    order = Window.partitionBy("own").orderBy("digest")
    kept = rows.join(first, F.col("own") == F.col("id")).withColumn("place", F.row_number().over(order)).where("place = 1")
    return kept.select("row").union(rows.where("own is null").select("row")).select("row.*")


def near_copy_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copies(read_table(spark, sf_dir, "documents"))
