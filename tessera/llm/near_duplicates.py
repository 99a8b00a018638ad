"""Join documents whose sets of word shingles are similar, by prefix filtering.

Shingles are ordered from rare to frequent. Two sets can only reach the
threshold if they share a shingle among their first ones, so documents are
brought together on those alone. Most documents begin with shingles that no
other one holds and meet none. Length and positional filters part the others
where no pair of them can reach the threshold, a suffix filter
discards most pairs before the sets are compared, and each pair is compared once.
Passages that many documents share chain dissimilar ones into large clusters.
Those are parted first by short sketches of the sets, so that whole sets are
copied only within what may be one group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.hashing import WHITE_SPACE, Ranges, alphabet, chunks, lists, mix, words
from tessera.llm.shared_hashes import BITS, bitmap, held
from tessera.llm.tables import saved
from tessera.session import load_table

LETTERS = alphabet(WHITE_SPACE, fold_case=True)
BLOCK_SHINGLES = 1 << 21
STRETCHES = 16
CHUNK = 1 << 18
PACKED_SHINGLES = 1 << 20
SHORT_LIST = 256
# A sketch takes some bits for each shingle, and at least 32 bytes.
BLOCK_SKETCHED = 1 << 23
LEAST_BUCKETS = 256


def _shingles(chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of a chunk and the text of each; a short text is one shingle."""
    found = words(chunk, LETTERS)
    at = found.inside(size)
    counts = found.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    ranges = Ranges(found.hashes)
    hashes = np.concatenate((ranges.windows(size)[at], ranges.hash(found.bounds[short], found.bounds[short + 1])))
    return hashes, np.concatenate((np.searchsorted(found.bounds, at, "right") - 1, short))


def _sets(chunk, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    hashes, text = _shingles(chunk, size)
    cuts = np.cumsum(np.bincount(text, minlength=len(chunk.offsets) - 1))[:-1]
    return [np.unique(x) for x in np.split(hashes[np.argsort(text, kind="stable")], cuts)]


def _prints(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The size and the print of each set."""
    counts = np.array([len(x) for x in sets])
    # Sums modulo 2**64 are exact, so a set's print does not depend on the texts around it.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(np.concatenate(sets)), dtype=np.uint64)))
    return counts, np.diff(sums[np.concatenate(([0], np.cumsum(counts)))]).view(np.int64)


class Order(NamedTuple):
    """What puts rare shingles first: a bitmap of those that several documents hold.

    It only decides how many documents meet, not which are linked, so it does no harm that shingles are
    told apart by a part of their hash, or counted only if the bits ``skipped`` of it are 0.
    """

    repeated: Broadcast
    skipped: int

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """A set in order: shingles of one document, then those that were not counted, then repeated ones."""
        counted = hashes & np.uint64(self.skipped) == 0
        level = np.where(counted, held(self.repeated.value, hashes >> np.uint64(24)) * 2, 1).astype(np.uint64)
        return np.sort(level << np.uint64(62) | hashes >> np.uint64(2))


def _packed(found: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """A row for each of ``2**parts`` ranges of 40-bit hashes that has any; a hash that was found often is kept twice."""
    hashes = np.sort(np.concatenate([*found, np.zeros(0, np.uint64)]))
    kept = np.ones(len(hashes), bool)
    kept[2:] = hashes[2:] != hashes[:-2]
    hashes = hashes[kept]
    part, starts = np.unique(hashes >> np.uint64(40 - parts), return_index=True)
    ends = pa.py_buffer(np.append(starts, len(hashes)).astype(np.int32) * np.int32(8))
    return pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.Array.from_buffers(pa.binary(), len(part), [None, ends, pa.py_buffer(hashes)])], ["part", "shingles"])


def _held_by_several(part: pa.Table) -> pa.Table:
    """The hashes that occur more than once in the rows of a range."""
    hashes = np.sort(np.frombuffer(b"".join(part["shingles"].to_pylist()), np.uint64))
    return pa.table({"shingle": np.unique(hashes[1:][hashes[1:] == hashes[:-1]]).view(np.int64)})


def _repeated(documents: DataFrame, size: int, skipped: int, parts: int) -> DataFrame:
    """The shingles that several documents hold.

    Nearly every shingle is in one document only, so a row for each would fill the memory of executors
    and hardly be combined before the shuffle. Tasks send them packed by ranges of their hashes instead.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                hashes = np.concatenate(_sets(chunk, size))
                found.append(hashes[hashes & np.uint64(skipped) == 0] >> np.uint64(24))
                waiting += len(found[-1])
                if waiting >= PACKED_SHINGLES:
                    yield _packed(found, parts)
                    found, waiting = [], 0
        yield _packed(found, parts)

    return documents.select("text").mapInArrow(scan, "part long, shingles binary").groupBy("part").applyInArrow(_held_by_several, "shingle long")


def _order(documents: DataFrame, size: int, skipped: int) -> Order:
    """Find the shingles that occur in several documents."""
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    # A range has some hundred thousand shingles, whatever the size of the corpus.
    repeated = _repeated(documents, size, skipped, max(0, characters.bit_length() - 22))
    # About eight bits for each of them if a tenth of a text is repeated.
    return Order(bitmap(repeated, "shingle", min(30, max(16, characters.bit_length() - 3))), skipped)


SETS = "doc_id long, n_shingles long, print long, shingles array<long>"
PREFIXES = "doc_id long, n_shingles long, print long, places array<long>, shingles array<long>"


def _ordered_sets(order: Order, size: int, percent: int, wanted: Broadcast | None = None):
    """A function for ``mapInArrow``: each text's set of shingles in the common order, rare ones first.

    Only the prefix that decides which documents meet, less the shingles that certainly no other document
    holds; their places are in ``places``. With ``wanted``, a bitmap of doc_ids, the whole sets of those documents.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                sets = _sets(chunk, size)
                counts, prints = _prints(sets)
                ids, kept = batch.column("doc_id")[chunk.rows], np.arange(len(sets))
                if wanted is not None:
                    kept = np.flatnonzero(held(wanted.value, ids.to_numpy().view(np.uint64)) & (counts > 0))
                sets = [order.rank(sets[i]) for i in kept]
                columns, names = [ids.take(pa.array(kept)), pa.array(counts[kept]), pa.array(prints[kept])], ["doc_id", "n_shingles", "print", "shingles"]
                if wanted is None:
                    begins = [int(np.searchsorted(x, np.uint64(1 << 62))) for x in sets]
                    sets = [x[b : len(x) - -(-len(x) * percent // 100) + 1] for x, b in zip(sets, begins, strict=True)]
                    columns.append(lists(np.concatenate([*(np.arange(b, b + len(x)) for x, b in zip(sets, begins, strict=True)), kept[:0]]), [len(x) for x in sets]))
                    names.insert(3, "places")
                flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
                yield pa.RecordBatch.from_arrays([*columns, lists(flat.view(np.int64), [len(x) for x in sets])], names)

    return scan


def _forest(sizes: np.ndarray, side: np.ndarray, percent: int, similar: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the similar pairs of sets connect, between the two sides if there are two.

    Sets reached from one another are not compared again, so the links form a
    forest: a group of near copies takes few comparisons and gives few links.
    ``similar`` chooses from the sets of a fitting size, given how many elements may differ.
    """
    waiting, seen, sides = np.ones(len(sizes), bool), [], side.any()
    for first in range(len(sizes)):
        if not waiting[first]:
            continue
        waiting[first] = False
        seen.append(first)
        while seen:
            one = seen.pop()
            others = np.flatnonzero(waiting & (side != side[one])) if sides else np.flatnonzero(waiting)
            low, high = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
            others = others[100 * low >= percent * high]
            # The least common part that reaches the threshold leaves room for so many differing elements.
            needed = -(-percent * (sizes[others] + sizes[one]) // (100 + percent))
            for other in similar(one, others, sizes[others] + sizes[one] - 2 * needed).tolist():
                waiting[other] = False
                seen.append(other)
                yield one, other


def _similar(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links between two groups of sets, or within ``left`` if ``right`` is None."""
    sets = left + (right or [])
    side = np.repeat([0, 1 if right else 0], [len(left), len(right or [])])
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    # How many elements of each set lie in each stretch of the common order.
    stretch = codes * STRETCHES // (int(codes.max()) + 1)
    spread = np.zeros((len(sets), STRETCHES), np.int64)
    np.add.at(spread, (np.repeat(np.arange(len(sets)), sizes), stretch), 1)
    mark = np.zeros(int(codes.max()) + 1, bool)

    def similar(one: int, others: np.ndarray, room: np.ndarray) -> np.ndarray:
        others = others[np.abs(spread[others] - spread[one]).sum(axis=1) <= room]
        if not len(others):
            return others
        mine = codes[begins[one] : begins[one + 1]]
        mark[mine] = True
        counts = sizes[others]
        ends = np.cumsum(counts)
        flat = np.arange(ends[-1]) + np.repeat(begins[others] - (ends - counts), counts)
        common = np.add.reduceat(mark[codes[flat]], ends - counts, dtype=np.int64)
        mark[mine] = False
        return others[100 * common >= percent * (counts + sizes[one] - common)]

    return _forest(sizes, side, percent, similar)


def _compare(percent: int):
    """A function for ``applyInPandas``: links between the sets of two blocks."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["block"] == b] for b in sorted(rows["block"].unique())]
        if len(sides) == 1 and rows["low"].iloc[0] != rows["high"].iloc[0]:
            return pd.DataFrame({"a": [], "b": []})
        nodes = np.concatenate([s["node"].to_numpy() for s in sides])
        links = list(_similar(list(sides[0]["shingles"]), list(sides[1]["shingles"]) if len(sides) > 1 else None, percent))
        return pd.DataFrame({"a": [nodes[a] for a, _ in links], "b": [nodes[b] for _, b in links]})

    return compare


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of two to four buckets a shingle, whether it holds an odd number of them.

    Sets differ in at least as many elements as their sketches do in bits.
    """
    buckets = max(LEAST_BUCKETS, 2 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1).tobytes()


def _folded(sketches: Iterable[bytes]) -> np.ndarray:
    """Sketches with as many buckets as the shortest one, as rows of 64-bit words."""
    words = [np.frombuffer(x, np.uint64) for x in sketches]
    least = min(map(len, words))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, least), axis=0) for x in words])


def _sketched_sets(size: int, wanted: Broadcast):
    """A function for ``mapInArrow``: the sketches of the documents in ``wanted``, a bitmap of doc_ids."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(held(wanted.value, batch.column("doc_id").to_numpy().view(np.uint64))))
            for chunk in chunks(batch.column("text"), CHUNK):
                sets = _sets(chunk, size)
                columns = [batch.column("doc_id")[chunk.rows], *map(pa.array, _prints(sets)), pa.array([_sketch(x) for x in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print", "sketch"])

    return scan


def _may_link(percent: int):
    """A function for ``applyInPandas``: links between the sets of two blocks whose sketches do not rule them out."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        side = (rows["block"] != rows["low"]).to_numpy().astype(int)
        if rows["low"].iloc[0] != rows["high"].iloc[0] and side.min() == side.max():
            return pd.DataFrame({"a": [], "b": []})
        nodes, table = rows["node"].to_numpy(), _folded(rows["sketch"])

        def similar(one: int, others: np.ndarray, room: np.ndarray) -> np.ndarray:
            return others[np.bitwise_count(table[others] ^ table[one]).sum(axis=1, dtype=np.int64) <= room]

        links = np.array(list(_forest(rows["n_shingles"].to_numpy(), side, percent, similar)), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return compare


def _classes(sets: DataFrame) -> DataFrame:
    """One document for all that have the same set."""
    return sets.where("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min("doc_id").alias("node"))


def _meeting(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """The prefix shingles that several different sets hold, with their places in those sets."""
    entries = sets.select("n_shingles", "print", F.posexplode("shingles").alias("at", "shingle"), "places").select("n_shingles", "print", "shingle", F.col("places")[F.col("at")].alias("place")).distinct()
    held_by_sets = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    table = bitmap(entries.groupBy("shingle").count().where("count > 1"), "shingle", max(BITS, min(30, held_by_sets.bit_length() + 3)))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(held(table.value, batch.column("shingle").to_numpy().view(np.uint64))))

    return entries.mapInArrow(shared, entries.schema).join(classes, ["n_shingles", "print"])


def _scale(percent: int) -> Column:
    """Similar sets are of the same or of neighbouring scales."""
    return F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9).cast("long") if percent < 100 else F.col("n_shingles")


def _postings(found: DataFrame, percent: int) -> DataFrame:
    """Add to each shingle of a set how large a similar set can be that shares no earlier one, and how many sets share it."""
    left = (F.col("n_shingles") - F.col("place")) * (100 + percent) - F.col("n_shingles") * percent
    reach = F.least(F.floor(left / percent), F.floor(F.col("n_shingles") * 100 / percent))
    members = found.groupBy("shingle").agg(F.count("*").alias("members"))
    columns = ["shingle", "members", "node", "n_shingles", _scale(percent).alias("scale"), reach.cast("long").alias("reach")]
    return saved(found.join(members, "shingle").where("members > 1").select(columns), "postings")


def _pairs(short: DataFrame, long: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect all sets that can be similar, from the short and the long lists of sets that share a shingle.

    Similar sets share several shingles of their prefixes, and the more, the closer they are in size. In
    short lists every pair is counted. In long ones, sets of like size meet as a star around the first
    one; stars of neighbouring sizes are joined unless no pair between them can be similar.
    """
    in_long = long.groupBy("node").agg(F.count("*").alias("others"))
    known = short.join(in_long, "node", "left").select("shingle", "node", "n_shingles", F.coalesce("others", F.lit(0)).alias("others"))
    second = known.toDF("shingle", "second", "second_size", "second_others")
    smaller, larger = F.least("n_shingles", "second_size"), F.greatest("n_shingles", "second_size")
    common = F.ceil((smaller + larger) * percent / (100 + percent)) + 1 - F.ceil(larger * percent / 100)
    met = known.join(second, "shingle").where((F.col("node") < F.col("second")) & (larger * percent <= smaller * 100))
    enough = F.count("*") + F.first(F.least("others", "second_others")) >= F.first(common)
    pairs = met.groupBy("node", "second").agg(enough.alias("enough")).where("enough").select("node", F.col("second").alias("first"))

    stars = long.groupBy("shingle", "scale").agg(F.min("node").alias("first"), F.max("reach").alias("reach"), F.min("n_shingles").alias("least"))
    below = stars.select("shingle", (F.col("scale") + 1).alias("scale"), F.col("first").alias("node"), F.col("reach").alias("other_reach"))
    bridges = stars.join(below, ["shingle", "scale"]).where("other_reach >= least").select("node", "first")
    return pairs.union(long.join(stars.select("shingle", "scale", "first"), ["shingle", "scale"]).select("node", "first")).union(bridges)


def _members(links: DataFrame, classes: DataFrame) -> DataFrame:
    """The sets in each cluster that the links connect, and into how many blocks the cluster is cut."""
    clusters = components(links)
    members = saved(
        clusters.union(clusters.select("component", "component").distinct())
        .toDF("doc_id", "cluster")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id"),
        "members",
    )
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # A stored table has a known size, so Spark need not shuffle the whole sets to meet a small one.
    return saved(members.join(blocks, "cluster"), "placed")


def _parted(large: DataFrame, documents: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Part clusters where the sketches of their sets allow no link."""
    scaled = large.drop("blocks").withColumn("scale", _scale(percent))
    weights = scaled.groupBy("cluster", "scale").agg(F.sum(F.col("n_shingles") + LEAST_BUCKETS).alias("weight"))
    parts = weights.groupBy("cluster").agg(F.ceil(F.max("weight") / BLOCK_SKETCHED).alias("parts"))
    placed = saved(scaled.join(parts, "cluster"), "sketched")
    # Rows that repeat a doc_id have several sketches, so each is told by its own size and print.
    pairs = (
        documents.mapInArrow(_sketched_sets(size, bitmap(placed, "doc_id")), "doc_id long, n_shingles long, print long, sketch binary")
        .join(placed, ["doc_id", "n_shingles", "print"])
        .withColumn("block", F.col("scale") * F.col("parts") + F.pmod(F.xxhash64("doc_id"), "parts"))
        .withColumn("other", F.explode(F.sequence((F.col("scale") - 1) * F.col("parts"), (F.col("scale") + 2) * F.col("parts") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", F.col("doc_id").alias("node"), "n_shingles", "sketch")
    )
    return _members(pairs.groupBy("cluster", "low", "high").applyInPandas(_may_link(percent), "a long, b long"), classes)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    A document's set holds its distinct runs of ``size`` words (A-Z lower-cased,
    split at ASCII white space); fewer words are one run. Two documents are
    linked if their sets' Jaccard similarity is at least ``percent`` / 100, and
    a group is whatever links reach. Reads the integer ``doc_id`` and ``text``;
    returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. A document without words is in a group of its own. Rows with a null
    doc_id are left out, and rows that repeat a doc_id are one document with
    several texts.

    Equal sets are compared once. Candidates that share prefix shingles form
    clusters; a large cluster is parted by sketches. What is still large is cut
    into blocks, and every pair of blocks is a task of bounded size.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    order = _order(documents, size, skipped=1)
    sets = saved(documents.mapInArrow(_ordered_sets(order, size, percent), PREFIXES), "prefixes")
    classes = _classes(sets)
    # Most documents meet no other. Among the rest, and with one document for equal sets, far more shingles are rare.
    likely = bitmap(_meeting(sets, classes).select("node").distinct(), "node")

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(held(likely.value, batch.column("doc_id").to_numpy().view(np.uint64))))

    documents = saved(documents.mapInArrow(meeting, documents.schema), "candidates")
    order = _order(documents, size, skipped=0)
    prefixes = saved(documents.mapInArrow(_ordered_sets(order, size, percent), PREFIXES), "prefixes")
    postings = _postings(_meeting(prefixes, _classes(prefixes)), percent)
    meets = _pairs(postings.where(F.col("members") <= SHORT_LIST), postings.where(F.col("members") > SHORT_LIST), percent)
    placed = _members(meets, classes)
    large = placed.where("blocks > 1")
    if large.head(1):
        placed = saved(placed.where("blocks = 1").unionByName(_parted(large, documents, classes, size, percent)), "placed")
    pairs = (
        documents.mapInArrow(_ordered_sets(order, size, percent, bitmap(placed, "doc_id")), SETS)
        .join(placed, ["doc_id", "n_shingles", "print"])
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", F.col("doc_id").alias("node"), "shingles")
    )
    links = pairs.groupBy("cluster", "low", "high").applyInPandas(_compare(percent), "a long, b long")
    # Rows that repeat a doc_id tie their texts together.
    tied = sets.join(classes, ["n_shingles", "print"]).where("doc_id != node").select("doc_id", "node")
    groups = components(links.union(tied))
    return sets.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and its group of near duplicates."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
