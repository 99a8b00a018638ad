"""Find benchmark passages in training documents by winnowing.

Of every ``window`` consecutive words the smallest hash of ``GRAM`` words is
the fingerprint. Equal windows have equal fingerprints, so joining the
fingerprints of both sides misses no shared window. Each hit is then extended
word by word on both sides, and counts if at least a window agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import alphabet, chunks, lists, mix, smallest, words
from tessera.llm.hashing import Ranges, Words
from tessera.llm.shared_hashes import bitmap, held
from tessera.llm.tables import saved
from tessera.session import load_table

GRAM = 5
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
PRINT = "struct<size: int, print: bigint, at: int, before: array<bigint>, after: array<bigint>>"


def _prints(found: Words, size: int, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of the fingerprints of every run of ``size`` words, and their length."""
    gram = min(GRAM, size) if size == window else size
    grams = Ranges(found.hashes).windows(gram)
    starts = found.inside(size)
    if size != window or not len(starts):
        return starts, mix(grams[starts] + np.uint64(size)), gram
    chosen = np.zeros(len(grams), bool)
    chosen[smallest(grams, size - gram + 1)[starts]] = True
    at = np.flatnonzero(chosen)
    return at, mix(grams[at] + np.uint64(size)), gram


def _around(found: Words, at: np.ndarray, gram: int, reach: int, absent: int) -> tuple[pa.Array, pa.Array]:
    """The ``reach`` words before and after each fingerprint, nearest first; ``absent`` stands for none."""
    text = np.searchsorted(found.bounds, at, "right") - 1
    low, high = found.bounds[text][:, None], found.bounds[text + 1][:, None]
    near = np.arange(reach)
    sides = []
    for places in (at[:, None] - 1 - near, at[:, None] + gram + near):
        there = (places >= low) & (places < high)
        values = np.where(there, found.hashes[np.where(there, places, 0)] if len(found.hashes) else 0, np.uint64(absent))
        sides.append(lists(values.astype(np.uint64).view(np.int64).ravel(), np.full(len(at), reach)))
    return sides[0], sides[1]


def _scan(column: str, keep: str, sizes: list[int] | None, window: int, table=None, absent: int = 0):
    """A function for ``mapInArrow``: each text's word count and fingerprints.

    With ``sizes`` None, a text of fewer than ``window`` words is one run of its own length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(column)):
                found = words(chunk, LETTERS)
                parts = []
                for size in sizes or sorted({*np.minimum(found.counts, window).tolist()} - {0}):
                    at, prints, gram = _prints(found, size, window)
                    if sizes is None and size < window:
                        whole = found.counts[np.searchsorted(found.bounds, at, "right") - 1] == size
                        at, prints = at[whole], prints[whole]
                    if table is not None:
                        hit = held(table.value, prints)
                        at, prints = at[hit], prints[hit]
                    before, after = _around(found, at, gram, window - GRAM if size == window else 0, absent)
                    parts.append((at, pa.array(np.full(len(at), size, np.int32)), pa.array(prints.view(np.int64)), before, after))
                at = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int64)
                text = np.searchsorted(found.bounds, at, "right") - 1
                order = np.argsort(text, kind="stable")
                size, prints, before, after = (pa.concat_arrays([p[i] for p in parts]).take(pa.array(order)) if parts else pa.array([], kind) for i, kind in ((1, pa.int32()), (2, pa.int64()), (3, pa.list_(pa.int64())), (4, pa.list_(pa.int64()))))
                place = pa.array((at - found.bounds[text])[order].astype(np.int32)) if parts else pa.array([], pa.int32())
                rows = pa.StructArray.from_arrays([size, prints, place, before, after], ["size", "print", "at", "before", "after"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(keep)[chunk.rows], pa.array(found.counts.astype(np.int64)), lists(rows, np.bincount(text, minlength=len(found.counts)))],
                    [keep, "n_words", "prints"],
                )

    return scan


def _agreeing(left: str, right: str) -> F.Column:
    """How many leading elements of two arrays of one length are equal."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.when(differs == 0, F.size(left)).otherwise(differs - 1).cast("int")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The words of each document that lie in a passage of ``window`` words shared with a benchmark item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored. Words are runs of letters and
    digits (all characters beyond ASCII count), without regard to the case of
    A-Z. An item of fewer than ``window`` words counts as one passage of its
    own length. Returns doc_id, n_words, ``spans`` (distinct ranges
    ``start``-``end`` of word positions, sorted) and ``items`` (ids of the
    items found, sorted as text). Null and empty texts have no words and no
    hits. Rows that repeat a doc_id each report the hits of all of them; null
    ids count as one id.
    """
    number = dict(documents.dtypes)["doc_id"]
    items = saved(
        benchmark.select("item_id", "text")
        .mapInArrow(_scan("text", "item_id", None, window, absent=1), f"item_id {dict(benchmark.dtypes)['item_id']}, n_words bigint, prints array<{PRINT}>")
        .select("item_id", F.inline("prints")),
        "benchmark-prints",
    )
    sizes = sorted(r.size for r in items.select("size").distinct().collect())  # at most one per length up to the window
    table = bitmap(items, "print", 24)
    scanned = saved(
        documents.select("doc_id", "text").mapInArrow(
            _scan("text", "doc_id", sizes or [window], window, table), f"doc_id {number}, n_words bigint, prints array<{PRINT}>"
        ),
        "document-prints",
    )
    spans = (
        scanned.select("doc_id", F.inline("prints"))
        .join(items.select("item_id", "size", "print", F.col("before").alias("item_before"), F.col("after").alias("item_after")), ["size", "print"])
        .withColumns({"left": _agreeing("before", "item_before"), "right": _agreeing("after", "item_after")})
        .withColumn("gram", F.when(F.col("size") == window, min(GRAM, window)).otherwise(F.col("size")))
        .where(F.col("left") + F.col("gram") + F.col("right") >= F.col("size"))
        .select("doc_id", "item_id", F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("gram") + F.col("right")).alias("end")).alias("span"))
    )
    hits = spans.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    none = F.array().cast
    return scanned.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("spans", none("array<struct<start: int, end: int>>")).alias("spans"), F.coalesce("items", none("array<string>")).alias("items")
    )


def covered(spans: str) -> F.Column:
    """The number of positions in the union of sorted ranges."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["sum"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("sum"), F.greatest(a["end"], s["end"]).alias("end")
        ),
        lambda a: a["sum"],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of ten words shared with the benchmark, and the items found."""
    hits = benchmark_hits(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
