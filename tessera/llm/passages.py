"""Steps shared by the operators that remove repeated passages.

Every window of a fixed length is represented by its anchor, the smallest hash
among the shorter runs it contains. Equal windows have equal anchors, so only
windows whose anchor occurs more than once need a closer look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import CHUNK_BYTES, Chunk, Ranges, chunks, lists, mix, smallest
from tessera.llm.shared_hashes import bitmap, held


class Stretches(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    ranges: Ranges
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    wholes: np.ndarray

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """The starts of all windows of the chosen runs."""
        counts = self.counts[chosen]
        ends = np.cumsum(counts)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[chosen] - (ends - counts), counts)


def stretches(ranges: Ranges, bounds: np.ndarray, window: int, gram: int) -> Stretches:
    """The windows of texts that begin at ``bounds``, each anchored by one of its runs of ``gram`` values."""
    grams = ranges.windows(gram)
    at = smallest(grams, window - gram + 1)
    whole = np.repeat(bounds[1:], np.diff(bounds))[: len(at)] - np.arange(len(at)) >= window
    changes = at[1:] != at[:-1]
    starts = np.flatnonzero(whole & np.concatenate(([True], changes | ~whole[:-1]))[: len(at)])
    ends = np.flatnonzero(whole & np.concatenate((changes | ~whole[1:], [True]))[: len(at)]) + 1
    # Runs are equal as a whole if text and anchor position agree.
    wholes = mix(ranges.hash(starts, ends - 1 + window) + (at[starts] - starts).astype(np.uint64))
    return Stretches(ranges, starts, ends - starts, grams[at[starts]], wholes)


def hashes(documents: DataFrame, find: Callable[[Chunk], tuple[np.ndarray, ...]], *columns: str, limit: int = CHUNK_BYTES) -> DataFrame:
    """The columns of hashes that ``find`` returns for the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), limit):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in find(chunk)], list(columns))

    return documents.select("text").mapInArrow(scan, ", ".join(f"{c} long" for c in columns))


def repeated(found: DataFrame) -> DataFrame:
    """The values of ``hash`` that occur more than once."""
    return found.groupBy("hash").count().where("count > 1").select("hash")


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a ``row`` hash that tells apart rows repeating a doc_id."""
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def with_starts(documents: DataFrame, starts: DataFrame) -> DataFrame:
    """Add the sorted window starts found for each row; only rows that have any are shuffled."""
    grouped = starts.groupBy("row").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    table: Broadcast = bitmap(starts, "row", 24)

    def part(wanted: bool):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(held(table.value, batch.column("row").to_numpy().view(np.uint64)) == wanted))

        return documents.mapInArrow(scan, documents.schema)

    return part(True).join(grouped, "row", "left").unionByName(part(False).withColumn("starts", F.lit(None).cast("array<int>")))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in one of the ranges."""
    depth = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(depth)[:length] > 0


def runs(marked: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """For each text, the ranges of marked positions, counted from the text's beginning."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[bounds] = True
    begins, ends = marked.copy(), marked.copy()
    begins[1:] &= ~marked[:-1] | edge[1:-1]
    ends[:-1] &= ~marked[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(bounds, begins, "right") - 1
    pairs = pa.StructArray.from_arrays([pa.array((x - bounds[text]).astype(np.int32)) for x in (begins, ends)], ["start", "end"])
    return lists(pairs, np.bincount(text, minlength=len(bounds) - 1))
