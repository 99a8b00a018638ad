"""Remove byte strings that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import Chunk, Ranges, alphabet, chunks
from tessera.llm.passages import Stretches, covered, hashes, keyed, repeated, runs, stretches, with_starts
from tessera.llm.shared_hashes import bitmap, bits_for_text, held, held_twice, in_two_places
from tessera.llm.tables import saved
from tessera.llm.word_passages import removed
from tessera.session import load_table

BYTES = alphabet(b"", fold_case=False).value
# Every byte begins a window, so a chunk takes many times its size.
CHUNK = 1 << 18


def _stretches(chunk: Chunk, window: int) -> Stretches:
    return stretches(Ranges(BYTES[chunk.data]), chunk.offsets, window, window * 2 // 3)


def remove_repeated_strings(documents: DataFrame, window: int = 200) -> DataFrame:
    """Drop every byte inside a string of ``window`` bytes that also starts anywhere else.

    The other place may be in the same document and may overlap; strings do
    not cross documents and are judged on the input. Returns doc_id, n_bytes,
    ``spans`` (removed byte ranges) and ``kept``, the remaining UTF-8 bytes.
    Null texts count as empty; repeated rows repeat each other's strings.

    A run of windows with one anchor is settled as a whole if its text occurs
    twice. Single windows are compared only where repeated passages begin and
    end.
    """
    documents = keyed(documents)
    bits = bits_for_text(documents)
    # An anchor that passes by coincidence opens a whole run of windows.
    common = bitmap(in_two_places(repeated(hashes(documents, lambda chunk: (_stretches(chunk, window).anchors,), "hash", limit=CHUNK)), "hash"), "hash", bits)

    def wholes(chunk: Chunk) -> tuple[np.ndarray, ...]:
        found = _stretches(chunk, window)
        hit = held_twice(common.value, found.anchors)
        return found.wholes[hit], found.anchors[hit]

    once = saved(hashes(documents, wholes, "hash", "anchor", limit=CHUNK).groupBy("hash").agg(F.count("*").alias("n"), F.min("anchor").alias("anchor")).where("n = 1"), "single-runs")
    # A run that is absent here certainly occurs twice.
    single, partly = bitmap(once, "hash", bits - 1), bitmap(once, "anchor", bits - 1)

    def is_open(found: Stretches) -> np.ndarray:
        return held_twice(common.value, found.anchors) & held(single.value, found.wholes)

    def windows(chunk: Chunk) -> tuple[np.ndarray]:
        found = _stretches(chunk, window)
        unsure = is_open(found)
        values = [found.ranges.hash(at, at + window) for at in (found.windows(unsure), found.windows(held(partly.value, found.anchors) & ~unsure))]
        return (np.concatenate((values[0], np.unique(values[1]))),)

    twice = saved(repeated(hashes(documents, windows, "hash", limit=CHUNK)), "repeated-windows")
    likely = bitmap(twice, "hash", bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                found = _stretches(chunk, window)
                starts = found.windows(is_open(found))
                values = found.ranges.hash(starts, starts + window)
                hit = held(likely.value, values)
                starts, values = starts[hit], values[hit]
                text = np.searchsorted(chunk.offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), batch.column("row")[chunk.rows].take(pa.array(text)), pa.array((starts - chunk.offsets[text]).astype(np.int32))],
                    ["hash", "row", "start"],
                )

    starts = documents.mapInArrow(scan, "hash long, row long, start int").join(twice, "hash").select("row", "start")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                found = _stretches(chunk, window)
                settled = held_twice(common.value, found.anchors) & ~is_open(found)
                given = batch.column("starts")[chunk.rows]
                text = np.repeat(np.arange(len(given)), given.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                more = given.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + chunk.offsets[text]
                begins = np.concatenate((found.starts[settled], more))
                ends = np.concatenate(((found.starts + found.counts)[settled] - 1 + window, more + window))
                gone = covered(len(chunk.data), begins, ends)
                left = np.concatenate(([0], np.cumsum(~gone)))[chunk.offsets]
                kept = pa.BinaryArray.from_buffers(pa.binary(), len(given), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(chunk.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[chunk.rows], pa.array(np.diff(chunk.offsets)), runs(gone, chunk.offsets), kept], ["doc_id", "n_bytes", "spans", "kept"]
                )

    return with_starts(documents, starts).mapInArrow(
        cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in 200-byte strings that occur elsewhere, in how many spans, and a digest of the rest."""
    kept = remove_repeated_strings(load_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", removed("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
