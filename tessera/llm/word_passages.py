"""Remove passages of words that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import WHITE_SPACE, Chunk, Ranges, Words, alphabet, chunks, words
from tessera.llm.passages import Stretches, covered, hashes, keyed, repeated, runs, stretches, with_starts
from tessera.llm.shared_hashes import bitmap, bits_for_text, held
from tessera.llm.tables import saved
from tessera.session import load_table

LETTERS = alphabet(WHITE_SPACE, fold_case=False)


def _stretches(chunk: Chunk, window: int) -> tuple[Words, Stretches, np.ndarray]:
    """A chunk's words, its runs of windows with one anchor, and the text of each run."""
    found = words(chunk, LETTERS)
    stretched = stretches(Ranges(found.hashes), found.bounds, window, window // 2 + 1)
    return found, stretched, np.searchsorted(found.bounds, stretched.starts, "right") - 1


def _once_per_text(chunk: Chunk, window: int) -> np.ndarray:
    _, found, text = _stretches(chunk, window)
    order = np.lexsort((found.anchors, text))
    anchors, text = found.anchors[order], text[order]
    return anchors[np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))[: len(anchors)]]


def remove_known_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Drop every word inside ``window`` words that a document with a smaller doc_id also holds.

    Words are split at ASCII white space and compared as they are. Windows are
    judged on the input, so a passage stays only in its first document, and a
    passage repeated within one document stays. Returns doc_id, n_words,
    ``spans`` (removed ranges of word positions) and ``text``, the remaining
    words joined by one space. Null texts count as empty. Rows that share a
    doc_id do not affect each other; a row with a null doc_id is kept whole
    and affects no other.

    A run of windows with one anchor is settled as a whole if an earlier
    document holds all of it. Single windows are compared only where runs
    differ but share an anchor.
    """
    documents = keyed(documents).withColumn("holder", F.xxhash64("doc_id"))
    named, kind = documents.where("doc_id IS NOT NULL"), dict(documents.dtypes)["doc_id"]
    bits = bits_for_text(documents)
    common = bitmap(repeated(hashes(named, lambda chunk: (_once_per_text(chunk, window),), "hash")), "hash", bits)

    def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                _, found, text = _stretches(chunk, window)
                hit = held(common.value, found.anchors)
                columns = [pa.array(x[hit].view(np.int64)) for x in (found.wholes, found.anchors)]
                yield pa.RecordBatch.from_arrays([*columns, batch.column("doc_id")[chunk.rows].take(pa.array(text[hit]))], ["hash", "anchor", "doc_id"])

    holders = named.select("doc_id", "text").mapInArrow(whole_runs, f"hash long, anchor long, doc_id {kind}").groupBy("hash").agg(F.min("anchor").alias("anchor"), F.min("doc_id").alias("doc_id"))
    holders = saved(holders.select("anchor", F.col("hash").bitwiseXOR(F.xxhash64("doc_id")).alias("held")), "first-holders")
    # A document that is absent here with a run certainly has it from an earlier one.
    first_held = bitmap(holders, "held", bits)
    # Only runs that differ but share an anchor can have some of their windows in common.
    mixed = bitmap(holders.groupBy("anchor").count().where("count > 1"), "anchor", bits)

    def is_first(found: Stretches, holder: np.ndarray) -> np.ndarray:
        return held(first_held.value, found.wholes ^ holder)

    def unsettled(likely: Broadcast | None = None) -> DataFrame:
        """Runs that may be the first of their kind, window by window where others may share a part; ``likely`` filters them."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch.column("text")):
                    split, found, text = _stretches(chunk, window)
                    unsure = held(common.value, found.anchors) & is_first(found, batch.column("holder")[chunk.rows].to_numpy().view(np.uint64)[text])
                    parted = held(mixed.value, found.anchors)
                    single, alike = found.windows(unsure & parted), np.flatnonzero(unsure & ~parted)
                    values = np.concatenate((found.ranges.hash(single, single + window), found.wholes[alike]))
                    starts, counts = np.concatenate((single, found.starts[alike])), np.concatenate((np.ones_like(single), found.counts[alike]))
                    if likely is not None:
                        hit = held(likely.value, values)
                        values, starts, counts = values[hit], starts[hit], counts[hit]
                    text = np.searchsorted(split.bounds, starts, "right") - 1
                    place = starts - split.bounds[text]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(values.view(np.int64)),
                            *(batch.column(c)[chunk.rows].take(pa.array(text)) for c in ("doc_id", "row")),
                            *(pa.array(x.astype(np.int32)) for x in (place, place + counts - 1)),
                        ],
                        ["hash", "doc_id", "row", "start", "last"],
                    )

        return named.mapInArrow(scan, f"hash long, doc_id {kind}, row long, start int, last int")

    first = unsettled().groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last_id")).where("first < last_id").select("hash", "first")
    first = saved(first, "first-windows")
    later = unsettled(bitmap(first, "hash", bits)).join(first, "hash").where("first < doc_id").select("row", F.explode(F.sequence("start", "last")).alias("start"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, whole, of = _stretches(chunk, window)
                starts, ids = batch.column("starts")[chunk.rows], batch.column("doc_id")[chunk.rows]
                settled = held(common.value, whole.anchors) & ~is_first(whole, batch.column("holder")[chunk.rows].to_numpy().view(np.uint64)[of])
                settled &= ids.is_valid().to_numpy(zero_copy_only=False)[of]
                text = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                begins = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + found.bounds[text]
                begins, ends = np.concatenate((whole.starts[settled], begins)), np.concatenate(((whole.starts + whole.counts)[settled] - 1 + window, begins + window))
                gone = covered(len(found.hashes), begins, ends)
                data = chunk.data.tobytes()
                kept = []
                for i in range(len(starts)):
                    parts = data[chunk.offsets[i] : chunk.offsets[i + 1]].split()
                    here = gone[found.bounds[i] : found.bounds[i + 1]]
                    kept.append(b" ".join(compress(parts, (~here).tolist()) if here.any() else parts))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(found.counts.astype(np.int64)), runs(gone, found.bounds), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "spans", "text"],
                )

    return with_starts(documents, later).mapInArrow(
        cut, f"doc_id {kind}, n_words long, spans array<struct<start: int, end: int>>, text string"
    )


def removed(spans: str) -> F.Column:
    """The total length of ranges that do not overlap."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda sum_, span: sum_ + span["end"] - span["start"])


def known_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in thirteen words known from an earlier document, and a digest of the rest."""
    kept = remove_known_passages(load_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", removed("spans").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
