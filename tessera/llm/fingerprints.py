"""Fingerprints of weighted terms by consistent weighted sampling.

A term is a run of three words, its weight the number of times a text holds
it. For every sample each term draws gamma-distributed numbers that depend on
the term alone; the term with the smallest draw for its weight is the sample.
Two texts agree on a sample with the probability of their generalised Jaccard
similarity, the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import WHITE_SPACE, Ranges, alphabet, chunks, mix, words
from tessera.session import load_table

LETTERS = alphabet(WHITE_SPACE, fold_case=True)
TERM_WORDS = 3
SAMPLES = 64
SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
# So many terms draw at a time, which keeps their numbers in a processor's cache.
BLOCK_TERMS = 1 << 10


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers that rise with the hashes."""
    return -np.log1p(-((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)


def _draws(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What terms draw for every sample, given their weights.

    ``hashes`` has a row per term and a column per sample. With weight one a
    term draws ``_exponential(hashes)``. That number and a second one add up to
    the gamma-distributed size, and their ratio gives one part of the
    gamma-distributed step, so all weights of a term share the same draws.
    """
    single = _exponential(hashes)
    size = single + _exponential(mix(hashes + np.uint64(1)))
    shift = _exponential(mix(hashes + np.uint64(2)))
    step = np.log(size / single) + shift
    level = np.floor((np.log(weights)[:, None] + shift) / step)
    return np.where(level == 0, single, size * np.exp(shift - step * (level + 1)))


def _least_draws(terms: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The smallest draw of each text for every sample; ``text`` is sorted."""
    least = np.full((texts, SAMPLES), np.inf, np.float32)
    for heavy in (False, True):
        chosen = np.flatnonzero((weights > 1) == heavy)
        for at in range(0, len(chosen), BLOCK_TERMS):
            some = chosen[at : at + BLOCK_TERMS]
            hashes = mix(terms[some][:, None] ^ SEEDS)
            starts = np.flatnonzero(np.diff(text[some], prepend=-1))
            # Draws of weight one rise with the hashes, so only the smallest hash needs its draw.
            found = np.minimum.reduceat(_draws(hashes, weights[some]), starts) if heavy else _exponential(np.minimum.reduceat(hashes, starts))
            rows = text[some][starts]
            least[rows] = np.minimum(least[rows], found.astype(np.float32))
    return least


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``SAMPLES`` 16-bit numbers for each text; a text without words has zeros.

    Terms are told apart by 64-bit hashes. A text of fewer than three words is
    one term.
    """
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for chunk in chunks(texts, 1 << 20):
        found = words(chunk, LETTERS)
        at, ranges = found.inside(TERM_WORDS), Ranges(found.hashes)
        short = np.flatnonzero((found.counts > 0) & (found.counts < TERM_WORDS))
        terms = np.concatenate((ranges.windows(TERM_WORDS)[at], ranges.hash(found.bounds[short], found.bounds[short + 1])))
        text = np.concatenate((np.searchsorted(found.bounds, at, "right") - 1, short))
        if not len(terms):
            continue
        order = np.lexsort((terms, text))
        terms, text = terms[order], text[order]
        first = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))))
        counts = np.diff(first, append=len(terms))
        least = _least_draws(terms[first], counts, text[first], len(chunk.offsets) - 1)
        held = np.unique(text)
        # A draw belongs to one term and level, so its bits name the sample.
        out[chunk.first + held] = (mix(least[held].view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
    return out


def _hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u2")]


def fingerprints(documents: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the signature of ``text`` in hexadecimal digits; null counts as empty."""
    kept = [c for c in documents.columns if c != "fingerprint"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(_hex(signatures(batch.column("text"))), pa.string())], [*kept, "fingerprint"])

    return documents.select(kept).mapInArrow(scan, documents.select(kept).schema.add("fingerprint", "string"))


def beside_successors(documents: DataFrame) -> DataFrame:
    """Deal documents out so that each one's successor in descending doc_id follows it.

    Returns part, guest, doc_id and text, sorted within partitions. Each part
    ends with a guest, the first document of the next part, so no order over
    all documents is needed in one task and texts are shuffled once.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) or [0.0])

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(-np.searchsorted(cuts, ids.to_numpy(), "left")).astype("int32")

    dealt = documents.select(part_of("doc_id").alias("part"), "doc_id", "text")
    heads = sorted(map(tuple, documents.select(part_of("doc_id").alias("part"), "doc_id").groupBy("part").agg(F.max("doc_id")).collect()))  # one row per part
    guests = documents.sparkSession.createDataFrame(
        [(heads[i - 1][0], doc_id) for i, (_, doc_id) in enumerate(heads)], "part int, doc_id long"
    )
    invited = documents.where(F.col("doc_id").isin([h[1] for h in heads])).join(F.broadcast(guests), "doc_id").select("part", F.lit(1).alias("guest"), "doc_id", "text")
    return (
        dealt.select("part", F.lit(0).alias("guest"), "doc_id", "text")
        .union(invited)
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", F.desc("doc_id"), "text")
    )


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    Each text's last third is replaced by the beginning of the next document
    in descending doc_id (after the last comes the first). Returns doc_id,
    n_chars, edited, both fingerprints, near_edited and near_next, the shares
    of samples on which the text agrees with its edit and with the next
    document. Null texts count as empty, rows with a null doc_id are left
    out, and rows that repeat a doc_id follow one another in the order of
    their texts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = pa.Table.from_batches([*([last] if last else []), batch.slice(at, 1000)]).combine_chunks().to_batches()[0]
                last = rows.slice(rows.num_rows - 1)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                kept = np.flatnonzero(rows.column("guest").to_numpy()[:-1] == 0)
                if not len(kept):
                    continue
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in kept]
                prints, changed = signatures(rows.column("text")), signatures(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(kept)),
                        pa.array([len(texts[i]) for i in kept]),
                        pa.array(edited, pa.string()),
                        pa.array(_hex(prints[kept]), pa.string()),
                        pa.array(_hex(changed), pa.string()),
                        pa.array((prints[kept] == changed).mean(axis=1)),
                        pa.array((prints[kept] == prints[kept + 1]).mean(axis=1)),
                    ],
                    ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    given = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return beside_successors(given).mapInArrow(
        scan, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def fingerprints_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and their likeness beside that of another document."""
    found = edited_likeness(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
