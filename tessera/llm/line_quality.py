"""Judge the quality of texts by their lines.

A conditional random field labels every line good or bad from its own make-up
and that of the lines around it; neighbours tend to share a label. A text's
quality is how probably its lines are good, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.hashing import WHITE_SPACE, Chunk, alphabet, chunks, lists, mix, words
from tessera.session import load_table

LINES = alphabet(b"\n\r", fold_case=False)
WORDS = alphabet(WHITE_SPACE, fold_case=True)
# Texts of each label to learn from, and the most lines that one of them may have.
LABELLED_TEXTS = 2000
LABELLED_LINES = 200
STEPS = 150


def _kinds_of_bytes() -> np.ndarray:
    """Lower-case letters, capitals, digits, blanks, marks of ordinary prose, other marks, other bytes."""
    kinds = np.full(256, 6, np.uint8)
    for byte in range(128):
        c = chr(byte)
        kinds[byte] = 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:?'\"()-" else 5
    return kinds


KINDS = _kinds_of_bytes()


class Lines(NamedTuple):
    """The lines of a chunk that are not empty: their make-up, lengths, and where each text's lines begin."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def _new(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which values occur for the first time in their group."""
    first = np.zeros(len(values), bool)
    first[np.unique(mix(values + mix(group.astype(np.uint64))), return_index=True)[1]] = True
    return first


def read_lines(chunk: Chunk) -> Lines:
    """Describe every line of a chunk of texts by numbers."""
    found, inside = words(chunk, LINES), words(chunk, WORDS)
    sizes = found.ends - found.starts
    kinds = KINDS[chunk.data]
    shares = []
    for kind in range(7):
        sums = np.concatenate(([0], np.cumsum(kinds == kind, dtype=np.int32)))
        shares.append((sums[found.ends] - sums[found.starts]) / sizes)
    line = np.searchsorted(found.starts, inside.starts, "right") - 1
    text = np.repeat(np.arange(len(found.counts)), found.counts)

    def share(of: np.ndarray) -> np.ndarray:
        return np.bincount(line, of, minlength=len(sizes)) / np.maximum(n, 1)

    n = np.bincount(line, minlength=len(sizes))
    odd_end = kinds[inside.ends - 1] == 5
    columns = [*shares, share(_new(inside.hashes, line)), share(_new(inside.hashes, text[line])), share(odd_end), np.log1p(share(inside.ends - inside.starts)), np.log1p(n), _new(found.hashes, text)]
    return Lines(np.stack(columns, axis=1).astype(np.float32), sizes, found.bounds)


def _with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The features of each line, of the one before and of the one after, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    counts = np.diff(bounds)
    before[bounds[:-1][counts > 0]] = 0
    after[bounds[1:][counts > 0] - 1] = 0
    return np.concatenate((features, before, after, np.ones((len(features), 1), np.float32)), axis=1)


class Marginals(NamedTuple):
    """The probability of each label (bad, good), and of each pair with the label before; the last axis is the line."""

    labels: np.ndarray
    pairs: np.ndarray


def forward_backward(scores: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> Marginals:
    """Exact marginals of a chain of good and bad lines per text.

    ``scores`` says how much each line speaks for good, ``moves[i, j]`` how
    well label j follows label i. All chains are run at once: products of
    the steps' matrices over 1, 2, 4, ... lines give the sums over all paths. At the
    beginning of a text both rows of its matrix are equal, which forgets the text before.
    """
    firsts = bounds[:-1][np.diff(bounds) > 0]
    # Indexed by the label before, the label of the line, and the line.
    step = np.repeat(moves[:, :, None], len(scores), axis=2)
    step[:, :, firsts] = 0
    step[:, 1] += scores
    step = np.exp(step - step.max(axis=(0, 1)))
    ahead, behind = step.copy(), np.concatenate((step[:, :, 1:], np.ones((2, 2, 1))), axis=2)[:, :, : len(scores)]
    reach, longest = 1, int(np.diff(bounds).max(initial=0))
    while reach < longest:
        ahead[:, :, reach:] = _product(ahead[:, :, :-reach], ahead[:, :, reach:])
        behind[:, :, :-reach] = _product(behind[:, :, :-reach], behind[:, :, reach:])
        reach *= 2
    forward, backward = ahead[0], behind.sum(axis=1)
    labels = forward * backward
    pairs = np.zeros_like(step)
    pairs[:, :, 1:] = forward[:, None, :-1] * step[:, :, 1:] * backward[None, :, 1:]
    pairs[:, :, firsts] = 0
    return Marginals(labels / labels.sum(axis=0), pairs / np.maximum(pairs.sum(axis=(0, 1)), 1e-300))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The products of two rows of 2 x 2 matrices, each scaled to a sum of 1."""
    product = a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]
    return product / product.sum(axis=(0, 1))


class LineModel(NamedTuple):
    """A trained field, and the curve that turns the good share of a text into its quality."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float
    usual: float

    def read(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, and the quality of each text."""
        x = _with_neighbours((lines.features - self.mean) / self.scale, lines.bounds)
        good = forward_backward(x @ self.weights, self.moves, lines.bounds).labels[1]
        share = _good_share(good, lines)
        return good, np.where(np.diff(lines.bounds) > 0, _logistic(self.slope * share + self.offset), self.usual)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _good_share(good: np.ndarray, lines: Lines) -> np.ndarray:
    counts = np.diff(lines.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(text, good * lines.sizes, minlength=len(counts)) / np.maximum(np.bincount(text, lines.sizes, minlength=len(counts)), 1)


def _ascend(start: list[np.ndarray], gradient, steps: int = STEPS, rate: float = 0.1) -> list[np.ndarray]:
    """Follow a gradient upwards with steps that adapt to each parameter (Adam)."""
    values = [np.array(v, float) for v in start]
    mean, square = [v * 0 for v in values], [v * 0 for v in values]
    for t in range(1, steps + 1):
        for i, g in enumerate(gradient(*values)):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            values[i] = values[i] + rate * mean[i] / (1 - 0.9**t) / (np.sqrt(square[i] / (1 - 0.999**t)) + 1e-8)
    return values


def fit_lines(lines: Lines, good: np.ndarray, weight: np.ndarray) -> LineModel:
    """Learn from texts that are labelled as a whole.

    At first every line has its text's label and is seen by itself, since whole texts say nothing about
    how labels follow each other. Then the lines of a bad text that seem good become good,
    except the worst one, and the field learns from lines and their neighbours.
    ``weight`` says how many texts each one stands for.
    """
    counts = np.diff(lines.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    mean, scale = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    x = _with_neighbours((lines.features - mean) / scale, lines.bounds).astype(float)
    later = np.ones(len(x), bool)
    later[lines.bounds[:-1][counts > 0]] = False
    weights, moves, label = np.zeros(x.shape[1]), np.zeros((2, 2)), good[text]
    own = np.isin(np.arange(x.shape[1]), [*range(lines.features.shape[1]), x.shape[1] - 1])
    for used, linked in ((own, 0), (np.ones_like(own), 1)):
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[:-1][later[1:]], label[1:][later[1:]]), 1)

        def gradient(weights: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = forward_backward(x @ weights, moves, lines.bounds)
            return used * (x.T @ (label - found.labels[1]) / len(x) - 1e-4 * weights), linked * ((seen - found.pairs.sum(axis=2)) / len(x) - 1e-4 * moves)

        weights, moves = _ascend([weights, moves], gradient)
        marginal = forward_backward(x @ weights, moves, lines.bounds).labels[1]
        order = np.lexsort((marginal, text))
        worst = order[np.concatenate(([True], text[order][1:] != text[order][:-1]))]
        label = np.where(good[text] == 1, 1, marginal > 0.5).astype(int)
        label[worst] = good[text[worst]]
    share = _good_share(marginal, lines)

    def curve(slope: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        miss = weight * (good - _logistic(slope * share + offset)) / weight.sum()
        return (miss * share).sum() - 1e-4 * slope, miss.sum()

    slope, offset = _ascend([np.array(1.0), np.array(0.0)], curve, steps=1000)
    return LineModel(mean, scale, weights, moves, float(slope), float(offset), float((good * weight).sum() / weight.sum()))


def learn_quality(documents: DataFrame, labels: DataFrame) -> LineModel | None:
    """Train on labelled documents; None if there is none with words.

    ``labels`` holds doc_id and quality (1 good, 0 bad). Of each label, at most
    ``LABELLED_TEXTS`` documents of up to ``LABELLED_LINES`` lines are read.
    Rows with nulls are left out; a document labelled both ways is bad.
    """
    labels = labels.select("doc_id", "quality").where("quality IN (0, 1)").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS) for q in (0, 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                lines = read_lines(chunk)
                for i in np.flatnonzero((lines.bounds[1:] > lines.bounds[:-1]) & (lines.bounds[1:] - lines.bounds[:-1] <= LABELLED_LINES)).tolist():
                    here = slice(lines.bounds[i], lines.bounds[i + 1])
                    columns = [[batch.column("quality")[chunk.first + i].as_py()], [lines.features[here].tobytes()], [lines.sizes[here].tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["quality", "features", "sizes"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
    rows = texts.mapInArrow(describe, "quality int, features binary, sizes binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.quality, r.features, r.sizes))
    sizes = [np.frombuffer(r.sizes, np.int64) for r in rows]
    features = np.concatenate([np.frombuffer(r.features, np.float32) for r in rows]).reshape(sum(map(len, sizes)), -1)
    good = np.array([r.quality for r in rows])
    of_label = dict(labels.groupBy("quality").count().collect())
    weight = np.array([of_label[q] for q in good]) / np.bincount(good, minlength=2)[good]
    return fit_lines(Lines(features, np.concatenate(sizes), np.concatenate(([0], np.cumsum([len(s) for s in sizes])))), good, weight)


def judge_quality(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """Add ``quality``, from 0 to 1, and ``lines``, the probability that each line is good.

    Empty lines do not count. A null text or one without lines gets the share of good ones
    among the labelled texts, and without a model every text gets 0.5.
    All other columns stay, except those that bear these names; every row is judged for itself.
    """
    kept = [c for c in documents.columns if c not in ("quality", "lines")]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                lines = read_lines(chunk)
                good, quality = shared.value.read(lines) if shared.value else (np.full(len(lines.sizes), 0.5), np.full(len(chunk.offsets) - 1, 0.5))
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[chunk.rows] for c in kept), pa.array(quality), lists(good, np.diff(lines.bounds))], [*kept, "quality", "lines"])

    return documents.select(kept).mapInArrow(scan, documents.select(kept).schema.add("quality", "double").add("lines", ArrayType(DoubleType())))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones."""
    documents, labels = load_table(spark, data_dir, "documents").select("doc_id", "text"), load_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    judged = judge_quality(documents, learn_quality(documents, labels.where(~held_out)))
    return judged.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))
