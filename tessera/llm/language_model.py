"""A hidden Markov language model: latent states emit word classes, classes emit words.

Every word belongs to one of ``CLASSES`` classes by its hash. Baum-Welch counts
are summed over all partitions to train the states; the scaled forward
recursion gives the exact likelihood of a text. Within its class a word has
its share of the training counts, so the model covers the whole vocabulary
while the trained tables keep their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tessera.llm.hashing import WHITE_SPACE, alphabet, chunks, lists, words
from tessera.llm.tables import saved
from tessera.session import load_table

LETTERS = alphabet(WHITE_SPACE, fold_case=True)
CLASSES = 512
STATES = 8
END = CLASSES
FREQUENT_WORDS = 1 << 18
TOGETHER = 1 << 21


class Chain(NamedTuple):
    """State probabilities of a hidden Markov model: at the start, from state to state, and of each symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Model(NamedTuple):
    """A trained model: the chain, the word counts, and the sizes that normalise them."""

    chain: Chain
    vocabulary: DataFrame
    class_sizes: np.ndarray
    tokens: int
    types: int


class Tokens(NamedTuple):
    """The word hashes of consecutive texts: rows ``first`` and on, text i from ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def classes(self) -> np.ndarray:
        return ((self.hashes >> np.uint64(32)) % np.uint64(CLASSES)).astype(np.int64)


def _tokens(texts: pa.Array) -> Iterator[Tokens]:
    """The words of a column, about ``TOGETHER`` at once, so that few long texts do not set the pace."""
    first, hashes, bounds = 0, [], [np.zeros(1, np.int64)]
    for chunk in chunks(texts):
        found = words(chunk, LETTERS)
        hashes.append(found.hashes)
        bounds.append(found.bounds[1:] + bounds[-1][-1])
        if bounds[-1][-1] >= TOGETHER or chunk.rows.stop == len(texts):
            yield Tokens(first, np.concatenate(hashes), np.concatenate(bounds))
            first, hashes, bounds = chunk.rows.stop, [], [np.zeros(1, np.int64)]


class Sequences(NamedTuple):
    """Texts as symbols in the order of time: first symbols of all texts, then second ones.

    ``active`` says how many texts reach each step; longer texts come first.
    """

    symbols: np.ndarray
    text: np.ndarray
    active: np.ndarray


def _sequences(found: Tokens) -> Sequences:
    """The word classes of each text, followed by the end symbol."""
    bounds = found.bounds
    lengths = np.diff(bounds) + 1
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    begins = np.cumsum(sizes) - sizes
    step = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    source = np.repeat(bounds[:-1][order], sizes) + step
    last = step == np.repeat(sizes - 1, sizes)
    classes = np.append(found.classes, 0).astype(np.int16)
    symbols = np.where(last, END, classes[np.where(last, 0, source)])
    by_time = np.argsort(step.astype(np.uint16) if len(step) and step.max() < 65536 else step, kind="stable")
    return Sequences(symbols[by_time], np.repeat(order, sizes)[by_time], np.bincount(step))


def _forward(chain: Chain, given: Sequences, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The probability of each symbol given the ones before it, and the state probabilities after it."""
    scale = np.empty(len(given.symbols))
    states = np.empty((len(given.symbols), len(chain.start)), np.float32) if keep else None
    emit, at, now = np.ascontiguousarray(chain.emit.T), 0, None
    for n in given.active:
        now = (chain.start if now is None else now[:n] @ chain.move) * emit[given.symbols[at : at + n]]
        total = now.sum(axis=1)
        now /= total[:, None]
        scale[at : at + n] = total
        if keep:
            states[at : at + n] = now
        at += n
    return scale, states


def log_likelihood(chain: Chain, given: Sequences, texts: int) -> np.ndarray:
    """The exact log10 probability of each text's symbols."""
    return np.bincount(given.text, np.log10(_forward(chain, given)[0]), minlength=texts)


def expected_counts(chain: Chain, given: Sequences) -> Chain:
    """How often the states are expected at the start, after one another, and with each symbol."""
    scale, states = _forward(chain, given, keep=True)
    emit, move = np.ascontiguousarray(chain.emit.T), np.zeros_like(chain.move)
    ends = np.cumsum(given.active)
    after = np.ones((0, len(chain.start)))
    for n, end in zip(given.active[::-1], ends[::-1], strict=True):
        before = states[end - n : end].copy()
        # ``after`` holds, per text that goes on, what the rest of it says about the next state.
        move += before[: len(after)].T @ after
        back = np.ones((n, len(chain.start)))
        back[: len(after)] = after @ chain.move.T
        states[end - n : end] = before * back
        after = back * emit[given.symbols[end - n : end]] / scale[end - n : end, None]
    emitted = np.stack([np.bincount(given.symbols, states[:, s], minlength=CLASSES + 1) for s in range(len(chain.start))])
    return Chain(states[: given.active[0]].sum(axis=0, dtype=np.float64) if len(given.active) else np.zeros(len(chain.start)), move * chain.move, emitted)


def _normalised(counts: Chain) -> Chain:
    """Probabilities from counts; a little is added so that nothing is impossible."""
    return Chain(*((c + 0.1) / (c + 0.1).sum(axis=-1, keepdims=True) for c in counts))


def _first_guess(pairs: np.ndarray, rounds: int = 100) -> Chain:
    """Train on the counts of neighbouring symbols alone, which fit on one machine whatever the input."""
    rng = np.random.default_rng(1)
    chain = Chain(np.full(STATES, 1 / STATES), np.eye(STATES) * 0.8 + 0.2 / STATES, (pairs.sum(axis=0) + 1.0) * rng.uniform(0.5, 1.5, (STATES, CLASSES + 1)))
    chain = chain._replace(emit=chain.emit / chain.emit.sum(axis=1, keepdims=True))
    for _ in range(rounds):
        ahead, behind = chain.move @ chain.emit, (chain.start[:, None] * chain.emit).T @ chain.move
        weight = pairs / np.maximum(behind @ chain.emit, 1e-300)
        first = chain.start[:, None] * chain.emit * (ahead @ weight.T)
        second = chain.emit * (behind.T @ weight)
        move = chain.start[:, None] * chain.move * (chain.emit @ weight @ chain.emit.T)
        chain = _normalised(Chain(first.sum(axis=1), move, first + second))
    return chain


def _sums(texts: DataFrame, cells: int, count) -> np.ndarray:
    """Add up the arrays that ``count`` makes of all texts; each task sends one row per cell."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for batch in batches:
            for found in _tokens(batch.column("text")):
                total += count(found)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "value"])

    out = np.zeros(cells)
    for cell, value in texts.select("text").mapInArrow(scan, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out


def train(texts: DataFrame, rounds: int = 2) -> Model:
    """Learn word counts and latent states from the column ``text``; null counts as empty."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words(chunk, LETTERS).hashes for chunk in chunks(batch.column("text"))]
            values, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "n"])

    vocabulary = saved(texts.select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    class_of = F.pmod(F.shiftrightunsigned("word", 32), F.lit(CLASSES))
    sizes = {r[0]: r[1:] for r in vocabulary.groupBy(class_of).agg(F.sum("n"), F.count("*")).collect()}
    n_texts = texts.count()

    def pairs(found: Tokens) -> np.ndarray:
        classes = np.insert(found.classes, found.bounds[1:], END)
        inside = classes[:-1] != END
        return np.bincount(classes[:-1][inside] * (CLASSES + 1) + classes[1:][inside], minlength=(CLASSES + 1) ** 2)

    chain = _first_guess(_sums(texts, (CLASSES + 1) ** 2, pairs).reshape(CLASSES + 1, -1))
    shapes = [STATES, STATES * STATES, STATES * (CLASSES + 1)]
    for _ in range(rounds):

        def counts(found: Tokens, chain: Chain = chain) -> np.ndarray:
            return np.concatenate([c.ravel() for c in expected_counts(chain, _sequences(found))])

        start, move, emit = np.split(_sums(texts, sum(shapes), counts), np.cumsum(shapes)[:-1])
        chain = _normalised(Chain(start, move.reshape(STATES, STATES), emit.reshape(STATES, -1)))
    class_sizes = np.array([sum(sizes.get(c, (0, 0))) + 1 for c in range(CLASSES)], float)
    return Model(chain, vocabulary, class_sizes, sum(s[0] for s in sizes.values()) + n_texts, sum(s[1] for s in sizes.values()) + (n_texts > 0))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add the log10 probability of each text under the model and under plain word counts.

    Tokens are the words of ``text`` with A-Z lower-cased, split at ASCII
    white space, and an end; a null text has only the end. Returns the other
    columns with n_tokens, n_known (tokens seen in training), base_score
    (counts with one added) and score. Repeated rows are scored each.
    """
    kept = [c for c in documents.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    spark = documents.sparkSession
    vocabulary = model.vocabulary
    # The most frequent words are looked up in place; there are at most FREQUENT_WORDS.
    by_count = vocabulary.groupBy(F.floor(F.log2("n") * 8).alias("level")).count().orderBy(F.desc("level")).collect()
    level, room = None, FREQUENT_WORDS
    for row in by_count:
        room -= row["count"]
        if room < 0:
            break
        level = row["level"]
    is_frequent = F.floor(F.log2("n") * 8) >= level if level is not None else F.lit(False)
    frequent = vocabulary.where(is_frequent).toArrow()
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast((frequent["word"].to_numpy().view(np.uint64)[order], np.append(np.log10(frequent["n"].to_numpy()[order] + 1.0), 0)))
    chain, class_sizes = model.chain, np.log10(model.class_sizes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = table.value
        for batch in batches:
            for found in _tokens(batch.column("text")):
                lengths = np.diff(found.bounds)
                texts = len(lengths)
                text = np.repeat(np.arange(texts), lengths)
                place = np.searchsorted(known, found.hashes)
                here = np.append(known, 0)[place] == found.hashes
                here &= place < len(known)
                likelihood = log_likelihood(chain, _sequences(found), texts) - np.bincount(text, class_sizes[found.classes], minlength=texts)
                rows = batch.slice(found.first, texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in [*kept, "_row"]),
                        pa.array(lengths + 1),
                        pa.array(np.bincount(text[here], minlength=texts)),
                        pa.array(np.bincount(text, np.where(here, logs[place], 0), minlength=texts), pa.float64()),
                        pa.array(likelihood, pa.float64()),
                        lists(found.hashes[~here].view(np.int64), np.bincount(text[~here], minlength=texts)),
                    ],
                    [*kept, "_row", "n_tokens", "n_frequent", "word_logs", "likelihood", "rare"],
                )

    given = documents.select(*kept, "text", F.monotonically_increasing_id().alias("_row"))
    schema = given.drop("text").schema.add("n_tokens", "long").add("n_frequent", "long").add("word_logs", "double").add("likelihood", "double").add("rare", ArrayType(LongType()))
    scored = saved(given.mapInArrow(scan, schema), "scored")
    rare = (
        scored.select("_row", F.explode("rare").alias("word"))
        .join(vocabulary.where(~is_frequent), "word")
        .groupBy("_row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    end_count = model.tokens - (vocabulary.agg(F.sum("n")).first()[0] or 0)
    logs = F.col("word_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *kept,
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(end_count > 0)).alias("n_known"),
        (logs + float(np.log10(end_count + 1)) - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        (logs + F.col("likelihood")).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learnt from those outside a held-out seventh."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2)
    model = train(documents.where("NOT held_out"))
    return score(documents, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
