"""Mine phrases whose words stand together more often than their parts do apart.

Words get ids in the order of their frequency, so that nearly all pairs of
neighbours fall into few tiles of the table of all pairs. Crowded tiles are
counted by direct address, pairs in thin ones are sorted and counted. The
frequent pairs are then ranked in turn, and two of them that overlap form a
longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import Chunk, Words, alphabet, chunks, mix, words
from tessera.llm.shared_hashes import bitmap, bits_for, held
from tessera.llm.tables import saved
from tessera.session import load_table

BREAKS = b".,;:!?\n\v\f\r"
LETTERS = alphabet(b" \t" + BREAKS, fold_case=True)
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# The most frequent phrases have their rank as a short id, others their key.
# A tile holds the pairs of two runs of SIDE ids; a task keeps at most TILES of them.
RANKED = 1 << 16
SIDE = 512
TILES = 32
UNKNOWN_LANGUAGE = "und"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The keys of phrases, from those of their first and their last words."""
    return mix(left * np.uint64(3) + right)


def _keys(found: Words, languages: np.ndarray) -> np.ndarray:
    """The key of each word, which is another one in every language."""
    return mix(found.hashes + np.repeat(languages, found.counts))


def _texts(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased bytes of some words."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[chunk.data[at]])])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("language").to_numpy()
        for chunk in chunks(batch.column("text")):
            found = words(chunk, LETTERS)
            here = languages[chunk.rows]
            keys, first, n = np.unique(_keys(found, here.view(np.uint64)), return_index=True, return_counts=True)
            text = np.searchsorted(found.bounds, first, "right") - 1
            columns = [pa.array(keys.view(np.int64)), pa.array(here[text]), _texts(chunk, found.starts[first], found.ends[first]), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["phrase", "language", "word", "n"])


def _pairs(chunk: Chunk, languages: np.ndarray, common: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of common phrases that start at neighbouring words of a piece.

    ``common`` holds a bitmap of the common phrases of one word, of two words
    and so on; the pairs are phrases of one word more than its last.
    """
    found = words(chunk, LETTERS)
    breaks = np.zeros(len(chunk.data) + 1, np.int32)
    np.cumsum(IS_BREAK[chunk.data], out=breaks[1:])
    gap = np.zeros(len(found.hashes), np.int64)
    gap[1:] = breaks[found.starts[1:]] != breaks[found.ends[:-1]]
    inner = found.bounds[1:-1]
    gap[inner[inner < len(gap)]] = 1
    # Between pieces the count skips a place, so only words of one piece have neighbouring places.
    place = np.arange(len(gap)) + np.cumsum(gap)
    keys = _keys(found, languages)
    for level, table in enumerate(common):
        keep = held(table, keys)
        place, keys = place[keep], keys[keep]
        near = np.flatnonzero(place[1:] == place[:-1] + 1)
        left, right = keys[near], keys[near + 1]
        if level < len(common) - 1:
            place, keys = place[near], _joined(left, right)
    return left, right


def _pair_counts(common: list[Broadcast], ranked: Broadcast):
    """A function for ``mapInArrow``: how often each pair of common phrases occurs in a task's texts, by their ids."""
    across = RANKED // SIDE

    def rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(left.astype(np.uint64).view(np.int64)), pa.array(right.astype(np.uint64).view(np.int64)), pa.array(n)], ["left", "right", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(ranked.value)
        in_order = ranked.value[order]
        tiles: dict[int, np.ndarray] = {}

        def ids(keys: np.ndarray) -> np.ndarray:
            place = np.minimum(np.searchsorted(in_order, keys), len(in_order) - 1)
            return np.where(in_order[place] == keys, order[place].astype(np.uint64), keys)

        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            for chunk in chunks(batch.column("text")):
                left, right = map(ids, _pairs(chunk, languages[chunk.rows], [c.value for c in common]))
                short = (left < RANKED) & (right < RANKED)
                tile = np.where(short, left // SIDE * across + right // SIDE, across * across).astype(np.int64)
                for t in np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] > SIDE * SIDE // 64).tolist():
                    if t in tiles or len(tiles) < TILES:
                        here = tile == t
                        cells = (left[here] % SIDE * SIDE + right[here] % SIDE).astype(np.int64)
                        tiles[t] = tiles.get(t, 0) + np.bincount(cells, minlength=SIDE * SIDE)
                        left, right, tile = left[~here], right[~here], tile[~here]
                _, first, n = np.unique(_joined(mix(left), mix(right)), return_index=True, return_counts=True)
                yield rows(left[first], right[first], n)
        for t, cells in tiles.items():
            used = np.flatnonzero(cells)
            yield rows(t // across * SIDE + used // SIDE, t % across * SIDE + used % SIDE, cells[used])

    return scan


def _with_keys(ranked: Broadcast):
    """A function for ``mapInArrow``: the keys behind the ids of counted pairs, and those of the phrases they form."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right")]
            keys = [np.where(i < RANKED, ranked.value[np.minimum(i, len(ranked.value) - 1)], i) for i in ids]
            yield pa.RecordBatch.from_arrays([*(pa.array(k.view(np.int64)) for k in (_joined(*keys), *keys)), batch.column("n")], ["phrase", "left", "right", "n"])

    return scan


def _shared(phrases: DataFrame) -> tuple[Broadcast, Broadcast]:
    """What the tasks need to know about common phrases: a bitmap of all, and the keys of the most frequent ones."""
    top = [r.phrase for r in phrases.orderBy(F.desc("n"), "phrase").limit(RANKED).select("phrase").collect()]
    ranked = phrases.sparkSession.sparkContext.broadcast(np.array(top, np.int64).view(np.uint64))
    return bitmap(phrases, "phrase", bits_for(phrases.count())), ranked


def collocations(documents: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in a language, with their scores.

    Words are lower-cased (A-Z) and split at blanks and tabs; phrases do not
    cross line ends or the marks ``.,;:!?``. A phrase that occurs ``a`` times
    is cut in two parts that occur ``l`` and ``r`` times; of all cuts the one
    with the lowest ``score = floor(1000 * a * n / (l * r))`` counts, where
    ``n`` is the number of words in the language. A phrase is left out if a
    longer one that holds it occurs as often.

    Reads ``text`` and ``lang``; returns lang, phrase, a, l, r, n and score.
    A null text counts as empty, a null language as ``und``. Repeated rows
    count as often as they occur.
    """
    documents = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").withColumn("language", F.xxhash64("lang"))
    texts = documents.select("language", "text")
    counted = texts.mapInArrow(_word_counts, "phrase long, language long, word binary, n long")
    counted = saved(counted.groupBy("phrase", "language", F.col("word").cast("string").alias("words")).agg(F.sum("n").alias("n")), "words")
    totals = counted.groupBy("language").agg(F.sum("n").alias("total")).join(documents.select("language", "lang").distinct(), "language")

    # Every row knows how often its first one, two, ... words occur, and its last ones.
    level = counted.where(F.col("n") >= least).select("phrase", "language", "words", F.col("words").alias("last_word"), F.array("n").alias("firsts"), F.array("n").alias("lasts"), "n")
    common, found = [], []
    for _ in range(2, longest + 1):
        shorter = level if not found else found[-1]
        bits, ranked = _shared(shorter)
        if not len(ranked.value):
            break
        common.append(bits)
        pairs = texts.mapInArrow(_pair_counts(common, ranked), "left long, right long, n long")
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        pairs = pairs.mapInArrow(_with_keys(ranked), "phrase long, left long, right long, n long")
        first = shorter.select(F.col("phrase").alias("left"), "language", "words", "firsts")
        last = shorter.select(F.col("phrase").alias("right"), "last_word", "lasts")
        longer = pairs.join(first, "left").join(last, "right")
        grown = {"words": F.concat_ws(" ", "words", "last_word"), "firsts": F.concat("firsts", F.array("n")), "lasts": F.concat("lasts", F.array("n"))}
        found.append(saved(longer.withColumns(grown), "phrases"))
    if not found:
        return documents.sparkSession.createDataFrame([], "lang string, phrase string, a long, l long, r long, n long, score long")

    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    parts = F.size("firsts") - 1
    held_as_often = F.array(F.when(F.col("firsts")[parts - 1] == F.col("n"), F.col("left")), F.when(F.col("lasts")[parts - 1] == F.col("n"), F.col("right")))
    absorbed = phrases.select(F.explode(held_as_often).alias("phrase")).dropna().distinct()

    def cut(k: F.Column) -> F.Column:
        left, right = F.col("firsts")[k - 1], F.col("lasts")[parts - k]
        return F.struct(F.call_function("div", 1000 * _exact("n") * _exact("total"), _exact(left) * _exact(right)).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return (
        phrases.join(absorbed, "phrase", "left_anti")
        .join(totals, "language")
        .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), parts), cut)))
        .select("lang", F.col("words").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )


def _exact(count: F.Column | str) -> F.Column:
    """A count as a decimal, since products of counts can exceed 64 bits."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def strongest_collocations(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most, best first."""
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(load_table(spark, data_dir, "documents")).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
