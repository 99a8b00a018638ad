"""Byte-level BPE encoding and decoding with a public vocabulary, by recursive queries.

A text is cut where a word is followed by white space; no match of the split
pattern crosses such a cut. Each distinct piece is encoded once per worker: its
tokens are rows of (piece, position), and a recursive DuckDB query joins
neighbours with the merge table and contracts the leftmost pairs of least rank
until no pair can be merged. Decoding joins ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import Chunk, alphabet, chunks, hash_parts
from tessera.session import load_table

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES = alphabet(b"", fold_case=False).value
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
VISIBLE = (np.arange(256) > 32) & (np.arange(256) != 127)
PIECES_AT_ONCE = 10_000
KEPT_PIECES = 1_500_000
WORD_BYTES = 64

# Words: the leftmost pair of least rank is merged at each step. One window gives
# every token what stands around it, so a step is one sort and one join.
ENCODE_WORDS = """
WITH RECURSIVE steps AS (
    SELECT piece, place, token, m.rank::BIGINT * 4294967296 + place AS pair, 0 AS step
    FROM (SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY place) AS next_token FROM bytes) s
    LEFT JOIN merges m ON s.token = m.first AND s.next_token = m.second
    UNION ALL
    SELECT piece, place, s.token, m.rank::BIGINT * 4294967296 + place, step + 1
    FROM (
        SELECT piece, place, step,
            if(pair = least, pair >> 32, token)::INT AS token,
            CASE WHEN pair = least THEN second_token WHEN next_pair = least THEN least >> 32 ELSE next_token END::INT AS next_token
        FROM (
            SELECT *, min(pair) OVER (PARTITION BY piece) AS least, lag(pair) OVER places AS last_pair, lead(pair) OVER places AS next_pair,
                lead(token) OVER places AS next_token, lead(token, 2) OVER places AS second_token
            FROM steps WINDOW places AS (PARTITION BY piece ORDER BY place)
        )
        WHERE least IS NOT NULL AND last_pair IS DISTINCT FROM least
    ) s LEFT JOIN merges m ON s.token = m.first AND s.next_token = m.second
)
SELECT piece, token FROM steps JOIN (SELECT piece, max(step) AS step FROM steps GROUP BY piece) USING (piece, step)
ORDER BY piece, place
"""
# Long pieces, such as lines of dashes: a merge whose result can take part in a
# merge of lower rank is done alone; of the others, all occurrences in a piece that do not overlap are done at once.
ENCODE_LONG = """
WITH RECURSIVE steps AS (
    SELECT piece, place, token, 0 AS step FROM bytes
    UNION ALL
    SELECT piece, place, if(taken, rank, token), step + 1
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY piece ORDER BY place) AS merged_away
        FROM (
            SELECT piece, place, token, step, rank, least_rank,
                rank IS NOT DISTINCT FROM least_rank AND if(alone,
                    count(*) FILTER (rank = least_rank) OVER before = 1,
                    (n - coalesce(max(n) FILTER (rank IS DISTINCT FROM least_rank) OVER before, 0)) % 2 = 1) AS taken
            FROM (
                SELECT s.*, m.rank, m.alone, min(m.rank) OVER (PARTITION BY piece) AS least_rank
                FROM (
                    SELECT *, lead(token) OVER places AS next_token, row_number() OVER places AS n
                    FROM steps WINDOW places AS (PARTITION BY piece ORDER BY place)
                ) s LEFT JOIN merges m ON s.token = m.first AND s.next_token = m.second
            )
            WINDOW before AS (PARTITION BY piece ORDER BY place ROWS UNBOUNDED PRECEDING)
        )
        WHERE least_rank IS NOT NULL
    )
    WHERE NOT merged_away
)
SELECT piece, token FROM steps JOIN (SELECT piece, max(step) AS step FROM steps GROUP BY piece) USING (piece, step)
ORDER BY piece, place
"""
DECODE = "SELECT text, string_agg(characters, '' ORDER BY place) AS characters FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file, each with its id, which is also its merge rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Codec:
    """One worker's DuckDB connection and the ids of the pieces it has met.

    The connection is closed after each partition, and Arrow's free memory returned, since workers stay and later steps need it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        alone = {part for first, second, rank in merges for part in (first, second) if rank < part}
        first, second, rank = map(pa.array, zip(*merges, strict=True))
        self.merges = pa.table({"first": first, "second": second, "rank": rank, "alone": pa.array([m[2] in alone for m in merges])})
        self.vocabulary = pa.table({"token": pa.array(list(ranks.values()), pa.int32()), "characters": [t.decode("latin-1") for t in ranks]})
        self.forget()

    def __enter__(self) -> Codec:
        self.db = duckdb.connect(config={"threads": 1})
        self.db.register("given", self.merges)
        self.db.execute("CREATE TABLE merges AS SELECT first::INT AS first, second::INT AS second, rank::INT AS rank, alone FROM given")
        self.db.register("given", self.vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        return self

    def __exit__(self, *error: object) -> None:
        self.db.close()
        pa.default_memory_pool().release_unused()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, given from short to long, in a row, and how many each has."""
        ids, counts = [], []
        words = bisect_right(pieces, WORD_BYTES, key=len)
        blocks = [(ENCODE_WORDS, i, min(i + PIECES_AT_ONCE, words)) for i in range(0, words, PIECES_AT_ONCE)]
        blocks += [(ENCODE_LONG, i, i + PIECES_AT_ONCE) for i in range(words, len(pieces), PIECES_AT_ONCE)]
        for query, begin, end in blocks:
            some = pieces[begin:end]
            sizes = np.array([len(p) for p in some])
            self.db.register(
                "bytes",
                pa.table({"piece": np.repeat(np.arange(len(some), dtype=np.int32), sizes), "place": np.arange(sizes.sum(), dtype=np.int32), "token": self.single[np.frombuffer(b"".join(some), np.uint8)]}),
            )
            found = self.db.execute(query).fetchnumpy()
            ids.append(found["token"].astype(np.uint32))
            counts.append(np.bincount(found["piece"], minlength=len(some)))
        return np.concatenate([*ids, self.ids[:0]]), np.concatenate([*counts, self.at[:0]])

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        """Encode units that are not known yet."""
        pieces = [[p.encode() for p in self.split(u.decode())] for u in units]
        distinct = {p: i for i, p in enumerate(sorted({p for ps in pieces for p in ps}, key=len))}
        ids, counts = self._merge(list(distinct))
        starts = np.cumsum(counts) - counts
        flat = np.array([distinct[p] for ps in pieces for p in ps], np.int64)
        each = np.array([len(ps) for ps in pieces], np.int64)
        totals = np.add.reduceat(counts[flat], np.cumsum(each) - each) if len(flat) else each
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known)
        self.at = np.concatenate((self.at, len(self.ids) + np.cumsum(totals) - totals))[order]
        self.counts = np.concatenate((self.counts, totals))[order]
        self.ids = np.concatenate((self.ids, ids[_ranges(starts[flat], counts[flat])]))
        self.known = known[order]

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk's texts, and how many each text has."""
        data = chunk.data
        # White space begins a unit unless other white space may stand before it.
        wide = np.concatenate((np.zeros(3, np.uint8), data))
        solid = np.where(wide[2:-1] < 128, VISIBLE[wide[2:-1]], (wide[1:-2] != 0xC2) & ((wide[:-3] < 0xE1) | (wide[:-3] > 0xE3)))
        edge = np.zeros(len(data) + 1, bool)
        edge[:-1] = SPACE[data] & solid
        edge[chunk.offsets] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        hashes, first, unit = np.unique(hash_parts(BYTES[data], starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != hashes[inside]
        if new.any():
            if len(self.known) + new.sum() > KEPT_PIECES:
                self.forget()
                new[:] = True
            text = data.tobytes()
            self._learn(hashes[new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
            place = np.searchsorted(self.known, hashes)
        place = place[unit]
        counts = self.counts[place]
        sums = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[_ranges(self.at[place], counts)], np.diff(sums[np.searchsorted(starts, chunk.offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text, from the ids of all texts in a row."""
        self.db.register("ids", pa.table({"text": np.repeat(np.arange(len(counts), dtype=np.int32), counts), "place": np.arange(len(ids), dtype=np.int32), "token": ids.astype(np.int32)}))
        texts = [b""] * len(counts)
        for text, characters in self.db.execute(DECODE).fetchall():
            texts[text] = characters.encode("latin-1")
        return texts


# A worker drops a broadcast when it turns to a step without it; what it learnt goes with it.
_codecs: WeakKeyDictionary[Broadcast, Codec] = WeakKeyDictionary()


def _codec(ranks: Broadcast) -> Codec:
    if ranks not in _codecs:
        _codecs[ranks] = Codec(ranks.value)
    return _codecs[ranks]


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def tokenize(documents: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    With ``decoded``, also the bytes that the ids stand for. Other columns
    stay, except those that bear these names. A null text has no tokens.
    """
    kept = [c for c in documents.columns if c not in ("n_tokens", "ids", "decoded")]
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary does not grow with the documents

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _codec(shared) as codec:
            for batch in batches:
                for chunk in chunks(batch.column("text")):
                    ids, counts = codec.encode(chunk)
                    rows = batch.slice(chunk.first, len(counts))
                    columns = [*(rows.column(c) for c in kept), pa.array(counts), _binary(ids.astype("<u4"), counts)]
                    yield pa.RecordBatch.from_arrays([*columns, *([pa.array(codec.decode(ids, counts), pa.binary())] * decoded)], [*kept, "n_tokens", "ids", *["decoded"] * decoded])

    schema = documents.select(kept).schema.add("n_tokens", "long").add("ids", "binary")
    return documents.select(kept).mapInArrow(scan, schema.add("decoded", "binary") if decoded else schema)


def detokenize(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the binary column ``ids`` stands for; null counts as no ids."""
    kept = [c for c in tokens.columns if c != "decoded"]
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _codec(shared) as codec:
            for batch in batches:
                for chunk in chunks(batch.column("ids")):
                    texts = codec.decode(np.frombuffer(chunk.data.tobytes(), "<u4"), np.diff(chunk.offsets) // 4)
                    yield pa.RecordBatch.from_arrays([*(batch.column(c)[chunk.rows] for c in kept), pa.array(texts, pa.binary())], [*kept, "decoded"])

    return tokens.select(kept).mapInArrow(scan, tokens.select(kept).schema.add("decoded", "binary"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    done = tokenize(load_table(spark, data_dir, "documents").select("doc_id", "text"), ranks, decoded=True)
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
