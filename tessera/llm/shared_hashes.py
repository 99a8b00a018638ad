"""A fixed-size bitmap of hashes, broadcast to filter rows before a shuffle.

A hash whose bit is unset is certainly absent, so dropping its rows loses
nothing; a set bit may be a coincidence, so an exact join always follows. The
bitmap has the same size for any input. On larger corpora it only lets more
rows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def bits_for(hashes: int) -> int:
    """The size of a bitmap that few other hashes pass by coincidence, from 8 kB to 128 MB."""
    return min(30, max(16, hashes.bit_length() + 5))


def _bits(n_bytes: int) -> int:
    """The size of bitmaps that do not fill up as the corpus grows, at most 128 MB."""
    return min(30, max(BITS + 1, n_bytes.bit_length() - 5))


def bits_for_text(documents: DataFrame) -> int:
    """The size of bitmaps for the passages of a column ``text``."""
    return _bits(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)


def bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Broadcast ``2**bits`` bits in which the lowest bits of every value of ``column`` are set."""
    low = F.col(column).bitwiseAND((1 << bits) - 1)
    # A row holds 4,096 bits, so at most 2**(bits - 12) short rows reach the driver.
    words = (
        hashes.groupBy(F.shiftright(low, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(" + f"{column} & 63" + " as int))")).alias("set"))
        .groupBy(F.shiftright("word", 6).alias("block"))
        .agg(F.collect_list(F.struct("word", "set")).alias("words"))
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    for row in words.toLocalIterator():
        for word, value in row.words:
            table[word] = value
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    low = hashes & np.uint64(len(table) * 8 - 1)
    return (table[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def where_held(rows: DataFrame, column: str, table: Broadcast, wanted: bool = True) -> DataFrame:
    """The rows whose value of ``column``, a long without nulls, has its bit set, or with ``wanted`` False the others."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(held(table.value, batch.column(column).to_numpy().view(np.uint64)) == wanted))

    return rows.mapInArrow(scan, rows.schema)


def in_two_places(hashes: DataFrame, column: str) -> DataFrame:
    """Both halves of 64-bit hashes, for a bitmap that far fewer other hashes pass, see :func:`held_twice`."""
    return hashes.select(F.explode(F.array(column, F.shiftrightunsigned(column, 32))).alias(column))


def held_twice(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of both halves of each hash are set."""
    return held(table, hashes) & held(table, hashes >> np.uint64(32))
