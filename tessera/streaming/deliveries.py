"""Drop repeated deliveries of messages with a few bits of state for each.

Deduplication on the message id keeps a state row per message for ever. Here
the offsets of a partition are cut into blocks, and a block's state is a
compressed bitmap of those seen: full blocks shrink to some tens of bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from tessera.sources.messages import ENVELOPE

BLOCK = 1 << 16
SEEN = T.StructType([T.StructField("seen", T.BinaryType())])


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first delivery of each offset in one block."""
    packed = np.frombuffer(zlib.decompress(state.get[0]), np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
    seen = np.unpackbits(packed)
    for frame in frames:
        first = frame[seen[frame["place"]] == 0].drop_duplicates("place")
        seen[first["place"]] = 1
        yield first[ENVELOPE.names]
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))


def _as_text(field: T.StructField) -> Column:
    # Numbers and times travel as text: pandas would round whole numbers next to nulls, and has no times after 2262.
    if isinstance(field.dataType, T.BinaryType):
        return F.col(field.name)
    return (F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)).cast("string").alias(field.name)


def _from_text(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(F.col(field.name).cast("long")).alias(field.name)
    return F.col(field.name).cast(field.dataType).alias(field.name)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id of a stream of envelopes, however often and late a message is repeated.

    For append-mode jobs without Python functions behind it; Spark allows no such
    state before the aggregates of update and complete mode, and cannot hand its
    rows straight to a pandas function. Other jobs use
    :func:`tessera.streaming.jobs.distinct_stream`. Offsets of one partition are spread over tasks by
    blocks. Messages without an offset count as one per topic and partition.
    """
    block, place = F.shiftright("offset", BLOCK.bit_length() - 1), F.coalesce(F.pmod("offset", F.lit(BLOCK)), F.lit(0)).cast("int")
    rows = messages.select(*map(_as_text, ENVELOPE.fields), block.alias("block"), place.alias("place"))
    out = T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, T.BinaryType) else T.StringType()) for f in ENVELOPE.fields])
    kept = rows.groupBy("topic", "partition", "block").applyInPandasWithState(_unseen, out, SEEN, "append", "NoTimeout")
    return kept.select(*map(_from_text, ENVELOPE.fields))
