"""Word counts per window of the time at which messages arrive, from a stream that keeps running.

A window ends by the clock, not by later messages, so it is emitted soon after
its end even if the topic falls silent. Spark's own windows follow a column and
its watermark; these use timers on keyed state, which need the RocksDB state
store (``STATE_STORE``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tessera.streaming.jobs import PARTIAL_SCHEMA, partial_counts

STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
CLOSED = "word string, start long, n long"


class ArrivalWindows(StatefulProcessor):
    """Counts one word in its open windows; a timer at the end of each emits it."""

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "starts array<long>, counts array<long>")

    def _read(self) -> dict[int, int]:
        return dict(zip(*self.open.get(), strict=True)) if self.open.exists() else {}

    def _write(self, counts: dict[int, int]) -> None:
        if counts:
            self.open.update((list(counts), list(counts.values())))
        else:
            self.open.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now, added = timerValues.getCurrentProcessingTimeInMs(), sum(int(r["c"].sum()) for r in rows)
        counts = self._read()
        for start in range(now - now % self.slide, now - self.size, -self.slide):
            if start not in counts:
                self.handle.registerTimer(start + self.size)
            counts[start] = counts.get(start, 0) + added
        self._write(counts)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start, counts = expiredTimerInfo.getExpiryTimeInMs() - self.size, self._read()
        if start in counts:
            yield pd.DataFrame({"word": [key[0]], "start": [start], "n": [counts.pop(start)]})
            self._write(counts)


def arrival_windows(tokens: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """``window_start, window_end, word, n`` of a stream of ``word``, each window once, after its end.

    ``size`` and ``slide`` are durations such as ``30 seconds``; windows are
    aligned to the epoch, and without a slide they do not overlap. All words of a
    micro-batch arrive when it starts. Words are counted per Arrow batch before the
    shuffle, so a frequent word is one row for thousands of tokens. Null words are left out.
    """
    length, step = (int(pd.Timedelta(d).total_seconds() * 1000) for d in (size, slide or size))
    if not 0 < step <= length:
        raise ValueError("a window must be at least as long as its slide")
    partial = tokens.select("word").where("word IS NOT NULL").mapInPandas(partial_counts, PARTIAL_SCHEMA)
    closed = partial.groupBy("word").transformWithStateInPandas(ArrivalWindows(length, step), CLOSED, "Append", "ProcessingTime")
    return closed.select(F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + length).alias("window_end"), "word", "n")
