"""Word counts and top-k over a column of text.

Counting is a plain ``groupBy(word).count()``: Spark combines counts
map-side before the shuffle, so a word that holds a third of all tokens
costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per token of the array expression ``tokens``, with ``keep`` columns."""
    keep = keep or []
    if with_pos:
        return df.select(*keep, F.posexplode(tokens).alias("pos", "token"))
    return df.select(*keep, F.explode(tokens).alias("token"))


def word_counts(tokens: DataFrame, word_col: str = "token") -> DataFrame:
    """``word, n``: occurrences of each distinct token."""
    return tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by word ascending.

    ``orderBy`` next to ``limit`` plans as a per-task top-k with one small
    merge, never a full sort of the vocabulary; ranks are numbered on the
    ``k`` survivors only.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).alias("rank"), "word", "n")
