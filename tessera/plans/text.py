"""Text jobs over the ``line_messages`` topic dump.

Each job keeps one row per message (a repeated delivery counts once),
decodes the value as UTF-8 with U+FFFD for invalid bytes, and tokenizes it
with one of the rules in :mod:`tessera.functions.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import alnum_tokens, space_tokens, word_tokens
from tessera.operators.wordcount import explode_tokens, top_words, word_counts
from tessera.session import load_table, run_dir
from tessera.sources.files import read_text_lines, write_text_lines
from tessera.sources.messages import distinct_messages, utf8_text


def message_texts(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, table: str = "line_messages"
) -> DataFrame:
    """Distinct messages of a topic dump (id, ``value`` and ``columns``) with ``text`` decoded."""
    msgs = distinct_messages(load_table(spark, data_dir, table), ["value", *(columns or [])])
    return msgs.withColumn("text", utf8_text("value"))


def stage_message_lines(spark: SparkSession, data_dir: str, files: int | None = None) -> str:
    """Write every non-null message value as text lines; return the file glob.

    ``files`` spreads the lines over that many files (one task each);
    by default the distinct step's own partitions decide.
    """
    out = run_dir(spark, "message-lines")
    texts = message_texts(spark, data_dir).filter(F.col("text").isNotNull()).select("text")
    write_text_lines(texts, out, files)
    return f"{out}/part-*"


def file_word_counts(spark: SparkSession, pattern: str) -> DataFrame:
    """``word, n`` over text files: ASCII letter-and-digit words, case kept."""
    lines = read_text_lines(spark, pattern)
    return word_counts(explode_tokens(lines, alnum_tokens("value")))


def file_word_count_top(spark: SparkSession, pattern: str, k: int = 3) -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent words in the files."""
    return top_words(file_word_counts(spark, pattern), k)


def file_word_count_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent words after writing the messages as text files."""
    return file_word_count_top(spark, stage_message_lines(spark, data_dir), 3)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` for every ASCII letter-and-digit word in the message texts."""
    texts = message_texts(spark, data_dir).filter(F.col("text").isNotNull())
    return word_counts(explode_tokens(texts, alnum_tokens("text")))


def text_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the message values over several text files, then read every line back."""
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_text_lines(spark, stage_message_lines(spark, data_dir, files=files))


def line_tokens_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token with its message's envelope fields."""
    texts = message_texts(spark, data_dir, ["key", "timestamp"]).withColumn("key_text", utf8_text("key"))
    rows = explode_tokens(
        texts, space_tokens("text"), keep=["partition", "offset", "timestamp", "key_text"], with_pos=True
    )
    return rows.select("partition", "offset", "timestamp", "key_text", "pos", "token")


def line_tokens_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lower-cased word token, numbered within its message."""
    texts = message_texts(spark, data_dir)
    return explode_tokens(texts, word_tokens("text"), keep=["partition", "offset"], with_pos=True)
