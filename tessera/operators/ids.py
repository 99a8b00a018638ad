"""Dense integer ids for keys, and the reverse dictionary.

Ids follow key order (UTF-8 byte order, which is how Spark compares
strings): the k-th distinct key gets ``start + k``. A global
``row_number()`` would funnel every key through one task, and
``monotonically_increasing_id`` leaves gaps, so numbering goes through
:func:`tessera.operators.ranking.ordered_row_number`: range partitions,
per-task positions and a small table of per-task offsets. Ids therefore do
not depend on how the input is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_row_number


def build_id_dictionary(keys: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """``key_col, id``: one row per distinct non-null key, ids ``start..start+n-1``."""
    distinct = keys.select(key_col).filter(F.col(key_col).isNotNull()).distinct()
    numbered = ordered_row_number(distinct, [], [F.col(key_col)], rank_col="id", start=start)
    return numbered.select(key_col, F.col("id").cast("long").alias("id"))


def extend_id_dictionary(keys: DataFrame, key_col: str, day: dt.date, table_dir: str) -> None:
    """Store the next free ids for the keys of ``day`` that have none yet, in key order.

    Stored ids never change, and adding the same keys again stores nothing.
    The first call creates the dictionary: ``key_col, id, first_day``.
    """
    spark = keys.sparkSession
    schema = f"`{key_col}` string, id long, first_day date"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table_dir)
    stored = spark.read.schema(schema).parquet(table_dir)
    last = stored.agg(F.max("id")).first()[0]
    fresh = build_id_dictionary(keys.join(stored, key_col, "left_anti"), key_col, 0 if last is None else last + 1)
    fresh.withColumn("first_day", F.lit(day)).write.mode("append").parquet(table_dir)


def reverse_dictionary(forward: DataFrame, key_col: str) -> DataFrame:
    """``id_text, key_col``: the id as plain decimal text, mapped back to its key."""
    return forward.select(F.col("id").cast("string").alias("id_text"), key_col)
