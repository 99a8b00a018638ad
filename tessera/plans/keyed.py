"""Keyed-table jobs over the ``upsert_batches`` change stream.

Batch 0 creates a table; batches 1, 2, ... are applied one after another in
``batch_no`` order, each as its own upsert, because each can depend on what
the previous one stored.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keyed import (
    KeySpec,
    load_keyed,
    precombine,
    read_keyed,
    stamp_and_scale,
    upsert_keep_existing,
    upsert_replace,
)
from tessera.session import load_table, run_dir

ROW_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("amt", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Keyed by name within a date partition; the greatest ts, then amt, wins.
BY_DATE = KeySpec(key="name", order=("ts", "amt"), partition="date", schema=ROW_SCHEMA)
# Keyed by name across an unpartitioned table; ts, then amt, then date.
BY_NAME = KeySpec(key="name", order=("ts", "amt", "date"), partition=None, schema=ROW_SCHEMA, buckets=16)


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "upsert_batches")


def _keyed_changes(spark: SparkSession, data_dir: str, rejected_dir: str, last: int | None) -> DataFrame:
    """Change rows with a key; rows without one are written to ``rejected_dir`` in one pass."""
    changes = _batches(spark, data_dir)
    if last is not None:
        changes = changes.filter(F.col("batch_no") <= last)
    changes.filter(F.col("name").isNull()).write.parquet(rejected_dir)
    # One folder per batch, so that each upsert reads only its own rows.
    staged = f"{rejected_dir}-others"
    changes.filter(F.col("name").isNotNull()).hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(staged)
    return changes.sparkSession.read.schema(changes.schema).parquet(staged)


def _batch_numbers(changes: DataFrame, last: int | None) -> list[int]:
    nums = changes.select("batch_no").distinct()
    if last is not None:
        nums = nums.filter(F.col("batch_no") <= last)
    return sorted(r.batch_no for r in nums.collect())


def batch_precombine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (batch_no, name): the row with the greatest ts, then amt, then date."""
    changes = _batches(spark, data_dir).filter(F.col("name").isNotNull())
    return precombine(changes, ["batch_no", "name"], ["ts", "amt", "date"], ["batch_no", "name", "amt", "date", "ts"])


def batch_stamp_and_scale(
    spark: SparkSession, data_dir: str, load_ts: int | None = None, factor: int = 10
) -> DataFrame:
    """Every change row with amt multiplied by ``factor`` and one load time stamp."""
    stamp = int(time.time() * 1000) if load_ts is None else load_ts
    changes = _batches(spark, data_dir).select("batch_no", "name", "amt", "date", "ts")
    return stamp_and_scale(changes, "load_ts", stamp, "amt", factor)


def change_rows_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with no record key: every keyed load and upsert rejects them."""
    return _batches(spark, data_dir).filter(F.col("name").isNull()).select("batch_no", "name", "amt", "date", "ts")


def build_replace_table(
    spark: SparkSession, data_dir: str, last_batch: int | None = None, require_newer: bool = False
) -> tuple[str, KeySpec]:
    """Load batch 0, then upsert each later batch up to ``last_batch``; return the table path."""
    work = run_dir(spark, "keyed-replace")
    table = f"{work}/table"
    changes = _keyed_changes(spark, data_dir, f"{work}/rejected", last_batch)
    numbers = _batch_numbers(changes, last_batch)
    for i, n in enumerate(numbers):
        batch = changes.filter(F.col("batch_no") == n)
        if i == 0:
            load_keyed(batch, table, BY_DATE, mode="overwrite")
        else:
            upsert_replace(spark, batch, table, BY_DATE, require_newer)
    return table, BY_DATE


def keyed_table_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table created from batch 0, partitioned by date."""
    table, spec = build_replace_table(spark, data_dir, last_batch=0)
    return read_keyed(spark, table, spec)


def keyed_table_upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches applied in order; an incoming row always replaces the stored one."""
    table, spec = build_replace_table(spark, data_dir)
    return read_keyed(spark, table, spec)


def keyed_table_upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches applied in order; an incoming row replaces the stored one only if not older."""
    table, spec = build_replace_table(spark, data_dir, require_newer=True)
    return read_keyed(spark, table, spec)


def keyed_table_snapshot(spark: SparkSession, data_dir: str, last_batch: int = 19) -> DataFrame:
    """The replacing table as stored after batches 0 to ``last_batch``."""
    table, spec = build_replace_table(spark, data_dir, last_batch=last_batch)
    return read_keyed(spark, table, spec)


def keyed_table_upsert_keep_existing(spark: SparkSession, data_dir: str, buckets: int = BY_NAME.buckets) -> DataFrame:
    """Table keyed by name alone where a stored row is never replaced, spread over ``buckets``."""
    spec = replace(BY_NAME, buckets=buckets)
    work = run_dir(spark, "keyed-keep")
    table = f"{work}/table"
    changes = _keyed_changes(spark, data_dir, f"{work}/rejected", None)
    for i, n in enumerate(_batch_numbers(changes, None)):
        batch = changes.filter(F.col("batch_no") == n)
        if i == 0:
            load_keyed(batch, table, spec, mode="overwrite")
        else:
            upsert_keep_existing(spark, batch, table, spec)
    return read_keyed(spark, table, spec)


def keyed_table_changes_since(spark: SparkSession, data_dir: str, since: int = 9) -> DataFrame:
    """Rows of the replacing table last written after batch ``since``, so that a copy can catch up.

    A later batch always replaces the stored row, so the change log alone
    says which batch wrote each row: one grouped pass finds the changes
    without replaying the upserts. ``is_new`` tells inserts from updates.
    Upserting the result into the table as of ``since`` gives the final table.
    """
    changes = _batches(spark, data_dir).filter(F.col("name").isNotNull())
    written = changes.groupBy("date", "name").agg(
        F.max(F.struct("batch_no", "ts", "amt")).alias("last"), F.min("batch_no").alias("first")
    )
    return written.filter(F.col("last.batch_no") > since).select(
        "name", "last.amt", "date", "last.ts", "last.batch_no", (F.col("first") > since).alias("is_new")
    )


_PER_BATCH = """
  SELECT batch_no, name, date, arg_max(amt, (ts, amt)) AS amt, max(ts) AS ts
  FROM upsert_batches WHERE name IS NOT NULL GROUP BY batch_no, name, date
"""

KEYED_TABLE_UPSERT_REPLACE_SQL = f"""
SELECT name, amt, date, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY date, name ORDER BY batch_no DESC) AS r FROM ({_PER_BATCH}))
WHERE r = 1
"""
KEYED_TABLE_INITIAL_LOAD_SQL = f"SELECT name, amt, date, ts FROM ({_PER_BATCH}) WHERE batch_no = 0"
KEYED_TABLE_SNAPSHOT_SQL = KEYED_TABLE_UPSERT_REPLACE_SQL
KEYED_TABLE_UPSERT_KEEP_EXISTING_SQL = """
SELECT name, amt, date, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_no, ts DESC, amt DESC, date DESC) AS r
  FROM upsert_batches WHERE name IS NOT NULL)
WHERE r = 1
"""
BATCH_PRECOMBINE_SQL = """
SELECT batch_no, name, amt, date, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_no, name ORDER BY ts DESC, amt DESC, date DESC) AS r
  FROM upsert_batches WHERE name IS NOT NULL)
WHERE r = 1
"""
# The stored ts is always the running maximum, so the final row of an identity
# is the one from the latest batch that holds its greatest ts.
KEYED_TABLE_UPSERT_NEWEST_WINS_SQL = f"""
SELECT name, amt, date, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY date, name ORDER BY ts DESC, batch_no DESC) AS r FROM ({_PER_BATCH}))
WHERE r = 1
"""
CHANGE_ROWS_WITHOUT_KEY_SQL = "SELECT batch_no, name, amt, date, ts FROM upsert_batches WHERE name IS NULL"
KEYED_TABLE_CHANGES_SINCE_SQL = f"""
SELECT name, amt, date, ts, batch_no, first_batch > 9 AS is_new FROM (
  SELECT *, row_number() OVER (PARTITION BY date, name ORDER BY batch_no DESC) AS r,
    min(batch_no) OVER (PARTITION BY date, name) AS first_batch
  FROM ({_PER_BATCH}))
WHERE r = 1 AND batch_no > 9
"""
