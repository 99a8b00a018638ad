"""Wide-column jobs over ``cell_puts`` and ``user_profiles``, and the id
dictionaries over ``key_registry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import (
    append_puts,
    cells_to_columns,
    compact_cells,
    first_cell_per_family,
    int32_bytes,
    int32_value,
    int64_bytes,
    put_cells,
    read_cells,
    rows_to_cells,
    scan_rows,
    utf8_bytes,
)
from tessera.operators.ids import build_id_dictionary, extend_id_dictionary, reverse_dictionary
from tessera.session import load_table, run_dir
from tessera.sources.messages import utf8_text

# Column families the people table declares; puts to any other are rejected.
DECLARED_FAMILIES = ["personal", "professional"]

# Where the columns of a person are stored; the second group holds 4-byte integers.
TEXT_CELLS = {
    "name": ("personal", "name"),
    "city": ("personal", "city"),
    "job": ("professional", "job"),
    "employer": ("professional", "employer"),
}
INTEGER_CELLS = {"age": ("personal", "age"), "level": ("professional", "level")}


def applied_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(table after all puts, rejected puts)."""
    return put_cells(None, load_table(spark, data_dir, "cell_puts"), DECLARED_FAMILIES)


def cell_table_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every put; write the resulting cell table and the rejected puts."""
    work = run_dir(spark, "cell-table")
    table, rejected = applied_cells(spark, data_dir)
    rejected.write.parquet(f"{work}/rejected")
    table.write.parquet(f"{work}/cells")
    return spark.read.parquet(f"{work}/cells")


def cell_table_incremental_puts(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Apply the puts in several batches to a stored table, the oldest versions last.

    Every batch writes only its own cells, and reading picks the newest
    version of each; rejected puts are written per batch. The table is compacted before the last
    batch. The outcome does not depend on how the puts are cut or ordered.
    """
    work = run_dir(spark, "cell-batches")
    puts = load_table(spark, data_dir, "cell_puts")
    low, high = (v or 0 for v in puts.agg(F.min("version"), F.max("version")).first())
    cuts = [low + (high - low) * i // batches for i in range(1, batches)]
    version = F.col("version")
    newer = [(version >= a) & (version < b) for a, b in zip(cuts, cuts[1:])] + [version >= cuts[-1]]
    for i, part in enumerate(newer):
        append_puts(puts.filter(part), f"{work}/cells", i, DECLARED_FAMILIES).write.parquet(f"{work}/rejected/batch={i}")
    compact_cells(spark, f"{work}/cells", f"{work}/compacted")
    oldest = puts.filter(version.isNull() | (version < cuts[0]))
    append_puts(oldest, f"{work}/compacted", len(newer), DECLARED_FAMILIES).write.parquet(f"{work}/rejected/batch={len(newer)}")
    return read_cells(spark, f"{work}/compacted")


def cell_table_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """People as typed columns; integer cells of a wrong length are null and written to a side folder."""
    cells = cell_table_put(spark, data_dir)
    places = [(F.col("family") == f) & (F.col("qualifier") == q) for f, q in INTEGER_CELLS.values()]
    faults = cells.filter((places[0] | places[1]) & (F.length("value") != 4))
    faults.write.parquet(f"{run_dir(spark, 'cell-columns')}/no-integer")
    people = cells_to_columns(cells, TEXT_CELLS | INTEGER_CELLS)
    typed = {c: utf8_text(c) for c in TEXT_CELLS} | {c: int32_value(c) for c in INTEGER_CELLS}
    return people.withColumns(typed).select("row_key", "name", "city", "age", "job", "employer", "level")


def cell_put_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts addressed to a family the table does not declare; they change nothing."""
    return applied_cells(spark, data_dir)[1]


def cell_table_scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as family -> qualifier -> latest value, in row-key order."""
    return scan_rows(applied_cells(spark, data_dir)[0])


def cell_table_scan_family(spark: SparkSession, data_dir: str, families: list[str] | None = None) -> DataFrame:
    """Rows restricted to the chosen families (default ``personal``)."""
    return scan_rows(applied_cells(spark, data_dir)[0], families or ["personal"])


def cell_first_qualifier_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and family, the lowest qualifier and its latest value."""
    return first_cell_per_family(applied_cells(spark, data_dir)[0])


def profiles_to_cells(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """User rows as cells: ``personal`` (name, age) and ``address`` (city, pin)."""
    users = load_table(spark, data_dir, "user_profiles")
    return rows_to_cells(
        users,
        utf8_bytes(F.col("id").cast("string")),
        [
            ("personal", "name", utf8_bytes("name")),
            ("personal", "age", int32_bytes("age")),
            ("address", "city", utf8_bytes("user_address.city")),
            ("address", "pin", int64_bytes("user_address.pin")),
        ],
        version,
    )


def key_id_dictionary(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Dense ids for the distinct keys, in key order; the forward table is written."""
    work = run_dir(spark, "id-dictionary")
    forward = build_id_dictionary(load_table(spark, data_dir, "key_registry"), "key_text", start)
    forward.write.parquet(f"{work}/forward")
    return spark.read.parquet(f"{work}/forward")


def key_id_dictionary_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverse dictionary keyed by the id as decimal text; the reverse table is written."""
    work = run_dir(spark, "id-dictionary-reverse")
    forward = key_id_dictionary(spark, data_dir, 0)
    reverse_dictionary(forward, "key_text").write.parquet(f"{work}/reverse")
    return spark.read.parquet(f"{work}/reverse")


def key_id_dictionary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a stored dictionary by one UTC day of keys after another; ids once given stay.

    Keys that were never seen on any day get no id.
    """
    work = run_dir(spark, "id-dictionary-daily")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("seen_at") / 86400).cast("int"))
    seen = load_table(spark, data_dir, "key_registry").where("key_text IS NOT NULL AND seen_at IS NOT NULL")
    # A key matters only on its first day; one folder per day lets each day read its own keys.
    first = seen.groupBy("key_text").agg(F.min(day).alias("day"))
    first.write.partitionBy("day").parquet(f"{work}/days")
    staged = spark.read.schema(first.schema).parquet(f"{work}/days")
    days = sorted(r.day for r in staged.select("day").distinct().collect())
    spark.createDataFrame([], "key_text string, id long, first_day date").write.parquet(f"{work}/ids")
    for d in days:
        extend_id_dictionary(staged.where(F.col("day") == F.lit(d)).select("key_text"), "key_text", d, f"{work}/ids")
    return spark.read.parquet(f"{work}/ids")


_LATEST = """
  SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
  FROM cell_puts WHERE family IN ('personal', 'professional') GROUP BY row_key, family, qualifier
"""
CELL_TABLE_PUT_SQL = f"SELECT row_key, family, qualifier, value, version FROM ({_LATEST})"
CELL_FIRST_QUALIFIER_PER_FAMILY_SQL = f"""
SELECT row_key, family, min(qualifier) AS qualifier, arg_min(value, qualifier) AS value
FROM ({_LATEST}) GROUP BY row_key, family
"""
CELL_TABLE_SCAN_ROWS_SQL = f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family, v := q))) AS cells FROM (
  SELECT row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS q
  FROM ({_LATEST}) GROUP BY row_key, family)
GROUP BY row_key
"""
CELL_TABLE_SCAN_FAMILY_SQL = f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family, v := q))) AS cells FROM (
  SELECT row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS q
  FROM ({_LATEST}) WHERE family = 'personal' GROUP BY row_key, family)
GROUP BY row_key
"""
KEY_ID_DICTIONARY_SQL = """
SELECT key_text, CAST(row_number() OVER (ORDER BY key_text) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT key_text FROM key_registry WHERE key_text IS NOT NULL)
"""
KEY_ID_DICTIONARY_REVERSE_SQL = f"SELECT CAST(id AS VARCHAR) AS id_text, key_text FROM ({KEY_ID_DICTIONARY_SQL})"
PROFILES_TO_CELLS_SQL = """
SELECT encode(CAST(id AS VARCHAR)) AS row_key, family, qualifier, value, 1::BIGINT AS version FROM (
  SELECT id, 'personal' AS family, 'name' AS qualifier, encode(name) AS value FROM user_profiles
  UNION ALL
  SELECT id, 'personal', 'age', unhex(lpad(hex(age::BIGINT & 4294967295), 8, '0')) FROM user_profiles
  UNION ALL
  SELECT id, 'address', 'city', encode(user_address.city) FROM user_profiles
  UNION ALL
  SELECT id, 'address', 'pin', unhex(lpad(hex(user_address.pin), 16, '0')) FROM user_profiles)
WHERE value IS NOT NULL
"""
CELL_PUT_REJECTIONS_SQL = """
SELECT row_key, family, qualifier, value, version FROM cell_puts
WHERE family IS NULL OR family NOT IN ('personal', 'professional')
"""
CELL_TABLE_TO_COLUMNS_SQL = f"""
WITH cells AS ({_LATEST}), people AS (
  SELECT row_key,
    max(value) FILTER (family = 'personal' AND qualifier = 'name') AS name,
    max(value) FILTER (family = 'personal' AND qualifier = 'city') AS city,
    max(value) FILTER (family = 'personal' AND qualifier = 'age' AND octet_length(value) = 4) AS age,
    max(value) FILTER (family = 'professional' AND qualifier = 'job') AS job,
    max(value) FILTER (family = 'professional' AND qualifier = 'employer') AS employer,
    max(value) FILTER (family = 'professional' AND qualifier = 'level' AND octet_length(value) = 4) AS level
  FROM cells GROUP BY row_key)
SELECT row_key, decode(name), decode(city),
  ((('0x' || hex(age))::BIGINT + 2147483648) % 4294967296 - 2147483648)::INT, decode(job), decode(employer),
  ((('0x' || hex(level))::BIGINT + 2147483648) % 4294967296 - 2147483648)::INT
FROM people
"""
KEY_ID_DICTIONARY_DAILY_SQL = """
SELECT key_text, CAST(row_number() OVER (ORDER BY first_day, key_text) - 1 AS BIGINT) AS id, first_day
FROM (SELECT key_text, min(CAST(seen_at AT TIME ZONE 'UTC' AS DATE)) AS first_day
      FROM key_registry WHERE key_text IS NOT NULL AND seen_at IS NOT NULL GROUP BY key_text)
"""
