"""Wide-column tables as a cell DataFrame: ``row_key, family, qualifier, value, version``.

A table is the set of its latest cells. Writes are unions of cell rows;
the newest version of a cell wins, ties to the greater value in unsigned
byte order (Spark orders binary values that way). Reads reassemble each row
as ``family -> qualifier -> value`` maps. Row keys are binary and sort as
unsigned bytes, so keys starting at 0x80 and above come after ASCII.

Every step is a grouped aggregate with a map-side partial (``max`` or
``min`` of a struct), so a hot row costs one partial per cell and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_SCHEMA = "row_key binary, family string, qualifier string, value binary, version long"
CELL_ID = ["row_key", "family", "qualifier"]


def utf8_bytes(c: Column | str) -> Column:
    """Text as UTF-8 bytes."""
    return (F.col(c) if isinstance(c, str) else c).cast("binary")


def int32_bytes(c: Column | str) -> Column:
    """A 32-bit integer as 4 big-endian two's-complement bytes (258 is 00000102)."""
    v = (F.col(c) if isinstance(c, str) else c).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(v), 8, "0"))


def int64_bytes(c: Column | str) -> Column:
    """A 64-bit integer as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex((F.col(c) if isinstance(c, str) else c).cast("long")), 16, "0"))


def rows_to_cells(df: DataFrame, row_key: Column, cells: list[tuple[str, str, Column]], version: int) -> DataFrame:
    """Spread rows into cells; a null value gives no cell, a row with none gives nothing."""
    entries = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), v.alias("value"))
            for fam, q, v in cells
        ]
    )
    spread = df.select(row_key.alias("row_key"), F.inline(entries))
    return spread.filter(F.col("value").isNotNull() & F.col("row_key").isNotNull()).withColumn(
        "version", F.lit(version).cast("long")
    )


def split_families(puts: DataFrame, declared: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) puts by whether their family is declared."""
    ok = F.col("family").isin(declared)
    return puts.filter(ok), puts.filter(~ok | F.col("family").isNull())


def latest_cells(puts: DataFrame) -> DataFrame:
    """One row per cell: the put with the greatest version, ties to the greatest value."""
    best = F.max(F.struct("version", "value")).alias("_best")
    return puts.groupBy(*CELL_ID).agg(best).select(
        *CELL_ID, F.col("_best.value").alias("value"), F.col("_best.version").alias("version")
    )


def put_cells(table: DataFrame | None, puts: DataFrame, declared: list[str]) -> tuple[DataFrame, DataFrame]:
    """Apply puts to a table; returns (new table, rejected puts)."""
    accepted, rejected = split_families(puts.select(*CELL_COLUMNS), declared)
    merged = accepted if table is None else table.select(*CELL_COLUMNS).unionByName(accepted)
    return latest_cells(merged), rejected


def append_puts(puts: DataFrame, table_dir: str, batch: int, declared: list[str]) -> DataFrame:
    """Add a batch of puts to a stored table by writing only its own cells; returns the rejected puts.

    A batch that is applied again replaces its own files.
    """
    accepted, rejected = split_families(puts.select(*CELL_COLUMNS), declared)
    latest_cells(accepted).write.mode("overwrite").parquet(f"{table_dir}/batch={batch}")
    return rejected


def read_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest cells of a table stored by :func:`append_puts`."""
    return latest_cells(spark.read.schema(CELL_SCHEMA).parquet(table_dir))


def compact_cells(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Copy a stored table without its replaced cells, so that reads need not pass over them.

    The copy is batch 0 of a new table; later puts go there. Readers of the old folder are not disturbed.
    """
    read_cells(spark, table_dir).write.parquet(f"{new_dir}/batch=0")


def scan_rows(cells: DataFrame, families: list[str] | None = None) -> DataFrame:
    """``row_key, cells``: each row as family -> qualifier -> value, ordered by row key.

    The cells are range-partitioned by row key once: grouping by row key and
    the final ordering both reuse that partitioning, so the scan costs one
    shuffle after the per-cell aggregate. A row's cells are assembled into
    nested maps inside one aggregate.
    """
    if families is not None:
        cells = cells.filter(F.col("family").isin(families))
    n_parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cells.select("row_key", "family", "qualifier", "value").repartitionByRange(n_parts, "row_key")
    entries = F.array_sort(F.collect_list(F.struct("family", "qualifier", "value")))
    rows = ranged.groupBy("row_key").agg(entries.alias("_e"))
    names = F.array_distinct(F.transform("_e", lambda e: e["family"]))
    per_family = F.transform(
        names,
        lambda fam: F.map_from_entries(
            F.transform(F.filter("_e", lambda e: e["family"] == fam), lambda e: F.struct(e["qualifier"], e["value"]))
        ),
    )
    return rows.select("row_key", F.map_from_arrays(names, per_family).alias("cells")).sortWithinPartitions("row_key")


def int32_value(c: Column | str) -> Column:
    """The integer held by 4 big-endian two's-complement bytes; null for any other length."""
    value = F.col(c) if isinstance(c, str) else c
    unsigned = F.conv(F.hex(F.substring(value, 1, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.length(value) == 4, signed).cast("int")


def cells_to_columns(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key, each column holding the value bytes of one (family, qualifier).

    A row without that cell has null there. ``cells`` holds each cell once.
    """
    picked = [
        F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value"))).alias(name)
        for name, (family, qualifier) in columns.items()
    ]
    return cells.groupBy("row_key").agg(*picked)


def first_cell_per_family(cells: DataFrame) -> DataFrame:
    """Per row and family, the lowest qualifier (UTF-8 byte order) and its value."""
    first = F.min(F.struct("qualifier", "value")).alias("_first")
    return cells.groupBy("row_key", "family").agg(first).select(
        "row_key", "family", F.col("_first.qualifier").alias("qualifier"), F.col("_first.value").alias("value")
    )
