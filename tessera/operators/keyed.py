"""Keyed tables over plain Parquet: load, precombine, upsert and snapshot.

A keyed table has a record key, an ordering field and optionally a partition
column. Identity is (partition value, key) for a partitioned table and the
key alone otherwise.

* ``precombine`` keeps one row per identity inside a batch: the greatest
  ordering tuple. It is a ``max(struct(...))`` aggregate, which Spark
  combines map-side, so a key repeated in a third of a batch costs one
  partial row per task.
* ``upsert_replace`` rewrites only the partitions a batch touches: stored
  rows of those partitions (found with a semi join, which lets dynamic
  partition pruning skip the rest) are merged with the batch, checkpointed,
  and then replace exactly those partitions through dynamic partition
  overwrite. One writer at a time is assumed; a batch is not
  atomic across partitions.
  A partition's folder is named by a mark and its value, so that a null and an
  empty value stay apart; the rows hold the value itself.
* ``upsert_keep_existing`` only appends rows whose key is not stored yet.
  A table without a partition column can be spread over buckets by a hash of
  the key; a batch then opens only the buckets of its own keys.

Rows with a null key have no identity and go to a side folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_root


FOLDER = "partition_folder"


@dataclass(frozen=True)
class KeySpec:
    """How rows of a keyed table are identified and ordered.

    ``buckets`` spreads a table without a partition column over so many
    folders by a hash of the key. It is fixed when the table is created: a few
    hundred MB of rows a bucket let small batches read little.
    """

    key: str
    order: tuple[str, ...]
    partition: str | None
    schema: T.StructType
    buckets: int = 0

    @property
    def foldered(self) -> bool:
        return bool(self.partition or self.buckets)

    @property
    def identity(self) -> list[str]:
        return ([self.partition] if self.partition else []) + [self.key]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def precombine(batch: DataFrame, identity: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per identity: the row with the greatest ``order`` tuple.

    Exact repeats collapse; among rows equal in ``order`` the remaining
    columns decide, so the choice never depends on row order.
    """
    rest = [c for c in columns if c not in identity and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return batch.groupBy(*identity).agg(best).select(
        *identity, *[F.col(f"_best.{c}").alias(c) for c in order + rest]
    ).select(*columns)


def split_null_keys(batch: DataFrame, spec: KeySpec, rejected_dir: str | None) -> DataFrame:
    """Rows with a key; rows without one are appended to ``rejected_dir``."""
    if rejected_dir is not None:
        nulls = batch.filter(F.col(spec.key).isNull())
        nulls.write.mode("append").parquet(rejected_dir)
    return batch.filter(F.col(spec.key).isNotNull())


def _prepare(batch: DataFrame, spec: KeySpec, rejected_dir: str | None) -> DataFrame:
    keyed = split_null_keys(batch.select(*spec.columns), spec, rejected_dir)
    return precombine(keyed, spec.identity, list(spec.order), spec.columns)


def _folder(spec: KeySpec) -> Column:
    """The folder of a row's partition or bucket."""
    if spec.partition:
        return F.coalesce(F.concat(F.lit("="), F.col(spec.partition)), F.lit("null")).alias(FOLDER)
    return F.format_string("b%d", F.pmod(F.xxhash64(spec.key), F.lit(spec.buckets))).alias(FOLDER)


def _touched(incoming: DataFrame, spec: KeySpec) -> list[str] | None:
    """The folders that hold whatever a batch can meet; None for a table without folders.

    Literal values prune the scan whatever join is planned, and there are no
    more of them than partitions or buckets.
    """
    return [r[0] for r in incoming.select(_folder(spec)).distinct().collect()] if spec.foldered else None


def _balanced(df: DataFrame, spec: KeySpec) -> DataFrame:
    # Rebalancing on the folder gives each one few, full files; adaptive
    # execution still splits a folder that is too large.
    return df.select("*", _folder(spec)).hint("rebalance", FOLDER) if spec.foldered else df.hint("rebalance")


def _write(balanced: DataFrame, path: str, spec: KeySpec, mode: str, dynamic: bool = False) -> None:
    writer = balanced.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if spec.foldered:
        writer = writer.partitionBy(FOLDER)
    writer.parquet(path)


def read_keyed(spark: SparkSession, path: str, spec: KeySpec, folders: list[str] | None = None) -> DataFrame:
    """Current state of the table, or of the partitions in some of its folders."""
    if not spec.foldered:
        return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)
    stored = spark.read.schema(T.StructType([*spec.schema.fields, T.StructField(FOLDER, T.StringType())])).parquet(path)
    return (stored if folders is None else stored.filter(F.col(FOLDER).isin(folders))).select(*spec.columns)


def load_keyed(
    batch: DataFrame, path: str, spec: KeySpec, rejected_dir: str | None = None, mode: str = "errorifexists"
) -> None:
    """Create the table from one batch (``mode="overwrite"`` replaces an earlier one)."""
    _write(_balanced(_prepare(batch, spec, rejected_dir), spec), path, spec, mode)


def upsert_replace(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: KeySpec,
    require_newer: bool = False,
    rejected_dir: str | None = None,
) -> None:
    """Insert new identities and replace stored ones, rewriting only touched partitions.

    With ``require_newer`` an incoming row replaces a stored one only if its
    first ordering field is greater than or equal to the stored value.
    """
    incoming = _prepare(batch, spec, rejected_dir)
    stored = read_keyed(spark, path, spec, _touched(incoming, spec))
    # One full outer join on the identity decides every row: the incoming
    # row wins unless newest-wins is on and it is older than the stored one.
    inc = incoming.select(*[F.col(c).alias(f"_in_{c}") for c in spec.columns])
    on = [F.col(k).eqNullSafe(F.col(f"_in_{k}")) for k in spec.identity]
    joined = stored.join(inc, on=on, how="full_outer")
    has_incoming = F.col(f"_in_{spec.key}").isNotNull()
    take = has_incoming
    if require_newer:
        first = spec.order[0]
        take = has_incoming & (F.col(spec.key).isNull() | (F.col(f"_in_{first}") >= F.col(first)))
    merged_rows = joined.select(*[F.when(take, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) for c in spec.columns])
    # The merged partitions are checkpointed to the shared checkpoint folder
    # first: that fixes them before the table files they came from are
    # replaced, and cuts the lineage back to those files.
    shared_root(spark)
    merged = _balanced(merged_rows, spec).checkpoint(eager=True)
    _write(merged, path, spec, "overwrite", dynamic=True)


def upsert_keep_existing(
    spark: SparkSession, batch: DataFrame, path: str, spec: KeySpec, rejected_dir: str | None = None
) -> None:
    """Append rows whose identity is not stored; stored rows never change."""
    incoming = _prepare(batch, spec, rejected_dir)
    stored_keys = read_keyed(spark, path, spec, _touched(incoming, spec)).select(*spec.identity)
    fresh = incoming.join(stored_keys, on=spec.identity, how="left_anti")
    _write(_balanced(fresh, spec), path, spec, "append")


def stamp_and_scale(df: DataFrame, stamp_col: str, stamp: int, scaled: str, factor: int) -> DataFrame:
    """Add one constant stamp to every row and multiply one column by ``factor``."""
    return df.withColumns({scaled: F.col(scaled) * F.lit(factor), stamp_col: F.lit(stamp).cast("bigint")})
