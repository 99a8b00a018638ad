"""Row numbering within groups, and dense numbering over a whole ordering.

``top_n_per_group`` compares ``row_number()`` with a literal, which Spark
plans with a map-side group limit: each task keeps at most ``n`` rows per
group before the shuffle, so a department holding a third of all rows
costs ``n`` rows per task.

``rank_in_group`` must number every row. A plain window puts each group in
one task, so a hot group would sort a third of the data on one core.
``ordered_row_number`` instead range-partitions on (group, order) columns,
which splits a hot group over many tasks, numbers rows inside each task,
and adds per-(group, task) offsets computed from a small table of counts.
The range boundaries come from sampling, so the numbered rows are
checkpointed once; every later use reads the same numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root

# The most (task, group) offsets that are broadcast, a few MB.
BROADCAST_OFFSETS = 100_000


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows numbered 1..n within each group by ``order``; ties need a tiebreak column in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def ordered_row_number(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    rank_col: str = "rank",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` within each group (or globally if ``group`` is empty).

    Equivalent to ``row_number() - 1 + start`` over ``partitionBy(group).orderBy(order)``,
    but no group is ever held by a single task.
    """
    spark = df.sparkSession
    shared_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = _cols(group) + list(order)
    local = (
        df.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
        .checkpoint(eager=True)
    )
    stats = local.groupBy("_pid", *group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # A null group is a group of its own, so group keys join null-safely.
    renamed = offsets.select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_og{i}") for i, g in enumerate(group)], "_first", "_offset"
    )
    cond = F.col("_pid") == F.col("_opid")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og{i}"))
    # Sent to every task, the offsets spare the data rows a second shuffle. Without groups there is
    # one row per task; groups can be many, so their number is checked.
    if not group or stats.count() <= BROADCAST_OFFSETS:
        renamed = F.broadcast(renamed)
    numbered = local.join(renamed, on=cond, how="inner").drop("_opid", *[f"_og{i}" for i in range(len(group))])
    rank = F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)
    if start == 1 and rank_col == "rank":
        rank = rank.cast("int")
    return numbered.withColumn(rank_col, rank).drop("_pid", "_pos", "_first", "_offset")


def rank_in_group(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered 1, 2, ... within its group; ties get distinct numbers."""
    return ordered_row_number(df, group, order, rank_col=rank_col, start=1)
