"""Partitioned reads of a relational table over JDBC.

The table is split into ``num_partitions`` ranges of a numeric column, one
query per range, so several tasks read in parallel. The bounds only decide
the split points: rows outside them land in the first or last range, so the
result never depends on the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Every row of ``table``, read in ``num_partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
