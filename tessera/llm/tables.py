"""Tables written once in the shared folder, so that later steps and lost executors reread them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import run_dir


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared root and read them back."""
    return stored(rows, run_dir(rows.sparkSession, label))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
