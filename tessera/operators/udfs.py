"""The surface for the caller's own code: scalar functions, row predicates,
table functions and folds per key.

These run Python, so they are Arrow-batched: a scalar function or predicate
sees pandas Series of a few thousand rows at a time, never one row per call.
No other operator in the library is built on them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str) -> None:
    """Register a vectorized scalar function under ``name`` for SQL and ``call_function``."""
    spark.udf.register(name, pandas_udf(fn, return_type))


def call_named(name: str, *cols: Column | str) -> Column:
    """Call a registered function by name."""
    return F.call_function(name, *cols)


def double_int32(values: pd.Series) -> pd.Series:
    """Twice each 32-bit integer; null in gives null out, overflow raises."""
    doubled = values.astype("Int64") * 2
    bad = doubled.notna() & ((doubled > np.iinfo(np.int32).max) | (doubled < np.iinfo(np.int32).min))
    if bad.any():
        raise OverflowError("doubled value does not fit a 32-bit integer")
    return doubled.astype("Int32")


RowTest = Callable[[pd.DataFrame], pd.Series]


def row_predicate(columns: list[str], test: RowTest) -> Column:
    """A boolean column from a caller test over a batch of rows.

    ``test`` receives a pandas DataFrame holding ``columns`` and returns a
    boolean Series. A null in any of those columns rejects the row before
    the test sees it, so a test never has to handle missing values.
    """

    @pandas_udf(T.BooleanType())
    def _apply(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1, keys=columns)
        complete = frame.notna().all(axis=1)
        result = pd.Series(False, index=frame.index)
        if complete.any():
            result[complete] = test(frame[complete]).astype(bool).to_numpy()
        return result

    return _apply(*[F.col(c) for c in columns])


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Apply predicates one after another; each is a separate filter."""
    for p in predicates:
        df = df.filter(p)
    return df


def apply_table_function(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fn: Callable[..., Iterable[tuple]],
    output_schema: str,
    args: list[str],
    keep: list[str],
    use_arrow: bool = True,
) -> DataFrame:
    """Map every row to zero or more rows of ``output_schema`` with a caller function.

    ``fn(*args)`` yields tuples of the declared schema. It is registered as a
    Python table function under ``name`` and applied with a lateral join, so
    the ``keep`` columns of the input row sit beside each returned row.

    Arrow converts returned values to the declared types, but builds a table for
    every input row. A function whose values have exactly the declared types runs
    much cheaper without it: rows are then pickled, many at a time.
    """

    class _TableFunction:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, udtf(_TableFunction, returnType=output_schema, useArrow=use_arrow))
    arg_list = ", ".join(f"src.`{a}`" for a in args)
    keep_list = ", ".join(f"src.`{k}`" for k in keep)
    return spark.sql(f"SELECT {keep_list}, out.* FROM {{src}} AS src, LATERAL {name}({arg_list}) AS out", src=df)


def space_token_rows(text: str | None) -> Iterator[tuple[int, str]]:
    """Example table function: ``(pos, token)`` for each space-separated token."""
    if text is None:
        return
    trimmed = text.rstrip(" ")
    if text and not trimmed:
        return
    yield from enumerate(trimmed.split(" "))


Fold = Callable[[object, object], object]


def _fold(values: np.ndarray, fn: Fold | np.ufunc):
    if isinstance(fn, np.ufunc):
        return fn.reduce(values)
    return functools.reduce(fn, values.tolist())


def reduce_by_key(
    df: DataFrame, key: str, value: str, fn: Fold | np.ufunc, value_type: str = "bigint"
) -> DataFrame:
    """Fold ``value`` per ``key`` with an associative, commutative caller function.

    Rows with a null value are left out. Each task first folds its own rows
    per key (one partial per key and task), then the partials are shuffled by
    key and folded again, so the shuffle carries at most one row per key and
    task however skewed the keys are. Returns ``key, result, pairs``.
    """
    partial_schema = f"`{key}` string, acc {value_type}, pairs bigint"

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, grp in pdf.groupby(key, dropna=False, sort=False):
                vals = grp[value].to_numpy()
                part = _fold(vals, fn)
                if k in accs:
                    acc, n = accs[k]
                    accs[k] = (_fold(np.array([acc, part]), fn), n + len(vals))
                else:
                    accs[k] = (part, len(vals))
        if accs:
            keys = list(accs)
            yield pd.DataFrame(
                {key: keys, "acc": [accs[k][0] for k in keys], "pairs": [accs[k][1] for k in keys]}
            )

    def fold_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {key: [pdf[key].iloc[0]], "result": [_fold(pdf["acc"].to_numpy(), fn)], "pairs": [pdf["pairs"].sum()]}
        )

    partials = df.select(F.col(key).cast("string").alias(key), F.col(value).cast(value_type).alias(value))
    # A null beside integers would turn the whole batch into floating-point numbers.
    partials = partials.filter(F.col(value).isNotNull())
    partials = partials.mapInPandas(fold_partition, partial_schema)
    return partials.groupBy(key).applyInPandas(fold_key, f"`{key}` string, result {value_type}, pairs bigint")
