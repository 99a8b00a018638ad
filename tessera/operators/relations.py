"""Constraint checks, lookups and parent/child navigation over DataFrames.

A constrained load does not refuse rows one at a time as a database would;
it gives every input row the list of rules it breaks, so accepted and
rejected rows can be written side by side in one pass.

Uniqueness and foreign keys are set operations: a grouped count of keys
(combined map-side, so a key repeated a million times costs one partial row
per task) and a join against the parent's distinct keys. Joins are left to
adaptive execution, which broadcasts a side only after measuring it and
splits skewed join partitions; nothing here broadcasts by assumption.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Rules:
    """Column rules of a constrained table; each broken rule names a reason."""

    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    one_of: dict[str, list[str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    unique: tuple[str, list[str]] | None = None
    foreign_keys: list[tuple[str, str, DataFrame, str]] = field(default_factory=list)


def with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add absent columns with their declared default; present nulls stay null."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def flag_repeated_keys(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's key (all parts non-null) is held by more than one row."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    repeated = (
        df.filter(complete).groupBy(*keys).count().filter(F.col("count") > 1).select(*keys).withColumn(flag, F.lit(True))
    )
    return df.join(repeated, on=keys, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_missing_parent(df: DataFrame, fk: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: a non-null ``fk`` that equals no parent key exactly."""
    parents = parent.select(F.col(parent_key).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    parents = parents.withColumn(flag, F.lit(False))
    joined = df.join(parents, on=fk, how="left")
    return joined.withColumn(flag, F.col(fk).isNotNull() & F.col(flag).isNull())


def check_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Every input row with ``reasons``: the broken rules, sorted; empty when accepted."""
    checked = with_defaults(df, rules.defaults)
    flags: list[tuple[Column, str]] = []
    for c in rules.not_null:
        flags.append((F.col(c).isNull(), f"null_{c}"))
    for c, n in rules.max_length.items():
        flags.append((F.length(c) > n, f"too_long_{c}"))
    for c, values in rules.one_of.items():
        flags.append((F.col(c).isNotNull() & ~F.col(c).isin(values), f"bad_{c}"))
    if rules.unique is not None:
        reason, keys = rules.unique
        checked = flag_repeated_keys(checked, keys, f"_{reason}")
        flags.append((F.col(f"_{reason}"), reason))
    for reason, fk, parent, parent_key in rules.foreign_keys:
        checked = flag_missing_parent(checked, fk, parent, parent_key, f"_{reason}")
        flags.append((F.col(f"_{reason}"), reason))
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in flags])))
    extra = [f"_{r}" for r, *_ in rules.foreign_keys] + ([f"_{rules.unique[0]}"] if rules.unique else [])
    return checked.withColumn("reasons", reasons).drop(*extra)


def split_load(checked: DataFrame, table_dir: str, strict: bool = False, mode: str = "errorifexists") -> DataFrame:
    """Write accepted and rejected rows in one pass; return all rows as stored.

    Rows land under ``table_dir/accepted=true`` (the table) and
    ``accepted=false`` (the side table with reasons). With ``strict`` the
    load fails if any row is rejected.
    """
    spark = checked.sparkSession
    staged = checked.withColumn("accepted", F.size("reasons") == 0)
    staged.write.mode(mode).partitionBy("accepted").parquet(table_dir)
    stored = spark.read.schema(staged.schema).parquet(table_dir)
    if strict and not stored.filter(~F.col("accepted")).limit(1).isEmpty():
        raise ValueError(f"rows rejected by constraints; see {table_dir}/accepted=false")
    return stored


def lookup(df: DataFrame, column: str, wanted: DataFrame | list) -> DataFrame:
    """Rows whose ``column`` equals a wanted value exactly; each row at most once.

    A list of values becomes an ``IN`` filter that reaches the Parquet scan
    (row groups whose statistics exclude every value are skipped) and needs
    no shuffle; a DataFrame of values, whose size is not known up front,
    becomes a semi join that adaptive execution plans after measuring it.
    """
    if not isinstance(wanted, DataFrame):
        values = sorted({w for w in wanted if w is not None})
        return df.filter(F.col(column).isin(values))
    keys = wanted.select(F.col(wanted.columns[0]).alias(column)).filter(F.col(column).isNotNull())
    return df.join(keys, on=column, how="left_semi")


def children_of(child: DataFrame, fk: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose ``fk`` names one of ``parents``; each child row once per stored row."""
    keys = parents.select(F.col(parent_key).alias(fk))
    return child.join(keys, on=fk, how="left_semi")


def nest_children(
    parent: DataFrame, parent_key: str, children: dict[str, tuple[DataFrame, str, list[Column]]]
) -> DataFrame:
    """Each parent row with one sorted list per child table; no children gives ``[]``.

    Every child table is grouped by its foreign key first and joined as one
    row per key, so the lists never multiply one another.
    """
    out = parent
    for name, (child, fk, fields) in children.items():
        lists = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(parent_key)).agg(
            F.array_sort(F.collect_list(F.struct(*fields))).alias(name)
        )
        out = out.join(lists, on=parent_key, how="left")
        empty = F.array().cast(lists.schema[name].dataType)
        out = out.withColumn(name, F.coalesce(F.col(name), empty))
    return out
