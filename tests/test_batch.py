"""Salary ranking, delimited files, flight counts and the caller-code surface."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_row_number
from tessera.operators.udfs import reduce_by_key
from tessera.plans import text


def test_ties_and_repeated_rows_get_numbers_of_their_own(spark):
    # Made-up crews: one row occurs three times, and two people earn the same.
    rows = [("Orla", "Dock", 700)] * 3 + [("Pim", "Dock", 900), ("Noor", "Dock", 900), ("Quy", "Mill", 100), ("Rui", None, 50)]
    df = spark.createDataFrame(rows, "name string, department string, salary int")
    got = ordered_row_number(df, ["department"], [F.col("salary"), F.col("name")], partitions=3)
    dock = sorted((r.rank, r.name) for r in got.filter("department = 'Dock'").collect())
    assert dock == [(1, "Orla"), (2, "Orla"), (3, "Orla"), (4, "Noor"), (5, "Pim")]
    assert [r.rank for r in got.filter("department IS NULL OR department = 'Mill'").collect()] == [1, 1]


def test_fold_keeps_large_integers_beside_nulls(spark):
    df = spark.createDataFrame([("k", 2**53 + 1), ("k", None)], "key string, value long")
    assert [tuple(r) for r in reduce_by_key(df, "key", "value", lambda a, b: a + b).collect()] == [("k", 2**53 + 1, 1)]


def test_global_numbering_is_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    a = ordered_row_number(df, [], [F.col("k")], rank_col="id", start=10, partitions=7)
    b = ordered_row_number(df.repartition(3), [], [F.col("k")], rank_col="id", start=10, partitions=2)
    ra = {r.k: r.id for r in a.collect()}
    assert sorted(ra.values()) == list(range(10, 5010))
    assert ra == {r.k: r.id for r in b.collect()}
    assert [k for k, _ in sorted(ra.items(), key=lambda kv: kv[1])] == sorted(ra)


def test_hot_group_is_split_over_tasks(spark):
    # One group holds most rows; numbering must still be 1..n without gaps.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"), F.col("id").alias("v")
    )
    got = ordered_row_number(df, ["g"], [F.col("v").desc()], partitions=8)
    hot = got.filter("g = 'hot'").agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(hot) == (1, 18000, 18000)
    assert got.filter("g = 'hot' and rank = 1").first().v == 19999


def test_reduce_by_key_with_python_fold(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", None), ("b", 3), ("a", 2)], "k string, v bigint")
    got = {r.k: (r.result, r.pairs) for r in reduce_by_key(df.repartition(3), "k", "v", max).collect()}
    assert got == {"a": (5, 3), "b": (3, 1)}


@pytest.mark.parametrize("use_arrow", [True, False])
def test_table_function_on_odd_texts(spark, use_arrow):
    from tessera.operators.udfs import apply_table_function, space_token_rows

    # Made-up texts: missing, empty, blank, with control characters and beyond the basic plane, and one that comes twice.
    texts = [None, "", "   ", "a", " a  b ", "tab\tand\nline", "nul\0 x", "é 😀 \ufffd", "a", "long " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = apply_table_function(spark, df, "odd_tokens", space_token_rows, "pos int, token string", ["text"], ["id"], use_arrow=use_arrow)
    assert got.dtypes == [("id", "int"), ("pos", "int"), ("token", "string")]
    want = [(i, *row) for i, text in enumerate(texts) for row in space_token_rows(text)]
    assert sorted(map(tuple, got.collect())) == want


def test_named_udf_keeps_nulls(spark):
    from tessera.operators.udfs import call_named, double_int32, register_scalar

    register_scalar(spark, "double_int", double_int32, "int")
    df = spark.createDataFrame([(1,), (None,), (-6,)], "x int")
    assert [r.d for r in df.select(call_named("double_int", "x").alias("d")).collect()] == [2, None, -12]
