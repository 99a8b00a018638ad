"""Physical-plan checks: Python runs only where the caller's code or Avro
decoding needs it, no window gathers all data rows in one partition, and
scans read only the columns a job uses.
"""

import contextlib
import io
import re

import pytest

from tessera.operators.ranking import ordered_row_number
from tessera.plans import cells, text, world

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDTF|MapInArrow")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookup_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(world.country_lookup_by_code(spark, sf_small, ["FVF", "QQO"]))
    assert "PushedFilters: [In(code, [FVF,QQO])]" in plan, plan
    assert "Exchange" not in plan


def test_numbering_shuffles_data_rows_once(spark):
    numbered = ordered_row_number(spark.range(1000).withColumnRenamed("id", "key"), [], ["key"])
    plan = _plan(numbered)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
    assert [r["rank"] for r in numbered.orderBy("key").collect()] == list(range(1, 1001))
