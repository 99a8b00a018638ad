"""Country, city and language jobs against DuckDB, plus constraint edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators.relations import Rules, check_rules, nest_children, split_load
from tessera.plans import world
from tests.oracle import assert_same_rows

CASES = [
    (world.country_report, world.COUNTRY_REPORT_SQL),
    (world.language_speakers, world.LANGUAGE_SPEAKERS_SQL),
    (world.country_constrained_load, world.COUNTRY_CONSTRAINED_LOAD_SQL),
    (world.city_constrained_load, world.CITY_CONSTRAINED_LOAD_SQL),
    (world.country_language_constrained_load, world.COUNTRY_LANGUAGE_CONSTRAINED_LOAD_SQL),
    (world.city_orphan_check, world.CITY_ORPHAN_CHECK_SQL),
    (world.country_language_orphan_check, world.COUNTRY_LANGUAGE_ORPHAN_CHECK_SQL),
    (world.world_primary_key_check, world.WORLD_PRIMARY_KEY_CHECK_SQL),
    (world.country_list_all, world.COUNTRY_LIST_ALL_SQL),
    (world.country_as_json, world.COUNTRY_AS_JSON_SQL),
    (world.country_lookup_by_code, world.COUNTRY_LOOKUP_BY_CODE_SQL),
    (world.country_lookup_by_name, world.COUNTRY_LOOKUP_BY_NAME_SQL),
    (world.cities_of_country, world.CITIES_OF_COUNTRY_SQL),
    (world.languages_of_country, world.LANGUAGES_OF_COUNTRY_SQL),
    (world.country_with_children, world.COUNTRY_WITH_CHILDREN_SQL),
    (world.city_entity_view, world.CITY_ENTITY_VIEW_SQL),
    (world.language_entity_view, world.LANGUAGE_ENTITY_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_against_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same_rows(job(spark, d), d, sql)


def test_defaults_fill_absent_columns_only(spark, tmp_path):
    df = spark.createDataFrame([("AB", None), ("ABCD", "x")], "code string, name string")
    rules = Rules(not_null=["code", "name", "region"], max_length={"code": 3}, defaults={"region": "", "name": "?"})
    got = {r.code: (r.name, r.region, r.reasons) for r in check_rules(df, rules).collect()}
    assert got == {"AB": (None, "", ["null_name"]), "ABCD": ("x", "", ["too_long_code"])}
    with pytest.raises(ValueError):
        split_load(check_rules(df, rules), str(tmp_path / "t"), strict=True)


def test_child_lists_do_not_multiply(spark):
    parent = spark.createDataFrame([("A",), ("B",), ("A",)], "code string")
    c1 = spark.createDataFrame([("A", 2), ("A", 1), ("A", 3)], "fk string, x int")
    c2 = spark.createDataFrame([("A", "p"), ("A", "q")], "fk string, y string")
    got = nest_children(parent, "code", {"xs": (c1, "fk", [F.col("x")]), "ys": (c2, "fk", [F.col("y")])}).collect()
    rows = sorted((r.code, [v.x for v in r.xs], [v.y for v in r.ys]) for r in got)
    assert rows == [("A", [1, 2, 3], ["p", "q"]), ("A", [1, 2, 3], ["p", "q"]), ("B", [], [])]


def test_json_keeps_nulls_and_unicode(spark):
    df = spark.createDataFrame([("ABC", 'Ré "q"\n', None, "r", 5)], "code string, name string, continent string, region string, population int")
    body = world.country_json(df).first().json
    assert body == '{"code":"ABC","name":"Ré \\"q\\"\\n","continent":null,"region":"r","population":5}'
    assert json.loads(body)["name"] == 'Ré "q"\n'


def test_empty_tables_load(spark, data_root, tmp_path):
    for table in ("country", "city", "country_language"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (world.country_constrained_load, world.country_report, world.language_speakers):
        assert job(spark, str(tmp_path)).collect() == []
