"""Wide-column cells and id dictionaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.cells import append_puts, compact_cells, int32_bytes, int32_value, int64_bytes, put_cells, read_cells, scan_rows
from tessera.operators.ids import extend_id_dictionary
from tessera.plans import cells
from tests.oracle import assert_same_rows

CASES = [
    (cells.cell_table_incremental_puts, cells.CELL_TABLE_PUT_SQL),
    (cells.cell_table_to_columns, cells.CELL_TABLE_TO_COLUMNS_SQL),
    (cells.key_id_dictionary_daily, cells.KEY_ID_DICTIONARY_DAILY_SQL),
    (cells.cell_table_put, cells.CELL_TABLE_PUT_SQL),
    (cells.cell_first_qualifier_per_family, cells.CELL_FIRST_QUALIFIER_PER_FAMILY_SQL),
    (cells.cell_table_scan_rows, cells.CELL_TABLE_SCAN_ROWS_SQL),
    (cells.cell_table_scan_family, cells.CELL_TABLE_SCAN_FAMILY_SQL),
    (cells.key_id_dictionary, cells.KEY_ID_DICTIONARY_SQL),
    (cells.key_id_dictionary_reverse, cells.KEY_ID_DICTIONARY_REVERSE_SQL),
    (cells.profiles_to_cells, cells.PROFILES_TO_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_against_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same_rows(job(spark, d), d, sql)


def test_integer_bytes(spark):
    df = spark.createDataFrame([(258, 258), (-2, -2), (None, None)], "a int, b long")
    got = [(r[0], r[1]) for r in df.select(F.hex(int32_bytes("a")), F.hex(int64_bytes("b"))).collect()]
    assert got == [("00000102", "0000000000000102"), ("FFFFFFFE", "FFFFFFFFFFFFFFFE"), (None, None)]


def test_scan_order_is_unsigned_and_latest_wins(spark):
    puts = spark.createDataFrame(
        [
            (b"\x90row", "personal", "name", b"x", 1),
            (b"Person1", "personal", "name", b"old", 1),
            (b"Person1", "personal", "name", b"new", 2),
            (b"Person1", "personal", "city", b"ab", 2),
            (b"Person1", "personal", "city", b"abc", 2),
            (b"Person1", "scratch", "note", b"", 3),
            (b"Person2", "professional", "job", b"", 1),
        ],
        "row_key binary, family string, qualifier string, value binary, version long",
    )
    table, rejected = put_cells(None, puts, ["personal", "professional"])
    assert rejected.count() == 1
    rows = scan_rows(table).collect()
    assert [bytes(r.row_key) for r in rows] == [b"Person1", b"Person2", b"\x90row"]
    assert {k: {q: bytes(v) for q, v in m.items()} for k, m in rows[0].cells.items()} == {
        "personal": {"name": b"new", "city": b"abc"}
    }
    assert bytes(rows[1].cells["professional"]["job"]) == b""


def test_dictionaries_join_both_ways(spark, odd_dir):
    fwd = cells.key_id_dictionary(spark, odd_dir)
    rev = cells.key_id_dictionary_reverse(spark, odd_dir)
    n = fwd.count()
    assert fwd.agg(F.min("id"), F.max("id")).first() == (0, n - 1)
    joined = fwd.join(rev, fwd.id.cast("string") == rev.id_text).filter(fwd.key_text == rev.key_text)
    assert joined.count() == n == rev.count()
    shifted = cells.key_id_dictionary(spark, odd_dir, start=100)
    assert shifted.agg(F.min("id")).first()[0] == 100


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_rejected_puts_against_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same_rows(cells.cell_put_rejections(spark, d), d, cells.CELL_PUT_REJECTIONS_SQL)


def test_integers_of_wrong_length_are_null(spark):
    values = [b"\x00\x00\x01\x02", b"\xff\xff\xff\xfe", b"\x80\x00\x00\x00", b"", b"\x01", b"\x00" * 20, None]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    assert [r[0] for r in df.select(int32_value("value")).collect()] == [258, -2, -(2**31), None, None, None, None]


def test_stored_ids_never_change(spark, tmp_path):
    def add(day, *keys):
        rows = spark.createDataFrame([(k,) for k in keys], "key string")
        extend_id_dictionary(rows, "key", dt.date(2024, 1, day), str(tmp_path / "ids"))
        return {r.key: (r.id, r.first_day.day) for r in spark.read.parquet(str(tmp_path / "ids")).collect()}

    assert add(1, "m", "c", "c", None) == {"c": (0, 1), "m": (1, 1)}
    both = {"c": (0, 1), "m": (1, 1), " c": (2, 2), "a": (3, 2)}
    assert add(2, "a", "m", " c") == both
    assert add(1, "m", "c") == both


def test_a_batch_writes_only_its_own_cells(spark, tmp_path):
    def put(*cells):
        return spark.createDataFrame([(b"r", f, q, v, n) for f, q, v, n in cells], "row_key binary, family string, qualifier string, value binary, version long")

    def files(table):
        return {p: p.stat().st_mtime_ns for p in (tmp_path / table).rglob("*.parquet")}

    table, copy = str(tmp_path / "t"), str(tmp_path / "c")
    append_puts(put(("f", "a", b"1", 1), ("f", "b", b"1", 5), ("f", "a", b"2", 2)), table, 0, ["f"])
    before = files("t")
    for _ in range(2):
        rejected = append_puts(put(("f", "a", b"3", 3), ("f", "b", b"0", 4), ("g", "a", b"x", 9)), table, 1, ["f"])
        assert [r.family for r in rejected.collect()] == ["g"]
    assert before.items() <= files("t").items()
    want = {("a", b"3", 3), ("b", b"1", 5)}
    compact_cells(spark, table, copy)
    for place in (table, copy):
        assert {(r.qualifier, bytes(r.value), r.version) for r in read_cells(spark, place).collect()} == want
    assert spark.read.parquet(copy).count() == 2
