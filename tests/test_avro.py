"""Avro datums, container files, JSON export and delimited user text."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.avro import (
    USER_BASIC,
    USER_V1,
    USER_V2,
    AvroSchemaError,
    check_resolvable,
    decode_values,
    from_avro_binary,
    to_avro_binary,
)
from tessera.plans import avro
from tests.oracle import assert_same_rows


def _zz(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b, z = z & 0x7F, z >> 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


def _enc_str(s):
    b = s.encode("utf-8")
    return _zz(len(b)) + b


def _basic(name, i, age):
    return _enc_str(name) + _zz(i) + _zz(age)


def test_known_byte_vectors(spark):
    basic = spark.createDataFrame([("User_0", 0, 10), ("é", -1, 64)], "name string, id long, age int")
    got = [r.h for r in basic.select(F.hex(to_avro_binary(F.struct("name", "id", "age"), USER_BASIC)).alias("h")).collect()]
    assert [g.lower() for g in got] == ["0c557365725f300014", "04c3a9018001"]
    v1 = spark.createDataFrame(
        [("Anna", 1, 37, ("Rotterdam", 560087))], "name string, id long, age int, user_address struct<city:string,pin:long>"
    )
    h = v1.select(F.hex(to_avro_binary(F.struct("name", "id", "age", "user_address"), USER_V1))).first()[0]
    assert h.lower() == "08416e6e61024a12526f7474657264616daeaf44"
    v2 = spark.createDataFrame(
        [("Anna", "u", 1, 37, ("Rotterdam", 47083, 560087))],
        "name string, uuid string, id long, age int, user_address struct<city:string,house_no:long,pin:long>",
    )
    h = v2.select(F.hex(to_avro_binary(F.struct(*v2.columns), USER_V2))).first()[0]
    assert h.lower() == "08416e6e61020275024a12526f7474657264616dd6df05aeaf44"


def test_extreme_integers_round_trip(spark):
    vals = [(s, i, a) for s, i, a in [("", 2**63 - 1, 2**31 - 1), ("x" * 300, -(2**63), -(2**31)), ("ß", 63, -64)]]
    df = spark.createDataFrame(vals, "name string, id long, age int")
    enc = df.select(to_avro_binary(F.struct("name", "id", "age"), USER_BASIC).alias("v"))
    assert [bytes(r.v) for r in enc.collect()] == [_basic(*v) for v in vals]
    dec = enc.select(from_avro_binary(F.col("v"), USER_BASIC).alias("d")).select("d.datum.*", "d.error")
    assert [tuple(r)[:3] for r in dec.collect()] == vals


def test_bad_datums_are_flagged(spark):
    good = _basic("ab", 5, 7)
    cases = [None, b"", good[:-1], good + b"\x00", b"\x04\xff\xfe" + _zz(1) + _zz(2), good]
    df = spark.createDataFrame([(c,) for c in cases], "v binary")
    got = df.select(from_avro_binary(F.col("v"), USER_BASIC).alias("d")).collect()
    errors = [r.d.error for r in got]
    assert errors[:5] == ["null", "empty", "truncated", "bytes left over", "invalid utf-8"]
    assert errors[5] is None and tuple(got[5].d.datum) == ("ab", 5, 7)


def test_every_fault_is_named_in_a_mixed_batch(spark):
    schema = {"type": "record", "name": "r", "fields": [{"name": "n", "type": ["null", "int"]}, {"name": "s", "type": "string"}]}
    cases = [
        (b"\x00\x02a", None),
        (b"\x02\x0a\x00", None),
        (b"\x04\x0a\x00", "bad union branch"),
        (b"\x02" + _zz(2**31) + b"\x00", "int out of range"),
        (b"\x00\x01", "bad string length"),
        (b"\x00\x08ab", "bad string length"),
        (b"\xff" * 11, "varint too long"),
        (b"\xff" * 9, "truncated"),
        (b"\x00\x06\xed\xa0\x80", "invalid utf-8"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases * 50)], "i int, v binary").coalesce(1)
    got = df.select("i", from_avro_binary(F.col("v"), schema).alias("d")).orderBy("i").collect()
    assert [r.d.error for r in got] == [c[1] for c in cases] * 50
    assert [tuple(r.d.datum) for r in got[:2]] == [(None, "a"), (5, "")]
    assert all(r.d.datum is None for r in got if r.d.error)


def test_reader_without_default_fails_early():
    reader = json.loads(json.dumps(USER_V2))
    del reader["fields"][1]["default"]
    with pytest.raises(AvroSchemaError):
        check_resolvable(USER_V1, reader)


def _users(d):
    return pq.read_table(f"{d}/user_profiles.parquet").to_pylist()


def test_encode_matches_python(spark, odd_dir):
    want = Counter(
        (u["id"], _basic(u["name"], u["id"], u["age"]))
        for u in _users(odd_dir)
        if u["name"] is not None and u["id"] is not None and u["age"] is not None
    )
    got = Counter((r.id, bytes(r.value)) for r in avro.user_profile_avro_encode(spark, odd_dir).collect())
    assert got == want


def _decode_v1(buf):
    pos = 0

    def rd_long():
        nonlocal pos
        shift = acc = 0
        while True:
            if pos >= len(buf):
                raise ValueError
            b = buf[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise ValueError
        return (acc >> 1) ^ -(acc & 1)

    def rd_str():
        nonlocal pos
        n = rd_long()
        if n < 0 or pos + n > len(buf):
            raise ValueError
        s = buf[pos : pos + n].decode("utf-8")
        pos += n
        return s

    name, i, age, city, pin = rd_str(), rd_long(), rd_long(), rd_str(), rd_long()
    if pos != len(buf) or not -(2**31) <= age < 2**31:
        raise ValueError
    return name, i, age, city, pin


def test_schema_upgrade_matches_python(spark, odd_dir):
    seen = {}
    for m in pq.read_table(f"{odd_dir}/user_avro_messages.parquet").to_pylist():
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    want = Counter()
    for m in seen.values():
        try:
            name, i, age, city, pin = _decode_v1(m["value"] or b"")
        except (ValueError, UnicodeDecodeError):
            continue
        want[(m["partition"], m["offset"], name, None, i, age, (city, 0, pin))] += 1
    got = Counter(
        (r.partition, r.offset, r.name, r.uuid, r.id, r.age, tuple(r.user_address))
        for r in avro.avro_schema_upgrade(spark, odd_dir).collect()
    )
    assert got == want and len(got) > 0


def _parse_int(s, lo, hi):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if lo <= v <= hi else None


def test_user_text_parse_matches_python(spark, odd_dir):
    seen = {}
    for m in pq.read_table(f"{odd_dir}/user_text_messages.parquet").to_pylist():
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    want = Counter()
    for m in seen.values():
        if m["value"] is None:
            continue
        parts = m["value"].decode("utf-8", "replace").split(",")
        get = lambda i: parts[i] if i < len(parts) else None
        want[(m["partition"], m["offset"], get(0), _parse_int(get(1), -(2**63), 2**63 - 1), _parse_int(get(2), -(2**31), 2**31 - 1))] += 1
    got = Counter(tuple(r) for r in avro.user_text_parse(spark, odd_dir).collect())
    assert got == want


def test_json_export_matches_python(spark, odd_dir):
    want = Counter()
    for u in _users(odd_dir):
        a = u["user_address"]
        if None in (u["name"], u["id"], u["age"], a) or None in (a["city"], a["pin"]):
            continue
        obj = {"name": u["name"], "id": u["id"], "age": u["age"], "user_address": {"city": a["city"], "pin": a["pin"]}}
        want[json.dumps(obj, ensure_ascii=False, separators=(",", ":"))] += 1
    got = Counter(r.json for r in avro.avro_json_export(spark, odd_dir).collect())
    assert got == want


CASES = [
    (avro.avro_file_write_read, avro.AVRO_FILE_WRITE_READ_SQL),
    (avro.avro_file_read_projection, avro.AVRO_FILE_READ_PROJECTION_SQL),
    (avro.avro_file_upgrade, avro.AVRO_FILE_UPGRADE_SQL),
    (avro.avro_schema_downgrade, avro.AVRO_SCHEMA_DOWNGRADE_SQL),
    (avro.avro_struct_roundtrip, avro.AVRO_STRUCT_ROUNDTRIP_SQL),
    (avro.user_profiles_to_delimited, avro.USER_PROFILES_TO_DELIMITED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_against_sql(spark, data_root, job, sql, which):
    d = f"{data_root}/{which}"
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_user_text_quarantine_against_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_same_rows(avro.user_text_quarantine(spark, d), d, avro.USER_TEXT_QUARANTINE_SQL)


def test_avro_quarantine_is_the_complement(spark, odd_dir):
    seen = {}
    for m in pq.read_table(f"{odd_dir}/user_avro_messages.parquet").to_pylist():
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    want = set()
    for m in seen.values():
        try:
            _decode_v1(m["value"] or b"")
        except (ValueError, UnicodeDecodeError):
            want.add((m["partition"], m["offset"]))
    got = {(r.partition, r.offset) for r in avro.avro_topic_quarantine(spark, odd_dir).collect()}
    assert got == want and len(got) > 0


def _container_datums(path):
    """Concatenated datum bytes of every block in an uncompressed Avro container file."""
    buf = open(path, "rb").read()
    assert buf[:4] == b"Obj\x01"
    pos = 4

    def rd_long():
        nonlocal pos
        shift = acc = 0
        while True:
            b = buf[pos]
            pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                return (acc >> 1) ^ -(acc & 1)
            shift += 7

    while True:  # metadata map: blocks of (key, value) pairs ending with a zero count
        n = rd_long()
        if n == 0:
            break
        if n < 0:
            n = -n
            rd_long()
        for _ in range(n):
            for _ in range(2):
                size = rd_long()
                pos += size
    sync = buf[pos : pos + 16]
    pos += 16
    out = b""
    while pos < len(buf):
        rd_long()
        size = rd_long()
        out += buf[pos : pos + size]
        pos += size
        assert buf[pos : pos + 16] == sync
        pos += 16
    return out


def test_encoder_matches_the_java_avro_writer(spark, odd_dir, tmp_path):
    import glob

    fits, _ = avro._v1_rows(spark.read.parquet(f"{odd_dir}/user_profiles.parquet"))
    one = fits.coalesce(1)
    path = str(tmp_path / "v1")
    (
        one.write.format("org.apache.spark.sql.avro.AvroFileFormat")
        .option("avroSchema", json.dumps(USER_V1))
        .option("compression", "uncompressed")
        .save(path)
    )
    java_bytes = b"".join(_container_datums(f) for f in sorted(glob.glob(f"{path}/part-*.avro")))
    ours = b"".join(bytes(r.v) for r in one.select(to_avro_binary(F.struct(*one.columns), USER_V1).alias("v")).collect())
    assert len(ours) > 0 and ours == java_bytes


def test_parse_fields_edge_cases(spark):
    from tessera.functions.codecs import parse_fields

    rows = ["a, 12 ,+3", "a,12\u0085,3", "a,1.5,x", "a;1;2", "a,99999999999999999999,2147483648", "a,1", ",5,30", ""]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [tuple(r) for r in df.select(*parse_fields("t", ",", avro.USER_FIELDS)).collect()]
    assert got == [
        ("a", 12, 3), ("a", None, 3), ("a", None, None), ("a;1;2", None, None), ("a", None, None),
        ("a", 1, None), ("", 5, 30), ("", None, None),
    ]


def test_separators_are_literal(spark):
    from tessera.functions.codecs import parse_fields

    df = spark.createDataFrame([("ab|1|2",)], "t string")
    assert tuple(df.select(*parse_fields("t", "|", avro.USER_FIELDS)).first()) == ("ab", 1, 2)


def test_messages_are_decoded_once_for_rows_and_quarantine(spark, tmp_path):
    # Made-up users, one of them cut short.
    users = spark.createDataFrame([(i, f"user-{i}", i, 30) for i in range(40)], "offset long, name string, id long, age int")
    good = users.select("offset", to_avro_binary(F.struct("name", "id", "age"), USER_BASIC).alias("value"))
    messages = good.withColumn("value", F.when(F.col("offset") == 7, F.expr("substring(value, 1, 3)")).otherwise(F.col("value")))

    def decoders(df):
        return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")

    decoded = decode_values(messages, USER_BASIC)
    assert decoders(decoded.filter("error IS NULL").select("datum.name", "error")) == 1
    rows, bad = avro.decode_topic(messages, USER_BASIC, str(tmp_path / "decoded"))
    assert decoders(rows) == decoders(bad) == 0
    assert sorted((r.offset, r.name, r.id, r.age) for r in rows.collect()) == [(i, f"user-{i}", i, 30) for i in range(40) if i != 7]
    assert [(r.offset, r.error) for r in bad.collect()] == [(7, "bad string length")]
