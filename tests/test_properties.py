"""Property tests: codecs invert, ids are dense and partition-independent,
tokenizers agree with plain-Python versions of their rules.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.avro import USER_BASIC, from_avro_binary, to_avro_binary
from tessera.operators.ids import build_id_dictionary
from tessera.operators.keyed import KeySpec, load_keyed, read_keyed, upsert_keep_existing, upsert_replace
from tessera.plans.keyed import ROW_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Text drawn from ASCII, accented Latin, Greek and a few separators, spaces and line breaks.
ALPHABET = st.sampled_from(list("abcXYZ019_ -,.'\t\r\n") + ["é", "ß", "Ω", "σ", "ñ", " ", "😀"])
TEXT = st.text(alphabet=ALPHABET, max_size=40)


def _zz(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b, z = z & 0x7F, z >> 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


USERS = st.lists(
    st.tuples(st.text(max_size=30), st.integers(-(2**63), 2**63 - 1), st.integers(-(2**31), 2**31 - 1)),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(USERS)
def test_avro_encode_matches_python_encoder_and_decodes_back(spark, users):
    users = [(n.encode("utf-8", "surrogatepass").decode("utf-8", "replace"), i, a) for n, i, a in users]
    df = spark.createDataFrame(users, "name string, id long, age int")
    enc = df.select(to_avro_binary(F.struct("name", "id", "age"), USER_BASIC).alias("v"))
    got = [bytes(r.v) for r in enc.collect()]
    want = [_zz(len(n.encode("utf-8"))) + n.encode("utf-8") + _zz(i) + _zz(a) for n, i, a in users]
    assert got == want
    dec = enc.select(from_avro_binary(F.col("v"), USER_BASIC).alias("d")).select("d.datum.*")
    assert [tuple(r) for r in dec.collect()] == users


KEYS = st.lists(st.text(alphabet=st.sampled_from(list("abAB -é") + ["ÿ", "Ā", "😀"]), max_size=6), max_size=60)


@SETTINGS
@given(KEYS, st.integers(1, 7), st.integers(-5, 1000))
def test_ids_are_dense_ordered_and_partition_independent(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "key_text string").repartition(parts)
    got = {r.key_text: r.id for r in build_id_dictionary(df, "key_text", start).collect()}
    distinct = sorted(set(keys), key=lambda k: k.encode("utf-8"))
    assert got == {k: start + i for i, k in enumerate(distinct)}


def _space(t):
    trimmed = t.rstrip(" ")
    return [] if (t and not trimmed) else trimmed.split(" ")


ROW = st.tuples(
    st.sampled_from(["k1", "k2", "K1", "k3", None]),
    st.integers(0, 3),
    st.sampled_from(["2024-11-0", "2024-11-1", "2024-11-10"]),
    st.integers(0, 4),
)
BATCHES = st.lists(st.lists(ROW, max_size=6), min_size=1, max_size=3)


def _model(batches, mode):
    """Plain-Python state after applying batches in order; rows are (name, amt, date, ts)."""
    state = {}
    for rows in batches:
        rows = [r for r in rows if r[0] is not None]
        if mode == "keep":
            chosen = {}
            for r in rows:
                if r[0] not in chosen or (r[3], r[1], r[2]) > (chosen[r[0]][3], chosen[r[0]][1], chosen[r[0]][2]):
                    chosen[r[0]] = r
            for name, r in chosen.items():
                state.setdefault(name, r)
            continue
        chosen = {}
        for r in rows:
            ident = (r[2], r[0])
            if ident not in chosen or (r[3], r[1]) > (chosen[ident][3], chosen[ident][1]):
                chosen[ident] = r
        for ident, r in chosen.items():
            if mode == "newest" and ident in state and r[3] < state[ident][3]:
                continue
            state[ident] = r
    return sorted(state.values())


@SETTINGS
@given(BATCHES, st.sampled_from(["replace", "newest", "keep"]))
def test_keyed_upserts_match_model_and_replays_change_nothing(spark, tmp_path_factory, batches, mode):
    spec = (
        KeySpec("name", ("ts", "amt", "date"), None, ROW_SCHEMA)
        if mode == "keep"
        else KeySpec("name", ("ts", "amt"), "date", ROW_SCHEMA)
    )
    path = str(tmp_path_factory.mktemp("keyed") / "t")
    frames = [spark.createDataFrame([(n, a, d, t) for n, a, d, t in b], ROW_SCHEMA) for b in batches]
    steps = frames + [frames[-1]]
    for i, df in enumerate(steps):
        if i == 0:
            load_keyed(df, path, spec)
        elif mode == "keep":
            upsert_keep_existing(spark, df, path, spec)
        else:
            upsert_replace(spark, df, path, spec, require_newer=(mode == "newest"))
    got = sorted(tuple(r) for r in read_keyed(spark, path, spec).collect())
    assert got == _model(batches, mode)
