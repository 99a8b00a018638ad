"""Text jobs against plain-Python versions of the same rules."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.plans import text as jobs


def _messages(data_dir):
    rows = pq.read_table(f"{data_dir}/line_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def _space(t):
    if t is None:
        return None
    trimmed = t.rstrip(" ")
    if t and not trimmed:
        return []
    return trimmed.split(" ")


def _words(t):
    return [w for w in re.split(r"[^A-Za-z0-9_]+", t.lower()) if w]


def _alnum(t):
    return [w for w in re.split(r"[ \r\n]", t) if re.fullmatch(r"[A-Za-z0-9]+", w)]


CASES = ["a  b  ", " a", "", "  ", "Hi, hi Hi", "café it's a_b", "X-Ray\tb\r\nc", "ΣΑΣ Straße"]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_word_frequencies_brute_force(spark, data_root, which):
    d = f"{data_root}/{which}"
    expect = Counter()
    for m in _messages(d):
        t = _decode(m["value"])
        if t is not None:
            expect.update(_alnum(t))
    got = {r.word: r.n for r in jobs.word_frequencies(spark, d).collect()}
    assert got == dict(expect)
    top = jobs.file_word_count_top3(spark, d).collect()
    best = sorted(expect.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r.rank, r.word, r.n) for r in top] == [(i + 1, w, n) for i, (w, n) in enumerate(best)]


def test_line_tokens_brute_force(spark, odd_dir):
    msgs = _messages(odd_dir)
    expect_space, expect_words = Counter(), Counter()
    for m in msgs:
        t = _decode(m["value"])
        if t is None:
            continue
        key = _decode(m["key"])
        for i, tok in enumerate(_space(t)):
            expect_space[(m["partition"], m["offset"], key, i, tok)] += 1
        for i, tok in enumerate(_words(t)):
            expect_words[(m["partition"], m["offset"], i, tok)] += 1
    got_space = Counter(
        (r.partition, r.offset, r.key_text, r.pos, r.token) for r in jobs.line_tokens_space(spark, odd_dir).collect()
    )
    assert got_space == expect_space
    got_words = Counter((r.partition, r.offset, r.pos, r.token) for r in jobs.line_tokens_words(spark, odd_dir).collect())
    assert got_words == expect_words


def test_text_lines_scan_round_trip(spark, odd_dir):
    expect = Counter()
    for m in _messages(odd_dir):
        t = _decode(m["value"])
        if t is None:
            continue
        lines = re.split(r"\r\n|\r|\n", t + "\n")[:-1]
        expect.update(lines)
    got = Counter(r.value for r in jobs.text_lines_scan(spark, odd_dir).collect())
    assert got == expect


def test_word_count_independent_of_partitioning(spark, sf_small):
    a = jobs.word_frequencies(spark, sf_small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.word_frequencies(spark, sf_small)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.filter(F.col("n") < 1).count() == 0


def test_json_string_escapes(spark):
    from tessera.functions.codecs import json_string

    raw = "\b\f\n\r\t\x00\x1f\\\" é"
    got = spark.createDataFrame([(raw,)], "t string").select(json_string("t")).first()[0]
    assert got == '"\\b\\f\\n\\r\\t\\u0000\\u001F\\\\\\" é"'
