import hashlib
import re

import pytest

from tessera.llm.contamination import benchmark_contamination, benchmark_hits, covered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        found = split(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    rows = {}
    for doc, text in documents:
        found, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if here := windows.get(tuple(found[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= here
        rows[doc] = (len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    return rows


def test_equals_a_search_for_every_window(spark, sf_small):
    tables = {name: [tuple(r) for r in spark.read.parquet(f"{sf_small}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
    got = {r[0]: tuple(r[1:]) for r in benchmark_contamination(spark, sf_small).collect()}
    assert got == expected(tables["documents"], tables["benchmark"])
    assert any(r[4] for r in got.values())


LONG = "one two three four five six seven eight nine ten eleven twelve"


@pytest.mark.parametrize("benchmark", [[(1, LONG), (2, "Short Item!"), (3, None), (4, ""), (5, LONG), (6, "a a a a a a a a a a a a")], [(1, None)]])
def test_odd_rows(spark, benchmark):
    documents = [(1, "x " * 30000 + LONG.upper()), (2, None), (3, ""), (4, "a short, item"), (5, "a " * 25), (6, "two three four five six seven eight nine ten"), (7, "\0Ünï " + LONG[4:])]
    rows = spark.createDataFrame([(*d, "other") for d in documents], "doc_id long, text string, item_id string")
    hits = benchmark_hits(rows, spark.createDataFrame(benchmark, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n, len(r.items_)) for r in hits.select("doc_id", "n_words", covered("spans").alias("n"), hits["items"].alias("items_")).collect()}
    assert got == {k: v[:3] for k, v in expected(documents, benchmark).items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert benchmark_hits(none, none).collect() == []
