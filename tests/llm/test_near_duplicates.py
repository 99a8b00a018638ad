import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import near_duplicates as module
from tessera.llm.near_duplicates import Order, _may_link, _ordered_sets, _packed, _repeated, _similar, _sketch, near_duplicate_groups, near_duplicates


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected(documents):
    sets = {k: shingles(t) for k, t in documents}
    group = {k: k for k in sets}
    holders = {}
    for k in sorted(sets):
        for s in sets[k]:
            holders.setdefault(s, []).append(k)

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for k in sets:
        counts = {}
        for s in sets[k]:
            for other in holders[s]:
                if other < k:
                    counts[other] = counts.get(other, 0) + 1
        for other, common in counts.items():
            if 100 * common >= 75 * (len(sets[k]) + len(sets[other]) - common):
                a, b = sorted((root(k), root(other)))
                group[b] = a
    return {k: (len(sets[k]), root(k)) for k in sets}


def test_equals_comparing_all_pairs(spark, sf_mid):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()]
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(spark, sf_mid).collect()}
    assert got == expected(documents)
    assert any(k != g for k, (_, g) in got.items())


def test_odd_rows(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    copies = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(120)] = f"x{rng.random()}"
        copies.append((100 + i, " ".join(text)))
    documents = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one two three"), (7, "a " * 40000), (8, "a a a a a a"), *copies]
    rows = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, node long")
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(rows).collect()}
    assert got == expected(documents)
    assert near_duplicates(rows.limit(0)).collect() == []


def test_prints_do_not_depend_on_how_texts_are_dealt_into_batches():
    texts = [" ".join(f"w{i * j % 97}" for j in range(40 + i)) for i in range(50)] * 4
    rows = pa.RecordBatch.from_arrays([pa.array(range(200), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    scan = _ordered_sets(Order(SimpleNamespace(value=np.zeros(1 << 13, np.uint8)), 1), 5, 75)

    def prints(size):
        return [p for b in scan(rows.slice(at, size) for at in range(0, 200, size)) for p in b.column("print").to_pylist()]

    whole = prints(200)
    assert whole == prints(1) == prints(7)
    assert whole == whole[:50] * 4 and len(set(whole)) == 50


def test_shingles_are_counted_without_a_row_for_each(spark):
    texts = [" ".join(f"w{i}-{j}" for j in range(300)) for i in range(40)]
    texts += [texts[0], texts[1] + " end", "a b c d e " * 50, None, ""]
    holders = Counter(s for t in texts for s in shingles(t))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    repeated = _repeated(rows, 5, 0, 4)
    assert repeated.count() == repeated.distinct().count() == sum(n > 1 for n in holders.values()) > 500
    hashes = np.random.default_rng(1).integers(0, 1 << 40, 5000, np.uint64)
    packed = _packed([hashes, hashes[:10], hashes[:10]], 4)
    assert packed.num_rows == 16 and sum(map(len, packed["shingles"].to_pylist())) == 8 * 5010
    assert _packed([], 4).num_rows == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=9), st.integers(1, 8))
def test_links_connect_what_all_pairs_connect(sets, cut):
    arrays = [np.array(sorted(s)) for s in sets]
    cut = min(cut, len(sets) - 1)

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    def near(a, b):
        return 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])

    pairs = [(a, b) for b in range(len(sets)) for a in range(b)]
    assert groups(_similar(arrays, None, 75)) == groups(p for p in pairs if near(*p))
    assert groups(_similar(arrays[:cut], arrays[cut:], 75)) == groups((a, b) for a, b in pairs if a < cut <= b and near(a, b))


def test_large_clusters_are_parted_before_sets_are_compared(spark, monkeypatch):
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(60)]
    documents = []
    for i in range(90):
        own = [f"d{i // 3}-{j}" for j in range(rng.randrange(80, 200) if i % 3 == 0 else len(own))]
        own[i % 3 * 7] = f"x{i}"
        documents.append((i, " ".join(shared + own)))
    whole = expected(documents)
    rows = spark.createDataFrame(documents, "doc_id long, text string")
    monkeypatch.setattr(module, "SHORT_LIST", 8)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 700)
    monkeypatch.setattr(module, "BLOCK_SKETCHED", 4000)
    placed, parted = [], module._parted

    def kept(large, *rest):
        placed.append((large, parted(large, *rest)))
        return placed[-1][1]

    monkeypatch.setattr(module, "_parted", kept)
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(rows).collect()} == whole
    (before, after), = placed
    assert before.agg({"blocks": "max"}).first()[0] > 10
    assert after.agg({"blocks": "max"}).first()[0] <= 2


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 900))
def test_sketches_rule_out_no_similar_sets(seed, size):
    rng = np.random.default_rng(seed)
    one = rng.integers(0, 2**64, size, np.uint64, endpoint=False)
    near = np.concatenate((one[: size - size // 8], rng.integers(0, 2**64, size // 9, np.uint64)))
    sets = [one, near, rng.integers(0, 2**64, size, np.uint64)]
    rows = pd.DataFrame({"node": [5, 6, 7], "n_shingles": [len(x) for x in sets], "sketch": [_sketch(x) for x in sets], "low": 3, "high": 4, "block": [3, 4, 4]})
    links = set(map(frozenset, _may_link(75)(rows)[["a", "b"]].astype(int).to_numpy().tolist()))
    assert {5, 6} in links
    assert size < 40 or {5, 7} not in links
