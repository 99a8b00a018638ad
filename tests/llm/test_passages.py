import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import word_passages
from tessera.llm.byte_passages import remove_repeated_strings, repeated_strings_removed
from tessera.llm.passages import with_starts
from tessera.llm.shared_hashes import _bits, bitmap, held, held_twice, in_two_places
from tessera.llm.word_passages import known_passages_removed, remove_known_passages


def digest(data):
    return hashlib.sha256(data).hexdigest()


def without_known(documents, size):
    first, rows = {}, []
    texts = [(doc, (text or "").encode().split()) for doc, text in documents]
    for doc, found in texts:
        for i in range(len(found) - size + 1) if doc is not None else ():
            key = tuple(found[i : i + size])
            first[key] = min(first.get(key, doc), doc)
    for doc, found in texts:
        gone = set()
        for i in range(len(found) - size + 1) if doc is not None else ():
            if first[tuple(found[i : i + size])] < doc:
                gone.update(range(i, i + size))
        rows.append((doc, len(found), len(gone), digest(b" ".join(w for i, w in enumerate(found) if i not in gone))))
    return Counter(rows)


def without_repeated(documents, size):
    texts = [(doc, (text or "").encode()) for doc, text in documents]
    counts = Counter(hash(t[i : i + size]) for _, t in texts for i in range(len(t) - size + 1))
    rows = []
    for doc, text in texts:
        kept, spans, end = bytearray(), 0, 0
        for i in range(len(text)):
            if i + size <= len(text) and counts[hash(text[i : i + size])] > 1:
                spans += i > end or not end
                end = i + size
            if i >= end:
                kept.append(text[i])
        rows.append((doc, len(text), len(text) - len(kept), spans, digest(bytes(kept))))
    return Counter(rows)


def test_known_passages_equal_a_search_for_every_window(spark, sf_mid):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in known_passages_removed(spark, sf_mid).collect()) == without_known(documents, 13)


def test_copies_are_settled_without_comparing_their_windows(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(word_passages, "with_starts", lambda documents, starts: compared.append(starts.count()) or with_starts(documents, starts))
    text = " ".join(f"w{n * n % 1009}" for n in range(400))
    rows = [(n, text) for n in range(20)] + [(20, "x " + text[: len(text) // 2])]
    got = remove_known_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words, sum(e - s for s, e in r.spans), digest(r.text.encode())) for r in got) == without_known(rows, 13)
    assert compared[0] < 400


def test_repeated_strings_equal_a_search_for_every_window(spark, sf_mid):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in repeated_strings_removed(spark, sf_mid).collect()) == without_repeated(documents, 200)


ODD = [(4, None), (3, ""), (2, "a " * 3000), (1, "a a a"), (7, "é b c d e f g h"), (9, "x é b c d e f g h y"), (9, "x é b c d e f g h y"), (9, "other b c d e f"), (None, "é b c d e f g h"), (8, "é" * 40), (12, "zé b c d e f g")]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(*d, "x") for d in ODD], "doc_id long, text string, start string")
    got = remove_known_passages(rows, 4).collect()
    assert Counter((r.doc_id, r.n_words, sum(e - s for s, e in r.spans), digest(r.text.encode())) for r in got) == without_known(ODD, 4)
    got = remove_repeated_strings(rows, 9).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(e - s for s, e in r.spans), len(r.spans), digest(bytes(r.kept))) for r in got) == without_repeated(ODD, 9)
    assert remove_known_passages(rows.limit(0)).collect() == remove_repeated_strings(rows.limit(0)).collect() == []


def test_few_other_hashes_pass_the_filter_of_anchors(spark):
    known = spark.range(8000).select(F.xxhash64("id").alias("hash"))
    table = bitmap(in_two_places(known, "hash"), "hash", 17).value
    assert held_twice(table, np.array([r.hash for r in known.collect()]).view(np.uint64)).all()
    others = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    assert held_twice(table, others).mean() < 0.02 < 0.1 < held(table, others).mean()
    # Filters keep pace with the corpus.
    assert _bits(1 << 30) < _bits(6 << 30) < _bits(60 << 30)
