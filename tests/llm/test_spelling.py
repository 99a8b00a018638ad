"""Spelling variants, compared with a search through all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from tessera.llm.spelling import spelled_words, spelling_variants, variants_of_words


def _spelled(rows, every):
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = crc32(f"{doc_id}:{run}".encode())
            if doc_id is not None and drawn % every == 0:
                run = run[: drawn % len(run)] + run[drawn % len(run) + 1 :]
            yield run


def _edits(word, alphabet):
    out = {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in ["", *alphabet] if j <= len(word)}
    return out - {word}


def _plain(counts, times=5):
    alphabet = sorted({c for w in counts for c in w})
    near = {w: [v for v in _edits(w, alphabet) if v in counts] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= times * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def _same(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(4)
    got = spelling_variants(words.withColumns({"form": F.lit("x"), "place": F.lit(1)})).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == _plain(counts)


def test_random_words(spark):
    # Invented words over a small alphabet with doubled letters, so that most have near words by every kind of edit.
    pick = random.Random(3)
    words = {"".join(pick.choice("aabé") for _ in range(pick.randrange(1, 8))) for _ in range(700)}
    _same(spark, {w: 5 ** pick.randrange(8) for w in words})


def test_chain_of_forms_ties_and_empty_table(spark):
    chain = {"abcdef" + "x" * i: 5**i for i in range(12)}
    _same(spark, chain | {"zzzzz": 1, "zzzzy": 9, "zzzzx": 9})
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_long_words(spark):
    long = "ab" * 400
    _same(spark, {long: 50, long[:300] + long[301:]: 5, long[:-1] + "c": 9, "c" * 64: 1, "c" * 65: 5, "c" * 63: 5})


def test_typos(spark):
    rows = [(i, f"Größe ÉCOLE naïve×x Word{i} the_end ﬁnŸ a") for i in range(300)] + [(7, None), (8, ""), (None, "Nothing changes here"), (1, "twice"), (1, "twice")]
    got = spelled_words(spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit(1)), 5)
    assert Counter(r.word for r in got.collect()) == Counter(_spelled(rows, 5))


def test_given_documents(spark, sf_mid):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()]
    counts = {w: n for w, n in Counter(_spelled(rows, 199)).items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in variants_of_words(spark, sf_mid).collect()} == _plain(counts)
