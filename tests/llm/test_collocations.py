"""Phrases by how much their words belong together, compared with a plain count of every phrase."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.collocations import collocations, strongest_collocations


def _plain(rows, longest, least):
    """The same result from dictionaries of all phrases."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *part) for p, a in frequent.items() for part in (p[1:-1], p[2:]) if counts[(p[0], *part)] == a}
    out = set()
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inside:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda c: 1000 * a * totals[lang] // (c[0] * c[1]))
        out.add((lang, " ".join(words), a, left, right, totals[lang], 1000 * a * totals[lang] // (left * right)))
    return out


def _same(spark, rows, longest, least):
    # A column that clashes with a name used inside changes nothing.
    documents = spark.createDataFrame(rows, "text string, lang string").withColumn("language", F.lit("x")).repartition(3)
    got = [tuple(r) for r in collocations(documents, longest, least).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain(rows, longest, least)
    return got


def test_random_texts_with_odd_rows(spark):
    # Invented texts: few words, so that phrases repeat, overlap and hold one another.
    pick = random.Random(5)
    rows = [("".join(pick.choice(["a", "b", "C", "é", "new York", "was a b"]) + pick.choice([" ", " ", "\t", ", ", "\n", "  "]) for _ in range(pick.randrange(60))), pick.choice(["en", "de", None])) for _ in range(80)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("a a a a a a", "en"), ("und", "und")] + [("x y z", "fr")] * 7
    assert len(_same(spark, rows, 5, 5)) > 50


def test_long_text_and_more_words_than_have_an_id(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.collocations.RANKED", 1024)
    pick = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    rows = [(" ".join(f"{(w := pick.choice(words))} {w}x" for _ in range(30000)), "en")]
    assert len(_same(spark, rows, 3, 5)) > 2000


def test_nothing_common(spark):
    assert not _same(spark, [("one two", "en")], 5, 2)
    assert not _same(spark, [], 5, 2)


def test_given_documents(spark, sf_mid):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("text", "lang").collect()]
    want = _plain(rows, 5, 100)
    best = {lang: sorted((p for p in want if p[0] == lang), key=lambda p: (-p[6], -p[2], p[1].encode()))[:2000] for lang in {p[0] for p in want}}
    got = strongest_collocations(spark, sf_mid).collect()
    assert {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == {(lang, i + 1): p[1:] for lang, ps in best.items() for i, p in enumerate(ps)}
