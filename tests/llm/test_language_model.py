import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tessera.llm.language_model import CLASSES, Chain, Sequences, expected_counts, language_model_scores, log_likelihood, score, train


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")), None]


def test_scores(spark, sf_mid):
    texts = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()}
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 7 == 2}
    counts = Counter(t for k in texts if k not in held for t in texts[k])
    total, types = sum(counts.values()), len(counts)
    better = []
    for r in language_model_scores(spark, sf_mid).collect():
        found = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(found), sum(t in counts for t in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in found))
        if r.held_out:
            better.append((r.score - r.base_score) / r.n_tokens)
    assert np.mean(better) > 0.02


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    chain = Chain(*(x / x.sum(axis=-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)), rng.random((2, CLASSES + 1)))))
    texts = [[3, 7, 3, CLASSES], [5, CLASSES]]
    given = Sequences(np.array([3, 5, 7, CLASSES, 3, CLASSES]), np.array([0, 1, 0, 1, 0, 0]), np.array([2, 2, 1, 1]))
    totals, starts, moves, emits = [], np.zeros(2), np.zeros((2, 2)), np.zeros((2, CLASSES + 1))
    for text in texts:
        paths = {}
        for path in product((0, 1), repeat=len(text)):
            p = chain.start[path[0]] * math.prod(chain.emit[s, x] for s, x in zip(path, text))
            paths[path] = p * math.prod(chain.move[a, b] for a, b in zip(path, path[1:]))
        totals.append(sum(paths.values()))
        for path, p in paths.items():
            starts[path[0]] += p / totals[-1]
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / totals[-1]
            for s, x in zip(path, text):
                emits[s, x] += p / totals[-1]
    assert np.allclose(log_likelihood(chain, given, 2), np.log10(totals))
    for got, want in zip(expected_counts(chain, given), (starts, moves, emits)):
        assert np.allclose(got, want, atol=1e-5)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (3, "A a b", 5), (4, "w " * 70000, 5)], "doc_id long, text string, score int")
    got = score(rows, train(rows)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in got) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 4, 4), (4, 70001, 70001)]
    assert all(r.score < 0 for r in got)
    empty = train(rows.limit(0))
    assert {r.n_known for r in score(rows, empty).collect()} == {0} and score(rows.limit(0), empty).collect() == []
