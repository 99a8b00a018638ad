import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm.fingerprints import edited_likeness, fingerprints, fingerprints_of_edits, signatures


def test_edits_and_likeness(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").orderBy("doc_id", ascending=False).collect()
    got = {r.doc_id: r for r in fingerprints_of_edits(spark, sf_mid).collect()}
    assert len(got) == len(rows)
    for i, (doc, text) in enumerate(rows):
        third, after = len(text) // 3, rows[(i + 1) % len(rows)]
        edited = text[: len(text) - third] + after.text[:third]
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        same = np.mean([got[doc].fingerprint[j : j + 4] == got[after.doc_id].fingerprint[j : j + 4] for j in range(0, 256, 4)])
        assert got[doc].near_next == same
    assert 0.4 < np.mean([r.near_edited for r in got.values() if r.n_chars > 300]) < 0.6


def test_collision_rate_is_the_generalised_jaccard_similarity():
    rng, errors = random.Random(5), []
    for n in range(60):
        # Pairs with the same terms would share their draws, and so their errors.
        pool = [f"a{n}_{i} b{n}_{i} c{n}_{i} . ." for i in range(30)]
        texts = [" ".join(rng.choice(pool[k * 5 : 20 + k * 5]) for _ in range(60)) for k in (0, 1)]
        terms = [Counter(zip(w, w[1:], w[2:])) for w in (t.split() for t in texts)]
        likeness = sum((terms[0] & terms[1]).values()) / sum((terms[0] | terms[1]).values())
        first, second = signatures(pa.array(texts))
        errors.append(np.mean(first == second) - likeness)
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.1


def test_long_texts_without_a_common_term_are_not_alike():
    texts = [" ".join(f"{side}{i}" for i in range(200_000)) for side in "ab"]
    first, second = signatures(pa.array(texts))
    assert np.mean(first == second) < 0.05


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x " * 40000), (3, "x " * 40000), (5, "Two words"), (6, "two WORDS"), (7, "é日本語"), (None, "lost")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int")
    got = edited_likeness(frame).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 3, 5, 6, 7]
    assert {r.doc_id: r.edited for r in got}[7] == "é日本t"
    assert len({r.fingerprint for r in got if r.doc_id in (5, 6)}) == len({r.fingerprint for r in got if r.doc_id == 3}) == 1
    assert edited_likeness(frame.limit(0)).collect() == [] and edited_likeness(frame.limit(1)).count() == 1
    assert {r.text: r.fingerprint for r in fingerprints(frame).collect()}["two WORDS"] == next(r.fingerprint for r in got if r.doc_id == 6)
