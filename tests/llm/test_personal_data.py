import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.personal_data import KINDS, pattern_spans, personal_data, personal_data_found, tagged_spans, train_tagger
from tessera.llm.tagger import Tagger

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m.group())]
            luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}
            if fits[kind]:
                out.append((kind, *m.span()))
    return out


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "1", "25", "256", ".", "@", "-", "+", " ", "(", "b.c", "x@y.z", "4111111111111111", "+1 555", "é", "_", "0.0.0.0", "12345678"]), max_size=14).map("".join))
def test_patterns_equal_plain_expressions(text):
    assert pattern_spans(text) == plain(text)


def test_documents(spark, sf_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()}
    for r in personal_data_found(spark, sf_mid).collect():
        want = plain(texts[r.doc_id])
        listed = [f"{k}:{a}:{b}" for k, a, b in want]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in want) for k in KINDS]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_tagger_finds_forms_that_the_patterns_miss(spark, sf_mid):
    tagger = train_tagger(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    # Invented numbers and addresses.
    texts = [f"the onand erth of {v} and thion the. Erand" for n in range(50) for v in (f"({200 + n}) 555-{3000 + 7 * n}", f"edre.{n + 10} @ mail{n % 6}.example.com")]
    found = tagged_spans(texts, [pattern_spans(t) for t in texts], tagger)
    assert sum(len(s) == 1 and s[0][0] == ("phone", "email")[i % 2] for i, s in enumerate(found)) > 80
    # Invented, written without an @ or with few digits.
    texts = [f"the onand erth of {v} and thion the. Erand" for n in range(50) for v in (f"{200 + 7 * n}-{300 + 11 * n}", f"edre.{n + 10} (at) mail{n % 6}.example.com")]
    found = tagged_spans(texts, [pattern_spans(t) for t in texts], tagger)
    assert sum(len(s) == 1 and s[0][0] == ("phone", "email")[i % 2] for i, s in enumerate(found)) > 80
    clean = ["in 2024 the and 15 of 300, on 7.5"] * 5
    assert tagged_spans(clean, [[]] * 5, tagger) == [[]] * 5


def test_gradients_lower_the_loss():
    rng = np.random.default_rng(2)
    windows = rng.integers(97, 101, (200, 12))
    labels = np.cumsum(windows == 97, axis=1) % 2
    tagger = Tagger(2, hidden=8).fit(windows, labels, steps=400)
    assert np.mean([tagger.decode(s) == y for s, y in zip(tagger.scores(windows), labels)]) > 0.9


def test_part_of_a_window_scores_as_in_the_whole():
    windows = np.random.default_rng(3).integers(0, 129, (40, 64)).astype(np.uint8)
    tagger, steps = Tagger(5), []
    whole = tagger.scores(windows)
    states = tagger._states
    tagger._states = lambda x, side: steps.append(len(x)) or states(x, side)
    for low, high in ((16, 48), (0, 48), (16, 64), (0, 64)):
        assert np.allclose(tagger.scores(windows, low, high), whole[:, low:high], atol=1e-6)
    # What lies behind the part is not computed.
    assert steps == [48, 48, 48, 64, 64, 48, 64, 64]


def test_odd_rows(spark):
    long = "x " * 50000 + "a@b.cd"
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a@b.cd +1 (555) 123-4567", "x"), (4, long, "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data(rows, None, mask=True).collect()}
    assert [got[i].text for i in (1, 2, 3)] == [None, "", "<email> <phone>"]
    assert got[4].text.endswith("x <email>") and len(got[3].spans) == 2
    assert train_tagger(rows.limit(0)) is None and personal_data(rows.limit(0), None).collect() == []
