"""Find and mask personal data: fixed patterns, and a trained tagger for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tagger import Tagger, symbols
from tessera.session import load_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"@|[0-9](?:[^0-9\n]{0,3}[0-9])*")
# Ordinary numbers, which texts may hold too rarely to learn that they are clean.
NUMBERS = ["2024", "15", "300", "7.5", "1,200", "1998", "3", "40 000"]
# How addresses are written out: what stands for the @ and for each dot.
WRITTEN_OUT = [(" @ ", "."), (" (at) ", "."), (" [at] ", "."), (" at ", " dot "), (" (at) ", " (dot) ")]
WINDOW = 64
LABELLED_TEXTS = 10_000
LABELLED_WINDOWS = 3_000
# Training windows hold spans some hundred times as often as whole texts do; the logarithm of that.
RARITY = 6.0
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at + 1)):
            yield "email", start, (done := found.end())
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in fixed forms, by kind and then by position; ends are exclusive.

    Internet addresses have parts up to 255, card numbers 16 to 19 digits and
    a valid check digit, phone numbers a plus sign and 8 to 15 digits.
    """
    spans = list(_emails(text))
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return spans


def _variant(kind: str, value: str, chance: float) -> str:
    """Some labelled values are rewritten in forms that the patterns do not know."""
    if kind == "phone" and chance < 0.3:
        return re.sub(r"^\+[0-9]+[ -]?", "", value)
    if kind == "phone" and chance < 0.6:
        digits = re.sub("[^0-9]", "", value)
        return f"{digits[1:4]}-{digits[-3:]}"
    if kind == "email" and chance < 0.75:
        at, dot = WRITTEN_OUT[int(chance / 0.15)]
        return value.replace(".", dot).replace("@", at)
    return value


def _labelled(texts: pd.Series) -> Iterator[tuple[str, str]]:
    """Windows around spans, other digits and signs, and ordinary words, with a label per character."""
    for text in texts:
        spans = pattern_spans(text)
        clean = [("", *m.span()) for m in SIGN.finditer(text)][:20]
        clean += [("", at, at + 4) for at in (len(text) * n // 7 for n in (1, 4))]
        clean = [c for c in clean if not any(c[1] < end and start < c[2] for _, start, end in spans)]
        # A name without its address is an ordinary word, also when it is repeated.
        clean += [("", start, end) for kind, start, end in spans if kind == "email"]
        # Each span comes in several forms, as small tables hold few.
        for copy, (kind, start, end) in [(n, s) for s in spans for n in range(4)] + [(0, c) for c in clean]:
            chance = ((start + 331 * copy) * 2654435761 % 1000) / 1000
            value = _variant(kind, text[start:end], chance)[: WINDOW - 8]
            if not kind and "@" in value[1:]:
                value = " ".join([value.partition("@")[0]] * (1 + start % 7))[: WINDOW - 8]
            elif not kind and chance < 0.5:
                value = f" {NUMBERS[int(chance * 2 * len(NUMBERS))]} "
            before = int((WINDOW - len(value)) * (0.2 + 0.6 * (start * 40503 % 997) / 997))
            left = text[max(0, start - before) : start]
            window = (left + value + text[end:])[:WINDOW].ljust(WINDOW)
            label = str(KINDS.index(kind) + 1) if kind else "0"
            marks = ["0"] * WINDOW
            for k, a, b in spans:  # neighbours inside the window
                for i in range(max(0, a - start + len(left)), min(len(left), b - start + len(left))):
                    marks[i] = str(KINDS.index(k) + 1)
                shift = len(left) + len(value) - end
                for i in range(max(len(left) + len(value), a + shift), min(WINDOW, b + shift)):
                    marks[i] = str(KINDS.index(k) + 1)
            marks[len(left) : len(left) + len(value)] = label * len(value)
            yield window, "".join(marks)


def train_tagger(documents: DataFrame) -> Tagger | None:
    """Train on windows labelled by the patterns, from a bounded sample of texts; None without any.

    Windows with and without personal data are sampled apart, so that ordinary
    text does not crowd out the spans.
    """
    texts = documents.select("text").where("text != ''")
    every = max(1, documents.count() // LABELLED_TEXTS)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(_labelled(frame["text"]), columns=["characters", "labels"])

    windows = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).mapInPandas(label, "characters string, labels string")
    rows = [
        row
        for kind in (F.col("labels").rlike("[1-9]"), ~F.col("labels").rlike("[1-9]"))
        for row in windows.where(kind).orderBy(F.xxhash64("characters"), "characters", "labels").limit(LABELLED_WINDOWS).collect()
    ]
    if not rows:
        return None
    codes = np.stack([symbols(r.characters) for r in rows])
    labels = np.stack([np.frombuffer(r.labels.encode(), np.uint8) - 48 for r in rows]).astype(np.int64)
    return Tagger(len(KINDS) + 1).fit(codes, labels, steps=500)


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger adds to each text's known ones.

    Every text is read as a whole in overlapping windows; each character keeps
    its scores from the window in which it is most central, and one path
    through the text decides its labels. A span counts if it is likelier than
    ordinary text by more than spans are rare, and touches no known span.
    """
    found: list[list[Span]] = [[] for _ in texts]
    if not texts:
        return found
    # Blanks after each text fill its last window and keep it apart from the next.
    codes = np.concatenate([symbols(t + " " * WINDOW) for t in texts])
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    counts = np.maximum(1, -(-sizes // (WINDOW // 2)) - 1)
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[text] + nth * (WINDOW // 2)
    low = np.where(nth > 0, WINDOW // 4, 0)
    high = np.where(nth == counts[text] - 1, begins[text] + sizes[text] - starts, WINDOW * 3 // 4)
    steps = np.arange(WINDOW)
    places, scores = [], []
    # Windows inside a text need only their middle scored, the first and the last one of a text also its edge.
    inner = (low == WINDOW // 4) & (high == WINDOW * 3 // 4)
    for kind, first, last in ((inner, WINDOW // 4, WINDOW * 3 // 4), (~inner, 0, WINDOW)):
        chosen = np.flatnonzero(kind)
        for at in range(0, len(chosen), 512):
            some = chosen[at : at + 512]
            rows = tagger.scores(codes[starts[some, None] + steps], first, last)
            window, step = np.nonzero((steps[first:last] >= low[some, None]) & (steps[first:last] < high[some, None]) & ~tagger.surely_first(rows))
            places.append(starts[some][window] + step + first)
            scores.append(rows[window, step])
    open_places, open_scores = np.concatenate(places), np.concatenate(scores)
    order = np.argsort(open_places)
    open_places, open_scores = open_places[order], open_scores[order]
    # Between characters that are clean on any best path, the path can be found piece by piece.
    cuts = np.flatnonzero(np.diff(open_places, prepend=-2, append=len(codes) + 1) > 1)
    clean = np.where(np.arange(len(KINDS) + 1) == 0, 0, -1e9).astype(np.float32)[None]
    begun, lengths = cuts[:-1], np.diff(cuts)
    pieces = []
    for length in np.unique(lengths).tolist():
        firsts = begun[lengths == length]
        for at in range(0, len(firsts), 4096):
            some = firsts[at : at + 4096]
            edge = np.repeat(clean[None], len(some), axis=0)
            rows = np.concatenate((edge, open_scores[some[:, None] + np.arange(length)], edge), axis=1)
            labels = tagger.decode(rows)
            pieces += [(int(open_places[some[n]]), labels[n], rows[n]) for n in np.flatnonzero(labels.any(axis=1))]
    for place, labels, rows in sorted(pieces, key=lambda p: p[0]):
        i = int(np.searchsorted(begins, place, "right")) - 1
        offset = place - int(begins[i]) - 1
        edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            without = labels.copy()
            without[start:end] = 0
            if not labels[start] or tagger.total(rows, labels) - tagger.total(rows, without) < RARITY:
                continue
            piece = texts[i][offset + start : offset + end]
            first, last = offset + start + len(piece) - len(piece.lstrip()), offset + start + len(piece.rstrip())
            if first < last and not any(x < last and first < y for _, x, y in known[i]):
                found[i].append((KINDS[labels[start] - 1], first, last))
    return found


SPANS = "array<struct<kind: string, start: int, end: int, known: boolean>>"


def personal_data(documents: DataFrame, tagger: Tagger | None, mask: bool = False) -> DataFrame:
    """Add ``spans``: kind, start and end in code points, and whether a fixed pattern found it.

    Spans are ordered by kind (email, ip, card, phone) and start. With
    ``mask``, each span's characters in ``text`` are replaced by its kind in
    angle brackets. Other columns stay; null texts have no spans and stay null.
    """
    kept = [c for c in documents.columns if c not in ("text", "spans")]
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                given = rows.column("text").to_pylist()
                texts = [t or "" for t in given]
                known = [pattern_spans(t) for t in texts]
                added = tagged_spans(texts, known, shared.value) if shared.value else [[]] * len(texts)
                spans = [sorted([(*s, True) for s in a] + [(*s, False) for s in b], key=lambda s: (KINDS.index(s[0]), s[1])) for a, b in zip(known, added, strict=True)]
                if mask:
                    given = [t and _masked(t, s) for t, s in zip(given, spans, strict=True)]
                flat = list(zip(*(s for each in spans for s in each), strict=True)) or [[], [], [], []]
                items = pa.StructArray.from_arrays([pa.array(list(v), k) for v, k in zip(flat, (pa.string(), pa.int32(), pa.int32(), pa.bool_()), strict=True)], ["kind", "start", "end", "known"])
                ends = np.concatenate(([0], np.cumsum([len(s) for s in spans]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(given, pa.string()), pa.ListArray.from_arrays(ends, items)], [*kept, "text", "spans"])

    given = documents.select(*kept, "text")
    schema = given.withColumn("spans", F.lit(None).cast(SPANS)).schema
    return given.mapInArrow(scan, schema)


def _masked(text: str, spans: list) -> str:
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: personal data by kind in fixed forms, a digest of it, and all spans with those of the tagger."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data(documents, train_tagger(documents))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["known"])
    kinds = F.transform(known, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))
