"""Identify languages by weighing a text against what its surroundings say.

The text gives likelihoods from short letter sequences. The declared language
and the address suffix count as far as they agree with texts in general, and
each host has a prior that is smoothed towards its domain and that towards all
rows. All of these are grouped counts of what the texts alone suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.hashing import alphabet, chunks, lists
from tessera.llm.tables import saved
from tessera.llm.url_lists import host
from tessera.session import load_table

LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)
GRAM = 3
BUCKETS = 1 << 14
# Counting takes some 80 times as much memory as a chunk, and workers keep it.
CHUNK = 1 << 18
LABELLED_ROWS = 20_000
# Neighbouring letter sequences overlap, so more of them say little more.
MOST_EVIDENCE = 60
PRIOR_ROWS = 10.0


class Letters(NamedTuple):
    """Languages and the log probability of each letter sequence, one row per language."""

    names: list[str]
    logs: np.ndarray


def _grams(chunk) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all letter sequences, blanks included, and the text of each."""
    values = np.where(LETTERS.member[chunk.data], LETTERS.value[chunk.data], np.uint64(0))
    if len(values) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = (values[:-2] * np.uint64(31) + values[1:-1]) * np.uint64(31) + values[2:]
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))
    whole = (text[:-2] == text[2:]) & (values[1:-1] != 0)
    return (grams[whole] >> np.uint64(50)).astype(np.int64), text[:-2][whole]


def learn_letters(labelled: DataFrame) -> Letters:
    """Count letter sequences per language over rows of ``text`` and ``language``.

    Each language is sampled at a rate of its own, about ``LABELLED_ROWS``
    different texts, so a rare language is taken whole however large the table.
    """
    labelled = labelled.select("text", "language").dropna()
    # Copies of a text are sampled together, so only different texts count.
    rates = labelled.groupBy("language").agg(F.greatest(F.lit(1), F.floor(F.approx_count_distinct("text") / LABELLED_ROWS)).alias("every"))
    sample = labelled.join(F.broadcast(rates), "language").where(F.pmod(F.xxhash64("text"), "every") == 0).select("text", "language")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                grams, text = _grams(chunk)
                names = batch.column("language")[chunk.rows].dictionary_encode()
                cells, n = np.unique(names.indices.to_numpy()[text].astype(np.int64) * BUCKETS + grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(cells // BUCKETS)), pa.array(cells % BUCKETS), pa.array(n)], ["language", "gram", "n"])

    rows = sample.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["language"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[np.searchsorted(names, rows["language"]) if names else [], rows["gram"].astype(int)] += rows["n"].astype(float)
    return Letters(names, np.log(counts / counts.sum(axis=1, keepdims=True)))


def identify(rows: DataFrame, letters: Letters) -> DataFrame:
    """Add ``language`` and ``certainty``, the posterior probability of the likeliest language.

    Needs the columns text, declared (a language code), suffix and host; any
    of them may be null and then counts as a value of its own without weight.
    ``language`` is null if the text has no letters or fits evenly
    distributed letter sequences better than any known language. The text is
    left out, all other columns stay.
    """
    if not letters.names:
        return rows.drop("text").withColumns({"language": F.lit(None).cast("string"), "certainty": F.lit(0.0)})
    shared = rows.sparkSession.sparkContext.broadcast(letters.logs.T.copy())
    kept = [c for c in rows.columns if c not in ("text", "language", "certainty")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                grams, text = _grams(chunk)
                n = np.bincount(text, minlength=len(chunk.offsets) - 1)
                logs = np.stack([np.bincount(text, shared.value[grams, i], minlength=len(n)) for i in range(shared.value.shape[1])], axis=1)
                mean = logs / np.maximum(n, 1)[:, None] + np.log(BUCKETS)
                evidence = mean * np.minimum(n, MOST_EVIDENCE)[:, None]
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[chunk.rows] for c in kept), lists(evidence.ravel(), np.full(len(n), evidence.shape[1]))], [*kept, "_text"])

    weighed = saved(rows.select(*kept, "text").mapInArrow(weigh, rows.select(kept).schema.add("_text", ArrayType(DoubleType()))), "letters")
    weighed = weighed.withColumns({"_domain": F.regexp_extract(F.coalesce("host", F.lit("")), r"([^.]*\.?[^.]*)$", 1), "_best": F.array_max("_text")})
    likeliest = F.array_position("_text", F.col("_best"))
    sure = weighed.where("_best > 0").withColumn("_likeliest", likeliest)

    def tally(*keys: str) -> DataFrame:
        counts = F.array(*(F.count_if(F.col("_likeliest") == i + 1).cast("double") for i in range(len(letters.names))))
        return sure.groupBy(*keys).agg(counts.alias("_" + "_".join(["n", *keys])))

    everywhere = np.array(tally().first()[0]) + 1.0
    share = (everywhere / everywhere.sum()).tolist()
    out = weighed
    for key in ("host", "_domain", "declared", "suffix"):
        # A stored table has a known size, so Spark need not shuffle all rows to meet a small one.
        out = out.join(saved(tally(key), "tally").withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")

    def smoothed(counts: str, i: int, towards: F.Column | float) -> F.Column:
        """The share of language i among a key's rows, drawn towards a wider share."""
        n = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.coalesce((F.col(counts)[i] + PRIOR_ROWS * towards) / (n + PRIOR_ROWS), F.lit(1.0) * towards)

    scores = []
    for i, prior in enumerate(share):
        place = smoothed("_n_host", i, smoothed("_n__domain", i, F.lit(prior)))
        # By Bayes' rule a sign's weight is how much it raises a language's share.
        signs = [F.when(F.col(k).isNull(), 0.0).otherwise(F.log(smoothed(f"_n_{k}", i, F.lit(prior)) / prior)) for k in ("declared", "suffix")]
        scores.append(F.col("_text")[i] + F.log(place) + signs[0] + signs[1])
    best = F.array_max("_scores")
    total = F.aggregate("_scores", F.lit(0.0), lambda a, s: a + F.exp(s - best))
    known = F.col("_best") > 0
    return out.withColumn("_scores", F.array(*scores)).select(
        *kept,
        F.when(known, F.element_at(F.array(*map(F.lit, letters.names)), F.array_position("_scores", best).cast("int"))).alias("language"),
        F.when(known, 1 / total).otherwise(0.0).alias("certainty"),
    )


def document_signs(documents: DataFrame) -> DataFrame:
    """Documents with their declared language, and their source in the place of a host."""
    return documents.withColumns({"declared": F.col("lang"), "suffix": F.lit(None).cast("string"), "host": F.col("source")})


def page_signs(pages: DataFrame) -> DataFrame:
    """Pages with their visible text, the language their markup declares, and host and suffix of their address."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z0-9#]+;", " ")
    found = pages.withColumns({"text": visible, "declared": F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)), F.lit("")), "host": host("url")})
    return found.withColumn("suffix", F.substring_index("host", ".", -1))


def languages_of_documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and web page, and whether any language was recognised."""
    documents, pages = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "pages")
    letters = learn_letters(documents.select("text", F.col("lang").alias("language")))
    signs = ("text", "declared", "suffix", "host")
    rows = document_signs(documents).select("doc_id", F.lit(None).cast("long").alias("page_id"), *signs)
    rows = rows.union(page_signs(pages).select(F.lit(None).cast("long"), "page_id", *signs))
    return identify(rows, letters).select("doc_id", "page_id", "declared", "language", "certainty", F.col("language").isNotNull().alias("accepted"))
