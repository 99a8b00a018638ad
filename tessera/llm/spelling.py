"""Group spelling variants of words by their rotations.

Every word is closed by a mark and rotated to begin at each of its letters.
Two words that differ in one letter have a pair of rotations that agree up to
their last letter; if one word lacks a letter of the other, a whole rotation of
it agrees with the other's up to there. So variants meet as ranges of a common
prefix among the sorted rotations, and no range holds more words than the
alphabet has letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.session import load_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "a-zÀ-ÿ"
END = "$"
SHORT_PREFIX = 64


def _letters(word: str, start: Column, count: Column | None = None) -> Column:
    """The part of a word from a place that counts from 0."""
    return F.substring(F.col(word), start + 1, F.length(word) if count is None else count)


def spelled_words(documents: DataFrame, typo_every: int = 199) -> DataFrame:
    """Each run of letters in the texts, with a letter left out of a small, fixed part of them.

    Letters are A-Z (lower-cased), a-z and the range from U+00C0 to U+00FF.
    One in ``typo_every`` pairs of a document and a run has a typo, chosen by a
    checksum of both. Rows with a null doc_id have none; null texts have no
    runs. Returns the column ``word``.
    """
    lower = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))
    drawn = runs.withColumn("drawn", F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary")))
    place = (F.col("drawn") % F.length("word")).cast("int")
    without = F.concat(_letters("word", F.lit(0), place), _letters("word", place + 1))
    return drawn.select(F.when(F.col("doc_id").isNotNull() & (F.col("drawn") % typo_every == 0), without).otherwise(F.col("word")).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Per rotation, the prefix under which it meets those of other words.

    ``whole`` rotations stand for a word that lacks a letter, the others skip
    their last letter. Leaving out either of two equal neighbours gives the
    same word, so only the first counts as ``shorter``.
    """
    closed = F.concat("word", F.lit(END))
    place = F.col("place")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place")).select(
        "word", "n", "place", F.concat(F.substring(closed, place + 1, F.length(closed)), F.substring(closed, F.lit(1), place)).alias("rotation")
    )
    # The last letter of a rotation stands before its first, so the rotation that begins with the first letter skips the mark.
    skipping = turned.where("place > 0").select(
        F.substring("rotation", F.lit(1), F.length("word")).alias("prefix"), "word", "n", F.lit(False).alias("whole"),
        ((place == 1) | (F.substring("word", place - 1, F.lit(1)) != F.substring("word", place, F.lit(1)))).alias("shorter"),
    )
    both = skipping.union(turned.select(F.col("rotation").alias("prefix"), "word", "n", F.lit(True), F.lit(False)))
    # A digest stands for a long prefix, or else a long run of letters would be shuffled once for each of them.
    return both.withColumn("prefix", F.when(F.length("prefix") > SHORT_PREFIX, F.md5("prefix")).otherwise(F.col("prefix")))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Find for each word those that differ by one letter, and the form it is a variant of.

    ``words`` holds different words in ``word`` and how often each occurs in
    ``n``. The ``form`` is the most frequent near word (the first in code-point
    order if several are), if it occurs at least ``times`` as often as the
    word, else null. Following forms to the last gives ``root``, a word without
    a form being its own. Returns word, form, root, n, n_near (the number of
    near words) and form_n. Null words are left out.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).dropna()
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal prefixes never lie on both sides of a cut, so each range is scanned by one task.
    ranges = _rotations(words).repartitionByRange(partitions, "prefix").sortWithinPartitions("prefix")
    ranges = ranges.groupBy("prefix").agg(F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "whole", "shorter")).alias("range")).where(F.size("range") > 1)

    def near(one: Column, other: Column) -> Column:
        replaced = ~one["whole"] & ~other["whole"] & (one["word"] != other["word"])
        return replaced | (one["whole"] & other["shorter"]) | (one["shorter"] & other["whole"])

    met = ranges.select(F.explode("range").alias("one"), "range").withColumn("near", F.filter("range", lambda other: near(F.col("one"), other)))
    best = met.where(F.size("near") > 0).groupBy("one.word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    usual = -F.col("best.order") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")
    )
    forms = saved(forms, "forms")
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms. Every round doubles the steps taken, and a chain has few, since counts multiply along it."""
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if not moved.where("moved").head(1):
            return roots


def variants_of_words(spark: SparkSession, data_dir: str, letters: int = 6, least: int = 5) -> DataFrame:
    """The spelling variants among all longer words of the documents that occur several times."""
    counted = spelled_words(load_table(spark, data_dir, "documents")).where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return spelling_variants(saved(counted.where(F.col("n") >= least), "spelled-words"))
