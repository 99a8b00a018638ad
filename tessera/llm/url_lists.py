"""Filter captured addresses by dated lists, as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host(url: str) -> F.Column:
    """The lower-case host of an address, without user, port and final dot; null if there is none.

    User data ends at the last @ before the path; an IPv6 address keeps its brackets.
    """
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#\\]*@)?(\[[0-9a-f:.]+\]|[^/?#:@\\]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def validity(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals during which an entry is listed.

    ``changes`` holds entry, changed_at and listed (true: added, false: taken
    off). An entry stays listed until its next change; ``valid_to`` is null
    while it still is. Of changes at one moment, taking off wins. Rows with a
    null are left out, repeated rows have no effect.
    """
    moments = changes.groupBy(F.lower("entry").alias("entry"), "changed_at").agg(F.min("listed").alias("listed")).dropna()
    by_time = Window.partitionBy("entry").orderBy("changed_at")
    switches = moments.withColumn("before", F.lag("listed", 1, False).over(by_time)).where("listed != before")
    return switches.withColumn("valid_to", F.lead("changed_at").over(by_time)).where("listed").select("entry", F.col("changed_at").alias("valid_from"), "valid_to")


def listed_when_fetched(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``host``, ``entries`` (the list entries that held at ``fetched_at``, sorted) and ``listed``.

    An entry is a host or a domain and covers every host below it. Needs
    ``url`` and ``fetched_at``; other columns stay, except those that bear the
    new names. A null or malformed address and a null time match nothing.

    Captures are first reduced to their distinct (host, time) pairs, so a host
    with very many captures of one moment is joined once per moment.
    """
    kept = [c for c in captures.columns if c not in ("host", "entries", "listed")]
    given = captures.select(*kept, host("url").alias("host"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    moments = given.select("host", "fetched_at").dropna().distinct()
    listed = validity(changes)
    active = (
        moments.withColumn("entry", F.explode(domains))
        .join(listed, "entry")
        .where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
        .groupBy("host", "fetched_at")
        .agg(F.array_sort(F.collect_set("entry")).alias("entries"))
    )
    return given.join(active, ["host", "fetched_at"], "left").select(
        *kept, "host", F.coalesce("entries", F.array().cast("array<string>")).alias("entries"), F.col("entries").isNotNull().alias("listed")
    )
