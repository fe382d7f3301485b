"""Filter crawled URLs by dated lists, as the lists stood when each page was fetched.

A list is a history of entries that are added and removed. The changes of an
entry become its validity intervals. A capture is compared with the entries
for its host, its parent domains and the folders of its path, and the most
specific entry that was active at the fetch time decides.

A list entry has one row with all its intervals, so a capture meets at most
one row per name it can match, however often entries change or captures of one
host repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*(/[^?#]*)"


def host(url: Column) -> Column:
    """Host in lower case without user, port and final dot; empty if there is none."""
    return F.rtrim(F.regexp_extract(F.lower(url), _HOST, 1), F.lit("."))


def names(url: Column) -> Column:
    """What an entry may be called to match ``url``: domains from the host up, then host and folders."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    folders = F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda x: x != "")
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(folders)), lambda i: i > 0),
        lambda i: F.concat(host(url), F.lit("/"), F.array_join(F.slice(folders, 1, i), "/")),
    )
    return F.when(host(url) != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def intervals(changes: DataFrame) -> DataFrame:
    """One row per entry with its validity intervals.

    ``changes``: ``entry`` (a domain, or a host and folders), ``verdict``
    (``block`` or ``allow``; null removes the entry) and ``at``. An entry holds
    from its change until the next one. Of changes at one time the last verdict
    by name counts, and a removal before it. Rows with a null entry or time are
    left out. Hosts match in any case, folders as they are written.
    """
    named_host = F.substring_index("entry", "/", 1)
    folders = F.substr("entry", F.length(named_host) + 1)
    at_once = (
        changes.where("entry is not null and at is not null")
        .withColumn("entry", F.rtrim(F.concat(F.lower(named_host), folders), F.lit("/.")))
        .groupBy("entry", "at")
        .agg(F.max("verdict").alias("verdict"))
    )
    following = Window.partitionBy("entry").orderBy("at")
    return (
        at_once.withColumn("until", F.lead("at").over(following))
        .where("verdict is not null")
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("since"), "until", "verdict"))).alias("intervals"))
    )


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked``, ``entry`` and ``since`` to captures with ``url`` and ``fetched_at``.

    ``entry`` is the most specific entry active when the page was fetched
    (folders before domains, longer names first) and ``since`` the start of its
    interval; both are null if none was active, and the capture is not blocked
    then. The same holds for a null URL or time and for URLs without a host.
    Every row is judged, also where rows repeat.
    """
    captured = captures.select(F.struct(*captures.columns).alias("capture"), "url", "fetched_at").withColumn(
        "row", F.monotonically_increasing_id()
    )
    asked = captured.select("row", "fetched_at", F.explode(names(F.col("url"))).alias("entry"))
    active = F.get(
        F.filter(
            "intervals",
            lambda i: (i["since"] <= F.col("fetched_at"))
            & (i["until"].isNull() | (F.col("fetched_at") < i["until"])),
        ),
        F.lit(0),
    )
    verdicts = (
        asked.join(intervals(changes), "entry")
        .withColumn("active", active)
        .where("active is not null")
        .groupBy("row")
        .agg(F.max(F.struct(F.instr("entry", "/") > 0, F.length("entry"), "entry", "active")).alias("best"))
    )
    return captured.join(verdicts, "row", "left").select(
        "capture.*",
        F.coalesce(F.col("best.active.verdict") == "block", F.lit(False)).alias("blocked"),
        F.col("best.entry").alias("entry"),
        F.col("best.active.since").alias("since"),
    )
