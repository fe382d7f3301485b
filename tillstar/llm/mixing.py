"""Mix sources to target weights by Pareto order sampling.

A source whose target is r times its size takes every document floor(r) times.
The rest of the target comes from a sample without repeats: documents are
ranked by their random odds u / (1 - u) divided by their inclusion odds
p / (1 - p), and the first ones are taken until their words fill what is left.
A document's p is in proportion to its words, up to 1, so that long texts, which
hold most of a source, are seldom left out.
The random number is a hash of the document's id, so a rerun takes the same
documents, and a document's copies are decided where it lies: only one row per
source, never a text, moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3.0
# Ranks are first summed in this many classes per source; only the class in
# which a source's sample ends is sorted.
CLASSES = 4096
# Sizes are summed in this many classes per doubling to find the inclusion probabilities.
SIZE_CLASSES = 64


def word_count(text: str = "text") -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def shares(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share out the total size by weight. None exceeds ``most``
    times its source's size; what is cut off is shared among the others by
    weight, again and again. Sources are in the order in which they reach
    their limit as all targets grow alike, so one pass finds the last one that
    does. The table has one row per source and is small.
    """
    room = F.col("source_size") * most
    by_limit = Window.orderBy(room / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    limited = sources.withColumn("level", level).withColumn("limited", room <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("limited"), F.struct(room / F.col("weight"), "source", "level"))).over(everything)
    return limited.withColumn(
        "target", F.when(F.col("limited"), room).otherwise(final["level"] * F.col("weight"))
    ).drop("level", "limited")


def chances_per_word(docs: DataFrame, needs: DataFrame) -> DataFrame:
    """``source`` and ``per_word``: times its size, up to 1, it is a document's inclusion probability.

    The expected words of a source's sample are its ``need``. From the longest
    on, sizes that would exceed 1 are set aside as sure to be taken.
    """
    sizes = (
        docs.where("size > 0")
        .groupBy("source", F.floor(F.log2("size") * SIZE_CLASSES).alias("length"))
        .agg(
            F.min("size").alias("least"),
            F.sum("size").alias("words"),
            F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"),
        )
    )
    longest_first = Window.partitionBy("source").orderBy(F.desc("length"))
    sure = F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1))
    squares = F.sum("squares").over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    return (
        with_source(sizes, needs.select("source", "need"))
        .withColumn("per_word", (F.col("need") - F.coalesce(sure, F.lit(0))) / squares)
        .where("least * per_word <= 1 + 1e-9")
        .groupBy("source")
        .agg(F.max_by("per_word", "length").alias("per_word"))
    )


def _rank(seed: int) -> Column:
    """The document's place in Pareto order, from 0 to 1: odds / (1 + odds) of its ranking odds."""
    # Just under 1, documents that are sure to be taken still have an order.
    chance = F.least(F.greatest("size", F.lit(1)) * F.col("per_word"), F.lit(1 - 1e-9))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / float(1 << 52)
    odds = u / (1 - u) * (1 - chance) / chance
    return odds / (1 + odds)


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on the source, where null equals null."""
    right = sources.withColumnRenamed("source", "its_source")
    return docs.join(right, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")


def plan(docs: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Where the sample of each source ends.

    ``docs``: ``doc_id``, ``source``, ``size``; ``targets``: ``source``,
    ``source_size``, ``target``. Adds ``whole`` (copies that every document
    gets), ``chance`` (the share of words that come once more), ``per_word`` (a
    document's chance of that, by size), ``last_rank`` (ranks up to it get one
    more) and ``extra_rank`` (the one document beyond it that best fills the
    gap, if any does).
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    base = (
        targets.withColumn("whole", F.floor(ratio))
        .withColumn("chance", ratio - F.col("whole"))
        .withColumn("need", F.col("chance") * F.col("source_size"))
    )
    per_word = chances_per_word(docs, base.where("chance > 0 and need > 0")).withColumnRenamed("source", "its_source")
    base = stored(
        base.join(per_word, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source"), "mixed-sources"
    )
    open_ = base.where("chance > 0 and need > 0")
    ranked = (
        with_source(docs.where("size > 0").select("doc_id", "source", "size"), open_.select("source", "per_word"))
        .withColumn("rank", _rank(seed))
        .withColumn("class", F.floor(F.col("rank") * CLASSES))
        .select("source", "size", "rank", "class")
    )
    growing = Window.partitionBy("source").orderBy("class")
    classes = with_source(
        ranked.groupBy("source", "class").agg(F.sum("size").alias("words")), open_.select("source", "need")
    ).withColumn("up_to", F.sum("words").over(growing))
    ends = (
        classes.where("up_to > need")
        .groupBy("source")
        .agg(F.min(F.struct("class", (F.col("up_to") - F.col("words")).alias("before"), "need")).alias("end"))
        .select("source", F.col("end.class").alias("end_class"), F.col("end.before").alias("before"), "end.need")
    )
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    last = (
        with_source(ranked, ends)
        .where("class = end_class")
        .withColumn("up_to", F.col("before") + running)
        .groupBy("source")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("up_to") <= F.col("need"), F.struct("rank", "up_to"))),
                F.min(F.struct((F.col("end_class") / CLASSES - 1e-9).alias("rank"), F.col("before").alias("up_to"))),
            ).alias("last"),
            F.first("need").alias("need"),
        )
        .select("source", F.col("last.rank").alias("last_rank"), (F.col("need") - F.col("last.up_to")).alias("gap"))
    )
    miss = F.abs(F.col("gap") - F.col("size"))
    extra = (
        with_source(ranked, last)
        .where((F.col("rank") > F.col("last_rank")) & (miss < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(miss, "rank"))["rank"].alias("extra_rank"))
    )
    found = last.join(extra, last["source"].eqNullSafe(extra["source"]), "left").select(
        last["source"].alias("its_source"), "last_rank", "extra_rank"
    )
    return base.join(found, F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source", "need")


def copies(seed: int = 1) -> Column:
    """How often the mix takes a document, from its ``doc_id``, ``size`` and the columns of ``plan``."""
    rank = _rank(seed)
    more = (F.col("chance") > 0) & ((rank <= F.col("last_rank")) | (rank == F.col("extra_rank")))
    return F.when(F.col("size") > 0, F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")).otherwise(
        F.when(F.col("target") > 0, 1).otherwise(0)
    )


def counted_sources(docs: DataFrame) -> DataFrame:
    """Sources by code point, null last, with their size and the weights 1, 2, 3, repeating."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return (
        docs.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    )


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Repeat or leave out documents so that each source's words come near its target.

    Takes and returns the same columns, among them ``doc_id``, ``text`` and
    ``source``. A null source is a source like others. Documents without a
    word stay once where their source has a target. Rows that repeat an id are
    taken equally often.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    ends = plan(sized, shares(counted_sources(sized)), seed)
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", word_count().alias("size"))
    return (
        with_source(rows, ends)
        .select("document", F.explode(F.array_repeat(F.lit(0), copies(seed).cast("int"))))
        .select("document.*")
    )
