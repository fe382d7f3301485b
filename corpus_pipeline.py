"""Turn a corpus into packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)`` and
works on everything that the step before it kept; ``docs`` has the columns of
``documents``. All steps but the last return these columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import exact_dedup, mixing, near_duplicates, packing, tokens, toxicity
from tillstar.llm.storage import stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out())
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return without(docs, scores.where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal text apart from white space.

    Of rows that repeat an id with one text, one stays. An id with several
    texts keeps all of them as long as one of them has to stay.
    """
    found = stored(exact_dedup.deduplicate(docs), "copies")
    by_id = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    left = without(docs, by_id.where("not kept"))
    repeated = by_id.where("kept and n > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return without(left, repeated).unionByName(again)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, near_duplicates.groups(docs).where("component_id <> doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of all words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokens.vocabulary_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
