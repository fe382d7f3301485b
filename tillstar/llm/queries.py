"""The operators applied to the whole tables of a folder.

Each function takes ``(spark, source_dir)``; the folder holds ``documents``,
``labels``, ``conversations``, ``embeddings``, ``benchmark`` as Parquet. The functions derive
short results (ids, spans, digests) from what the operators return.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    chat,
    exact_dedup,
    lexical_search,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    spelling,
    token_files,
    tokens,
    top_k,
    toxicity,
)
from tillstar.llm.storage import new_folder, stored

SQL_DIR = Path(__file__).with_name("sql")
# DuckDB statements of what a function returns, over views of the same tables.
EXACT_COPIES_SQL = (SQL_DIR / "exact_copies.sql").read_text()
NEAREST_VECTORS_SQL = (SQL_DIR / "nearest_vectors.sql").read_text()
RANKED_DOCUMENTS_SQL = (SQL_DIR / "ranked_documents.sql").read_text()


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model fitted on four fifths of the labels; the rest is ``held_out``."""
    docs = table(spark, source_dir, "documents")
    model = toxicity.fit(docs, table(spark, source_dir, "labels").where(~toxicity.held_out()))
    return (
        toxicity.score(docs.select("doc_id", "text"), model)
        .withColumn("held_out", toxicity.held_out())
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays for each, of those with equal text apart from white space."""
    return exact_dedup.deduplicate(table(spark, source_dir, "documents"))


def tokenised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum as read back."""
    path = new_folder(spark, "token-files")
    token_files.write(table(spark, source_dir, "documents"), path, tokens.vocabulary_file())
    return token_files.checksums(token_files.read(spark, path))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what comes back from the formatted text and its loss mask."""
    output = stored(chat.format_conversations(conversations), "conversations")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        output.select("conv_id", chat.formatted().alias("formatted"), chat.learnt().alias("learnt"))
        .withColumn("turns", chat.parse(F.col("formatted")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, source_dir, "documents"), tokens.vocabulary_file())
    return packing.pack(pieces)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every vector whose id is divisible by 20."""
    vectors = (
        table(spark, source_dir, "embeddings")
        .where(top_k.usable("embedding"))
        .select("vec_id", top_k.quantised("embedding").alias("vector"))
    )
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    docs = table(spark, source_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    sized = stored(docs, "sizes")
    ends = mixing.plan(sized, mixing.shares(mixing.counted_sources(sized)))
    return mixing.with_source(sized, ends).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * mixing.copies()).alias("taken")
    )


def texts_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many repeated lines every document loses, with a digest of the text left."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, "lines_removed").select(
        "doc_id", "lines_removed", F.sha2("text", 256).alias("text_sha256")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document under 80 % equal five-word shingles."""
    return near_duplicates.groups(table(spark, source_dir, "documents"))


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every word of the documents with its most frequent spelling; a few words are given slips first."""
    return spelling.variants(spelling.vocabulary(table(spark, source_dir, "documents"), spelling.with_slips))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that answer every benchmark item best."""
    return lexical_search.search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), 50)
