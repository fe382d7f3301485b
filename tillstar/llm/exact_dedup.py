"""Exact deduplication of documents by recipes of content-defined chunks.

A text without white space is cut where its own content says so, which makes
equal texts give equal chunks. Chunks are deduplicated across the corpus to
identifiers; each identifier is verified to stand for one content only. A
document is then its ordered list of identifiers, its recipe, and documents
are compared by recipe: a long text moves once, as chunks, and repeated chunks
are merged before they move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.text import WHITESPACE, as_bytes, slices

# A chunk ends where the hash of the last 8 bytes has 12 leading zero bits, so
# chunks hold 4 KiB on average, and between these limits in any case.
BOUNDARY_BITS = 12
LEAST_CHUNK, MOST_CHUNK = 1 << 10, 1 << 16

RECIPE_SCHEMA = "doc_id long, n_chars long, text_sha256 string, recipe array<long>"


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` at places that depend on the content near them only."""
    if len(data) <= LEAST_CHUNK:
        return [data] if data else []
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = windows * np.uint64(0x9E3779B97F4A7C15)
    places = np.flatnonzero(hashes >> np.uint64(64 - BOUNDARY_BITS) == 0) + 8
    out, at = [], 0
    while at < len(data):
        k = np.searchsorted(places, at + LEAST_CHUNK)
        end = min(int(places[k]) if k < len(places) else len(data), at + MOST_CHUNK)
        out.append(data[at:end])
        at = end
    return out


def chunk_id(chunk: bytes, key: int, bits: int) -> int:
    digest = hashlib.blake2b(chunk, digest_size=8, key=key.to_bytes(8, "little")).digest()
    return int.from_bytes(digest, "little", signed=True) >> (64 - bits)


def _normalised(column: pa.Array) -> Iterator[bytes]:
    return (x.translate(None, WHITESPACE) for x in as_bytes(column))


def _chunk_table(docs: DataFrame, key: int, bits: int) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = {c for x in _normalised(part.column("text")) for c in chunks(x)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk_id(c, key, bits) for c in found], pa.int64()), pa.array(found, pa.binary())],
                    ["chunk_id", "chunk"],
                )

    return docs.select("text").mapInArrow(rows, "chunk_id long, chunk binary")


def _recipe_table(docs: DataFrame, key: int, bits: int) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                sha, recipes = [], []
                for x in _normalised(text):
                    sha.append(hashlib.sha256(x).hexdigest())
                    recipes.append([chunk_id(c, key, bits) for c in chunks(x)])
                length = pc.fill_null(pc.utf8_length(text), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), length, pa.array(sha), pa.array(recipes, pa.list_(pa.int64()))],
                    ["doc_id", "n_chars", "text_sha256", "recipe"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, RECIPE_SCHEMA)


def deduplicate(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group the documents whose texts are equal apart from ASCII white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white
    space). The row with the most characters stays, then the one with the
    smallest ``doc_id``; a null id comes last. Null texts count as empty, and
    all empty texts are one group. Rows that repeat an id are documents of
    their own, of which one stays. Other columns are not read.

    If two different chunks get one identifier, all identifiers are drawn anew
    with another key and 16 more bits, so the result never rests on a hash.
    """
    key = 0
    while not (
        _chunk_table(docs, key, id_bits).distinct().groupBy("chunk_id").count().where("count > 1").isEmpty()
    ):
        key, id_bits = key + 1, min(64, id_bits + 16)
    rows = stored(
        _recipe_table(docs, key, id_bits).withColumn("row", F.monotonically_increasing_id()), "recipes"
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
