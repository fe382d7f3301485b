"""Ranked lexical search: the best documents for every item of a set, scored like BM25 in whole numbers.

A score depends on a document only through the item terms that it holds, their
counts, and its length measure m. So every document is first reduced to its bag:
its counts of terms that occur in some item. Documents with the same bag and the
same m form a class (found by hash, and compared in full), which is scored once.
The best classes of every item are then expanded to their documents by ascending
id. Of k documents, none can come from outside an item's first k classes in the
order of score and smallest id, nor from beyond a class's k smallest ids.

Items are taken in blocks of bounded text size. What reaches all tasks at once
(the terms of one block) is therefore bounded, however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

# Text of items that is searched for in one pass over the documents, in bytes.
ITEM_BLOCK_BYTES = 4 << 20
# Cells of the working table of classes and terms, and entries kept back between two outputs.
CELLS = 1 << 22

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is lowered.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in bytes(range(256)).lower())

BAG_SCHEMA = "doc_id long, n long, bag binary"
DF_SCHEMA = "term int, df long"
HIT_SCHEMA = "item int, class_id long, digest long, m long, bag binary, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def bags(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length and bag of every document; a bag is its (term number, count) pairs as 32-bit numbers, by term."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            n, found = [], []
            for text in rows["text"].to_pylist():
                own = terms(text)
                counts = Counter(own)
                held = sorted((numbers[t], c) for t, c in counts.items() if t in numbers)
                n.append(len(own))
                found.append(np.array(held, "<i4").tobytes())
            yield pa.record_batch([rows["doc_id"], pa.array(n, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"])


def document_frequencies(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term, over the classes of one task."""
    total = np.zeros(n_terms, np.int64)
    for batch in batches:
        for bag, size in zip(batch["bag"].to_pylist(), batch["size"].to_pylist()):
            total[np.frombuffer(bag, "<i4")[::2]] += size
    held = np.flatnonzero(total)
    yield pa.record_batch([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "df"])


class Best:
    """The k best classes of every item seen so far, by score and then smallest id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.score = np.zeros((items, k), np.int64)
        self.class_id = np.full((items, k), np.iinfo(np.int64).max)
        self.key = np.full((items, k), None, object)

    def offer(self, item: int, score: np.ndarray, class_id: np.ndarray, keys: list) -> None:
        found = np.flatnonzero((score > 0) & (score >= self.score[item, -1]))
        if not len(found):
            return
        if len(found) > self.k:  # ties at the k-th score stay until ids decide
            found = found[score[found] >= np.partition(score[found], len(found) - self.k)[len(found) - self.k]]
        scores = np.concatenate([self.score[item], score[found]])
        ids = np.concatenate([self.class_id[item], class_id[found]])
        own = np.empty(len(found), object)
        own[:] = [keys[i] for i in found]
        order = np.lexsort((ids, -scores))[: self.k]
        self.score[item], self.class_id[item] = scores[order], ids[order]
        self.key[item] = np.concatenate([self.key[item], own])[order]

    def batch(self) -> pa.RecordBatch:
        item, rank = np.nonzero(self.score)
        digest, m, bag = zip(*self.key[item, rank]) if len(item) else ((), (), ())
        columns = {
            "item": pa.array(item, pa.int32()),
            "class_id": pa.array(self.class_id[item, rank]),
            "digest": pa.array(digest, pa.int64()),
            "m": pa.array(m, pa.int64()),
            "bag": pa.array(bag, pa.binary()),
            "score": pa.array(self.score[item, rank]),
        }
        return pa.record_batch(list(columns.values()), list(columns))


def best_classes(
    batches: Iterator[pa.RecordBatch], item_terms: list[np.ndarray], weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Score classes against all items of the block; each task hands on its ``k`` best per item."""
    best, rows_at_once = Best(len(item_terms), k), max(1, CELLS // max(len(weights), 1))
    for batch in batches:
        for at in range(0, batch.num_rows, rows_at_once):
            rows = batch.slice(at, rows_at_once)
            held = [np.frombuffer(b, "<i4").reshape(-1, 2) for b in rows["bag"].to_pylist()]
            column = np.repeat(np.arange(len(held)), [len(x) for x in held])
            pairs = np.concatenate(held).astype(np.int64)
            term, tf = pairs[:, 0], pairs[:, 1]
            m = rows["m"].to_numpy()
            gain = np.zeros((len(weights), len(held)), np.int64)
            gain[term, column] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[column]))
            ids = rows["class_id"].to_numpy()
            keys = list(zip(rows["digest"].to_pylist(), m.tolist(), rows["bag"].to_pylist()))
            for item, own in enumerate(item_terms):
                best.offer(item, gain[own].sum(axis=0), ids, keys)
    yield best.batch()


def _search_block(docs: DataFrame, items: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best documents for a few items, given as (item_id, terms)."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, own in items for t in own}))}
    item_terms = [np.array([numbers[t] for t in own], np.int64) for _, own in items]
    # The length measure needs totals over all documents, so the bags are stored between the two steps.
    read = stored(docs.mapInArrow(lambda b: bags(b, numbers), BAG_SCHEMA), "bags")
    total = read.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_terms = total
    measured = (
        read.where(F.length("bag") > 0)
        .withColumn("m", F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L"))
        .withColumn("digest", F.xxhash64("m", "bag"))
    )
    key = ["digest", "m", "bag"]
    classes = stored(
        measured.groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("size")), "classes"
    )
    held = (
        classes.select("bag", "size")
        .mapInArrow(lambda b: document_frequencies(b, len(numbers)), DF_SCHEMA)
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
        .collect()
    )
    weights = np.zeros(len(numbers), np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def first(df: DataFrame, by: list, order: list, rank: str) -> DataFrame:
        return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= k)

    hits = classes.mapInArrow(lambda b: best_classes(b, item_terms, weights, k), HIT_SCHEMA)
    won = stored(first(hits, ["item"], [F.desc("score"), "class_id"], "rank").drop("rank"), "best-classes")
    # At most k classes per item of the block: their digests are few, and leave few documents to compare in full.
    digests = F.broadcast(won.select("digest").distinct())
    members = first(measured.join(digests, "digest", "left_semi"), key, ["doc_id"], "place").select(*key, "doc_id")
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item int, item_id {id_type}")
    ranked = first(won.join(members, key), ["item"], [F.desc("score"), "doc_id"], "rank")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for every ``item_id`` of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores go by ascending ``doc_id``, and only
    scores above 0 are listed, so an item without known terms has no rows.

    Null and empty texts hold no terms and are never found. Rows without a
    ``doc_id`` are left out altogether; rows that repeat an id count and are
    listed one by one. The texts of an ``item_id`` that repeats count as one
    text; a null ``item_id`` is an item of its own.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // ITEM_BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for number in range(blocks):
        own: dict = {}
        for item_id, text in items.where(block == number).collect():
            own.setdefault(item_id, set()).update(terms(text))
        part = _search_block(docs, list(own.items()), items.schema["item_id"].dataType.simpleString(), k)
        found = part if found is None else found.unionByName(part)
    return found
