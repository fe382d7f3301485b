"""Token ids in ORC files, in document order.

Each file holds one range of document ids. ORC keeps the ids as run-length
encoded integers in stripes that are read in parallel; row indexes and Bloom
filters on ``doc_id`` let a reader of a few documents skip the other stripes.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.text import slices
from tillstar.llm.tokens import encoder

END_ID = 2
FILE_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
FILE_SCHEMA = "doc_id long, file_part int, place long, n_tokens long, ids array<int>"


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every whole text (null: empty), append ``end_id`` and write the ids to ORC files under ``path``.

    Rows are in ascending order of ``doc_id`` (null first; rows that repeat an
    id by text) within a file and from one ``file_part`` to the next. ``place``
    counts the ids before the document in its file. Other columns are left out.
    """

    def rows(batches):
        encode, part, place = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, "text"):
                ids = list(encode(piece.column("text"), end_id))
                sizes = [len(x) for x in ids]
                places = [place]
                for n in sizes:
                    places.append(places[-1] + n)
                offsets = [x - place for x in places]
                place = places.pop()
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(places, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(map(pa.array, ids))),
                    ],
                    ["doc_id", "file_part", "place", "n_tokens", "ids"],
                )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(rows, FILE_SCHEMA).write.options(**FILE_OPTIONS).orc(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``start`` adds the sizes of the files before, one number per file, to the
    document's place in its own file.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        files.groupBy("file_part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("file_part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    )
    # One row of two numbers per file: small enough to send everywhere, so the ids are not shuffled.
    return files.join(F.broadcast(offsets), "file_part").select(
        "doc_id", (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def rows(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat, edges = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")
