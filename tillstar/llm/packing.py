"""Pack pieces of documents into as few token sequences as possible.

Only the histogram of piece lengths decides how many sequences are needed, and
it has at most ``capacity`` entries however large the corpus is. The plan is
made on it:

1. The shortest pieces, up to a tenth of all tokens, are set aside to fill gaps.
   The other lengths form classes of about equally many tokens.
2. The configuration linear program says how often to use each way of filling a
   sequence with pieces of these classes. Multiplicative weights solve it: a
   class is worth the length of its longest piece, less the more of its pieces
   are already covered, and a knapsack by dynamic programming finds the most
   valuable way to fill a sequence.
3. The fractional counts are rounded to whole sequences of whole pieces.
4. The pieces left over go, longest first, where they fit best.

Alike sequences are handled together, so the plan stays small. The pieces then
find their places in parallel by length and number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.text import slices
from tillstar.llm.tokens import encoder

CAPACITY = 4096
END_ID = 1
# Share of all tokens, in the shortest pieces, that is kept for gaps.
FOR_GAPS = 0.1
# Shares of a sequence that the linear program may leave open for them; the better plan counts.
GAPS = (0.05, 0.0)
# Classes of lengths that the linear program tells apart.
CLASSES = 64
# How fast the worth of a class falls as it is covered, how often all are covered before
# the average is taken, and the largest share of a class that one round covers.
DECAY = 4.0
PASSES = 4
STEP = 0.25

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"


@dataclass
class Plan:
    """Runs of pieces: those of ``length`` numbered from ``first`` go to the sequences from ``sequence`` at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int
    # Tokens that the linear program placed; the others were fitted in afterwards.
    by_program: int


def best_fill(sizes: np.ndarray, worth: np.ndarray, most: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill ``capacity`` with the greatest worth, at most ``most`` of each."""
    best = np.zeros(capacity + 1)
    taken = []
    for kind, size in enumerate(sizes):
        left, copies = min(int(most[kind]), capacity // int(size)), 1
        while left:  # 1, 2, 4 ... copies together can make up every number of them
            copies = min(copies, left)
            width = copies * int(size)
            with_it = best[: capacity + 1 - width] + copies * worth[kind]
            better = with_it > best[width:]
            best[width:][better] = with_it[better]
            taken.append((kind, copies, width, better))
            left -= copies
            copies *= 2
    fill, room = np.zeros(len(sizes), np.int64), capacity
    for kind, copies, width, better in reversed(taken):
        if room >= width and better[room - width]:
            fill[kind] += copies
            room -= width
    return fill


def length_classes(counts: np.ndarray) -> list[np.ndarray]:
    """Lengths in classes of about equally many tokens, without the shortest ones that are kept for gaps."""
    tokens = counts * np.arange(len(counts))
    before = np.cumsum(tokens) - tokens
    lengths = np.flatnonzero((tokens > 0) & (before >= FOR_GAPS * tokens.sum()))
    if not len(lengths):
        return []
    middle = before[lengths] + tokens[lengths] / 2 - before[lengths[0]]
    own = (middle * CLASSES / tokens[lengths].sum()).astype(int)
    return np.split(lengths, np.flatnonzero(np.diff(own)) + 1)


def fills(sizes: np.ndarray, pieces: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways of filling a sequence and how many sequences use each, from the linear program.

    A way says how many pieces of each size it holds. All together use at most
    ``pieces`` of each.
    """
    covered = np.zeros(len(sizes))
    amount: dict[bytes, float] = defaultdict(float)
    tokens = sizes * pieces
    while covered @ tokens < PASSES * tokens.sum():
        way = best_fill(sizes, sizes * np.exp(-DECAY * (covered - covered.min())), pieces, capacity)
        step = STEP / (way / pieces).max()
        amount[way.tobytes()] += step
        covered += step * way / pieces
    out, left = [], pieces.copy()
    for key, n in sorted(amount.items(), key=lambda x: (-x[1], x[0])):
        way = np.frombuffer(key, np.int64)
        used = way > 0
        whole = min(round(n / PASSES), int((left[used] // way[used]).min()))
        if whole:
            out.append((way, whole))
            left -= whole * way
    return out


class _Planner:
    """Places pieces of the histogram ``counts`` in sequences, alike ones together."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.used = np.zeros(len(counts), np.int64)
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        # Open sequences by gap: (first sequence, how many alike).
        self.by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open = np.zeros(len(counts), np.int64)

    def place(self, length: int, sequence: int, n: int, gap: int) -> int:
        """One piece of ``length`` in each of ``n`` sequences; the gap that stays."""
        self.runs.append((length, int(self.used[length]), sequence, self.capacity - gap))
        self.used[length] += n
        self.left[length] -= n
        return gap - length

    def leave(self, sequence: int, n: int, gap: int) -> None:
        """Keep ``n`` sequences open for pieces that fit their gap."""
        if gap and n:
            self.by_gap[gap].append((sequence, n))
            self.open[gap] += n

    def use(self, way: np.ndarray, n: int, classes: list[np.ndarray]) -> None:
        """Fill ``n`` new sequences with pieces of the classes that ``way`` names, longest first."""
        parts = [(self.sequences, n, self.capacity)]
        self.sequences += n
        for kind in np.repeat(np.arange(len(classes)), way)[::-1]:
            filled = []
            for sequence, alike, gap in parts:
                while alike:
                    length = int(classes[kind][np.flatnonzero(self.left[classes[kind]])[-1]])
                    take = min(alike, int(self.left[length]))
                    filled.append((sequence, take, self.place(length, sequence, take, gap)))
                    sequence, alike = sequence + take, alike - take
            parts = filled
        for part in parts:
            self.leave(*part)

    def fit_rest(self) -> None:
        """Place the pieces left over, longest first, each in the smallest gap that holds it."""
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                fitting = np.flatnonzero(self.open[length:])
                if len(fitting):
                    gap = length + int(fitting[0])
                    sequence, n = self.by_gap[gap].pop()
                    self.open[gap] -= n
                    take = min(n, left)
                    self.leave(sequence + take, n - take, gap)
                    self.leave(sequence, take, self.place(length, sequence, take, gap))
                else:
                    each = min(self.capacity // length, left)
                    take, gap = left // each, self.capacity
                    for _ in range(each):
                        gap = self.place(length, self.sequences, take, gap)
                    self.leave(self.sequences, take, gap)
                    self.sequences += take


def make_plan(counts: np.ndarray) -> Plan:
    """Place ``counts[l]`` pieces of every length ``l`` up to the capacity ``len(counts) - 1``."""
    lengths, capacity = np.arange(len(counts)), len(counts) - 1
    classes = length_classes(counts)
    pieces = np.array([counts[c].sum() for c in classes])
    plans = []
    for gap in GAPS:
        planner, room = _Planner(counts), capacity - int(gap * capacity)
        if classes:
            sizes = np.array([min(c[-1], room) for c in classes])
            for way, n in fills(sizes, pieces, room):
                planner.use(way, n, classes)
        by_program = int(planner.used @ lengths)
        planner.fit_rest()
        table = np.array(sorted(planner.runs), np.int64).reshape(-1, 4).T
        plans.append(Plan(*table, planner.sequences, by_program))
        if planner.sequences * capacity < counts @ lengths + capacity:  # no plan needs fewer
            break
    return min(plans, key=lambda plan: plan.sequences)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The ids of every whole text (null: empty) and ``end_id``, cut every ``capacity`` ids.

    One row per piece with its place in the document and the CRC-32 of its ids
    as little-endian unsigned 32-bit integers. Other columns are left out.
    """

    def rows(batches):
        encode = encoder(vocabulary).encode
        for batch in batches:
            for part in slices(batch, "text"):
                found = [
                    (doc_id, at // capacity, at, len(cut := ids[at : at + capacity]), zlib.crc32(cut.astype("<u4")))
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"), end_id))
                    for at in range(0, len(ids), capacity)
                ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every row gets a place of its own, also where rows repeat. Pieces of one
    length are numbered by the task that wrote them and then within it, so the
    commonest length is spread over all tasks.
    """
    names = pieces.columns
    rows = stored(
        pieces.select(
            F.struct(*names).alias("own"),
            F.col("length").cast("int").alias("length"),
            F.spark_partition_id().alias("task"),
        ),
        "pieces",
    )
    by_task = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(rows.groupBy("length", "task").count(), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").sum("count").collect():
        histogram[length] = n
    plan = make_plan(histogram)
    # One ascending number for (length, number) finds a piece's run by bisection.
    keys = (plan.length << 44) + plan.first

    def places(batches):
        for batch in batches:
            key = (batch.column("length").to_numpy().astype(np.int64) << 44) + batch.column("number").to_numpy()
            run = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("own"),
                    pa.array(plan.sequence[run] + key - keys[run], pa.int64()),
                    pa.array(plan.offset[run], pa.int64()),
                ],
                ["own", "sequence_id", "offset"],
            )

    first = counts.select("length", "task", F.coalesce(F.sum("count").over(by_task), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "task").orderBy("length"))
    numbered = (
        rows.withColumn("within", within)
        .join(first, ["length", "task"])
        .select("own", "length", (F.col("before") + F.col("within") - 1).alias("number"))
    )
    schema = f"own {rows.schema['own'].dataType.simpleString()}, sequence_id long, offset long"
    return numbered.mapInArrow(places, schema).select("own.*", "sequence_id", "offset")
