"""Remove lines that an earlier line already says, nearly word for word.

An exact set-similarity join over the lines of a corpus. A line is the set of
its words, ordered from rare to common. Two lines whose sets are at least 80 %
equal share a word within the first fifth of both, so only lines that share
such a word meet. They meet with a signature of 128 bits in place of their
words: a pair is ruled out by its lengths, or because its signatures differ in
more bits than the sets may in words. Only lines that are left with a partner
are compared in full, and the later line of a match goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.text import LOWER, as_bytes, mixed, slices, word_hashes

PERCENT = 80
# So many of the commonest words are ordered by their counts; the others come
# before them, by hash. This decides how fast the join is, not what it returns.
COMMON = 1 << 17
# Lines that meet in one block at a shared word; more are cut into blocks, and each pair of blocks meets.
MEETING = 1 << 11
# Rows and pairs of lines that a task looks at together.
ROWS = 1 << 16
BYTES = 1 << 25
PAIRS = 1 << 21
# Words that one block of lines holds that are compared in full.
BLOCK = 1 << 17

LINE_SCHEMA = "doc_id long, line int, size int, set_id binary, low long, high long, prefix array<long>"


def words_by_line(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and line of every word, and text and number within it of every line."""
    texts = as_bytes(column)
    data = b"\n".join(texts).translate(LOWER)
    starts, hashes = word_hashes(data)
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    first = np.searchsorted(breaks, np.cumsum([0, *(len(x) + 1 for x in texts)])[:-1])
    text = np.searchsorted(first, np.arange(len(breaks) + 1), "right") - 1
    return hashes, np.searchsorted(breaks, starts), text, np.arange(len(breaks) + 1) - first[text]


def common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The commonest words of the corpus, ascending by hash, and their counts over all documents."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                word, n = np.unique(words_by_line(part.column("text"))[0], return_counts=True)
                many = n > 1
                yield pa.RecordBatch.from_arrays([pa.array(word[many].view(np.int64)), pa.array(n[many])], ["word", "n"])

    top = (
        docs.select("text")
        .mapInArrow(rows, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(COMMON)
        .toArrow()
    )
    word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(word)
    return word[order], n[order]


def ordered_sets(words: np.ndarray, line: np.ndarray, common: tuple[np.ndarray, np.ndarray]):
    """Distinct words of every line, rare ones first: words, their lines, and each line's first place."""
    names, counts = common
    frequency = np.zeros(len(words), np.int64)
    if len(names):
        at = np.minimum(np.searchsorted(names, words), len(names) - 1)
        frequency = np.where(names[at] == words, counts[at], 0)
    order = np.lexsort((words, frequency, line))
    words, line = words[order], line[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    words, line = words[new], line[new]
    return words, line, np.flatnonzero(np.diff(line, prepend=-1))


def signatures(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit halves per set. Each word flips one bit, so a word that two sets do not share changes at most one."""
    bit = mixed(words ^ np.uint64(3)) & np.uint64(127)
    flipped = np.uint64(1) << (bit & np.uint64(63))
    return [
        np.bitwise_xor.reduceat(np.where(bit >> np.uint64(6) == half, flipped, np.uint64(0)), first)
        for half in (np.uint64(0), np.uint64(1))
    ]


def line_table(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """One row per line with a word: its place, a digest of its set and the set's prefix."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, line, text, number = words_by_line(part.column("text"))
                number = number + part.column("first_line").to_numpy()[text]
                if not len(words):
                    continue
                words, line, first = ordered_sets(words, line, common)
                size = np.diff(first, append=len(words))
                digest = np.stack(
                    [np.add.reduceat(mixed(words ^ np.uint64(key)), first) for key in (1, 2)], axis=1
                )
                place = np.arange(len(words)) - np.repeat(first, size)
                # Sets too small to match one with a word more match equal sets only, which need no prefix to meet.
                length = np.where(100 * size // PERCENT > size, size - (PERCENT * size + 99) // 100 + 1, 0)
                flat = words[place < np.repeat(length, size)].view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                lines = line[first]
                low, high = signatures(words, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(text[lines])),
                        pa.array(number[lines], pa.int32()),
                        pa.array(size, pa.int32()),
                        pa.array([x.tobytes() for x in digest], pa.binary()),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    ],
                    ["doc_id", "line", "size", "set_id", "low", "high", "prefix"],
                )

    return docs.select("doc_id", "text", "first_line").mapInArrow(rows, LINE_SCHEMA)


def near_pairs(
    meeting: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray, follow: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of lines of one meeting that may match.

    Lines come sorted by meeting, then size, so the partners that a line's
    length allows follow it in a run. ``follow`` counts a line's words from the
    shared one on: if that is the first which two lines share, they share no more.
    """
    group = np.cumsum(np.diff(meeting, prepend=meeting[:1]) != 0) << 32
    last = np.searchsorted(group + size, group + 100 * size // PERCENT, "right")
    row = np.arange(len(size))
    n = last - row - 1
    ends, start = np.cumsum(n), 0
    while start < len(row):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - n[start] + PAIRS, "right")))
        part = n[start:stop]
        a = np.repeat(row[start:stop], part)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(part) - part, part)
        differing = np.bitwise_count(low[a] ^ low[b]).astype(np.int64) + np.bitwise_count(high[a] ^ high[b])
        # Of a + b words, matching sets share PERCENT / (100 + PERCENT) at least, each counted twice.
        both = size[a] + size[b]
        near = (100 + PERCENT) * differing <= (100 - PERCENT) * both
        near &= (100 + PERCENT) * np.minimum(follow[a], follow[b]) >= PERCENT * both
        yield a[near], b[near]
        start = stop


def reached(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` lines the first that it reaches through pairs, itself included."""
    a, b = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *pairs))
    first = np.arange(n)
    while True:
        least, before = np.minimum(first[a], first[b]), first.copy()
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
        if (first == before).all():
            return first


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Put batches that are sorted by ``meeting`` together so that none of the meetings is cut."""
    waiting, rows, size = [], 0, 0
    for batch in batches:
        waiting.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= ROWS or size >= BYTES:
            table = pa.Table.from_batches(waiting)
            meeting = table["meeting"].to_numpy()
            # The last meeting may go on in the next batch.
            whole = int(np.searchsorted(meeting, meeting[-1]))
            if whole:
                yield table.slice(0, whole)
            waiting, rows, size = table.slice(whole).to_batches(), 0, 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def candidates(sets: DataFrame) -> DataFrame:
    """``pivot``, ``doc_id``, ``line``, ``size`` of lines that may match another line with the same pivot.

    Any two lines that match have a pivot in common. Pivots are named by a
    hash; two that share a name are compared together, which loses nothing.
    """
    held = sets.select("first.*").select(
        "doc_id", "line", "size", "low", "high", F.posexplode("prefix").alias("place", "word")
    )
    crowded = stored(
        held.groupBy("word")
        .agg(F.ceil(F.count("*") / MEETING).cast("int").alias("blocks"))
        .where("blocks > 1"),
        "crowded-words",
    )
    own = F.pmod(F.xxhash64("doc_id", "line"), F.col("blocks")).cast("int")
    pairs_of_blocks = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.xxhash64("word", F.least(own, x), F.greatest(own, x))
    )
    meeting = F.when(F.col("blocks").isNull(), F.array("word")).otherwise(pairs_of_blocks)
    met = held.join(crowded, "word", "left").select(
        F.explode(meeting).alias("meeting"), "doc_id", "line", "size", "low", "high", (F.col("size") - F.col("place")).alias("follow")
    )

    def rows(batches):
        for table in whole_meetings(batches):
            meeting, size, follow = (table[x].to_numpy().astype(np.int64) for x in ("meeting", "size", "follow"))
            low, high = (table[x].to_numpy().view(np.uint64) for x in ("low", "high"))
            order = np.lexsort((high, low, size, meeting))
            first = reached(len(order), near_pairs(*(x[order] for x in (meeting, size, low, high, follow))))
            partners = np.bincount(first, minlength=len(first))[first] > 1
            root, kept = order[first[partners]], order[partners]
            pivot = mixed(low[root] ^ mixed(high[root])).view(np.int64)
            lines = table.select(["doc_id", "line", "size"]).take(pa.array(kept))
            yield from lines.add_column(0, "pivot", pa.array(pivot)).combine_chunks().to_batches()

    return (
        met.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(rows, "pivot long, doc_id long, line int, size int")
        .distinct()
    )


def sets_of(docs: DataFrame, wanted: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The ordered words of the lines in ``wanted`` (``doc_id``, ``line``)."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, line, text, number = words_by_line(part.column("text"))
                number = number + part.column("first_line").to_numpy()[text]
                if not len(words):
                    continue
                words, line, first = ordered_sets(words, line, common)
                at = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(text[line[first]], number[line[first]]))}
                ends = np.append(first[1:], len(words))
                asked = [
                    (doc_id, n, words[first[i] : ends[i]].view(np.int64))
                    for t, (doc_id, lines) in enumerate(
                        zip(part.column("doc_id").to_pylist(), part.column("lines").to_pylist())
                    )
                    for n in lines
                    if (i := at.get((t, n))) is not None
                ]
                if asked:
                    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*asked), kinds)], ["doc_id", "line", "words"]
                    )

    lines = wanted.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    texts = docs.select("doc_id", "text", "first_line").join(lines, "doc_id")
    return texts.mapInArrow(rows, "doc_id long, line int, words array<long>")


def later_matches(meeting: np.ndarray, age: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which lines match an earlier one of their meeting (``age`` rises from early to late).

    ``first`` is where the words of each line begin. Lines come sorted by
    meeting, then size. A line that has found its match is not compared again.
    """
    size = np.diff(first, append=len(words))
    names, word = np.unique(words, return_inverse=True)
    held = np.sort(np.repeat(np.arange(len(size)), size) * len(names) + word)
    found = np.zeros(len(size), bool)

    def match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = size[a]
        begin = np.cumsum(n) - n
        own = word[np.repeat(first[a] - begin, n) + np.arange(n.sum())]
        asked = np.repeat(b, n) * len(names) + own
        at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
        shared = np.add.reduceat((held[at] == asked).astype(np.int64), begin)
        return (100 + PERCENT) * shared >= PERCENT * (n + size[b])

    for a, b in near_pairs(meeting, size, *signatures(words, first), size):
        late, early = np.where(age[a] > age[b], a, b), np.where(age[a] > age[b], b, a)
        order = np.argsort(late, kind="stable")
        late, early = late[order], early[order]
        turn, turns = np.arange(len(late)) - np.searchsorted(late, late), 1
        while len(late):
            now = np.flatnonzero(turn < turns)
            part = np.cumsum(size[late[now]]) // PAIRS
            for some in np.split(now, np.flatnonzero(np.diff(part)) + 1):
                if len(some):
                    found[late[some][match(late[some], early[some])]] = True
            rest = (turn >= turns) & ~found[late]
            late, early, turn, turns = late[rest], early[rest], turn[rest], 2 * turns
    return found


def with_first_lines(docs: DataFrame) -> DataFrame:
    """Add ``first_line``, the number of a text's first line: 0, or more for a further text of the same ``doc_id``.

    Every line of different texts then has a number of its own. Rows equal in id and text count as one.
    """
    code = F.xxhash64("text")
    several = stored(
        docs.groupBy("doc_id").agg(F.min(code).alias("least"), F.max(code).alias("most")).where("least <> most"), "repeated-ids"
    )
    if several.isEmpty():
        return docs.withColumn("first_line", F.lit(0))
    size = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    before = Window.partitionBy("doc_id").orderBy("code").rowsBetween(Window.unboundedPreceding, -1)
    further = (
        docs.join(several, "doc_id", "left_semi")
        .groupBy("doc_id", code.alias("code"))
        .agg(F.max(size).alias("size"))
        .select("doc_id", "code", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("int").alias("first_line"))
    )
    return (
        docs.withColumn("code", code)
        .join(further, ["doc_id", "code"], "left")
        .drop("code")
        .withColumn("first_line", F.coalesce("first_line", F.lit(0)))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that matches an earlier one.

    Lines end at ``\\n``; their order is that of ``doc_id``, then place in the
    text. If an id has several texts, their lines are numbered on from one text
    to the next (see :func:`with_first_lines`). Words are split at ASCII white space, with A-Z in lower case. Lines
    without a word, null texts and documents without an id stay out of it.
    Words are compared by 64-bit hashes.
    """
    return _repeated_lines(with_first_lines(docs.select(F.col("doc_id").cast("long"), "text")))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    known = docs.where("doc_id is not null").select("doc_id", "text", "first_line")
    common = common_words(known)
    lines = stored(line_table(known, common), "lines")
    one = F.min(F.struct("doc_id", "line", "size", "low", "high", "prefix")).alias("first")
    sets = stored(lines.groupBy("set_id").agg(one, F.count("*").alias("n")), "sets")
    met = stored(candidates(sets), "met")
    words = stored(sets_of(known, met.select("doc_id", "line"), common), "words")
    blocks = met.groupBy("pivot").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id", "line"), F.col("blocks")).cast("int")
    dealt = (
        met.join(blocks, "pivot")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(words, ["doc_id", "line"])
        .select(
            F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
            "doc_id",
            "line",
            "words",
        )
    )

    def later(batches):
        for table in whole_meetings(batches):
            size = pc.list_value_length(table["words"]).to_numpy()
            meeting, doc_id, line = (table[x].to_numpy() for x in ("meeting", "doc_id", "line"))
            order = np.lexsort((size, meeting))
            age = np.argsort(np.lexsort((line[order], doc_id[order])))
            column = table["words"].take(pa.array(order)).combine_chunks()
            ends = np.cumsum(size[order], dtype=np.int64)
            flat = column.flatten().to_numpy().view(np.uint64)
            found = order[later_matches(meeting[order], age, flat, ends - size[order])]
            yield from table.select(["doc_id", "line"]).take(pa.array(found)).combine_chunks().to_batches()

    near = (
        dealt.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(later, "doc_id long, line int")
        .distinct()
    )
    near_sets = near.join(
        sets.select(F.col("first.doc_id").alias("doc_id"), F.col("first.line").alias("line"), "set_id"),
        ["doc_id", "line"],
    ).select("set_id", F.lit(True).alias("near"))
    repeated = sets.join(near_sets, "set_id", "left").where("n > 1 or near")
    return (
        lines.select("doc_id", "line", "set_id")
        .join(repeated, "set_id")
        .where("near or doc_id <> first.doc_id or line <> first.line")
        .select("doc_id", "line")
    )


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines at the places in ``lines``."""
    return F.array_join(
        F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(lines, i)),
        "\n",
    )


def remove_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with texts that have lost their repeated lines; other columns are as they were.

    With ``removed``, a last column of that name says how many lines went.
    """
    rows = with_first_lines(
        docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    )
    gone = _repeated_lines(rows).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    # The places within this text; lines of another text of the same id lie outside it.
    size = F.size(F.split(F.coalesce("document.text", F.lit("")), "\n"))
    own = F.transform(F.coalesce("lines", F.array().cast("array<int>")), lambda n: n - F.col("first_line"))
    own = F.filter(own, lambda n: (n >= 0) & (n < size))
    placed = rows.join(gone, "doc_id", "left").select("document", own.alias("places"))
    count = [F.size("places").alias(removed)] if removed else []
    text = without_lines(F.col("document.text"), F.col("places"))
    return placed.select(F.col("document").withField("text", text).alias("changed"), *count).select(
        "changed.*", *([removed] if removed else [])
    )
