"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles are at least 80 %
equal. If all sets are sorted by one global order, such a pair shares a
shingle within the first fifth of both sets.

* The order puts the commonest shingles last. A passage that a third of the
  corpus quotes brings no documents together unless they hold little else.
* Documents that share a prefix shingle meet at the smallest of them, their
  pivot, not in pairs.
* A short histogram of each set bounds how much two sets can have in common. It
  splits a meeting into those that may link, so that few texts are compared.
* Equal sets are merged before anything is joined. A large meeting is dealt into
  blocks that each compare their own documents and the pivot. The distance 1 - J
  obeys the triangle inequality, so most pairs of different blocks are ruled out
  by their distances to the pivot, and only the others meet once more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.storage import stored
from tillstar.llm.text import mixed, shingle_sets, slices

PERCENT = 80
# So many of the commonest shingles are known by name to all tasks. Which they
# are decides how fast the join is, never what it returns.
COMMON = 1 << 19
LISTED = np.uint64((1 << 23) - 1)
Common = tuple[np.ndarray, np.ndarray, np.ndarray]
# Shingles that a task counts at once.
COUNTED = 1 << 20
# Shingles and nodes that one block of a meeting holds.
BLOCK = 1 << 18
BLOCK_NODES = 1 << 9
# Bytes of histograms that one task splits at once.
SPLIT_BYTES = 1 << 23
# 64-bit blocks of the filter that picks the documents to read again.
FILTER_BLOCKS = 1 << 20


def common_shingles(docs: DataFrame) -> Common:
    """The commonest shingles of the corpus, ascending, and how many documents hold them.

    A third array tells most other shingles apart by their last bits alone.

    Every task counts all of its documents and reports shingles that it has
    seen twice, so a shingle in more documents than there are such counts is
    never missed.
    """

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(sets), return_counts=True)
        many = n > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(shingle[many].view(np.int64)), pa.array(n[many])], ["shingle", "n"]
        )

    def rows(batches):
        sets, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for own in shingle_sets(part.column("text")):
                    sets.append(own)
                    size += len(own)
                if size > COUNTED:
                    yield repeated(sets)
                    sets, size = [], 0
        if sets:
            yield repeated(sets)

    top = (
        docs.select("text")
        .mapInArrow(rows, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(COMMON)
        .toArrow()
    )
    shingle, n = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(shingle)
    listed = np.zeros(int(LISTED) + 1, bool)
    listed[shingle & LISTED] = True
    return shingle[order], n[order], listed


def prefix(own: np.ndarray, common: Common) -> np.ndarray:
    """The first shingles of a set in the global order: enough that two linked sets share one."""
    names, counts, listed = common
    frequency = np.zeros(len(own), np.int64)
    maybe = np.flatnonzero(listed[own & LISTED])
    if len(maybe):
        at = np.minimum(np.searchsorted(names, own[maybe]), len(names) - 1)
        frequency[maybe] = np.where(names[at] == own[maybe], counts[at], 0)
    order = np.lexsort((mixed(own), frequency))
    least_shared = -(-PERCENT * len(own) // 100)
    return own[order[: len(own) - least_shared + 1]]


def histogram(own: np.ndarray) -> bytes:
    """How many shingles end in the same bits, up to 255: a power of two of counters, two to four shingles for each."""
    bins = 1 << max(5, (len(own) // 4).bit_length())
    counts = np.bincount((own & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def shingle_table(docs: DataFrame, common: Common) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the set), its ``prefix`` and its histogram, ``bins``."""

    def rows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, prefixes, bins = [], [], [], []
                for own in shingle_sets(part.column("text")):
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own, digest_size=16).digest())
                    prefixes.append(prefix(own, common).view(np.int64))
                    bins.append(histogram(own))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(prefixes, pa.list_(pa.int64())),
                        pa.array(bins, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "prefix", "bins"],
                )

    schema = "doc_id long, n_shingles long, set_id binary, prefix array<long>, bins binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def meetings(prefixes: DataFrame) -> DataFrame:
    """``meeting`` and ``node``: all nodes whose ``prefix`` holds a shingle meet at the smallest of them."""
    held = prefixes.select("node", F.explode("prefix").alias("shingle"))
    shared = (
        held.groupBy("shingle")
        .agg(F.min("node").alias("meeting"), F.max("node").alias("last"))
        .where("meeting < last")
        .drop("last")
    )
    return held.join(shared, "shingle").select("meeting", "node").distinct()


def may_link(sizes: np.ndarray, bins: list[bytes]) -> list[list[int]]:
    """Split sets into groups; sets of different groups cannot link.

    Two sets differ by at least as many shingles as their histograms do. Sets
    that can link have as many counters or half as many; halving adds them up.
    """
    width, place = np.array([len(x) for x in bins]), np.zeros(len(bins), np.int64)
    members, counts, halved = {}, {}, {}
    for w in np.unique(width).tolist():
        members[w] = np.flatnonzero(width == w)
        place[members[w]] = np.arange(len(members[w]))
        counts[w] = np.frombuffer(b"".join(bins[i] for i in members[w]), np.uint8).reshape(-1, w).astype(np.int16)
        halved[w] = counts[w].reshape(-1, 2, w // 2).sum(1, dtype=np.int16)
    left, groups = np.ones(len(bins), bool), []
    for i in range(len(bins)):
        if not left[i]:
            continue
        left[i], group = False, [i]
        for x in group:  # grows while it is read
            w = int(width[x])
            for other, own, theirs in ((w, counts, counts), (2 * w, counts, halved), (w // 2, halved, counts)):
                if other not in members:
                    continue
                open_ = np.flatnonzero(left[members[other]])
                apart = np.abs(theirs[other][open_] - own[w][place[x]]).sum(1)
                near = members[other][open_]
                near = near[(100 + PERCENT) * apart <= (100 - PERCENT) * (sizes[near] + sizes[x])]
                left[near] = False
                group += near.tolist()
        groups.append(group)
    return groups


def split_meetings(met: DataFrame, table: DataFrame) -> DataFrame:
    """Split each meeting into nodes that may link; ``meeting``, ``node`` and ``n_shingles``.

    A new meeting is named by a hash of its nodes, so equal ones become one.
    Two that share a name are compared together, which loses nothing. A meeting
    that is too large for one task stays whole.
    """

    def split(group: pa.Table) -> pa.Table:
        node, size = group["node"].to_numpy(), group["n_shingles"].to_numpy()
        names, rows = [], [np.zeros(0, np.int64)]
        for own in may_link(size, group["bins"].to_pylist()):
            nodes = np.unique(node[own])
            if len(nodes) > 1:
                name = hashlib.blake2b(nodes, digest_size=8).digest()
                names += [int.from_bytes(name, "little", signed=True)] * len(own)
                rows.append(np.array(own))
        rows = np.concatenate(rows)
        return pa.table({"meeting": pa.array(names, pa.int64()), "node": node[rows], "n_shingles": size[rows]})

    sets = table.select(F.col("doc_id").alias("node"), "n_shingles", "bins")
    sized = stored(met.join(sets, "node"), "sized-meetings")
    large = sized.groupBy("meeting").agg(F.sum(F.length("bins")).alias("bytes")).where(F.col("bytes") > SPLIT_BYTES)
    large = stored(large.select("meeting"), "large-meetings")
    small = sized.join(large, "meeting", "left_anti").groupBy("meeting")
    whole = sized.join(large, "meeting", "left_semi").select("meeting", "node", "n_shingles")
    found = small.applyInArrow(split, "meeting long, node long, n_shingles long").unionByName(whole)
    return found.groupBy("meeting", "node").agg(F.max("n_shingles").alias("n_shingles"))


def probably_in(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``nodes``, and of a few others.

    A Bloom filter of fixed size picks them where they are read, so that texts
    that nothing needs never move. Later joins are exact.
    """
    code = lambda column: F.xxhash64(F.col(column).cast("long"))
    slot = code("node").bitwiseAND(F.lit(FILTER_BLOCKS - 1))
    bit = lambda shift: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(node), {shift}) & 63 AS int))")
    blocks = nodes.groupBy(slot.alias("slot")).agg(F.bit_or(bit(32).bitwiseOR(bit(40))).alias("bits")).toArrow()
    held = np.zeros(FILTER_BLOCKS, np.uint64)
    held[blocks["slot"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)

    def rows(batches):
        for batch in batches:
            h = batch.column("code").to_numpy().view(np.uint64)
            found = held[h & np.uint64(FILTER_BLOCKS - 1)]
            for shift in (32, 40):
                found = np.where(found >> ((h >> np.uint64(shift)) & np.uint64(63)) & np.uint64(1), found, np.uint64(0))
            yield batch.filter(pa.array(found != 0)).select(["doc_id", "text"])

    coded = docs.select(F.col("doc_id").cast("long"), "text", code("doc_id").alias("code"))
    return coded.mapInArrow(rows, "doc_id long, text string")


def linked(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every set the first one that it reaches by links, itself included, and its distance to the first of all."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingle, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    many = n[shingle] > 1
    owner, column = owner[many], (np.cumsum(n > 1) - 1)[shingle[many]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    both, width = np.zeros((len(sets), len(sets)), np.float32), min(columns, max(64, (1 << 22) // len(sets)))
    for start in range(0, columns, width or 1):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    apart = 1 - both[0] / (size[0] + size - both[0])
    links = 100 * both >= PERCENT * (size[:, None] + size - both)
    np.fill_diagonal(links, True)
    first = np.arange(len(sets))
    while True:
        nearer = np.array([first[row].min() for row in links])
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first, apart
        first = nearer


def dealt(met: DataFrame) -> DataFrame:
    """Add ``blocks``, into how many a ``meeting`` is cut to stay small, ``own``, a node's block, and the ``pivot``."""
    totals = met.groupBy("meeting").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK, F.count("*") / BLOCK_NODES)).cast("int").alias("blocks"),
        F.min("node").alias("pivot"),
    )
    return met.join(totals, "meeting").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def links_within(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Compare the nodes that share ``meeting``, ``i`` and ``j``.

    ``a`` reaches ``b``, the smallest such node; ``apart`` is its distance to the smallest node of all.
    """

    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by("node").combine_chunks()
        node = group["node"].to_numpy()
        first, apart = linked(list(shingle_sets(group["text"].combine_chunks())))
        return pa.table({"meeting": group["meeting"], "a": node, "b": node[first], "apart": apart})

    # Written on their own, the ids have a known size, which decides how the texts reach them.
    placed = stored(placed.select("meeting", "i", "j", "node"), "placed")
    texts = probably_in(docs, placed.select("node").distinct()).withColumnRenamed("doc_id", "node")
    return (
        placed.join(texts, "node")
        .groupBy("meeting", "i", "j")
        .applyInArrow(links, "meeting long, a long, b long, apart double")
    )


def compare(docs: DataFrame, met: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of each meeting, enough to connect all that are linked."""
    in_blocks = dealt(met)
    # The pivot goes to every block of its meeting.
    everywhere = F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = in_blocks.withColumn("i", F.explode(F.coalesce(everywhere, F.array("own")))).withColumn("j", F.col("i"))
    found = stored(links_within(docs, placed), "links")
    links = found.select("a", "b").where("a <> b")

    # Nodes that are linked to the pivot are connected. One that is not can only link to a node
    # of another block whose distance to the pivot differs from its own by no more than a link's.
    reach, rounding = 1 - PERCENT / 100, 1e-9
    cut = in_blocks.where("blocks > 1").select("meeting", F.col("node").alias("a"), "n_shingles")
    apart = cut.join(found.groupBy("meeting", "a").agg(F.max("apart").alias("apart")), ["meeting", "a"])
    is_far = F.col("apart") > reach - rounding
    nearest = apart.where(is_far).groupBy("meeting").agg(F.min("apart").alias("least"))
    left = stored(
        apart.join(nearest, "meeting")
        .where(is_far | (F.col("apart") >= F.col("least") - reach - rounding))
        .select("meeting", F.col("a").alias("node"), "n_shingles"),
        "left-over",
    )
    if left.isEmpty():
        return links
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = dealt(left).withColumn("other", other)
    pairs = pairs.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    return links.unionByName(links_within(docs, pairs).select("a", "b").where("a <> b"))


def groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the smallest ``doc_id`` that the document reaches by
    links, itself included. Words are split at ASCII white space, with A-Z in
    lower case; a text of one to four words is one shingle. Null and empty
    texts have no shingles and stand alone, and so do documents with a null
    id. Rows that repeat an id count as one document with several texts; such
    ids should be unique. Shingles are compared by 64-bit hashes.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    common = common_shingles(known)
    table = stored(shingle_table(docs, common), "shingles")
    nodes = (
        table.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"))
    )
    same = (table["set_id"] == nodes["set_id"]) & (table["doc_id"] == nodes["node"])
    first = table.join(nodes, same).select("node", "prefix")
    met = stored(split_meetings(stored(meetings(first), "meetings"), table), "meetings")
    found = components(compare(known, met))
    reached = nodes.join(found, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component")
    )
    return table.join(reached, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )
