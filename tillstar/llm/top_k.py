"""Exact top-k inner products by the threshold algorithm.

A block of candidates keeps one list per dimension, sorted by value. A query
goes down all lists at once, from the end that its own sign prefers, and
scores every candidate it meets. No candidate further down can score more than
the sum of the values reached so far, each times the query's component; once
that bound is below the query's k-th best score, the query is done.

Queries and candidates are both dealt into blocks of bounded size, so the work
spreads over (query block, candidate block) pairs, and only k rows per query
leave each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
# Depth of the first descent and how much deeper each next one goes.
FIRST_DEPTH, DEEPER = 32, 4

RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantised(vector: Column | str, scale: int = 64) -> Column:
    """floor(scale * x) of every component x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column | str) -> Column:
    """Not null, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite if isinstance(vector, str) else vector.isNotNull() & finite


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    flat, size = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if (size == width).all():
        return flat.reshape(len(size), width)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = flat
    return out


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds all inner products exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of every query within one block: query number, candidate number, score."""
    kind = _exact_type(queries, vectors)
    queries, by_id = queries.astype(kind), np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id].astype(kind)
    n, width = vectors.shape
    order = np.argsort(-vectors, axis=0, kind="stable")  # one sorted list per dimension
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    active, met = np.arange(len(queries)), np.zeros(n, bool)
    # Best so far, by score and then smaller id; -1 where there is none yet.
    best = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), -np.inf)
    depth = min(FIRST_DEPTH, n)
    while len(active):
        seen = np.zeros(n, bool)
        for d in range(width):
            if up[active, d].any():
                seen[order[:depth, d]] = True
            if down[active, d].any():
                seen[order[n - depth :, d]] = True
        if depth == n:
            seen[:] = True
        new = np.flatnonzero(seen & ~met)
        met |= seen
        if len(new):
            own = queries[active] @ vectors[new].T
            own = np.where(ids[new] == query_ids[active][:, None], -np.inf, own.astype(np.float64))
            if len(new) > k:  # ties at the k-th score stay in until ids decide
                least = np.partition(own, len(new) - k, axis=1)[:, len(new) - k]
                keep = (own >= np.maximum(least, scores[active, -1])[:, None]) & (own > -np.inf)
            else:
                keep = own > -np.inf
            row, col = np.nonzero(keep)
            all_rows = np.concatenate([np.repeat(np.arange(len(active)), k), row])
            all_best = np.concatenate([best[active].ravel(), new[col]])
            all_scores = np.concatenate([scores[active].ravel(), own[row, col]])
            sorted_ = np.lexsort((all_best, -all_scores, all_rows))
            all_rows, all_best, all_scores = all_rows[sorted_], all_best[sorted_], all_scores[sorted_]
            rank = np.arange(len(all_rows)) - np.searchsorted(all_rows, all_rows)
            top = rank < k
            best[active[all_rows[top]], rank[top]] = all_best[top]
            scores[active[all_rows[top]], rank[top]] = all_scores[top]
        if depth == n:
            break
        highest = vectors[order[depth - 1], np.arange(width)]
        lowest = vectors[order[n - depth], np.arange(width)]
        bound = up[active] @ highest + down[active] @ lowest
        active = active[bound >= scores[active, -1]]  # an equal score could still win by its id
        depth = min(depth * DEEPER, n)
    row, rank = np.nonzero(scores > -np.inf)
    chosen = best[row, rank]
    exact = np.einsum("ij,ij->i", queries[row].astype(np.int64), vectors[chosen].astype(np.int64))
    return query_ids[row], ids[chosen], exact


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``vector`` (an array of whole numbers); other
    columns are ignored, and so are rows with a null in either. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Rows with the query's own id are left out. A query id that
    repeats is answered once, for its smallest vector; candidates that repeat
    count one by one. Shorter vectors count as filled up with zeros.
    """
    candidates = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    asked = queries.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_candidates, n_queries = candidates.count(), asked.count()
    down, across = -(-n_queries // QUERY_BLOCK) or 1, -(-n_candidates // CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row goes to one of ``n`` blocks, for each of the ``m`` blocks of the other side."""
        return df.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        )

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not left.num_rows or not right.num_rows:
            return empty
        width = max(int(np.diff(x["vector"].combine_chunks().offsets.to_numpy()).max()) for x in (left, right))
        found = search(
            left["vec_id"].to_numpy(), _matrix(left["vector"], width),
            right["vec_id"].to_numpy(), _matrix(right["vector"], width), k,
        )
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(empty.column_names, found)})

    blocks = ["query_block", "candidate_block"]
    found = (
        dealt(asked, "query_block", down, "candidate_block", across)
        .groupBy(*blocks)
        .cogroup(dealt(candidates, "candidate_block", across, "query_block", down).groupBy(*blocks))
        .applyInArrow(best, RESULT_SCHEMA)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
