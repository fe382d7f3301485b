"""Surrogate keys: dense numbering in a stated order.

An unpartitioned ``row_number()`` pulls every row into one task, so it is used
only after a count has shown the rows to number are few (at most
``spark.tillstar.singleTaskKeyRows``, default 200,000). Larger sets are
range-partitioned on the order columns and sorted within each partition; the
result is checkpointed so partition contents are fixed, the rows of each
partition are counted (one number per partition), and each row gets its
partition's running offset plus its position inside the partition. Only the
per-partition counts (bounded by the number of partitions) meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_SINGLE_TASK_ROWS = 200_000


def single_task_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.tillstar.singleTaskKeyRows", None)
    return int(value) if value else DEFAULT_SINGLE_TASK_ROWS


def dense_index(df: DataFrame, order: Sequence[str], out: str, start: int | Column = 1) -> DataFrame:
    """Add ``out``: consecutive numbers from ``start`` following ``order`` (which must be unique)."""
    order = list(order)
    limit = single_task_limit(df)
    start_col = start if isinstance(start, Column) else F.lit(start)
    if df.limit(limit + 1).count() <= limit:
        numbered = F.row_number().over(Window.orderBy(*order)) - 1
        return df.withColumn(out, (start_col + numbered).cast("bigint"))
    return _partitioned_dense_index(df, order, out, start_col)


def _partitioned_dense_index(df: DataFrame, order: list[str], out: str, start_col: Column) -> DataFrame:
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__part", F.spark_partition_id()).withColumn(
        "__row", F.monotonically_increasing_id()
    )
    # Reliable checkpoint: partition contents and row ids stay fixed even if
    # executors are lost between the two passes below.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias(
            "__offset"
        ),
    )
    within = F.col("__row") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out, (start_col + F.col("__offset") + within).cast("bigint"))
        .drop("__part", "__row", "__offset")
    )


def new_members(existing: DataFrame | None, candidates: DataFrame, natural_key: str) -> DataFrame:
    """Candidates whose natural key the existing dimension does not hold yet."""
    if existing is None:
        return candidates
    return candidates.join(existing.select(natural_key), natural_key, "left_anti")


def next_key(existing: DataFrame | None, key: str) -> int:
    """One more than the largest key in use (1 for an empty dimension)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_keys(existing: DataFrame | None, candidates: DataFrame, natural_key: str, key: str) -> DataFrame:
    """New members of a dimension, numbered after the existing keys in natural-key order.

    Known members are left out, so their keys and attributes never change and
    merging the same candidates twice adds nothing.
    """
    fresh = new_members(existing, candidates, natural_key)
    return dense_index(fresh, [natural_key], key, next_key(existing, key))
