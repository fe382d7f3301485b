"""Size-checked broadcast hints.

A side is broadcast only after its row count has been checked against a bound
(``spark.tillstar.broadcastMaxRows``, default 500,000 rows); above it the join
stays a shuffle join, where adaptive execution splits the partitions of hot
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_MAX_ROWS = 500_000

def broadcast_max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.tillstar.broadcastMaxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, and so may be broadcast."""
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting runs one small job over the (small) side; the big side is never
    touched. Above the bound the DataFrame is returned unchanged and Spark
    plans a shuffle join.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
