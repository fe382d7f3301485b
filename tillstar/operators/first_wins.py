"""Keep the first row of each key under an explicit order.

DataFrames have no row order, so "first" is always stated as order columns.
The operator is an aggregation of ``min(struct(order..., payload...))``: Spark
plans it with a map-side partial aggregate, so a hot key (one key holding a
large share of all rows) is collapsed on every map task before the shuffle
instead of being funnelled whole into one task, as a ``row_number`` window
would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = "__first"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """One row per distinct ``keys``: the row that is smallest in ``order``.

    ``order`` must make rows unique within a key, or tie only between rows
    that are equal in every column, so the result does not depend on the
    plan. Columns keep their names and their order in ``df``; ``count_as``
    adds the number of input rows of each key.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    aggs = [F.min(packed).alias(_FIRST)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    columns = [F.col(c) if c in keys else F.col(f"{_FIRST}.{c}").alias(c) for c in df.columns]
    if count_as:
        columns.append(F.col(count_as))
    return picked.select(*columns)


def first_value_per_key(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """``keys`` plus the ``value`` of the row that is smallest in ``order``."""
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("__value"))
    return df.groupBy(*keys).agg(F.min(packed)["__value"].alias(value))
