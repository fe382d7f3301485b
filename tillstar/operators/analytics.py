"""Reusable report building blocks: star joins, ranked cuts and period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.schemas import MONEY_SUM


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column as decimal(22,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY_SUM)


def top_n_with_ties(df: DataFrame, partition: Sequence[str], measure: str, n: int = 5) -> DataFrame:
    """Rows ranked ``n`` or better by ``measure`` (highest first) within ``partition``.

    Equal values share a rank and the next rank skips (1, 1, 3), so a group can
    return more than ``n`` rows. Spark plans the rank filter as a per-partition
    group limit before the shuffle, so only candidate rows travel.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") <= n).drop("__rank")


def period_growth(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    measure: str,
    previous: str,
    change: str,
) -> DataFrame:
    """Compare each period with the previous existing period of its group.

    ``previous`` is the measure of the closest earlier row of the same group
    (empty periods are skipped), 0 for the first one. Rows whose previous value
    is not above 0 are dropped; ``change`` is the percentage change as a double,
    computed from the exact decimal difference.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    with_prev = df.withColumn(previous, F.lag(measure, 1, 0).over(w).cast(MONEY_SUM))
    growth = (F.col(measure) - F.col(previous)).cast("double") / F.col(previous).cast("double") * 100.0
    return with_prev.where(F.col(previous) > 0).withColumn(change, growth)
