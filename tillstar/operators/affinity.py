"""Exact top-k item pairs by the number of baskets that hold both items.

Enumerating every pair inside every basket is quadratic in basket size, and
one basket can be huge (every line with an empty order id lands in a single
"order"). The pairs are therefore pruned exactly, Apriori style:

1. count the baskets of each item (its support);
2. count pairs among the ``seed_items`` items of highest support only, and
   take the k-th best of those counts as a lower bound ``L`` on the k-th best
   pair overall (they are real pairs with real counts);
3. a pair holding ``L`` or more baskets needs both items to have support
   ``L`` or more, so pairs are counted only among those items, and only pairs
   reaching ``L`` compete for the top k.

When fewer than k seed pairs exist, ``L`` is 1 and every co-occurring pair is
counted, so the answer is exact in all cases. The per-basket self-join is a
shuffle join on the basket id; adaptive execution splits a hot basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(baskets: DataFrame) -> DataFrame:
    """(item1, item2, together) for items sharing a basket, item1 < item2 by code point."""
    left = baskets.select(F.col("basket"), F.col("item").alias("item1"))
    right = baskets.select(F.col("basket").alias("basket2"), F.col("item").alias("item2"))
    joined = left.join(right, (F.col("basket") == F.col("basket2")) & (F.col("item1") < F.col("item2")))
    return joined.groupBy("item1", "item2").agg(F.count("*").cast("bigint").alias("together"))


def frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, top: int = 5, seed_items: int = 64
) -> DataFrame:
    """Every pair whose count reaches the lower bound; the ``top`` best pairs are among them.

    ``df`` should be stored, as it is read several times, and hold each item of
    a basket once. The per-item supports (one row per item) are computed once.
    """
    baskets = df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
    support = baskets.groupBy("item").agg(F.count("*").alias("support")).checkpoint(eager=True)
    seeds = support.orderBy(F.col("support").desc(), "item").limit(seed_items).select("item")
    seed_pairs = pair_counts(baskets.join(F.broadcast(seeds), "item"))
    best = (
        seed_pairs.orderBy(F.col("together").desc())
        .limit(top)
        .agg(F.min("together").alias("kth"), F.count("*").alias("n"))
        .first()
    )
    bound = int(best["kth"]) if best["n"] == top else 1
    frequent = support.where(F.col("support") >= bound).select("item")
    return pair_counts(baskets.join(frequent, "item")).where(F.col("together") >= bound)


def top_pairs(
    df: DataFrame, basket_col: str, item_col: str, top: int = 5, seed_items: int = 64
) -> DataFrame:
    """The ``top`` pairs with the most shared baskets, ties broken by the item ids; rows of ``df`` may repeat."""
    counted = frequent_pairs(df.select(basket_col, item_col).distinct(), basket_col, item_col, top, seed_items)
    return counted.orderBy(F.col("together").desc(), "item1", "item2").limit(top)
