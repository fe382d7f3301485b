"""Lookups of sales lines against the product and customer masters.

Master sides are broadcast only after their row count has been checked
against a bound (``spark.tillstar.broadcastMaxRows``, default 500,000 rows);
above it the join stays a shuffle join, where adaptive execution splits the
partitions of hot keys (the best seller sits on about a tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.broadcast import broadcast_if_small
from tillstar.operators.feed import TYPED_COLUMNS

__all__ = [
    "CUSTOMER_ATTRIBUTES",
    "PRODUCT_ATTRIBUTES",
    "broadcast_if_small",
    "enrich_with_products",
    "lookup_customers",
    "unmatched_transactions",
]

PRODUCT_ATTRIBUTES = ["product_category", "price", "supplier_id", "supplier_name", "store_id", "store_name"]
CUSTOMER_ATTRIBUTES = ["gender", "age", "occupation", "city_category", "stay_in_current_city_years"]


def enrich_with_products(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of typed lines with the cleaned product master on exact product_id."""
    return typed.join(products, "product_id", "inner").select(*TYPED_COLUMNS, *PRODUCT_ATTRIBUTES)


def unmatched_transactions(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Typed lines whose product_id has no row in the product master."""
    return typed.join(products.select("product_id"), "product_id", "left_anti").select(*TYPED_COLUMNS)


def lookup_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Left lookup of customer attributes; unknown customers keep their line with null
    attributes and marital status 0."""
    looked = lines.join(customers, "customer_id", "left")
    return looked.select(
        *[c for c in lines.columns],
        *[F.col(c) for c in CUSTOMER_ATTRIBUTES],
        F.coalesce(F.col("marital_status"), F.lit(0)).alias("marital_status"),
    )
