"""Headline figures of the warehouse, exact or estimated, and the latest sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import MONEY_SUM
from tillstar.sources.warehouse import Warehouse

# Below this estimated number of distinct customers the approximate KPI
# recounts exactly, so small warehouses always get exact figures.
EXACT_BELOW = 2_000


def kpi_totals_of(facts: DataFrame) -> DataFrame:
    """Fact lines, total revenue and distinct customers of a fact DataFrame; zeros when empty."""
    return facts.agg(
        F.count("*").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("customer_key").cast("bigint").alias("unique_customers"),
    )


def kpi_totals(wh: Warehouse) -> DataFrame:
    return kpi_totals_of(wh.read("fact_sales"))


def kpi_totals_approx(wh: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """As :func:`kpi_totals` with a HyperLogLog++ distinct-customer estimate.

    The estimate avoids shuffling every distinct customer key of a very large
    fact table; when it is small the count is redone exactly.
    """
    facts = wh.read("fact_sales")
    approx = facts.agg(
        F.count("*").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.approx_count_distinct("customer_key", relative_error).cast("bigint").alias("unique_customers"),
    )
    row = approx.first()
    if row["unique_customers"] < EXACT_BELOW:
        return kpi_totals_of(facts)
    return wh.spark.createDataFrame([row], approx.schema)


def recent_sales(wh: Warehouse, n: int = 100) -> DataFrame:
    """The ``n`` facts with the highest sales_id (the latest in arrival order), newest first."""
    return wh.read("fact_sales").select("sales_id", "revenue").orderBy(F.col("sales_id").desc()).limit(n)
