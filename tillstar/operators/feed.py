"""Operators on the sales feed: first-wins dedup, quantity typing, date reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleaning import quantity_value
from tillstar.functions.dates import FALLBACK_DATE, day_text, with_parsed_date
from tillstar.operators.broadcast import broadcast_if_small
from tillstar.operators.first_wins import first_per_key
from tillstar.schemas import FEED_ARRIVAL

__all__ = [
    "PAIR",
    "audit_duplicate_count",
    "clean_parse_dates",
    "clean_type_transactions",
    "dedup_transactions",
    "first_per_key",
    "rejected_transactions",
    "with_sale_dates",
    "with_sale_dates_by_lookup",
]

PAIR = ["order_id", "product_id"]
TYPED_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "sale_date", "received_at", "feed_file", "line_no"]
INVALID_QUANTITY = "invalid_quantity"
# The price or the revenue of the line does not fit its column.
AMOUNT_TOO_LARGE = "amount_too_large"


def dedup_transactions(lines: DataFrame, count_as: str | None = None) -> DataFrame:
    """One line per (order_id, product_id): the first in arrival order.

    Ids compare exactly (case and blanks count). Identical re-delivered lines
    share their arrival position, so they count as one line. Later lines of a
    pair are dropped whatever their quantity; quantities are not added.
    """
    return first_per_key(lines, PAIR, FEED_ARRIVAL, count_as)


def _with_quantity(deduped: DataFrame) -> DataFrame:
    return deduped.withColumn("__quantity", quantity_value(F.col("quantity")))


def clean_type_transactions(deduped: DataFrame) -> DataFrame:
    """Deduplicated lines whose quantity is an integer, with the quantity typed."""
    return (
        _with_quantity(deduped)
        .where(F.col("__quantity").isNotNull())
        .select(*[F.col("__quantity").alias("quantity") if c == "quantity" else F.col(c) for c in TYPED_COLUMNS])
    )


def rejected_transactions(deduped: DataFrame) -> DataFrame:
    """Deduplicated lines whose quantity is not an integer, with reason 'invalid_quantity'."""
    return (
        _with_quantity(deduped)
        .where(F.col("__quantity").isNull())
        .drop("__quantity")
        .withColumn("reason", F.lit(INVALID_QUANTITY))
    )


def with_sale_dates(df: DataFrame, fallback=FALLBACK_DATE) -> DataFrame:
    """Add ``full_date`` (the read date or ``fallback``) and ``date_fallback``."""
    return with_parsed_date(df, "sale_date", "__parsed").select(
        *df.columns,
        F.coalesce(F.col("__parsed"), F.lit(fallback)).alias("full_date"),
        F.col("__parsed").isNull().alias("date_fallback"),
    )


def clean_parse_dates(lines: DataFrame, fallback=FALLBACK_DATE) -> DataFrame:
    """One row per distinct sale_date text: the date it reads as, and whether the fallback was taken."""
    texts = lines.select(F.coalesce(F.col("sale_date"), F.lit("")).alias("sale_date")).distinct()
    return with_sale_dates(texts, fallback).withColumnRenamed("date_fallback", "fallback")


def with_sale_dates_by_lookup(df: DataFrame, lines: DataFrame, fallback=FALLBACK_DATE) -> DataFrame:
    """As :func:`with_sale_dates`, reading each distinct day that ``lines`` name once.

    Texts are looked up without their time of day, and the lookup holds only
    those that read as a date. It is thus bounded by the calendar times the
    handful of shapes a till writes, however many lines there are, and is
    broadcast after a size check, so that the lines stay where they are. The
    lookup is checkpointed (the session's checkpoint folder must be set) so
    that later filters on the date columns are not pushed into the parsing
    expressions.
    """
    days = lines.select(day_text(F.col("sale_date")).alias("__day")).distinct()
    read = with_parsed_date(days, "__day", "__date").checkpoint(eager=True).where(F.col("__date").isNotNull())
    return (
        df.withColumn("__day", day_text(F.col("sale_date")))
        .join(broadcast_if_small(read), "__day", "left")
        .select(
            *df.columns,
            F.coalesce(F.col("__date"), F.lit(fallback)).alias("full_date"),
            F.col("__date").isNull().alias("date_fallback"),
        )
    )


def audit_duplicate_count(lines: DataFrame) -> DataFrame:
    """Total lines, distinct (order_id, product_id) pairs and the repeats between them."""
    per_pair = lines.groupBy(*PAIR).agg(F.count("*").alias("lines"))
    totals = per_pair.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.count("*").cast("bigint").alias("unique_pairs"),
    )
    return totals.withColumn("duplicates", F.col("total_lines") - F.col("unique_pairs"))
