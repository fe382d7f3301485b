"""Cleaning of the product and customer master extracts.

Rules: a missing cell (null or an exact missing token) becomes 'Unknown',
keys included; then the row with the smallest ``line_no`` wins per id. Prices
lose every '$' and read as decimals (else 0); supplier and store ids read as
decimal numbers truncated toward zero (else 0); marital status reads as an
integer only when it is all digits (else 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleaning import (
    fill_missing,
    parse_int_id,
    parse_marital_status,
    parse_price,
    price_is_readable,
)
from tillstar.operators.first_wins import first_per_key
from tillstar.schemas import CUSTOMER_TEXT, PRODUCT_TEXT


def _filled(df: DataFrame, text_columns: list[str], extra: list[str]) -> DataFrame:
    return df.select(
        F.col("line_no"),
        *[fill_missing(F.col(c)).alias(c) for c in text_columns],
        *[fill_missing(F.col(c)).alias(c) for c in extra],
    )


def filled_products(products: DataFrame) -> DataFrame:
    """Product extract (from :func:`product_extract`) with missing cells filled."""
    return _filled(products, PRODUCT_TEXT, ["price_text"])


def filled_customers(customers: DataFrame) -> DataFrame:
    return _filled(customers, CUSTOMER_TEXT, [])


def clean_product_master(products: DataFrame) -> DataFrame:
    """One row per product_id: first extract row, with typed price and ids."""
    first = first_per_key(filled_products(products), ["product_id"], ["line_no"])
    return first.select(
        "product_id",
        "product_category",
        parse_price(F.col("price_text")).alias("price"),
        parse_int_id(F.col("supplier_id")).alias("supplier_id"),
        "supplier_name",
        parse_int_id(F.col("store_id")).alias("store_id"),
        "store_name",
    )


def clean_customer_master(customers: DataFrame) -> DataFrame:
    """One row per customer_id: first extract row, marital status as an integer."""
    first = first_per_key(filled_customers(customers), ["customer_id"], ["line_no"])
    return first.select(
        "customer_id",
        "gender",
        "age",
        "occupation",
        "city_category",
        "stay_in_current_city_years",
        parse_marital_status(F.col("marital_status")).alias("marital_status"),
    )


def _conflicts(filled: DataFrame, key: str, compared: list[str], source: str) -> DataFrame:
    """Rows that repeat an id given on an earlier line, against the kept (first) row."""
    kept = first_per_key(filled, [key], ["line_no"]).select(
        F.col(key),
        F.col("line_no").alias("kept_line_no"),
        *[F.col(c).alias(f"kept_{c}") for c in compared],
    )
    same: Column = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    return (
        filled.join(kept, key)
        .where(F.col("line_no") != F.col("kept_line_no"))
        .select(
            F.lit(source).alias("source"),
            F.col(key).alias("natural_key"),
            F.col("line_no").cast("bigint").alias("line_no"),
            F.col("kept_line_no").cast("bigint").alias("kept_line_no"),
            same.alias("same_values"),
        )
    )


def master_key_conflicts(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Master rows ignored because their id already appeared on an earlier line.

    ``same_values`` tells whether the ignored row agrees with the kept one in
    every other cleaned column.
    """
    p = filled_products(products).select(
        "line_no",
        "product_id",
        "product_category",
        parse_price(F.col("price_text")).alias("price"),
        parse_int_id(F.col("supplier_id")).alias("supplier_id"),
        "supplier_name",
        parse_int_id(F.col("store_id")).alias("store_id"),
        "store_name",
    )
    c = filled_customers(customers).withColumn("marital_status", parse_marital_status(F.col("marital_status")))
    product_cols = ["product_category", "price", "supplier_id", "supplier_name", "store_id", "store_name"]
    customer_cols = [x for x in CUSTOMER_TEXT if x != "customer_id"]
    return _conflicts(p, "product_id", product_cols, "product_master").unionByName(
        _conflicts(c, "customer_id", customer_cols, "customer_master")
    )


def unreadable_prices(products: DataFrame) -> DataFrame:
    """Winning product rows whose price text is missing or not a number, so the price became 0."""
    rows = products.select(
        "line_no",
        fill_missing(F.col("product_id")).alias("product_id"),
        "price_text",
        fill_missing(F.col("price_text")).alias("filled_price"),
    )
    first = first_per_key(rows, ["product_id"], ["line_no"])
    return first.where(~price_is_readable(F.col("filled_price"))).select(
        "product_id", F.col("line_no").cast("bigint").alias("line_no"), "price_text"
    )
