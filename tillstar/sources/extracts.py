"""Readers for the raw inputs: the sales feed and the two master extracts.

Inputs are read by column name, never by position, so extra columns and column
order in the source do not matter. Business columns stay text; cleaning is the
job of :mod:`tillstar.operators.masters` and :mod:`tillstar.operators.feed`.
Parquet and CSV (with a header) are both accepted.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cleaning import PRICE_COLUMN_NAMES
from tillstar.schemas import CUSTOMER_TEXT, FEED_TEXT, PRODUCT_TEXT


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-file-per-table extracts."""
    return os.path.join(source_dir, f"{name}.parquet")


def _exact_names(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """``df``, read from CSV, under the names of its header.

    Of names that differ only in case, which Spark cannot tell apart, the one
    in lower case stays, else the first.
    """
    header = next(csv.reader([spark.read.text(path).first()[0]]))
    chosen = {name.lower(): i for i, name in reversed(list(enumerate(header)))}
    chosen |= {name: i for i, name in reversed(list(enumerate(header))) if name == name.lower()}
    numbered = df.toDF(*map(str, range(len(header))))
    return numbered.select(*[F.col(str(i)).alias(header[i]) for i in sorted(chosen.values())])


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract as given: Parquet as stored, CSV with a header and every column as text."""
    if path.endswith(".csv") or path.endswith(".csv/"):
        reader = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8")
        df = _exact_names(spark, path, reader.csv(path))
        if "line_no" not in df.columns:
            # Extract position follows the file's split order.
            df = df.withColumn("line_no", F.monotonically_increasing_id() + 1)
        return df
    return spark.read.parquet(path)


def price_column(df: DataFrame) -> str:
    """The first present of the accepted price column names (exact, case-sensitive)."""
    for name in PRICE_COLUMN_NAMES:
        if name in df.columns:
            return name
    raise ValueError(
        "product extract has no price column; expected one of " + ", ".join(repr(n) for n in PRICE_COLUMN_NAMES)
    )


def scan_transactions(feed: DataFrame) -> DataFrame:
    """Sales feed by column name; a null in the five text fields becomes the empty string."""
    return feed.select(
        F.col("feed_file").cast("string").alias("feed_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in FEED_TEXT],
    )


def product_extract(df: DataFrame) -> DataFrame:
    """Product extract by name, with its price column renamed to ``price_text``."""
    price = price_column(df)
    return df.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *[F.col(c).cast("string").alias(c) for c in PRODUCT_TEXT],
        F.col(f"`{price}`").cast("string").alias("price_text"),
    )


def customer_extract(df: DataFrame) -> DataFrame:
    """Customer extract by name."""
    return df.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *[F.col(c).cast("string").alias(c) for c in CUSTOMER_TEXT],
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return scan_transactions(read_text_table(spark, path))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return product_extract(read_text_table(spark, path))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    return customer_extract(read_text_table(spark, path))


def price_texts(extracts: dict[str, DataFrame]) -> DataFrame:
    """One row per extract row: source name, line_no and the raw text of its price column."""
    parts = []
    for source, df in extracts.items():
        price = price_column(df)
        parts.append(
            df.select(
                F.lit(source).alias("source"),
                F.col("line_no").cast("bigint").alias("line_no"),
                F.col(f"`{price}`").cast("string").alias("price_text"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
