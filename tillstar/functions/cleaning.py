"""Cleaning rules for the text extracts, as Column expressions.

Every rule is a built-in Spark expression (no Python UDF), so it runs inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import PRICE

# Cell values a master extract treats as missing (the default missing-value
# tokens of common CSV readers). Matching is exact: case and blanks count.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

UNKNOWN = "Unknown"

# The price column of a product extract may carry any of these names; the
# first one present wins.
PRICE_COLUMN_NAMES = ["price", "Price", "price$", "Price$"]

# A plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer quantity: optional sign and ASCII digits (after trimming).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS_ONLY = r"^[0-9]+\z"


def fill_missing(c: Column) -> Column:
    """Null or an exact missing token becomes 'Unknown'; other text is kept as is."""
    return F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit(UNKNOWN)).otherwise(c)


def is_missing(c: Column) -> Column:
    return c.isNull() | c.isin(MISSING_TOKENS)


def price_is_readable(c: Column) -> Column:
    """True when the text, with every '$' removed, is a decimal number."""
    return F.coalesce(F.regexp_replace(c, r"\$", "").rlike(DECIMAL_TEXT), F.lit(False))


def parse_price(c: Column) -> Column:
    """Price text to decimal(18,6): '$' removed; anything else that is not a number gives 0."""
    stripped = F.regexp_replace(c, r"\$", "")
    value = F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast(PRICE))
    return F.coalesce(value, F.lit(0).cast(PRICE))


def parse_int_id(c: Column) -> Column:
    """Supplier or store id text to int: a decimal number truncated toward zero, else 0."""
    value = F.when(c.rlike(DECIMAL_TEXT), F.substring_index(c, ".", 1).try_cast("int"))
    return F.coalesce(value, F.lit(0))


def quantity_value(c: Column) -> Column:
    """Integer quantity after trimming blanks, or null when the text is not a 32-bit integer."""
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def parse_marital_status(c: Column) -> Column:
    """ASCII digits only give that integer; anything else ('yes', ' 1', '1.0') gives 0."""
    return F.coalesce(F.when(c.rlike(DIGITS_ONLY), c.try_cast("int")), F.lit(0))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Decimal rounding half away from zero (2.675 gives 2.68)."""
    return F.round(c, scale)
