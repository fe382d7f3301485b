"""Column lists and schemas of the inputs and of the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sales feed: three arrival columns, then the five business fields as text.
FEED_ARRIVAL = ["received_at", "feed_file", "line_no"]
FEED_TEXT = ["order_id", "customer_id", "product_id", "quantity", "sale_date"]
FEED_COLUMNS = ["feed_file", "line_no", "received_at", *FEED_TEXT]

FEED_SCHEMA = StructType(
    [
        StructField("feed_file", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("received_at", TimestampType(), False),
        *[StructField(c, StringType(), True) for c in FEED_TEXT],
    ]
)

PRODUCT_TEXT = ["product_id", "product_category", "supplier_id", "supplier_name", "store_id", "store_name"]
CUSTOMER_TEXT = [
    "customer_id",
    "gender",
    "age",
    "occupation",
    "city_category",
    "stay_in_current_city_years",
    "marital_status",
]

PRICE = DecimalType(18, 6)
DIM_PRICE = DecimalType(10, 2)
REVENUE = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

DIM_CUSTOMER = StructType(
    [
        StructField("customer_key", LongType(), False),
        StructField("customer_id", StringType(), False),
        StructField("gender", StringType(), True),
        StructField("age", StringType(), True),
        StructField("occupation", StringType(), True),
        StructField("city_category", StringType(), True),
        StructField("stay_in_current_city_years", StringType(), True),
        StructField("marital_status", IntegerType(), True),
    ]
)

DIM_SUPPLIER = StructType(
    [
        StructField("supplier_key", LongType(), False),
        StructField("supplier_id", IntegerType(), False),
        StructField("supplier_name", StringType(), True),
    ]
)

DIM_STORE = StructType(
    [
        StructField("store_key", LongType(), False),
        StructField("store_id", IntegerType(), False),
        StructField("store_name", StringType(), True),
        StructField("city_category", StringType(), True),
    ]
)

DIM_DATE = StructType(
    [
        StructField("date_key", IntegerType(), False),
        StructField("full_date", DateType(), False),
        StructField("day", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("month_name", StringType(), False),
        StructField("quarter", IntegerType(), False),
        StructField("year", IntegerType(), False),
        StructField("week", IntegerType(), False),
        StructField("weekday", StringType(), False),
        StructField("season", StringType(), False),
    ]
)

DIM_PRODUCT = StructType(
    [
        StructField("product_key", LongType(), False),
        StructField("product_id", StringType(), False),
        StructField("product_category", StringType(), True),
        StructField("price", DIM_PRICE, False),
        StructField("supplier_key", LongType(), False),
        StructField("store_key", LongType(), False),
    ]
)

FACT_SALES = StructType(
    [
        StructField("sales_id", LongType(), False),
        StructField("customer_key", LongType(), False),
        StructField("product_key", LongType(), False),
        StructField("supplier_key", LongType(), False),
        StructField("store_key", LongType(), False),
        StructField("date_key", IntegerType(), False),
        StructField("order_id", StringType(), False),
        StructField("quantity", IntegerType(), False),
        StructField("revenue", REVENUE, False),
    ]
)

# Every stored table, in the order a load writes them (dimensions before facts).
STAR_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_supplier": DIM_SUPPLIER,
    "dim_store": DIM_STORE,
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}

# Natural and surrogate key of each dimension.
DIMENSION_KEYS = {
    "customer": ("dim_customer", "customer_id", "customer_key"),
    "product": ("dim_product", "product_id", "product_key"),
    "date": ("dim_date", "full_date", "date_key"),
    "store": ("dim_store", "store_id", "store_key"),
    "supplier": ("dim_supplier", "supplier_id", "supplier_key"),
}

PARSED_DATE = StructType(
    [
        StructField("sale_date", StringType(), False),
        StructField("full_date", DateType(), False),
        StructField("fallback", BooleanType(), False),
    ]
)
