"""A small hand-worked set of extracts covering the cleaning and matching rules.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import FEED_SCHEMA

PRODUCTS = [
    # line_no, product_id, product_category, price, supplier_id, supplier_name, store_id, store_name
    (1, "P1", "Toys", "$10.00", "7", "Acme", "1", "North"),
    (2, "P2", "", "2.50", "8", "Bolt", "2", "South"),
    (3, "P1", "Books", "99.00", "8", "Bolt", "2", "South"),
    (4, "P3", "Food", "1,200.00", "7.9", "Acme", "x", "Ghost"),
    (5, "P4", "Toys", "5.00", "9", "Core", "3", "East"),
]
PRODUCT_COLUMNS = "line_no long, product_id string, product_category string, price string, supplier_id string, supplier_name string, store_id string, store_name string"

CUSTOMERS = [
    # line_no, customer_id, gender, age, occupation, city_category, stay, marital_status
    (1, "C1", "F", "26-35", "4", "A", "2", "1"),
    (2, "C2", "M", "NA", "10", "B", "4+", "yes"),
    (3, "C1", "M", "55+", "1", "C", "0", "0"),
]
CUSTOMER_COLUMNS = "line_no long, customer_id string, gender string, age string, occupation string, city_category string, stay_in_current_city_years string, marital_status string"

T0 = dt.datetime(2017, 1, 8, 9, 0, 0)

FEED = [
    # feed_file, line_no, received_at, order_id, customer_id, product_id, quantity, sale_date
    ("f1.csv", 1, T0, "1", "C1", "P1", "2", "2017-01-07"),
    ("f1.csv", 2, T0, "1", "C1", "P2", "4", "2017-01-07"),
    ("f1.csv", 3, T0, "1", "C1", "P1", "9", "2017-01-07"),
    ("f2.csv", 1, T0 + dt.timedelta(hours=1), "2", "C2", "P1", "1", "3/4/2017"),
    ("f2.csv", 2, T0 + dt.timedelta(hours=1), "2", "C2", "P2", "2", "3/4/2017"),
    ("f2.csv", 3, T0 + dt.timedelta(hours=1), "3", "C9", "P3", "5", "junk"),
    ("f3.csv", 1, T0 + dt.timedelta(hours=2), "4", "C1", "PX", "1", "2017-05-01"),
    ("f3.csv", 2, T0 + dt.timedelta(hours=2), "5", "C2", "P1", "-1", "2018-01-01"),
    # A re-delivered copy of f1.csv's first line and a line with an unreadable quantity.
    ("f1.csv", 1, T0, "1", "C1", "P1", "2", "2017-01-07"),
    ("f3.csv", 3, T0 + dt.timedelta(hours=2), "6", "C1", "P4", "x", "2017-06-01"),
]


def products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRODUCTS, PRODUCT_COLUMNS)


def customers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_COLUMNS)


def feed(spark: SparkSession, rows=FEED) -> DataFrame:
    return spark.createDataFrame(rows, FEED_SCHEMA)
