"""CSV extracts are read by column name, whatever the column order or extra columns."""

import os

import fixtures

from tillstar.operators.masters import clean_customer_master, clean_product_master
from tillstar.sources.extracts import product_extract, read_customers, read_products
from tillstar.sources.warehouse import Warehouse


def _write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(header) + "\n")
        for row in rows:
            out.write(",".join('"' + str(v).replace('"', '""') + '"' for v in row) + "\n")


def test_csv_extracts_bind_by_name(spark, tmp_root):
    products_csv = os.path.join(tmp_root, "products.csv")
    # Columns reordered, the price spelled 'Price$', and an extra column.
    header = ["store_name", "Price$", "product_id", "extra", "supplier_name", "line_no", "product_category", "store_id", "supplier_id"]
    rows = [(r[7], r[3], r[1], "x", r[5], r[0], r[2], r[6], r[4]) for r in fixtures.PRODUCTS]
    _write_csv(products_csv, header, rows)
    from_csv = sorted(map(tuple, clean_product_master(read_products(spark, products_csv)).collect()))
    from_rows = sorted(map(tuple, clean_product_master(product_extract(fixtures.products(spark))).collect()))
    assert from_csv == from_rows

    customers_csv = os.path.join(tmp_root, "customers.csv")
    header = ["marital_status", "customer_id", "line_no", "gender", "age", "occupation", "city_category", "stay_in_current_city_years"]
    rows = [(r[7], r[1], r[0], r[2], r[3], r[4], r[5], r[6]) for r in fixtures.CUSTOMERS]
    _write_csv(customers_csv, header, rows)
    got = {r["customer_id"]: r for r in clean_customer_master(read_customers(spark, customers_csv)).collect()}
    assert got["C1"]["gender"] == "F" and got["C2"]["age"] == "Unknown" and got["C2"]["marital_status"] == 0


def test_missing_tables_read_as_empty_and_key_scan(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    assert wh.dimension_keys().count() == 0
    wh.create_star_schema()
    assert {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()} == {
        "dim_customer": 0,
        "dim_supplier": 0,
        "dim_store": 0,
        "dim_date": 0,
        "dim_product": 0,
        "fact_sales": 0,
    }
