"""Jobs that change or question a loaded warehouse, on the hand-worked extracts. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import fixtures
import pyarrow.parquet as pq
import pytest

from tillstar.operators.masters import clean_product_master
from tillstar.plans import  load, monitor, quality
from tillstar.sources import extracts
from tillstar.sources.warehouse import STORAGE_SCHEMAS, Warehouse

HOUR = dt.timedelta(hours=1)
# The later extract names PX, which the first one lacks, and has a new price for P1.
LATER_PRODUCTS = [(1, "PX", "Toys", "4.00", "11", "Dart", "4", "West"), (2, "P1", "Toys", "$20.00", "7", "Acme", "1", "North")]


def products(spark, rows=fixtures.PRODUCTS):
    return extracts.product_extract(spark.createDataFrame(rows, fixtures.PRODUCT_COLUMNS))


def load_lines(wh, rows, batch_id, product_rows=fixtures.PRODUCTS):
    lines = extracts.scan_transactions(fixtures.feed(wh.spark, rows))
    return load.load_batch(
        wh, lines, products(wh.spark, product_rows), extracts.customer_extract(fixtures.customers(wh.spark)), batch_id
    )


def contents(wh):
    """All rows of all stored tables, apart from the working copy of the lines."""
    return {t: sorted(map(repr, wh.read(t).collect())) for t in STORAGE_SCHEMAS if t != "_staging"}


@pytest.fixture
def wh(spark, tmp_root):
    warehouse = Warehouse(spark, f"{tmp_root}/wh")
    load_lines(warehouse, fixtures.FEED, "batch")
    return warehouse


def test_any_batch_can_run_again(spark, tmp_root):
    """A pair that run 1 rejects becomes a fact in run 2; run 1 must still reject it afterwards."""
    warehouse = Warehouse(spark, tmp_root)
    first = [("a.csv", 1, fixtures.T0, "1", "C1", "P1", "x", "2017-01-07"), ("a.csv", 2, fixtures.T0, "2", "C1", "P1", "1", "2017-01-07")]
    second = [("b.csv", 1, fixtures.T0 + HOUR, "1", "C1", "P1", "3", "2017-01-08"), ("b.csv", 2, fixtures.T0 + HOUR, "2", "C1", "P1", "9", "2017-01-07")]
    load_lines(warehouse, first, "run1")
    load_lines(warehouse, second, "run2")
    before = contents(warehouse)
    assert warehouse.read("fact_sales").count() == 2
    load_lines(warehouse, first, "run1")
    load_lines(warehouse, second, "run2")
    assert contents(warehouse) == before


def test_waiting_lines_become_facts_once(spark, wh):
    before = {r["sales_id"]: r for r in wh.read("fact_sales").collect()}
    assert [r["product_id"] for r in wh.read("unmatched").collect()] == ["PX"]
    later, buyers = products(spark, LATER_PRODUCTS), extracts.customer_extract(fixtures.customers(spark))
    unknown = load.replay_unmatched(wh, products(spark), buyers)
    assert (unknown["matched_lines"], wh.read("unmatched").count()) == (0, 1)
    load.replay_unmatched(wh, later, buyers)
    assert wh.read("unmatched").count() == 0
    facts = {r["sales_id"]: r for r in wh.read("fact_sales").collect()}
    assert len(facts) == len(before) + 1 and before.items() <= facts.items()
    replayed = [tuple(r) for r in quality.waiting_lines(wh, "batch").collect()]
    assert replayed == [("4", "PX", "C1", 1, True, dt.date(2017, 5, 1), Decimal("4.00"))]
    load.replay_unmatched(wh, later, buyers)
    assert wh.read("fact_sales").count() == len(facts)


def erased_ids_on_disk(wh, ids):
    """Stored Parquet files of the warehouse, working copies included, that hold one of ``ids``."""
    found = []
    for path in Path(wh.root).rglob("*.parquet"):
        for column in pq.read_table(path, partitioning=None).to_pydict().values():
            if ids & {x for x in column if isinstance(x, str)}:
                found.append(str(path))
    return found


def test_lines_that_are_too_large_do_not_stop_the_audit(spark, tmp_root):
    from tillstar.operators.feed import clean_type_transactions, dedup_transactions
    from tillstar.operators.joins import enrich_with_products

    rows = [*fixtures.FEED, ("h.csv", 1, fixtures.T0, "90", "C1", "P1", "2000000000", "2017-01-07")]
    warehouse = Warehouse(spark, tmp_root)
    load_lines(warehouse, rows, "batch")
    lines = extracts.scan_transactions(fixtures.feed(spark, rows))
    enriched = enrich_with_products(clean_type_transactions(dedup_transactions(lines)), clean_product_master(products(spark)))
    assert {r["status"] for r in quality.audit_reconciliation(enriched, warehouse).collect()} == {"PASS"}


def test_recent_sales_are_the_last_to_arrive(wh):
    ids = sorted((r["sales_id"] for r in wh.read("fact_sales").collect()), reverse=True)
    assert [r["sales_id"] for r in monitor.recent_sales(wh, 4).collect()] == ids[:4]


def test_price_column_is_found_by_exact_name(spark, tmp_root):
    path = f"{tmp_root}/products.csv"
    with open(path, "w") as out:
        out.write('Price,product_id,product_category,supplier_id,supplier_name,store_id,store_name,price\n9,P1,"a,b",1,s,2,t,5\n')
    assert [(r["product_id"], r["price_text"]) for r in extracts.read_products(spark, path).collect()] == [("P1", "5")]
