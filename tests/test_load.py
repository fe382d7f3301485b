import datetime as dt
import os
from decimal import Decimal

import fixtures
from pyspark.sql import functions as F

from tillstar.config import apply_recommended_conf
from tillstar.operators.feed import dedup_transactions
from tillstar.operators.keys import dense_index
from tillstar.plans import load, monitor, quality, reports
from tillstar.sources.extracts import customer_extract, product_extract, scan_transactions
from tillstar.sources.warehouse import Warehouse


def _load(spark, root, feed_rows=fixtures.FEED, batch_id="batch"):
    wh = Warehouse(spark, root)
    counts = load.load_batch(
        wh,
        scan_transactions(fixtures.feed(spark, feed_rows)),
        product_extract(fixtures.products(spark)),
        customer_extract(fixtures.customers(spark)),
        batch_id,
    )
    return wh, counts


def _facts(wh):
    return {
        (r["order_id"], r["product_id"]): r
        for r in reports.star_join(wh).collect()
    }


def test_dedup_keeps_first_line_in_arrival_order(spark):
    rows = [
        ("b.csv", 1, dt.datetime(2024, 1, 2), "1", "C", "P1", "5", "2024-01-01"),
        ("a.csv", 7, dt.datetime(2024, 1, 2), "1", "C", "P1", "3", "2024-01-01"),
        ("a.csv", 7, dt.datetime(2024, 1, 2), "1", "C", "P1", "3", "2024-01-01"),
        ("z.csv", 1, dt.datetime(2024, 1, 1), "2", "C", "P1", "x", "2024-01-01"),
        ("z.csv", 2, dt.datetime(2024, 1, 3), "2", "C", "P1", "4", "2024-01-01"),
        ("z.csv", 3, dt.datetime(2024, 1, 3), "2", "C", "p1", "4", "2024-01-01"),
        ("z.csv", 4, dt.datetime(2024, 1, 3), "2", "C", "P1 ", "4", "2024-01-01"),
    ]
    out = {(r["order_id"], r["product_id"]): r for r in dedup_transactions(scan_transactions(fixtures.feed(spark, rows))).collect()}
    assert len(out) == 4
    assert (out[("1", "P1")]["feed_file"], out[("1", "P1")]["quantity"]) == ("a.csv", "3")
    # The first line wins even when its quantity is unreadable.
    assert out[("2", "P1")]["quantity"] == "x"


def test_a_batch_without_new_members_leaves_dimension_files_alone(spark, tmp_root):
    wh, _ = _load(spark, tmp_root, batch_id="first")
    dimensions = ["dim_customer", "dim_supplier", "dim_store", "dim_date", "dim_product"]
    before = {name: sorted(wh.read(name).inputFiles()) for name in dimensions}
    # The same sales under other order ids.
    again = [(f"again-{r[0]}", *r[1:3], f"again-{r[3]}", *r[4:]) for r in fixtures.FEED]
    _, counts = _load(spark, tmp_root, again, "second")
    assert counts["matched_lines"] > 0
    assert {name: sorted(wh.read(name).inputFiles()) for name in dimensions} == before


def test_dates_of_lines_that_a_stream_brings_are_read_in_place(spark, tmp_root):
    """A micro-batch builds no lookup of dates, which would be checkpointed, and stores the same facts."""
    whole, expected = _load(spark, os.path.join(tmp_root, "whole"))
    lines = dedup_transactions(scan_transactions(fixtures.feed(spark))).cache()
    folder = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    before = len(files.listStatus(folder))
    wh = Warehouse(spark, os.path.join(tmp_root, "streamed"))
    masters = product_extract(fixtures.products(spark)), customer_extract(fixtures.customers(spark))
    counts = load.load_batch(wh, lines, *masters, drop_loaded=False, deduped=lines)
    assert len(files.listStatus(folder)) == before
    assert _facts(wh) == _facts(whole)
    assert counts == expected | {"lines_read": lines.count()}


def test_lines_meet_their_products_without_file_names(spark, tmp_root, monkeypatch):
    """With many products that join moves all lines, so they carry the number of their fact instead."""
    plans = []
    replace = Warehouse.replace_batch

    def remember(wh, table, batch_id, df):
        if table == "fact_sales":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
        replace(wh, table, batch_id, df)

    monkeypatch.setattr(Warehouse, "replace_batch", remember)
    _load(spark, tmp_root)
    (plan,) = plans
    join = next(i for i, step in enumerate(plan) if "Join Inner, (product_id" in step)
    assert "sales_id" in plan[join + 1] and "feed_file" not in plan[join + 1]


def test_one_task_reads_a_bounded_part_of_a_large_file(spark, tmp_root):
    path = f"{tmp_root}/large"
    # Made-up text that hardly compresses: about 40 MB in one file.
    rows = spark.range(0, 600_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.write.option("parquet.block.size", 4 << 20).parquet(path)
    session = spark.newSession()
    # As if the file were one of many, more than there are cores.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    apply_recommended_conf(session)
    read = session.read.parquet(path).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert read[1] == 600_000
    assert read[0] <= 300_000

    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    apply_recommended_conf(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def test_worked_example_batch_load(spark, tmp_root):
    wh, counts = _load(spark, tmp_root)
    assert counts["lines_read"] == 10
    assert counts["unique_lines"] == 8
    assert counts["rejected_lines"] == 1
    assert counts["unmatched_lines"] == 1
    assert counts["matched_lines"] == 6
    facts = _facts(wh)
    assert len(facts) == 6
    assert sum(r["quantity"] for r in facts.values()) == 13
    assert sum(r["revenue"] for r in facts.values()) == Decimal("35.00")
    first = facts[("1", "P1")]
    assert (first["quantity"], first["revenue"], first["product_category"]) == (2, Decimal("20.00"), "Toys")
    assert facts[("1", "P2")]["product_category"] == "Unknown"
    march = facts[("2", "P1")]
    assert (march["full_date"], march["age"], march["marital_status"]) == (dt.date(2017, 3, 4), "Unknown", 0)
    fallback = facts[("3", "P3")]
    assert fallback["full_date"] == dt.date(2017, 1, 1)
    assert (fallback["revenue"], fallback["store_id"], fallback["supplier_id"]) == (Decimal("0.00"), 0, 7)
    assert fallback["gender"] is None and fallback["marital_status"] == 0
    assert facts[("5", "P1")]["revenue"] == Decimal("-10.00")
    sizes = {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}
    assert sizes == {
        "dim_customer": 3,
        "dim_supplier": 2,
        "dim_store": 3,
        "dim_date": 4,
        "dim_product": 3,
        "fact_sales": 6,
    }
    weeks = {r["full_date"]: r["week"] for r in wh.table("dim_date").collect()}
    assert weeks[dt.date(2017, 1, 7)] == 1 and weeks[dt.date(2017, 3, 4)] == 9 and weeks[dt.date(2018, 1, 1)] == 0
    rejects = wh.read("rejects").collect()
    assert [(r["order_id"], r["reason"]) for r in rejects] == [("6", "invalid_quantity")]
    pairs = reports.q16_product_affinity(wh).collect()
    assert [tuple(r) for r in pairs] == [("P1", "P2", 2)]


def test_amounts_that_do_not_fit_are_set_aside(spark, tmp_root):
    """Made-up lines: a quantity whose revenue is too large, and a product priced at a hundred million."""
    at = fixtures.T0
    rows = [
        ("f1.csv", 1, at, "1", "C1", "P1", "2", "2017-01-07"),
        ("f1.csv", 2, at, "2", "C1", "P1", "2000000000", "2017-01-07"),
        ("f1.csv", 3, at, "3", "C1", "P9", "1", "2017-01-07"),
    ]
    dear = (6, "P9", "Toys", "100000000", "9", "Core", "3", "East")
    products = spark.createDataFrame([*fixtures.PRODUCTS, dear], fixtures.PRODUCT_COLUMNS)
    wh = Warehouse(spark, f"{tmp_root}/wh")
    load.load_batch(
        wh,
        scan_transactions(fixtures.feed(spark, rows)),
        product_extract(products),
        customer_extract(fixtures.customers(spark)),
    )
    assert [r["order_id"] for r in wh.read("fact_sales").collect()] == ["1"]
    rejects = sorted((r["order_id"], r["reason"]) for r in wh.read("rejects").collect())
    assert rejects == [("2", "amount_too_large"), ("3", "amount_too_large")]


def test_sales_ids_follow_arrival_order(spark, tmp_root):
    wh, _ = _load(spark, tmp_root)
    rows = (
        wh.read("fact_sales")
        .join(wh.read("dim_product").select("product_key", "product_id"), "product_key")
        .orderBy("sales_id")
        .select("order_id", "product_id")
        .collect()
    )
    assert [tuple(r) for r in rows] == [("1", "P1"), ("1", "P2"), ("2", "P1"), ("2", "P2"), ("3", "P3"), ("5", "P1")]


def test_rerun_changes_nothing(spark, tmp_root):
    wh, _ = _load(spark, tmp_root)
    before = {t: sorted(map(tuple, wh.table(t).collect())) for t in ["dim_customer", "dim_product", "fact_sales"]}
    _load(spark, tmp_root)
    after = {t: sorted(map(tuple, wh.table(t).collect())) for t in ["dim_customer", "dim_product", "fact_sales"]}
    assert before == after


def test_second_load_keeps_keys_and_uses_new_price(spark, tmp_root):
    first, later = fixtures.FEED[:5], fixtures.FEED[5:8]
    wh, _ = _load(spark, tmp_root, first, "run1")
    keys_before = {r["product_id"]: (r["product_key"], r["price"]) for r in wh.table("dim_product").collect()}
    repeat = ("f4.csv", 1, fixtures.T0 + dt.timedelta(hours=3), "1", "C1", "P1", "7", "2017-01-09")
    new_price = [(0, "P1", "Toys", "$20.00", "7", "Acme", "1", "North"), *fixtures.PRODUCTS]
    counts = load.load_batch(
        wh,
        scan_transactions(fixtures.feed(spark, [*later, repeat])),
        product_extract(spark.createDataFrame(new_price, fixtures.PRODUCT_COLUMNS)),
        customer_extract(fixtures.customers(spark)),
        "run2",
    )
    assert counts["already_loaded_lines"] == 1
    keys_after = {r["product_id"]: (r["product_key"], r["price"]) for r in wh.table("dim_product").collect()}
    for product, value in keys_before.items():
        assert keys_after[product] == value
    facts = _facts(wh)
    assert facts[("1", "P1")]["revenue"] == Decimal("20.00")
    assert facts[("5", "P1")]["revenue"] == Decimal("-20.00")
    assert len({r["product_key"] for r in wh.table("dim_product").collect()}) == len(keys_after)


def test_dense_index_both_paths(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    small = dense_index(df, ["k"], "n", 10).orderBy("k").collect()
    assert [r["n"] for r in small] == list(range(10, 5010))
    spark.conf.set("spark.tillstar.singleTaskKeyRows", "100")
    try:
        large = dense_index(df, ["k"], "n", 1).orderBy("k").collect()
    finally:
        spark.conf.unset("spark.tillstar.singleTaskKeyRows")
    assert [r["n"] for r in large] == list(range(1, 5001))


def test_audit_and_constraints_on_a_good_and_a_damaged_warehouse(spark, tmp_root):
    wh, _ = _load(spark, tmp_root)
    from tillstar.operators.feed import clean_type_transactions
    from tillstar.operators.joins import enrich_with_products
    from tillstar.operators.masters import clean_product_master

    enriched = enrich_with_products(
        clean_type_transactions(dedup_transactions(scan_transactions(fixtures.feed(spark)))),
        clean_product_master(product_extract(fixtures.products(spark))),
    )
    audit = {r["metric"]: r["status"] for r in quality.audit_reconciliation(enriched, wh).collect()}
    assert audit == {"rows": "PASS", "revenue": "PASS", "quantity": "PASS", "overall": "PASS"}
    violations = {(r["table_name"], r["rule"]): r["violations"] for r in quality.check_constraints(wh).collect()}
    assert len(violations) == 57
    assert sum(violations.values()) == 0
    # Damage: double one fact.
    wh.replace_batch("fact_sales", "damage", wh.read("fact_sales").limit(1))
    audit = {r["metric"]: r["status"] for r in quality.audit_reconciliation(enriched, wh).collect()}
    assert audit["rows"] == "FAIL" and audit["overall"] == "FAIL"
    violations = {(r["table_name"], r["rule"]): r["violations"] for r in quality.check_constraints(wh).collect()}
    assert violations[("fact_sales", "pk:sales_id")] == 1


def test_empty_warehouse_kpis(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.create_star_schema()
    assert tuple(monitor.kpi_totals(wh).first()) == (0, Decimal("0.00"), 0)
    assert tuple(monitor.kpi_totals_approx(wh).first()) == (0, Decimal("0.00"), 0)


def test_dimension_key_map(spark, tmp_root):
    wh, _ = _load(spark, tmp_root)
    keys = {(r["dimension"], r["natural_key"]): r["surrogate_key"] for r in wh.dimension_keys().collect()}
    assert keys[("date", "2017-03-04")] == 20170304
    assert {k[1] for k in keys if k[0] == "store"} == {"0", "1", "2"}
    assert {k[1] for k in keys if k[0] == "supplier"} == {"7", "8"}
    assert {k[1] for k in keys if k[0] == "customer"} == {"C1", "C2", "C9"}
    assert {k[1] for k in keys if k[0] == "product"} == {"P1", "P2", "P3"}
    for dimension in ("customer", "product", "store", "supplier"):
        values = [v for k, v in keys.items() if k[0] == dimension]
        assert len(values) == len(set(values)) and all(v is not None for v in values)


def test_reset_empties_all_tables(spark, tmp_root):
    wh, _ = _load(spark, tmp_root)
    wh.create_star_schema(reset=True)
    assert all(r["row_count"] == 0 for r in wh.row_counts().collect())
