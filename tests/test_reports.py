import datetime as dt
from decimal import Decimal

import fixtures
from pyspark.sql import functions as F

from tillstar.operators.affinity import top_pairs
from tillstar.operators.analytics import period_growth, top_n_with_ties
from tillstar.plans import load, monitor, registry, reports
from tillstar.sources.extracts import customer_extract, product_extract, scan_transactions
from tillstar.sources.warehouse import Warehouse


def test_rank_cut_keeps_ties(spark):
    rows = [("a", f"x{i}", v) for i, v in enumerate([9, 8, 7, 6, 5, 5, 5, 1])] + [("b", "y", 3)]
    df = spark.createDataFrame(rows, "g string, item string, v int")
    kept = top_n_with_ties(df, ["g"], "v", 5).collect()
    assert sorted(r["item"] for r in kept if r["g"] == "a") == ["x0", "x1", "x2", "x3", "x4", "x5", "x6"]
    assert [r["item"] for r in kept if r["g"] == "b"] == ["y"]


def test_growth_skips_empty_periods_and_non_positive_previous(spark):
    rows = [("a", 1, Decimal("100.00")), ("a", 3, Decimal("150.00")), ("b", 1, Decimal("0.00")), ("b", 2, Decimal("5.00")),
            ("c", 1, Decimal("-4.00")), ("c", 2, Decimal("8.00")), ("c", 3, Decimal("4.00"))]
    df = spark.createDataFrame(rows, "g string, m int, v decimal(22,2)")
    out = {(r["g"], r["m"]): (r["prev"], r["pct"]) for r in period_growth(df, ["g"], ["m"], "v", "prev", "pct").collect()}
    assert out == {("a", 3): (Decimal("100.00"), 50.0), ("c", 3): (Decimal("8.00"), -50.0)}


def _brute_force_pairs(baskets):
    from collections import Counter
    from itertools import combinations

    by_basket = {}
    for b, item in baskets:
        by_basket.setdefault(b, set()).add(item)
    counts = Counter()
    for items in by_basket.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] += 1
    return counts


def test_top_pairs_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    items = [f"P{i:03d}" for i in range(40)]
    baskets = []
    for b in range(400):
        size = rng.choice([1, 2, 3, 5, 8])
        for item in rng.sample(items[:12] if b % 3 else items, size):
            baskets.append((str(b), item))
    # One huge basket holding every item, as lines with an empty order id would.
    baskets += [("", item) for item in items]
    baskets += baskets[:50]  # repeated lines count once
    df = spark.createDataFrame(baskets, "o string, p string")
    counts = _brute_force_pairs(baskets)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    # Two seed items give fewer than five pairs and so no bound; all items give the best one.
    for seed_items in (2, 4, 40):
        got = [(r["item1"], r["item2"], r["together"]) for r in top_pairs(df, "o", "p", 5, seed_items).collect()]
        assert got == [(a, b, n) for (a, b), n in expected]


def _spike_warehouse(spark, root, daily_quantities):
    rows = []
    start = dt.datetime(2024, 5, 1, 8)
    for i, qty in enumerate(daily_quantities):
        day = (dt.date(2024, 5, 1) + dt.timedelta(days=i)).isoformat()
        rows.append((f"f{i:02d}.csv", 1, start + dt.timedelta(days=i), f"o{i}", "C1", "P1", str(qty), day))
    wh = Warehouse(spark, root)
    load.load_batch(
        wh,
        scan_transactions(fixtures.feed(spark, rows)),
        product_extract(fixtures.products(spark)),
        customer_extract(fixtures.customers(spark)),
    )
    return wh


def test_spike_must_exceed_twice_the_mean(spark, tmp_root):
    wh = _spike_warehouse(spark, tmp_root + "/a", [1, 1, 4])
    assert reports.q19_revenue_spikes(wh).count() == 0
    wh = _spike_warehouse(spark, tmp_root + "/b", [1, 1, 1, 5])
    rows = reports.q19_revenue_spikes(wh).collect()
    assert [(r["date_key"], r["daily_revenue"], r["avg_daily_revenue"]) for r in rows] == [
        (20240504, Decimal("50.00"), 20.0)
    ]


def test_rollup_and_half_year_laws(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    load.load_batch(
        wh,
        scan_transactions(fixtures.feed(spark)),
        product_extract(fixtures.products(spark)),
        customer_extract(fixtures.customers(spark)),
    )
    total = monitor.kpi_totals(wh).first()["total_revenue"]
    rollup = reports.q17_revenue_rollup(wh)
    grand = rollup.where(F.col("year").isNull()).collect()
    assert len(grand) == 1 and grand[0]["total_revenue"] == total
    assert (grand[0]["store_name"], grand[0]["supplier_name"], grand[0]["product_id"]) == (
        "All Stores",
        "All Suppliers",
        "All Products",
    )
    years = rollup.where(F.col("store_name") == "All Stores").where(F.col("year").isNotNull())
    assert years.agg(F.sum("total_revenue")).first()[0] == total
    for row in reports.q18_half_year_split(wh).collect():
        assert row["h1_revenue"] + row["h2_revenue"] == row["total_yearly_revenue"]
        assert row["h1_quantity"] + row["h2_quantity"] == row["total_yearly_quantity"]
    view = registry.run_report(wh, "q20_store_quarterly_view")
    assert view.agg(F.sum("total_sales")).first()[0] == total


def test_six_months_before_clamps_to_month_end():
    assert reports.six_months_before(dt.date(2025, 8, 31)) == dt.date(2025, 2, 28)
    assert reports.six_months_before(dt.date(2025, 12, 31)) == dt.date(2025, 6, 30)
    assert reports.six_months_before(dt.date(2024, 3, 15)) == dt.date(2023, 9, 15)


def test_unknown_report_name_raises(spark, tmp_root):
    import pytest

    with pytest.raises(KeyError):
        registry.run_report(Warehouse(spark, tmp_root), "no_such_report")
