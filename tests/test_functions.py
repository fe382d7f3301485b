import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import cleaning, dates
from tillstar.functions.dates import FALLBACK_DATE
from tillstar.operators.feed import with_sale_dates, with_sale_dates_by_lookup
from tillstar.sources.extracts import price_column


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fill_missing_is_exact(spark):
    values = [None, "", "NA", "N/A", "nan", "null", "#N/A", "na", " NA", "Toys"]
    got = _one_column(spark, values, cleaning.fill_missing)
    assert got == ["Unknown"] * 7 + ["na", " NA", "Toys"]


def test_parse_price(spark):
    values = ["$12.50", "12.505", "-3.5", "0", "1,234.00", "TBD", "12..5", "Unknown", "$$7", "+4"]
    got = [float(v) for v in _one_column(spark, values, cleaning.parse_price)]
    assert got == [12.5, 12.505, -3.5, 0.0, 0.0, 0.0, 0.0, 0.0, 7.0, 4.0]


def test_parse_int_id_truncates_toward_zero(spark):
    values = ["7", "7.9", "12.0", "-2.5", "x", "?", "Unknown", "$5"]
    assert _one_column(spark, values, cleaning.parse_int_id) == [7, 7, 12, -2, 0, 0, 0, 0]


def test_quantity_value(spark):
    values = ["3", " 5 ", "+2", "-1", "0", "2.0", "1,000", "3 pcs", "x", "", "99999999999", "007"]
    got = _one_column(spark, values, cleaning.quantity_value)
    assert got == [3, 5, 2, -1, 0, None, None, None, None, None, None, 7]


def test_marital_status(spark):
    values = ["0", "1", "2", " 1", "1.0", "yes", "married", "Unknown"]
    assert _one_column(spark, values, cleaning.parse_marital_status) == [0, 1, 2, 0, 0, 0, 0, 0]


DATE_CASES = [
    ("2025-03-04", dt.date(2025, 3, 4)),
    ("2025-3-4", dt.date(2025, 3, 4)),
    ("2025-03-04 13:22:10", dt.date(2025, 3, 4)),
    ("2025-03-04T13:22:10", dt.date(2025, 3, 4)),
    ("  2025-03-04  ", dt.date(2025, 3, 4)),
    ("3/4/2025", dt.date(2025, 3, 4)),
    ("13/4/2017", dt.date(2017, 4, 13)),
    ("2025/3/4", dt.date(2025, 3, 4)),
    ("20250304", dt.date(2025, 3, 4)),
    ("March 4, 2025", dt.date(2025, 3, 4)),
    ("march 4, 2025", dt.date(2025, 3, 4)),
    ("4 Mar 2025", dt.date(2025, 3, 4)),
    ("4 MAR 2025", dt.date(2025, 3, 4)),
    ("20240229", dt.date(2024, 2, 29)),
    ("2/30/2025", None),
    ("00/00/0000", None),
    ("123456", None),
    ("N/A", None),
    ("unknown", None),
    ("TBD", None),
    ("", None),
    (None, None),
    ("2025-13-01", None),
    ("Marchy 4, 2025", None),
]


def test_sale_date_shapes(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "sale_date string")
    got = {r["sale_date"]: (r["full_date"], r["date_fallback"]) for r in with_sale_dates(df).collect()}
    for text, expected in DATE_CASES:
        date, fallback = got[text]
        assert date == (expected or FALLBACK_DATE), text
        assert fallback == (expected is None), text


def test_sale_dates_by_lookup_read_the_same(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "sale_date string")
    got = {r["sale_date"]: (r["full_date"], r["date_fallback"]) for r in with_sale_dates_by_lookup(df, df).collect()}
    assert got == {text: (date or FALLBACK_DATE, date is None) for text, date in DATE_CASES}


def test_times_of_day_do_not_enlarge_the_date_lookup(spark):
    """Made-up lines of one day at 60 times, and 60 texts that are no dates, need one row of the lookup."""
    texts = [f"2024-05-06 10:{i:02d}:00" for i in range(60)] + [f"no date {i}" for i in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "sale_date string")
    spark.conf.set("spark.tillstar.broadcastMaxRows", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dated = with_sale_dates_by_lookup(df, df)
        plan = dated._jdf.queryExecution().executedPlan().toString()
        assert dated.where("full_date = '2024-05-06' and not date_fallback").count() == 60
    finally:
        spark.conf.unset("spark.tillstar.broadcastMaxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan


def test_column_form_matches_dataframe_form(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "sale_date string")
    rows = df.select("sale_date", dates.parse_sale_date(F.col("sale_date")).alias("d")).collect()
    for row in rows:
        expected = dict(DATE_CASES)[row["sale_date"]]
        assert row["d"] == (expected or FALLBACK_DATE)


def test_calendar_attributes_match_python_for_every_day(spark):
    start = dt.date(2015, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(365 * 16)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(*dates.calendar_columns(F.col("d"))).collect()
    for row in rows:
        d = row["full_date"]
        assert row["week"] == int(d.strftime("%U"))
        assert row["month_name"] == d.strftime("%B")
        assert row["weekday"] == d.strftime("%A")
        assert row["date_key"] == int(d.strftime("%Y%m%d"))
        assert row["quarter"] == (d.month - 1) // 3 + 1


def test_price_column_spellings(spark):
    for name in ["price", "Price", "price$", "Price$"]:
        df = spark.createDataFrame([(1, "1.00")], f"line_no long, `{name}` string")
        assert price_column(df) == name
    both = spark.createDataFrame([(1, "1.00", "2.00")], "line_no long, `Price$` string, price string")
    assert price_column(both) == "price"
    none = spark.createDataFrame([(1, "1.00")], "line_no long, cost string")
    with pytest.raises(ValueError, match="price"):
        price_column(none)


def test_ids_truncate_and_final_newlines_are_no_numbers(spark):
    rows = [("7.9999999",), ("-7.9999999",), ("12\n",), ("0.5",), ("99999999999",)]
    df = spark.createDataFrame(rows, "x string").select(
        cleaning.parse_int_id(F.col("x")), cleaning.parse_marital_status(F.col("x")), cleaning.price_is_readable(F.col("x"))
    )
    assert [r[0] for r in df.collect()] == [7, -7, 0, 0, 0]
    assert [r[1] for r in df.collect()] == [0] * 5
    assert [r[2] for r in df.collect()] == [True, True, False, True, True]
