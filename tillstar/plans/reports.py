"""OLAP reports over the stored star schema.

Every report is a function ``(warehouse, **parameters) -> DataFrame`` that
joins the fact table only to the dimensions it needs. Dimension sides are
broadcast by Spark's own size check on their files; a fact table of any size
stays partitioned. Year-filtered reports filter the fact table's ``year``
partition column as well as the date dimension, so whole partitions are
skipped at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import day_type
from tillstar.operators.analytics import money_sum, period_growth, top_n_with_ties
from tillstar.schemas import MONEY_SUM
from tillstar.sources.warehouse import Warehouse

DEFAULT_YEAR = 2024


def facts(wh: Warehouse, year: int | None = None) -> DataFrame:
    f = wh.read("fact_sales")
    if year is not None:
        f = f.where(F.col("year") == F.lit(year))
    return f


def by_keys(wh: Warehouse, keys: list[str], year: int | None = None, quantity: bool = False) -> DataFrame:
    """Fact revenue (and quantity, line count) pre-aggregated on the dimension keys a report joins on.

    Aggregating before the dimension joins means only one row per key
    combination crosses the network, whatever the fact volume, and a
    dimension too large to broadcast is joined against that reduced set.
    """
    aggs = [money_sum("revenue").alias("revenue"), F.count("*").alias("lines")]
    if quantity:
        aggs.append(F.sum("quantity").cast("bigint").alias("quantity"))
    return facts(wh, year).groupBy(*keys).agg(*aggs)


def dim(wh: Warehouse, name: str, *columns: str) -> DataFrame:
    return wh.read(name).select(*columns)


def _dates(wh: Warehouse, year: int | None = None, *columns: str) -> DataFrame:
    d = dim(wh, "dim_date", "date_key", *columns)
    if year is not None:
        d = d.where(F.col("year") == F.lit(year))
    return d


def top_products_by_day_type(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    """Top five products by revenue per (year, month name, day type), ties kept; unordered."""
    sales = (
        by_keys(wh, ["date_key", "product_key"], year)
        .join(_dates(wh, year, "year", "month_name", "weekday"), "date_key")
        .join(dim(wh, "dim_product", "product_key", "product_id"), "product_key")
        .withColumn("day_type", day_type(F.col("weekday")))
        .groupBy("year", "month_name", "day_type", "product_id")
        .agg(money_sum("revenue").alias("total_revenue"))
    )
    return top_n_with_ties(sales, ["year", "month_name", "day_type"], "total_revenue", 5)


def q01_top_products_by_day_type(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    return top_products_by_day_type(wh, year).orderBy(
        "year", "month_name", "day_type", F.col("total_revenue").desc(), "product_id"
    )


def q02_demographics(wh: Warehouse) -> DataFrame:
    return (
        by_keys(wh, ["customer_key"])
        .join(dim(wh, "dim_customer", "customer_key", "gender", "age", "city_category"), "customer_key")
        .groupBy("gender", "age", "city_category")
        .agg(money_sum("revenue").alias("total_purchase_amount"))
        .orderBy("city_category", "gender", "age")
    )


def category_by_occupation(wh: Warehouse) -> DataFrame:
    return (
        by_keys(wh, ["customer_key", "product_key"])
        .join(dim(wh, "dim_product", "product_key", "product_category"), "product_key")
        .join(dim(wh, "dim_customer", "customer_key", "occupation"), "customer_key")
        .groupBy("product_category", "occupation")
        .agg(money_sum("revenue").alias("total_sales"))
    )


def q03_category_by_occupation(wh: Warehouse) -> DataFrame:
    return category_by_occupation(wh).orderBy("product_category", F.col("total_sales").desc(), "occupation")


def q04_gender_age_quarterly(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    return (
        by_keys(wh, ["date_key", "customer_key"], year)
        .join(_dates(wh, year, "year", "quarter"), "date_key")
        .join(dim(wh, "dim_customer", "customer_key", "gender", "age"), "customer_key")
        .groupBy("gender", "age", "year", "quarter")
        .agg(money_sum("revenue").alias("total_purchase_amount"))
        .orderBy("year", "quarter", "gender", "age")
    )


def q05_top_occupations(wh: Warehouse) -> DataFrame:
    ranked = top_n_with_ties(category_by_occupation(wh), ["product_category"], "total_sales", 5)
    return ranked.orderBy("product_category", F.col("total_sales").desc(), "occupation")


def _city_marital(wh: Warehouse, since: dt.date | None = None) -> DataFrame:
    f = facts(wh)
    dates = _dates(wh, None, "full_date", "year", "month_name")
    if since is not None:
        # The fact partitions of earlier years can be skipped outright.
        f = f.where(F.col("year") >= F.lit(since.year))
        dates = dates.where(F.col("full_date") >= F.lit(since))
    return (
        f.groupBy("date_key", "customer_key")
        .agg(money_sum("revenue").alias("revenue"))
        .join(dates, "date_key")
        .join(dim(wh, "dim_customer", "customer_key", "city_category", "marital_status"), "customer_key")
        .withColumn("marital_status", F.when(F.col("marital_status") == 1, "Married").otherwise("Single"))
        .groupBy("city_category", "marital_status", "year", "month_name")
        .agg(money_sum("revenue").alias("total_purchase_amount"))
        .orderBy("city_category", "year", "month_name", "marital_status")
    )


def q06_city_marital_monthly(wh: Warehouse) -> DataFrame:
    return _city_marital(wh)


def six_months_before(as_of: dt.date) -> dt.date:
    """``as_of`` moved back six calendar months, clamped to the month's last day."""
    month = as_of.month - 6
    year = as_of.year
    if month <= 0:
        month += 12
        year -= 1
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))


def q06_city_marital_last_6_months(wh: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    return _city_marital(wh, six_months_before(as_of))


def q07_avg_by_stay(wh: Warehouse) -> DataFrame:
    return (
        by_keys(wh, ["customer_key"])
        .join(dim(wh, "dim_customer", "customer_key", "stay_in_current_city_years", "gender"), "customer_key")
        .groupBy("stay_in_current_city_years", "gender")
        .agg(
            (money_sum("revenue").cast("double") / F.sum("lines")).alias("average_purchase_amount")
        )
        .orderBy("stay_in_current_city_years", "gender")
    )


def q08_top_cities(wh: Warehouse) -> DataFrame:
    sales = (
        by_keys(wh, ["customer_key", "product_key"])
        .join(dim(wh, "dim_product", "product_key", "product_category"), "product_key")
        .join(dim(wh, "dim_customer", "customer_key", "city_category"), "customer_key")
        .groupBy("product_category", "city_category")
        .agg(money_sum("revenue").alias("total_revenue"))
    )
    ranked = top_n_with_ties(sales, ["product_category"], "total_revenue", 5)
    return ranked.orderBy("product_category", F.col("total_revenue").desc(), "city_category")


def q09_monthly_growth(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    monthly = (
        by_keys(wh, ["date_key", "product_key"], year)
        .join(_dates(wh, year, "year", "month"), "date_key")
        .join(dim(wh, "dim_product", "product_key", "product_category"), "product_key")
        .groupBy("product_category", "year", "month")
        .agg(money_sum("revenue").alias("monthly_revenue"))
    )
    return period_growth(
        monthly,
        ["product_category"],
        ["year", "month"],
        "monthly_revenue",
        "previous_month_revenue",
        "growth_percentage",
    )


def q10_day_type_by_age(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    return (
        by_keys(wh, ["date_key", "customer_key"], year)
        .join(_dates(wh, year, "weekday"), "date_key")
        .join(dim(wh, "dim_customer", "customer_key", "age"), "customer_key")
        .withColumn("day_type", day_type(F.col("weekday")))
        .groupBy("age", "day_type")
        .agg(money_sum("revenue").alias("total_sales"))
        .orderBy("age", "day_type")
    )


def q11_top_products_unordered(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    return top_products_by_day_type(wh, year)


def q12_store_quarterly_growth(wh: Warehouse, year: int = DEFAULT_YEAR) -> DataFrame:
    quarterly = (
        by_keys(wh, ["date_key", "store_key"], year)
        .join(_dates(wh, year, "quarter"), "date_key")
        .join(dim(wh, "dim_store", "store_key", "store_name"), "store_key")
        .groupBy("store_name", "quarter")
        .agg(money_sum("revenue").alias("quarterly_revenue"))
    )
    grown = period_growth(
        quarterly, ["store_name"], ["quarter"], "quarterly_revenue", "previous_quarter_revenue", "growth_rate"
    )
    return grown.orderBy("store_name", "quarter")


def q13_supplier_contribution(wh: Warehouse) -> DataFrame:
    return (
        by_keys(wh, ["store_key", "supplier_key", "product_key"])
        .join(dim(wh, "dim_store", "store_key", "store_name"), "store_key")
        .join(dim(wh, "dim_supplier", "supplier_key", "supplier_name"), "supplier_key")
        .join(dim(wh, "dim_product", "product_key", "product_id"), "product_key")
        .groupBy("store_name", "supplier_name", "product_id")
        .agg(money_sum("revenue").alias("total_sales"))
        .orderBy("store_name", "supplier_name", F.col("total_sales").desc(), "product_id")
    )


def q14_seasonal_sales(wh: Warehouse) -> DataFrame:
    return (
        by_keys(wh, ["date_key", "product_key"])
        .join(dim(wh, "dim_product", "product_key", "product_category"), "product_key")
        .join(_dates(wh, None, "season"), "date_key")
        .groupBy("product_category", "season")
        .agg(money_sum("revenue").alias("total_sales"))
        .orderBy("product_category", "season")
    )


def q15_monthly_volatility(wh: Warehouse) -> DataFrame:
    monthly = (
        by_keys(wh, ["date_key", "store_key", "supplier_key"])
        .join(dim(wh, "dim_store", "store_key", "store_name"), "store_key")
        .join(dim(wh, "dim_supplier", "supplier_key", "supplier_name"), "supplier_key")
        .join(_dates(wh, None, "year", "month"), "date_key")
        .groupBy("store_name", "supplier_name", "year", "month")
        .agg(money_sum("revenue").alias("monthly_revenue"))
    )
    grown = period_growth(
        monthly,
        ["store_name", "supplier_name"],
        ["year", "month"],
        "monthly_revenue",
        "previous_revenue",
        "volatility_percentage",
    )
    return grown.select("store_name", "supplier_name", "year", "month", "volatility_percentage").orderBy(
        "store_name", "supplier_name", "year", "month"
    )


def q16_product_affinity(wh: Warehouse, top: int = 5, seed_items: int = 64) -> DataFrame:
    """The ``top`` product pairs bought together in the most distinct orders (exact).

    Pairs are counted on the integer product keys of the facts, which hold
    each product of an order once; product ids are attached only to the
    candidate pairs, then each pair is oriented by id.
    """
    from tillstar.operators.affinity import frequent_pairs

    wh.ensure_checkpoint_dir()
    candidates = frequent_pairs(facts(wh), "order_id", "product_key", top, seed_items)
    ids = dim(wh, "dim_product", "product_key", "product_id")
    return (
        candidates.join(ids.withColumnRenamed("product_key", "item1").withColumnRenamed("product_id", "a"), "item1")
        .join(ids.withColumnRenamed("product_key", "item2").withColumnRenamed("product_id", "b"), "item2")
        .select(
            F.least("a", "b").alias("product1_id"),
            F.greatest("a", "b").alias("product2_id"),
            F.col("together").alias("times_bought_together"),
        )
        .orderBy(F.col("times_bought_together").desc(), "product1_id", "product2_id")
        .limit(top)
    )


def q17_revenue_rollup(wh: Warehouse) -> DataFrame:
    rolled = (
        by_keys(wh, ["date_key", "store_key", "supplier_key", "product_key"])
        .join(_dates(wh, None, "year"), "date_key")
        .join(dim(wh, "dim_store", "store_key", "store_name"), "store_key")
        .join(dim(wh, "dim_supplier", "supplier_key", "supplier_name"), "supplier_key")
        .join(dim(wh, "dim_product", "product_key", "product_id"), "product_key")
        .rollup("year", "store_name", "supplier_name", "product_id")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.grouping("store_name").alias("__gs"),
            F.grouping("supplier_name").alias("__gp"),
            F.grouping("product_id").alias("__gi"),
        )
    )
    return rolled.select(
        F.when(F.col("__gs") == 1, "All Stores").otherwise(F.col("store_name")).alias("store_name"),
        F.when(F.col("__gp") == 1, "All Suppliers").otherwise(F.col("supplier_name")).alias("supplier_name"),
        F.when(F.col("__gi") == 1, "All Products").otherwise(F.col("product_id")).alias("product_id"),
        F.col("year"),
        F.col("total_revenue"),
    )


def q18_half_year_split(wh: Warehouse) -> DataFrame:
    month = F.col("month")
    first_half = month <= 6
    return (
        by_keys(wh, ["date_key", "product_key"], quantity=True)
        .join(_dates(wh, None, "month"), "date_key")
        .join(dim(wh, "dim_product", "product_key", "product_id"), "product_key")
        .groupBy("product_id")
        .agg(
            money_sum(F.when(first_half, F.col("revenue")).otherwise(0)).alias("h1_revenue"),
            F.sum(F.when(first_half, F.col("quantity")).otherwise(0)).cast("bigint").alias("h1_quantity"),
            money_sum(F.when(~first_half, F.col("revenue")).otherwise(0)).alias("h2_revenue"),
            F.sum(F.when(~first_half, F.col("quantity")).otherwise(0)).cast("bigint").alias("h2_quantity"),
            money_sum("revenue").alias("total_yearly_revenue"),
            F.sum("quantity").cast("bigint").alias("total_yearly_quantity"),
        )
        .orderBy(F.col("total_yearly_revenue").desc(), "product_id")
    )


def q19_revenue_spikes(wh: Warehouse) -> DataFrame:
    """Product-days above twice the product's mean daily revenue (over days with sales)."""
    from pyspark.sql import Window

    daily = (
        facts(wh)
        .select("date_key", "product_key", "revenue")
        .groupBy("product_key", "date_key")
        .agg(money_sum("revenue").alias("daily_revenue"))
    )
    # A product has at most one row per calendar day here, so each window
    # partition is bounded by the number of days, whatever the product's volume.
    per_product = Window.partitionBy("product_key")
    judged = daily.withColumn("__total", F.sum("daily_revenue").over(per_product)).withColumn(
        "__days", F.count("*").over(per_product)
    )
    spikes = judged.where(F.col("daily_revenue") * F.col("__days") > F.col("__total") * 2)
    return (
        spikes.join(dim(wh, "dim_product", "product_key", "product_id"), "product_key")
        .select(
            "date_key",
            "product_id",
            "daily_revenue",
            (F.col("__total").cast("double") / F.col("__days")).alias("avg_daily_revenue"),
        )
        .orderBy(F.col("daily_revenue").desc(), "product_id", "date_key")
    )


STORE_QUARTERLY_VIEW = "store_quarterly_sales"

# Store sales by year and quarter; stores group by exact name.
STORE_QUARTERLY_SQL = """
SELECT s.store_name,
       d.year,
       d.quarter,
       CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM (
    SELECT store_key, date_key, SUM(revenue) AS revenue, SUM(quantity) AS quantity
    FROM parquet.`{facts}`
    GROUP BY store_key, date_key
) f
JOIN parquet.`{stores}` s ON f.store_key = s.store_key
JOIN parquet.`{dates}` d ON f.date_key = d.date_key
GROUP BY s.store_name, d.year, d.quarter
"""


def create_store_quarterly_view(wh: Warehouse, view: str = STORE_QUARTERLY_VIEW) -> str:
    """Define (or replace) the store-by-quarter view over the stored tables.

    The view names the table folders, not a DataFrame, so every read lists
    the files again and sees facts loaded after it was defined.
    """
    query = STORE_QUARTERLY_SQL.format(
        facts=wh.path("fact_sales"), stores=wh.path("dim_store"), dates=wh.path("dim_date")
    )
    wh.spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {query}")
    return view


def q20_store_quarterly_view(wh: Warehouse) -> DataFrame:
    view = create_store_quarterly_view(wh)
    return wh.spark.table(view).orderBy("store_name", "year", "quarter")


def top_products_overall(wh: Warehouse, top: int = 5) -> DataFrame:
    return (
        facts(wh)
        .select("product_key", "revenue")
        .groupBy("product_key")
        .agg(money_sum("revenue").alias("total_revenue"))
        .join(dim(wh, "dim_product", "product_key", "product_id"), "product_key")
        .select("product_id", "total_revenue")
        .orderBy(F.col("total_revenue").desc(), "product_id")
        .limit(top)
    )


def basket_size_distribution(wh: Warehouse) -> DataFrame:
    """Number of orders by how many distinct products they hold (the input that sizes pair counting)."""
    per_order = facts(wh).groupBy("order_id").agg(F.count_distinct("product_key").alias("products_per_order"))
    return (
        per_order.groupBy("products_per_order")
        .agg(F.count("*").alias("orders"))
        .select(F.col("products_per_order").cast("bigint"), F.col("orders").cast("bigint"))
        .orderBy("products_per_order")
    )


def monthly_revenue(wh: Warehouse) -> DataFrame:
    return (
        by_keys(wh, ["date_key"])
        .join(_dates(wh, None, "year", "month"), "date_key")
        .groupBy("year", "month")
        .agg(money_sum("revenue").alias("monthly_revenue"))
        .orderBy("year", "month")
    )


def star_join(wh: Warehouse) -> DataFrame:
    """Every fact widened with the attributes of its five dimension members."""
    return (
        facts(wh)
        .join(dim(wh, "dim_product", "product_key", "product_id", "product_category", "price"), "product_key")
        .join(dim(wh, "dim_supplier", "supplier_key", "supplier_id", "supplier_name"), "supplier_key")
        .join(dim(wh, "dim_store", "store_key", "store_id", "store_name"), "store_key")
        .join(
            dim(
                wh,
                "dim_customer",
                "customer_key",
                "customer_id",
                "gender",
                "age",
                "occupation",
                "city_category",
                "stay_in_current_city_years",
                "marital_status",
            ),
            "customer_key",
        )
        .join(
            _dates(wh, None, "full_date", "year", "month", "month_name", "quarter", "weekday", "season").withColumnRenamed(
                "year", "date_year"
            ),
            "date_key",
        )
        .select(
            "order_id",
            "product_id",
            "customer_id",
            "quantity",
            "revenue",
            "product_category",
            "price",
            "supplier_id",
            "supplier_name",
            "store_id",
            "store_name",
            "gender",
            "age",
            "occupation",
            "city_category",
            "stay_in_current_city_years",
            "marital_status",
            "full_date",
            F.col("date_year").alias("year"),
            "month",
            "month_name",
            "quarter",
            "weekday",
            "season",
        )
    )


def product_sales(wh: Warehouse) -> DataFrame:
    """Every product member with the number, quantity and revenue of its facts."""
    sold = (
        wh.read("fact_sales")
        .groupBy("product_key")
        .agg(
            F.count("*").alias("facts"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )
    members = wh.read("dim_product").select("product_key", "product_id", "product_category", "price")
    return members.join(sold, "product_key", "left").select(
        "product_id",
        "product_category",
        "price",
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("facts", "long"), ("quantity", "long"), ("revenue", MONEY_SUM))],
    )
