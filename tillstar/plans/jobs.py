"""Named jobs over a folder of raw extracts.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds
``sales_feed``, ``product_master``, ``product_master_update`` and
``customer_master`` as one Parquet file each, and returns a DataFrame.
Jobs that need a loaded warehouse load it once per session and source folder
into shared scratch space (see :func:`tillstar.config.work_root`) and reuse
it; re-running a load on it is idempotent.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import apply_recommended_conf, ensure_checkpoint_dir, work_root
from tillstar.functions import cleaning
from tillstar.operators import feed as feed_ops
from tillstar.operators import joins, masters
from tillstar.plans import (
    catalog,
    customers,
    erasure,
    forecast,
    history,
    load,
    mart,
    monitor,
    quality,
    registry,
    reports,
    returns,
)
from tillstar.sources import extracts
from tillstar.sources.warehouse import Warehouse

SALES_FEED = "sales_feed"
PRODUCT_MASTER = "product_master"
PRODUCT_MASTER_UPDATE = "product_master_update"
CUSTOMER_MASTER = "customer_master"

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

_RUN_ID = uuid.uuid4().hex[:12]
_LOCK = threading.RLock()
_LOADED: dict[tuple[str, str, str], Warehouse] = {}


# Inputs ---------------------------------------------------------------------


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales feed, every line, nulls in the five text fields read as empty text."""
    _session(spark, source_dir)
    return extracts.read_feed(spark, extracts.table_path(source_dir, SALES_FEED))


def product_extract(spark: SparkSession, source_dir: str, name: str = PRODUCT_MASTER) -> DataFrame:
    """A product extract by column name, its price column found among the accepted spellings."""
    return extracts.read_products(spark, extracts.table_path(source_dir, name))


def customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer extract by column name."""
    return extracts.read_customers(spark, extracts.table_path(source_dir, CUSTOMER_MASTER))


def scratch_root(spark: SparkSession, source_dir: str, kind: str) -> str:
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    return f"{work_root(spark)}/tillstar-{_RUN_ID}/{kind}-{digest}"


def _session(spark: SparkSession, source_dir: str) -> None:
    """Session settings every job relies on; a checkpoint folder only where none is set."""
    apply_recommended_conf(spark)
    ensure_checkpoint_dir(spark, f"{scratch_root(spark, source_dir, 'work')}/_checkpoints")


def _prepare(spark: SparkSession, root: str) -> Warehouse:
    apply_recommended_conf(spark)
    wh = Warehouse(spark, root)
    ensure_checkpoint_dir(spark, f"{root}/_checkpoints")
    return wh


def batch_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse loaded in one batch from ``source_dir`` (loaded on first use)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), "batch")
    with _LOCK:
        if key not in _LOADED:
            wh = _prepare(spark, scratch_root(spark, source_dir, "batch"))
            load.load_batch(
                wh, feed(spark, source_dir), product_extract(spark, source_dir), customer_extract(spark, source_dir)
            )
            _LOADED[key] = wh
        return _LOADED[key]


def incremental_warehouse(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> Warehouse:
    """The warehouse loaded in two runs split at ``cutoff`` (loaded on first use)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), f"incremental-{cutoff.isoformat()}")
    with _LOCK:
        if key not in _LOADED:
            wh = _prepare(spark, scratch_root(spark, source_dir, f"incremental-{cutoff:%Y%m%d%H%M}"))
            run_incremental(wh, spark, source_dir, cutoff)
            _LOADED[key] = wh
        return _LOADED[key]


def run_incremental(wh: Warehouse, spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> None:
    lines = feed(spark, source_dir)
    bound = F.lit(cutoff).cast("timestamp")
    products = product_extract(spark, source_dir)
    buyers = customer_extract(spark, source_dir)
    load.load_batch(wh, lines.where(F.col("received_at") < bound), products, buyers, "run1")
    mart.refresh(wh, "run1")
    refreshed = load.combined_product_extract(product_extract(spark, source_dir, PRODUCT_MASTER_UPDATE), products)
    load.load_batch(wh, lines.where(F.col("received_at") >= bound), refreshed, buyers, "run2")
    mart.refresh(wh, "run2")


# Cleaning and matching -------------------------------------------------------


def scan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed line, repeats included, with its arrival columns."""
    return feed(spark, source_dir)


def scan_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product extract as text, by column name, its price column under the name ``price``."""
    return product_extract(spark, source_dir).select(
        "line_no",
        "product_id",
        "product_category",
        F.col("price_text").alias("price"),
        "supplier_id",
        "supplier_name",
        "store_id",
        "store_name",
    )


def scan_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer extract as text, by column name."""
    return customer_extract(spark, source_dir)


def clean_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per product id: first extract row, typed price and ids."""
    return masters.clean_product_master(product_extract(spark, source_dir))


def clean_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per customer id: first extract row, marital status as an integer."""
    return masters.clean_customer_master(customer_extract(spark, source_dir))


def clean_price_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw price text of every row of both product extracts, from the first accepted price column."""
    return extracts.price_texts(
        {
            name: extracts.read_text_table(spark, extracts.table_path(source_dir, name))
            for name in (PRODUCT_MASTER, PRODUCT_MASTER_UPDATE)
        }
    )


def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first feed line of each (order_id, product_id) pair in arrival order."""
    return feed_ops.dedup_transactions(feed(spark, source_dir))


def clean_type_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated lines with an integer quantity, typed."""
    return feed_ops.clean_type_transactions(dedup_transactions(spark, source_dir))


def rejected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that the batch load has stored as rejected because their quantity is not an integer."""
    return quality.rejected_lines(batch_warehouse(spark, source_dir))


def clean_parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct sale-date text with the date it reads as and whether the fallback was taken."""
    return feed_ops.clean_parse_dates(feed(spark, source_dir))


def _products_for_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.broadcast_if_small(clean_product_master(spark, source_dir))


def enrich_with_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines joined to the cleaned product master; lines of unknown products drop out."""
    return joins.enrich_with_products(clean_type_transactions(spark, source_dir), _products_for_join(spark, source_dir))


def unmatched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines whose product is not in the product master, so they are not loaded."""
    return joins.unmatched_transactions(
        clean_type_transactions(spark, source_dir), _products_for_join(spark, source_dir)
    )


def lookup_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched lines with their customer's attributes; unknown customers keep null attributes."""
    enriched = enrich_with_products(spark, source_dir).select("order_id", "product_id", "customer_id")
    return joins.lookup_customers(enriched, joins.broadcast_if_small(clean_customer_master(spark, source_dir)))


def audit_duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines, distinct (order_id, product_id) pairs, and the repeats dropped between them."""
    return feed_ops.audit_duplicate_count(feed(spark, source_dir))


def master_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows ignored because their id already appeared on an earlier line."""
    return masters.master_key_conflicts(product_extract(spark, source_dir), customer_extract(spark, source_dir))


def unreadable_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning product rows whose price text could not be read and became 0."""
    return masters.unreadable_prices(product_extract(spark, source_dir))


# Loads ---------------------------------------------------------------------------


def warehouse_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the batch load (again, idempotently, if already loaded) and return table row counts."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), "batch")
    again = key in _LOADED
    wh = batch_warehouse(spark, source_dir)
    if again:
        load.load_batch(wh, feed(spark, source_dir), product_extract(spark, source_dir), customer_extract(spark, source_dir))
    return wh.row_counts()


def own_warehouse(spark: SparkSession, source_dir: str, kind: str) -> Warehouse:
    """A batch-loaded warehouse of its own, for a job that changes what is stored (loaded on first use)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), kind)
    with _LOCK:
        if key not in _LOADED:
            wh = _prepare(spark, scratch_root(spark, source_dir, kind))
            load.load_batch(wh, feed(spark, source_dir), product_extract(spark, source_dir), customer_extract(spark, source_dir))
            _LOADED[key] = wh
        return _LOADED[key]


def unmatched_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load lines that waited for their product with the later product extract; tells for each whether it is loaded."""
    wh = own_warehouse(spark, source_dir, "replay")
    load.replay_unmatched(
        wh, product_extract(spark, source_dir, PRODUCT_MASTER_UPDATE), customer_extract(spark, source_dir)
    )
    return quality.waiting_lines(wh, "batch")


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset a loaded warehouse, reload it with the refreshed product extract, and return sales per product member."""
    wh = own_warehouse(spark, source_dir, "rebuild")
    refreshed = load.combined_product_extract(
        product_extract(spark, source_dir, PRODUCT_MASTER_UPDATE), product_extract(spark, source_dir)
    )
    load.rebuild(wh, feed(spark, source_dir), refreshed, customer_extract(spark, source_dir))
    return reports.product_sales(wh)


def sales_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly sales per store after the second run, and what that run changed."""
    wh = incremental_warehouse(spark, source_dir)
    mart.refresh(wh, "run2")
    return mart.changes(wh, "run2")


def product_history(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every version of a product's master data with the sales that it priced in the two-run load."""
    wh = incremental_warehouse(spark, source_dir, cutoff)
    for name, valid_from in ((PRODUCT_MASTER, None), (PRODUCT_MASTER_UPDATE, cutoff)):
        extract = masters.clean_product_master(product_extract(spark, source_dir, name))
        history.record_products(wh, extract, valid_from)
    return history.credited_versions(wh, {"run1": None, "run2": cutoff})


def return_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every returned line of the two-run load with the purchase it takes back and its value at the price paid."""
    return returns.match_returns(incremental_warehouse(spark, source_dir))


def customer_erasure(spark: SparkSession, source_dir: str, keep_from: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Erase customers without a sale since ``keep_from`` from a loaded warehouse; sales per remaining customer."""
    wh = own_warehouse(spark, source_dir, "erasure")
    erasure.erase_inactive_customers(wh, keep_from)
    return erasure.customer_totals(wh).drop("customer_key")


def warehouse_sql_session(spark: SparkSession, source_dir: str, text: str = catalog.STORE_CUSTOMERS_SQL) -> DataFrame:
    """The rows of any SQL text over the stored warehouse, run in a session that loaded and defined nothing."""
    database = catalog.publish(batch_warehouse(spark, source_dir))
    return catalog.run_sql(catalog.later_session(spark, database), text)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table of the batch-loaded warehouse."""
    return batch_warehouse(spark, source_dir).table("fact_sales")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension of the batch-loaded warehouse."""
    return batch_warehouse(spark, source_dir).table("dim_customer")


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier dimension of the batch-loaded warehouse."""
    return batch_warehouse(spark, source_dir).table("dim_supplier")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension of the batch-loaded warehouse."""
    return batch_warehouse(spark, source_dir).table("dim_store")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of the batch-loaded warehouse."""
    return batch_warehouse(spark, source_dir).table("dim_product")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension of the batch-loaded warehouse."""
    return batch_warehouse(spark, source_dir).table("dim_date")


def scan_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-to-surrogate key map of every dimension, for a later load to reuse."""
    return batch_warehouse(spark, source_dir).dimension_keys()


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact widened with the attributes of its five dimension members."""
    return reports.star_join(batch_warehouse(spark, source_dir))


def warehouse_incremental_load(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Final facts of the two-run load, with their dimension price and the run that loaded them."""
    wh = incremental_warehouse(spark, source_dir, cutoff)
    return (
        wh.read("fact_sales")
        .join(wh.read("dim_product").select("product_key", "product_id", F.col("price").alias("dim_price")), "product_key")
        .join(wh.read("dim_customer").select("customer_key", "customer_id"), "customer_key")
        .join(wh.read("dim_date").select("date_key", "full_date"), "date_key")
        .select(
            "order_id",
            "product_id",
            "customer_id",
            "full_date",
            "quantity",
            "revenue",
            "dim_price",
            F.when(F.col("batch_id") == "run1", 1).otherwise(2).alias("load_run"),
        )
    )


def dim_incremental_merge(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The product dimension after the two-run load, with the run that created each member."""
    wh = incremental_warehouse(spark, source_dir, cutoff)
    return wh.read("dim_product").select(
        "product_key",
        "product_id",
        "product_category",
        "price",
        "supplier_key",
        "store_key",
        F.when(F.col("load_batch") == "run1", 1).otherwise(2).alias("first_run"),
    )


# Reports -------------------------------------------------------------------------


def q01_top_products_by_day_type(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Top five products by revenue per month name and day type in ``year``, ties kept."""
    return reports.q01_top_products_by_day_type(batch_warehouse(spark, source_dir), year)


def q02_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by customer gender, age band and city category."""
    return reports.q02_demographics(batch_warehouse(spark, source_dir))


def q03_category_by_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by product category and customer occupation."""
    return reports.q03_category_by_occupation(batch_warehouse(spark, source_dir))


def q04_gender_age_quarterly(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Revenue by gender, age band and quarter within ``year``."""
    return reports.q04_gender_age_quarterly(batch_warehouse(spark, source_dir), year)


def q05_top_occupations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five occupations by revenue within each product category, ties kept."""
    return reports.q05_top_occupations(batch_warehouse(spark, source_dir))


def q06_city_marital_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by city category, marital label and month, all dates."""
    return reports.q06_city_marital_monthly(batch_warehouse(spark, source_dir))


def q06_city_marital_last_6_months(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """As the monthly city and marital report, for dates from six months before ``as_of``."""
    return reports.q06_city_marital_last_6_months(batch_warehouse(spark, source_dir), as_of)


def q07_avg_by_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average revenue per fact line by stay length and gender."""
    return reports.q07_avg_by_stay(batch_warehouse(spark, source_dir))


def q08_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five city categories by revenue within each product category, ties kept."""
    return reports.q08_top_cities(batch_warehouse(spark, source_dir))


def q09_monthly_growth(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Month-on-month revenue growth per product category within ``year``."""
    return reports.q09_monthly_growth(batch_warehouse(spark, source_dir), year)


def q10_day_type_by_age(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Revenue by age band and weekday or weekend within ``year``."""
    return reports.q10_day_type_by_age(batch_warehouse(spark, source_dir), year)


def q11_top_products_unordered(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """The top-products-by-day-type rows without ordering."""
    return reports.q11_top_products_unordered(batch_warehouse(spark, source_dir), year)


def q12_store_quarterly_growth(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Quarter-on-quarter revenue growth per store name within ``year``."""
    return reports.q12_store_quarterly_growth(batch_warehouse(spark, source_dir), year)


def q13_supplier_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by store name, supplier name and product."""
    return reports.q13_supplier_contribution(batch_warehouse(spark, source_dir))


def q14_seasonal_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by product category and season, years pooled."""
    return reports.q14_seasonal_sales(batch_warehouse(spark, source_dir))


def q15_monthly_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed month-on-month revenue change per store and supplier pair."""
    return reports.q15_monthly_volatility(batch_warehouse(spark, source_dir))


def q16_product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product pairs bought together in the most distinct orders."""
    return reports.q16_product_affinity(batch_warehouse(spark, source_dir))


def q17_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue rolled up year, store, supplier, product with labelled subtotals."""
    return reports.q17_revenue_rollup(batch_warehouse(spark, source_dir))


def q18_half_year_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and quantity per product for months 1-6, 7-12 and overall."""
    return reports.q18_half_year_split(batch_warehouse(spark, source_dir))


def q19_revenue_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-days above twice the product's mean daily revenue."""
    return reports.q19_revenue_spikes(batch_warehouse(spark, source_dir))


def q20_store_quarterly_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defines the store_quarterly_sales view over the warehouse and reads it."""
    return reports.q20_store_quarterly_view(batch_warehouse(spark, source_dir))


def top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products with the highest all-time revenue."""
    return reports.top_products_overall(batch_warehouse(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar year and month."""
    return reports.monthly_revenue(batch_warehouse(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders by how many distinct products they hold."""
    return reports.basket_size_distribution(batch_warehouse(spark, source_dir))


def run_report(spark: SparkSession, source_dir: str, name: str = "q17_revenue_rollup", **params) -> DataFrame:
    """Run any named report of :data:`tillstar.plans.registry.REPORTS` over the loaded warehouse."""
    return registry.run_report(batch_warehouse(spark, source_dir), name, **params)


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they bought."""
    return customers.rfm_scores(batch_warehouse(spark, source_dir), as_of)


def demand_forecast(spark: SparkSession, source_dir: str, from_date: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Units of each product expected to sell in the three months from ``from_date``, beside those that did."""
    return forecast.demand_forecast(batch_warehouse(spark, source_dir), from_date)


# Monitoring and quality ------------------------------------------------------------


def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines, total revenue and distinct customers of the warehouse."""
    return monitor.kpi_totals(batch_warehouse(spark, source_dir))


def kpi_totals_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures with an estimated distinct-customer count."""
    return monitor.kpi_totals_approx(batch_warehouse(spark, source_dir))


def recent_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 latest facts with their revenue, newest first."""
    return monitor.recent_sales(batch_warehouse(spark, source_dir))


def audit_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, revenue and quantity recomputed from the sources against the loaded facts."""
    # Only the columns the totals need travel through the dedup: the first
    # line per pair is chosen by arrival position, whatever else it holds.
    lines = feed(spark, source_dir).select("received_at", "feed_file", "line_no", "order_id", "product_id", "quantity")
    first = feed_ops.first_per_key(lines, feed_ops.PAIR, ["received_at", "feed_file", "line_no"])
    typed = first.select(
        "product_id", cleaning.quantity_value(F.col("quantity")).alias("quantity")
    ).where(F.col("quantity").isNotNull())
    prices = joins.broadcast_if_small(clean_product_master(spark, source_dir).select("product_id", "price"))
    expected = typed.join(prices, "product_id")
    return quality.audit_reconciliation(expected, batch_warehouse(spark, source_dir))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of key, uniqueness, not-null, width and foreign-key rules per table."""
    return quality.check_constraints(batch_warehouse(spark, source_dir))


def load_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the batch load read, dropped, rejected, failed to match and loaded."""
    return quality.load_quality_summary(batch_warehouse(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival month: loaded lines, lines dated more than 14 days before their file arrived, largest gap."""
    return quality.late_arrivals(batch_warehouse(spark, source_dir))


def unknown_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded lines whose customer id is not in the customer master."""
    loaded = enrich_with_products(spark, source_dir).where(load.amounts_fit())
    return quality.unknown_customer_sales(loaded, clean_customer_master(spark, source_dir))


def fallback_date_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded lines whose sale date could not be read and took the fallback date."""
    enriched = enrich_with_products(spark, source_dir).where(load.amounts_fit())
    return quality.fallback_date_sales(feed_ops.with_sale_dates_by_lookup(enriched, feed(spark, source_dir)))
