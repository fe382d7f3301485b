"""Loading the star schema from the sales feed and the master extracts.

One load batch makes a single pass over its feed lines:

1. dedup the lines first-wins per (order_id, product_id) in arrival order,
   optionally dropping pairs that already have facts from other batches;
2. type the quantity, look the product up (broadcast when the master is
   small) and read the sale date, then write every line once to a staging
   table with its status: ``matched``, ``rejected`` (invalid quantity),
   ``unmatched`` (unknown product) or ``already_loaded``;
3. from the staged matched lines, append new dimension members (supplier,
   store, customer, date, then product), register the feed files, and
   replace the batch's fact partitions.

Every write is idempotent for its batch id: dimensions append only members
missing by natural key, and a batch replaces all that other tables hold of it.
A batch drops lines whose pair has a fact from a batch that was first loaded
before it, never from a later one. Re-running any batch, or replaying a stream
micro-batch, therefore leaves the warehouse unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cleaning import quantity_value, round_half_up
from tillstar.functions.dates import FALLBACK_DATE, calendar_columns, date_key
from tillstar.operators.broadcast import is_small
from tillstar.operators.feed import AMOUNT_TOO_LARGE, INVALID_QUANTITY, PAIR, dedup_transactions, with_sale_dates, with_sale_dates_by_lookup
from tillstar.operators.first_wins import first_value_per_key
from tillstar.operators.joins import PRODUCT_ATTRIBUTES, broadcast_if_small, lookup_customers
from tillstar.operators.keys import assign_keys, dense_index, new_members, next_key
from tillstar.operators.masters import clean_customer_master, clean_product_master
from tillstar.schemas import DIM_PRICE, FEED_COLUMNS, REVENUE
from tillstar.sources.warehouse import STORAGE_SCHEMAS, Warehouse

MATCHED = "matched"
REJECTED = "rejected"
UNMATCHED = "unmatched"
ALREADY_LOADED = "already_loaded"

# sales_id = file_seq * 2^31 + line_no: unique and rising in arrival order
# (received_at, feed_file, line_no) because file_seq follows file arrival.
FILE_SEQ_SHIFT = 31


@dataclass
class Masters:
    """Cleaned product and customer masters, hinted for broadcast when small."""

    products: DataFrame
    customers: DataFrame
    cached: tuple[DataFrame, ...] = ()

    @classmethod
    def clean(cls, product_extract: DataFrame, customer_extract: DataFrame) -> Masters:
        products = clean_product_master(product_extract).cache()
        customers = clean_customer_master(customer_extract).cache()
        return cls(broadcast_if_small(products), broadcast_if_small(customers), (products, customers))

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def loaded_pairs(wh: Warehouse, load_no: int, lines: DataFrame) -> DataFrame:
    """(order_id, product_id) of facts stored by loads before number ``load_no`` whose order occurs in ``lines``.

    The stored facts are first cut to the orders of the new lines (a semi-join
    on order_id, which Spark can turn into a broadcast or a runtime filter),
    so the history is scanned by one column and only matching facts travel.
    """
    earlier = wh.read("load_log").where(F.col("load_no") < load_no).select("batch_id")
    facts = wh.read("fact_sales").join(earlier, "batch_id", "left_semi")
    orders = lines.select("order_id").distinct()
    products = wh.read("dim_product").select("product_key", "product_id")
    return (
        facts.select("order_id", "product_key")
        .join(orders, "order_id", "left_semi")
        .join(products, "product_key")
        .select(*PAIR)
    )


def product_price() -> Column:
    """The master price as the product dimension stores it; null when it is too large for that."""
    return round_half_up(F.col("price")).try_cast(DIM_PRICE)


def line_revenue(quantity: str) -> Column:
    """Quantity times the full-precision master price, in cents; null when it is too large for the fact table."""
    return round_half_up(F.col(quantity) * F.col("price")).try_cast(REVENUE)


def amounts_fit(quantity: str = "quantity") -> Column:
    """Whether a line with a known product can be stored; a load sets the others aside."""
    return line_revenue(quantity).isNotNull() & product_price().isNotNull()


def reject_reason() -> Column:
    """Why a staged line was set aside."""
    return F.when(F.col("quantity_value").isNull(), F.lit(INVALID_QUANTITY)).otherwise(F.lit(AMOUNT_TOO_LARGE))


def stage_lines(
    wh: Warehouse,
    lines: DataFrame,
    masters: Masters,
    batch_id: str,
    *,
    drop_loaded: bool = True,
    deduped: DataFrame | None = None,
    fallback_date=FALLBACK_DATE,
) -> dict[str, int]:
    """Dedup, type, match and date the batch's lines and write them to staging.

    ``deduped`` may be given when the caller already holds one line per pair
    (a stream keeps that state itself); these are then the lines read. They are
    few, so their dates are read in place: a lookup would take longer to build.
    Returns the line counts of the batch.
    """
    if deduped is None:
        first = dedup_transactions(lines, count_as="pair_lines")
    else:
        first = deduped if "pair_lines" in deduped.columns else deduped.withColumn("pair_lines", F.lit(None))
    first = first.withColumn("pair_lines", F.col("pair_lines").cast("bigint"))
    loaded_flag = F.lit(False)
    load_no = wh.load_number(batch_id)
    if drop_loaded and load_no > 1:
        # The lines as they came name the same orders, without a second dedup.
        marked = loaded_pairs(wh, load_no, lines).withColumn("__loaded", F.lit(True))
        first = first.join(marked, PAIR, "left")
        loaded_flag = F.coalesce(F.col("__loaded"), F.lit(False))
    products = masters.products.withColumn("__matched", F.lit(True))
    q = quantity_value(F.col("quantity"))
    staged = (
        first.withColumn("__already", loaded_flag)
        .withColumn("quantity_value", q)
        .join(products, "product_id", "left")
        .withColumn("revenue", line_revenue("quantity_value"))
        .withColumn(
            "status",
            F.when(F.col("__already"), F.lit(ALREADY_LOADED))
            .when(F.col("quantity_value").isNull(), F.lit(REJECTED))
            .when(F.col("__matched").isNull(), F.lit(UNMATCHED))
            .when(F.col("revenue").isNull() | product_price().isNull(), F.lit(REJECTED))
            .otherwise(F.lit(MATCHED)),
        )
    )
    if deduped is None:
        staged = with_sale_dates_by_lookup(staged, lines, fallback_date)
    else:
        staged = with_sale_dates(staged, fallback_date)
    wh.replace_batch("_staging", batch_id, staged)
    summary = (
        staging(wh, batch_id)
        .groupBy("status")
        .agg(F.count("*").alias("n"), F.sum("pair_lines").alias("read"))
        .collect()
    )
    by_status = {r["status"]: r["n"] for r in summary}
    lines_read = sum((r["read"] if deduped is None else r["n"]) or 0 for r in summary)
    return {
        "lines_read": int(lines_read),
        "unique_lines": int(sum(by_status.values())),
        "rejected_lines": int(by_status.get(REJECTED, 0)),
        "unmatched_lines": int(by_status.get(UNMATCHED, 0)),
        "matched_lines": int(by_status.get(MATCHED, 0)),
        "already_loaded_lines": int(by_status.get(ALREADY_LOADED, 0)),
        "load_no": load_no,
    }


def staging(wh: Warehouse, batch_id: str, status: str | None = None) -> DataFrame:
    df = wh.read_batch("_staging", batch_id)
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    return df


def matched_lines(wh: Warehouse, batch_id: str) -> DataFrame:
    """The staged lines of a batch that become facts, with typed quantity."""
    return (
        staging(wh, batch_id, MATCHED)
        .drop("quantity")
        .withColumnRenamed("quantity_value", "quantity")
    )


def product_first_seen(matched: DataFrame) -> DataFrame:
    """Product-level view of a batch: attributes and the arrival position of its first line."""
    first_seen = F.min(F.struct("received_at", "feed_file", "line_no")).alias("first_seen")
    return matched.groupBy("product_id").agg(first_seen, *[F.any_value(c).alias(c) for c in PRODUCT_ATTRIBUTES])


def run_together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that do not depend on each other at the same time.

    The queries of a small batch are short, so one after another they would
    mostly wait to be planned and started.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            running.result()


def _nothing_new(existing: DataFrame | None, candidates: DataFrame, natural: str) -> bool:
    """Whether a stored table already has all ``candidates``, as is usual once a stream has run for a while."""
    return existing is not None and new_members(existing, candidates, natural).isEmpty()


def _merge(wh: Warehouse, table: str, candidates: DataFrame, natural: str, key: str, batch_id: str) -> None:
    existing = wh.read_or_none(table)
    if _nothing_new(existing, candidates, natural):
        return
    fresh = assign_keys(existing, candidates, natural, key)
    wh.append(table, fresh.withColumn("load_batch", F.lit(batch_id)))


def batch_members(matched: DataFrame) -> DataFrame:
    """Distinct customers, sale dates and feed files of a batch's matched lines, in one pass.

    A single grouping-sets aggregate (map-side partial, so hot values collapse
    before the shuffle); ``gid`` tells the three sets apart.
    """
    return matched.groupingSets(
        [["customer_id"], ["full_date"], ["feed_file"]], "customer_id", "full_date", "feed_file"
    ).agg(F.min("received_at").alias("received_at"), F.grouping_id().alias("gid"))


CUSTOMER_SET, DATE_SET, FILE_SET = 3, 5, 6


def load_dimensions(wh: Warehouse, batch_id: str, masters: Masters) -> DataFrame:
    """Append the batch's new dimension members; returns the product-level view (cached)."""
    wh.ensure_checkpoint_dir()
    matched = matched_lines(wh, batch_id)
    products = product_first_seen(matched).cache()
    members = batch_members(matched).cache()

    def merge_suppliers() -> None:
        suppliers = first_value_per_key(products, ["supplier_id"], "supplier_name", ["first_seen"])
        _merge(wh, "dim_supplier", suppliers, "supplier_id", "supplier_key", batch_id)

    def merge_stores() -> None:
        stores = first_value_per_key(products, ["store_id"], "store_name", ["first_seen"]).withColumn(
            "city_category", F.lit(None).cast("string")
        )
        _merge(wh, "dim_store", stores, "store_id", "store_key", batch_id)

    def merge_customers() -> None:
        customer_ids = members.where(F.col("gid") == CUSTOMER_SET).select("customer_id")
        fresh_ids = new_members(wh.read_or_none("dim_customer"), customer_ids, "customer_id")
        customers = lookup_customers(fresh_ids, masters.customers)
        _merge(wh, "dim_customer", customers, "customer_id", "customer_key", batch_id)

    def merge_dates() -> None:
        dates = members.where(F.col("gid") == DATE_SET).select(*calendar_columns(F.col("full_date")))
        existing = wh.read_or_none("dim_date")
        if not _nothing_new(existing, dates, "full_date"):
            fresh_dates = new_members(existing, dates, "full_date")
            wh.append("dim_date", fresh_dates.withColumn("load_batch", F.lit(batch_id)))

    def register_files() -> None:
        files = members.where(F.col("gid") == FILE_SET).select("feed_file", "received_at")
        registry = wh.read_or_none("feed_files")
        fresh_files = dense_index(
            new_members(registry, files, "feed_file"), ["received_at", "feed_file"], "file_seq", next_key(registry, "file_seq")
        )
        wh.append("feed_files", fresh_files.withColumn("load_batch", F.lit(batch_id)))

    run_together(wh.spark, merge_suppliers, merge_stores, merge_customers, merge_dates, register_files)
    members.unpersist()

    # The dimension tables are small Parquet folders: Spark broadcasts them
    # after checking their size on disk against its broadcast threshold.
    supplier_keys = wh.read("dim_supplier").select("supplier_id", "supplier_key")
    store_keys = wh.read("dim_store").select("store_id", "store_key")
    product_rows = (
        products.join(supplier_keys, "supplier_id")
        .join(store_keys, "store_id")
        .select(
            "product_id",
            "product_category",
            product_price().alias("price"),
            "supplier_key",
            "store_key",
        )
    )
    _merge(wh, "dim_product", product_rows, "product_id", "product_key", batch_id)
    return products


def load_facts(wh: Warehouse, batch_id: str, products: DataFrame) -> None:
    """Resolve the five keys of every matched line and replace the batch's fact partitions.

    Product, supplier and store keys are resolved once per product (a small,
    cached product-level table) and reach the lines in one join; customer and
    file keys come from their tables. Each of these sides is broadcast when
    Spark's size check allows, else joined by shuffle with skew splitting.
    """
    matched = matched_lines(wh, batch_id)
    product_keys = (
        products.select("product_id", "supplier_id", "store_id")
        .join(wh.read("dim_product").select("product_id", "product_key"), "product_id")
        .join(wh.read("dim_supplier").select("supplier_id", "supplier_key"), "supplier_id")
        .join(wh.read("dim_store").select("store_id", "store_key"), "store_id")
        .select("product_id", "product_key", "supplier_key", "store_key")
    )
    customer_keys = wh.read("dim_customer").select("customer_id", "customer_key")
    file_seqs = wh.read("feed_files").select("feed_file", "file_seq")
    facts = (
        # File names are replaced by numbers before the joins that may have to move the lines.
        matched.join(file_seqs, "feed_file")
        .withColumn("sales_id", F.shiftleft(F.col("file_seq"), FILE_SEQ_SHIFT) + F.col("line_no"))
        .join(F.broadcast(product_keys) if is_small(products) else product_keys, "product_id")
        .join(customer_keys, "customer_id")
        .select(
            "sales_id",
            "customer_key",
            "product_key",
            "supplier_key",
            "store_key",
            date_key(F.col("full_date")).alias("date_key"),
            "order_id",
            "quantity",
            "revenue",
            F.year("full_date").alias("year"),
        )
    )
    wh.replace_batch("fact_sales", batch_id, facts)


def write_set_aside(wh: Warehouse, batch_id: str) -> None:
    """Store the lines of a batch that do not become facts: rejected ones, and those waiting for their product."""
    rejected = staging(wh, batch_id, REJECTED).select(*FEED_COLUMNS, reject_reason().alias("reason"))
    unmatched = staging(wh, batch_id, UNMATCHED)
    run_together(
        wh.spark,
        lambda: wh.replace_batch("rejects", batch_id, rejected),
        lambda: wh.replace_batch("unmatched", batch_id, unmatched),
    )


def write_load_log(wh: Warehouse, batch_id: str, counts: dict[str, int]) -> None:
    df = wh.spark.createDataFrame([{**counts, "batch_id": batch_id}], STORAGE_SCHEMAS["load_log"])
    wh.replace_batch("load_log", batch_id, df)


def load_batch(
    wh: Warehouse,
    lines: DataFrame,
    product_extract: DataFrame,
    customer_extract: DataFrame,
    batch_id: str = "batch",
    *,
    drop_loaded: bool = True,
    deduped: DataFrame | None = None,
    masters: Masters | None = None,
) -> dict[str, int]:
    """Load one batch of scanned feed lines into the warehouse; returns its line counts.

    ``masters`` may hold masters already cleaned by the caller (a stream
    cleans its static masters once); otherwise the extracts are cleaned here.
    """
    wh.ensure_checkpoint_dir()
    wh.finish_rewrite()
    owned = masters is None
    if owned:
        masters = Masters.clean(product_extract, customer_extract)
    try:
        counts = stage_lines(wh, lines, masters, batch_id, drop_loaded=drop_loaded, deduped=deduped)

        def load_matched() -> None:
            products = load_dimensions(wh, batch_id, masters)
            load_facts(wh, batch_id, products)
            products.unpersist()

        run_together(wh.spark, lambda: write_set_aside(wh, batch_id), load_matched)
        write_load_log(wh, batch_id, counts)
    finally:
        if owned:
            masters.release()
    return counts


def combined_product_extract(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Rows of ``preferred`` followed by rows of ``fallback``, renumbered so the first wins per id."""
    offset = preferred.agg(F.max("line_no")).first()[0] or 0
    return preferred.unionByName(fallback.withColumn("line_no", F.col("line_no") + F.lit(int(offset))))


def replay_unmatched(wh: Warehouse, product_extract: DataFrame, customer_extract: DataFrame) -> dict[str, int]:
    """Load the lines that waited for their product, as far as ``product_extract`` has it; returns line counts.

    The waiting lines are loaded like a new batch, so existing facts and
    members stay as they are. Lines still without a product go on waiting, now
    under the new batch; then the earlier batches' lists are emptied. A run
    that stops in between leaves lines in two lists, which the next run reads
    as one, and drops those that have become facts.
    """
    batch_id = f"replay-{wh.load_number('')}"
    waiting = wh.read("unmatched")
    earlier = [r["batch_id"] for r in waiting.select("batch_id").distinct().collect()]
    counts = load_batch(wh, waiting.select(*FEED_COLUMNS), product_extract, customer_extract, batch_id)
    for name in earlier:
        wh.replace_batch("unmatched", name, wh.spark.createDataFrame([], waiting.schema))
    return counts


def rebuild(wh: Warehouse, lines: DataFrame, product_extract: DataFrame, customer_extract: DataFrame) -> dict[str, int]:
    """Empty the warehouse and load it anew, so that changed master data reaches existing members."""
    wh.create_star_schema(reset=True)
    return load_batch(wh, lines, product_extract, customer_extract)
