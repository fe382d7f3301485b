"""Data quality jobs: source-to-warehouse audit, schema rule checks and load summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.plans import load
from tillstar.operators.feed import INVALID_QUANTITY, PAIR
from tillstar.schemas import FEED_COLUMNS, MONEY_SUM
from tillstar.sources.warehouse import Warehouse

REVENUE_TOLERANCE = 1.0


def _totals(df: DataFrame, side: str, revenue: Column) -> DataFrame:
    return df.select(F.lit(side).alias("side"), revenue.alias("revenue"), F.col("quantity")).groupBy("side").agg(
        F.count("*").alias("rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
    )


def audit_reconciliation(enriched: DataFrame, wh: Warehouse) -> DataFrame:
    """Compare rows, revenue and quantity recomputed from the sources with the loaded facts.

    ``enriched`` is the typed feed joined to the product master (one row per
    line that should become a fact); lines that a load sets aside as too large
    do not count. Counts must match exactly; revenue within less than 1.00.
    'overall' passes only when all three do.
    """
    expected = _totals(enriched.where(load.amounts_fit()), "expected", load.line_revenue("quantity"))
    actual = _totals(wh.read("fact_sales"), "actual", F.col("revenue"))
    both = expected.unionByName(actual)

    def pick(side: str, metric: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(metric))), F.lit(0)).cast(MONEY_SUM)

    wide = both.agg(
        *[pick(side, m).alias(f"{side}_{m}") for side in ("expected", "actual") for m in ("rows", "revenue", "quantity")]
    )
    metrics = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"expected_{m}").alias("expected"), F.col(f"actual_{m}").alias("actual"))
            for m in ("rows", "revenue", "quantity")
        ]
    )
    long = wide.select(F.inline(metrics))
    passed = F.when(
        F.col("metric") == "revenue", F.abs(F.col("expected") - F.col("actual")) < F.lit(REVENUE_TOLERANCE)
    ).otherwise(F.col("expected") == F.col("actual"))
    checked = long.withColumn("status", F.when(passed, "PASS").otherwise("FAIL"))
    overall = checked.agg(
        F.lit("overall").alias("metric"),
        F.lit(None).cast(MONEY_SUM).alias("expected"),
        F.lit(None).cast(MONEY_SUM).alias("actual"),
        F.when(F.min(F.col("status") == "PASS"), "PASS").otherwise("FAIL").alias("status"),
    )
    return checked.unionByName(overall)


# Declared widths of the text columns (characters).
WIDTHS = {
    "dim_customer": {
        "customer_id": 20,
        "gender": 1,
        "age": 10,
        "occupation": 50,
        "city_category": 1,
        "stay_in_current_city_years": 5,
    },
    "dim_supplier": {"supplier_name": 255},
    "dim_store": {"store_name": 255, "city_category": 1},
    "dim_date": {"month_name": 20, "weekday": 10, "season": 10},
    "dim_product": {"product_id": 20, "product_category": 255},
    "fact_sales": {"order_id": 50},
}

PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_supplier": "supplier_key",
    "dim_store": "store_key",
    "dim_date": "date_key",
    "dim_product": "product_key",
    "fact_sales": "sales_id",
}

UNIQUE_KEYS = {
    "dim_customer": "customer_id",
    "dim_supplier": "supplier_id",
    "dim_store": "store_id",
    "dim_date": "full_date",
    "dim_product": "product_id",
}

NOT_NULL = {
    "dim_customer": ["customer_id"],
    "dim_supplier": ["supplier_id"],
    "dim_store": ["store_id"],
    "dim_date": ["full_date", "day", "month", "month_name", "quarter", "year", "week", "weekday", "season"],
    "dim_product": ["product_id", "price", "supplier_key", "store_key"],
    "fact_sales": [
        "customer_key",
        "product_key",
        "supplier_key",
        "store_key",
        "date_key",
        "order_id",
        "quantity",
        "revenue",
    ],
}

FOREIGN_KEYS = {
    "dim_product": {"supplier_key": "dim_supplier", "store_key": "dim_store"},
    "fact_sales": {
        "customer_key": "dim_customer",
        "product_key": "dim_product",
        "supplier_key": "dim_supplier",
        "store_key": "dim_store",
        "date_key": "dim_date",
    },
}


def _per_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(value, rows) for each of ``columns`` in one grouping-sets pass over ``df``.

    Map-side partial aggregation reduces every column to its distinct values
    before the shuffle, so key checks never move the table's rows themselves.
    """
    return df.groupingSets([[c] for c in columns], *columns).agg(
        F.count("*").alias("n"), F.grouping_id().alias("gid")
    )


def _values_of(per_value: DataFrame, columns: list[str], column: str) -> DataFrame:
    i = columns.index(column)
    mask = (1 << len(columns)) - 1 - (1 << (len(columns) - 1 - i))
    return per_value.where(F.col("gid") == mask).select(column, "n")


def _key_checks(wh: Warehouse, df: DataFrame, table: str) -> list[tuple[str, DataFrame]]:
    """Surplus repeats of the primary and natural keys and orphaned foreign keys of one table."""
    pk = PRIMARY_KEYS[table]
    unique = [UNIQUE_KEYS[table]] if table in UNIQUE_KEYS else []
    foreign = list(FOREIGN_KEYS.get(table, {}))
    columns = [pk, *unique, *foreign]
    per_value = _per_value_counts(df, columns)
    out = []
    for column, rule in [(pk, f"pk:{pk}"), *[(u, f"unique:{u}") for u in unique]]:
        values = _values_of(per_value, columns, column).where(F.col(column).isNotNull())
        out.append((rule, values.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))))
    for column in foreign:
        parent = FOREIGN_KEYS[table][column]
        parents = wh.read(parent).select(F.col(PRIMARY_KEYS[parent]).alias(column))
        missing = _values_of(per_value, columns, column).join(parents, column, "left_anti")
        out.append((f"fk:{column}", missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))))
    return out


def _table_checks(wh: Warehouse, table: str) -> DataFrame:
    df = wh.read(table)
    checks: list[tuple[str, Column]] = []
    pk = PRIMARY_KEYS[table]
    checks.append((f"pk:{pk}", F.count_if(F.col(pk).isNull())))
    for column in NOT_NULL.get(table, []):
        checks.append((f"not_null:{column}", F.count_if(F.col(column).isNull())))
    for column, width in WIDTHS.get(table, {}).items():
        checks.append((f"width:{column}", F.count_if(F.char_length(F.col(column)) > width)))
    counted = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    rows = counted.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations")) for i, (rule, _) in enumerate(checks)]
            )
        )
    )
    for rule, counted_keys in _key_checks(wh, df, table):
        rows = rows.unionByName(counted_keys.select(F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations")))
    return rows.groupBy("rule").agg(F.sum("violations").cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), "rule", "violations"
    )


def check_constraints(wh: Warehouse) -> DataFrame:
    """One row per (table, rule) with the number of violating rows, zeros included."""
    out = None
    for table in PRIMARY_KEYS:
        checked = _table_checks(wh, table)
        out = checked if out is None else out.unionByName(checked)
    return out


SUMMARY_SCHEMA = (
    "lines_read bigint, duplicate_lines bigint, rejected_lines bigint, unmatched_lines bigint, facts bigint, "
    "unknown_customer_facts bigint, fallback_date_facts bigint, zero_price_facts bigint"
)


def load_quality_summary(wh: Warehouse, batch_id: str = "batch") -> DataFrame:
    """What one batch load read, dropped, rejected, failed to match and loaded.

    Three one-row aggregates (the batch's log entry, flags over its staged
    lines, unknown customers among its facts) are combined into one row.
    """
    log = wh.read("load_log").where(F.col("batch_id") == F.lit(batch_id)).first()
    flags = (
        load.staging(wh, batch_id, load.MATCHED)
        .agg(
            F.count_if(F.col("date_fallback")).alias("fallback"),
            F.count_if(F.col("price") == 0).alias("zero_price"),
        )
        .first()
    )
    unknown = (
        wh.read("fact_sales")
        .where(F.col("batch_id") == F.lit(batch_id))
        .select("customer_key")
        .join(wh.read("dim_customer").select("customer_key", "gender"), "customer_key")
        .agg(F.count_if(F.col("gender").isNull()).alias("unknown"))
        .first()
    )
    if log is None:
        return wh.spark.createDataFrame([], SUMMARY_SCHEMA)
    row = (
        log["lines_read"],
        log["lines_read"] - log["unique_lines"],
        log["rejected_lines"],
        log["unmatched_lines"],
        log["matched_lines"],
        unknown["unknown"],
        flags["fallback"],
        flags["zero_price"],
    )
    return wh.spark.createDataFrame([row], SUMMARY_SCHEMA)


def late_arrivals(wh: Warehouse, days: int = 14) -> DataFrame:
    """Per month of arrival: loaded lines, those whose sale date lies more than ``days`` before their
    file arrived, and the largest such gap. Lines whose date fell back are left out: their date is not real.
    """
    lines = wh.read("_staging").where(F.col("status") == F.lit(load.MATCHED)).where(~F.col("date_fallback"))
    gap = F.datediff(F.to_date("received_at"), F.col("full_date"))
    return (
        lines.select(
            F.year("received_at").alias("arrival_year"),
            F.month("received_at").alias("arrival_month"),
            gap.alias("days_late"),
        )
        .groupBy("arrival_year", "arrival_month")
        .agg(
            F.count("*").cast("bigint").alias("lines"),
            F.count_if(F.col("days_late") > days).cast("bigint").alias("late_lines"),
            F.max("days_late").alias("max_days_late"),
        )
        .orderBy("arrival_year", "arrival_month")
    )


def unknown_customer_sales(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Enriched lines whose customer_id has no row in the cleaned customer master."""
    return enriched.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "product_id", "customer_id", "quantity"
    )


def fallback_date_sales(enriched_with_dates: DataFrame) -> DataFrame:
    """Enriched lines whose sale date did not read as a date and took the fallback."""
    return enriched_with_dates.where(F.col("date_fallback")).select("order_id", "product_id", "sale_date")


def rejected_lines(wh: Warehouse) -> DataFrame:
    """The stored lines that loads have set aside because their quantity is not an integer."""
    return wh.read("rejects").where(F.col("reason") == INVALID_QUANTITY).select(*FEED_COLUMNS, "reason")


def waiting_lines(wh: Warehouse, batch_id: str) -> DataFrame:
    """The lines that one load left waiting for their product, and the fact that each has become since."""
    facts = (
        wh.read("fact_sales")
        .where(F.col("batch_id") != batch_id)
        .select("order_id", "product_key", F.col("revenue").alias("fact_revenue"))
        .join(wh.read("dim_product").select("product_key", "product_id"), "product_key")
    )
    loaded = F.col("fact_revenue").isNotNull()
    return (
        load.staging(wh, batch_id, load.UNMATCHED)
        .join(facts, PAIR, "left")
        .select(
            *PAIR,
            "customer_id",
            F.col("quantity_value").alias("quantity"),
            loaded.alias("loaded"),
            F.when(loaded, F.col("full_date")).alias("full_date"),
            F.col("fact_revenue").alias("revenue"),
        )
    )
