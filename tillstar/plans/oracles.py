"""Reference SQL (DuckDB dialect) stating the expected rows of jobs over the raw extracts.

Each ``sql/<name>.sql`` file holds the final query of one job; the shared
``sql/_cleaning.sql`` prelude restates the cleaning, dedup and matching rules
as common table expressions. Tests run them with DuckDB over the same Parquet
tables (registered as views under their names) and compare with the Spark
jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


# Names of the common table expressions of the cleaning prelude.
PRELUDE_TABLES = [
    "feed",
    "dedup",
    "quantities",
    "typed",
    "pm_filled",
    "pm",
    "cm_filled",
    "cm",
    "date_texts",
    "date_parts",
    "parsed_dates",
    "enriched",
    "sales",
    "suppliers",
    "stores",
    "wh",
]

# The split of the two-run load and the product extract of the second run:
# the refreshed extract's rows first, then the original extract's rows.
CUTOFF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
REFRESHED_PRODUCTS = (
    "(SELECT line_no, product_id, product_category, price, supplier_id, supplier_name, store_id, store_name "
    "FROM product_master_update UNION ALL "
    "SELECT line_no + (SELECT coalesce(max(line_no), 0) FROM product_master_update), product_id, product_category, "
    "price, supplier_id, supplier_name, store_id, store_name FROM product_master) AS product_master"
)


def prelude_for_run(suffix: str, feed_filter: str, products: str = "product_master") -> str:
    """The cleaning prelude over a filtered feed and a given product extract, tables renamed ``<name>_<suffix>``."""
    text = _read("_cleaning").strip()
    text = re.sub(r"^WITH\s*", "", text)
    text = text.replace("FROM sales_feed", f"FROM (SELECT * FROM sales_feed WHERE {feed_filter}) AS sales_feed")
    text = text.replace("FROM product_master\n", f"FROM {products}\n")
    for table in sorted(PRELUDE_TABLES, key=len, reverse=True):
        text = re.sub(rf"\b{table}\b(?!\.parquet)", f"{table}_{suffix}", text)
    return text


# Only lines of the second run whose pair the first run has not loaded.
SECOND_RUN_ONLY = """run2_new AS (
    SELECT w.*
    FROM wh_run2 w
    WHERE NOT EXISTS (SELECT 1 FROM wh_run1 a WHERE a.order_id = w.order_id AND a.product_id = w.product_id)
)"""

# What the job files name in braces: the cleaning rules over the whole feed or a part, with one product extract or another.
PARTS = {
    "prelude": _read("_cleaning").rstrip(),
    "whole": prelude_for_run("whole", "true"),
    "later": prelude_for_run("later", "true", "product_master_update"),
    "refreshed": prelude_for_run("refreshed", "true", REFRESHED_PRODUCTS),
    "two_runs": ",\n".join(
        [
            prelude_for_run("run1", f"received_at < {CUTOFF}"),
            prelude_for_run("run2", f"received_at >= {CUTOFF}", REFRESHED_PRODUCTS),
            SECOND_RUN_ONLY,
        ]
    ),
    "cutoff": CUTOFF,
}


def oracle(name: str) -> str:
    """Full SQL of job ``name``."""
    text = _read(name)
    for part, sql in PARTS.items():
        text = text.replace("{" + part + "}", sql)
    return text


ORACLE_SQL: dict[str, str] = {path.stem: oracle(path.stem) for path in sorted(SQL_DIR.glob("*.sql")) if path.stem[0] != "_"}
