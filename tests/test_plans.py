"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import os

import pytest

from tillstar.plans import jobs

REPORTS = [
    "q01_top_products_by_day_type",
    "q02_demographics",
    "q05_top_occupations",
    "q09_monthly_growth",
    "q13_supplier_contribution",
    "q15_monthly_volatility",
    "q17_revenue_rollup",
    "q18_half_year_split",
    "q19_revenue_spikes",
    "star_join",
    "dedup_transactions",
    "enrich_with_products",
    "lookup_customers",
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_steps(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def _fact_scans(df):
    """The formatted-plan blocks of the scans of the fact table."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "fact_sales]" in b]


def test_year_filter_prunes_fact_partitions(spark, data_dir):
    df = jobs.q04_gender_age_quarterly(spark, os.path.join(data_dir, "sf0.001"))
    scans = _fact_scans(df)
    assert scans
    for block in scans:
        assert "PartitionFilters: [isnotnull(year" in block and "= 2024)" in block


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.q02_demographics(spark, os.path.join(data_dir, "sf0.001"))
    scans = _fact_scans(df)
    assert scans
    for block in scans:
        schema = block.split("ReadSchema: ")[1].splitlines()[0]
        assert schema == "struct<customer_key:bigint,revenue:decimal(12,2)>"
