"""Run any named report over a stored warehouse.

``REPORTS`` maps each report name to its function; parameters (``year``,
``as_of``, ``top``) are passed through by keyword. Unknown names and failing
queries raise instead of returning an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.plans import monitor, quality, reports
from tillstar.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "q01_top_products_by_day_type": reports.q01_top_products_by_day_type,
    "q02_demographics": reports.q02_demographics,
    "q03_category_by_occupation": reports.q03_category_by_occupation,
    "q04_gender_age_quarterly": reports.q04_gender_age_quarterly,
    "q05_top_occupations": reports.q05_top_occupations,
    "q06_city_marital_monthly": reports.q06_city_marital_monthly,
    "q06_city_marital_last_6_months": reports.q06_city_marital_last_6_months,
    "q07_avg_by_stay": reports.q07_avg_by_stay,
    "q08_top_cities": reports.q08_top_cities,
    "q09_monthly_growth": reports.q09_monthly_growth,
    "q10_day_type_by_age": reports.q10_day_type_by_age,
    "q11_top_products_unordered": reports.q11_top_products_unordered,
    "q12_store_quarterly_growth": reports.q12_store_quarterly_growth,
    "q13_supplier_contribution": reports.q13_supplier_contribution,
    "q14_seasonal_sales": reports.q14_seasonal_sales,
    "q15_monthly_volatility": reports.q15_monthly_volatility,
    "q16_product_affinity": reports.q16_product_affinity,
    "q17_revenue_rollup": reports.q17_revenue_rollup,
    "q18_half_year_split": reports.q18_half_year_split,
    "q19_revenue_spikes": reports.q19_revenue_spikes,
    "q20_store_quarterly_view": reports.q20_store_quarterly_view,
    "top_products_overall": reports.top_products_overall,
    "monthly_revenue": reports.monthly_revenue,
    "basket_size_distribution": reports.basket_size_distribution,
    "star_join": reports.star_join,
    "kpi_totals": monitor.kpi_totals,
    "kpi_totals_approx": monitor.kpi_totals_approx,
    "recent_sales": monitor.recent_sales,
    "check_constraints": quality.check_constraints,
    "dimension_keys": lambda wh: wh.dimension_keys(),
}


def run_report(wh: Warehouse, name: str, **params) -> DataFrame:
    """The rows of report ``name`` with ``params`` over warehouse ``wh``."""
    try:
        report = REPORTS[name]
    except KeyError:
        raise KeyError(f"unknown report {name!r}; known reports: {', '.join(sorted(REPORTS))}") from None
    return report(wh, **params)
