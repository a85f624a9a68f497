"""Report jobs on the current version of every accepted order.

Given the folder of a published ``warehouse``, a report reads its tables, and
no order version is judged or numbered again. Without one it builds the star
from the change logs under ``source_dir``, as one run up to ``hi`` (default:
the newest check)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import analytics as A
from starloom.operators import facts
from starloom.plans.star import Star, build_star
from starloom.plans.warehouse import Warehouse
from starloom.schemas import CHANGING_DIMENSIONS
from starloom.sources.logs import Logs


class PublishedStar:
    """The tables of a warehouse, as its last published run left them."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.dims = {name: warehouse.dimension(name) for name in CHANGING_DIMENSIONS}
        self.dim_date = warehouse.dim_date()

    def current_facts(self) -> DataFrame:
        return facts.fact_current(self.warehouse.fact())


def star(spark: SparkSession, source_dir: str, hi=None, warehouse: str | None = None) -> Star | PublishedStar:
    if warehouse is None:
        return build_star(Logs(spark, source_dir), hi)
    if hi is not None:
        raise ValueError("a published warehouse is read as it stands: give either hi or warehouse")
    return PublishedStar(Warehouse(spark, warehouse))


def sales_by_country(spark: SparkSession, source_dir: str, hi=None, warehouse: str | None = None) -> DataFrame:
    s = star(spark, source_dir, hi, warehouse)
    return A.sales_by_country(s.current_facts(), s.dims["dim_location"], s.dims["dim_currency"])


def top_designs_by_country(spark: SparkSession, source_dir: str, hi=None, warehouse: str | None = None) -> DataFrame:
    s = star(spark, source_dir, hi, warehouse)
    return A.top_designs_by_country(s.current_facts(), s.dims["dim_location"], s.dims["dim_design"])


def top_staff_by_revenue(spark: SparkSession, source_dir: str, hi=None, currency_code: str = "GBP",
                         warehouse: str | None = None) -> DataFrame:
    s = star(spark, source_dir, hi, warehouse)
    return A.top_staff_by_revenue(s.current_facts(), s.dims["dim_staff"], s.dims["dim_currency"], currency_code)


def sales_by_month(spark: SparkSession, source_dir: str, hi=None, warehouse: str | None = None) -> DataFrame:
    s = star(spark, source_dir, hi, warehouse)
    return A.sales_by_month(s.current_facts(), s.dim_date, s.dims["dim_currency"])


def sales_by_department(spark: SparkSession, source_dir: str, hi=None, warehouse: str | None = None) -> DataFrame:
    s = star(spark, source_dir, hi, warehouse)
    return A.sales_by_department(s.current_facts(), s.dims["dim_staff"], s.dims["dim_currency"])


def sales_by_counterparty(spark: SparkSession, source_dir: str, hi=None, warehouse: str | None = None) -> DataFrame:
    s = star(spark, source_dir, hi, warehouse)
    return A.sales_by_counterparty(s.current_facts(), s.dims["dim_counterparty"], s.dims["dim_currency"])


def order_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_revisions(Logs(spark, source_dir)["sales_order"])


def approx_distinct_buyers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = Logs(spark, source_dir)
    return A.approx_distinct_buyers_by_country(logs["sales_order"], logs["address"])
