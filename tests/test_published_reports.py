"""Reports over a published warehouse, and the check of its references."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import check_foreign_keys
from starloom.plans import pipeline as P
from starloom.plans import reports
from starloom.plans.star import build_star, star_dimensions
from starloom.plans.warehouse import Warehouse
from starloom.sources.logs import Logs
from tests.compare import same_rows


@pytest.fixture(scope="module")
def published(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    P.run_window(Logs(spark, small), Warehouse(spark, folder), None)
    return folder


@pytest.mark.parametrize("report", [
    reports.sales_by_country, reports.top_designs_by_country, reports.top_staff_by_revenue,
    reports.sales_by_month, reports.sales_by_department, reports.sales_by_counterparty])
def test_reports_read_the_same_from_a_warehouse(spark, small, published, report):
    assert same_rows(report(spark, small, warehouse=published).toPandas(), report(spark, small).toPandas())


def test_a_warehouse_has_no_other_time(spark, small, published):
    with pytest.raises(ValueError):
        reports.sales_by_country(spark, small, hi="2024-01-01 00:00:00", warehouse=published)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_missing_references_are_those_that_hold_orders_back(spark, request, which):
    logs = Logs(spark, request.getfixturevalue(which))
    found = check_foreign_keys(logs["sales_order"], star_dimensions(logs)).select("sales_order_id", "last_updated", "column_name")
    reasons = build_star(logs).judged.select("sales_order_id", "last_updated", F.explode("reasons").alias("reason"))
    wanted = reasons.where("reason like 'foreign_key:%'").select(
        "sales_order_id", "last_updated", F.substring_index("reason", ":", -1).alias("column_name"))
    assert wanted.count() > 0
    assert same_rows(found.toPandas(), wanted.toPandas())


def test_facts_meet_only_missing_ids(spark, small):
    """No order is sorted for a join or shuffled to a dimension."""
    logs = Logs(spark, small)
    found = check_foreign_keys(logs["sales_order"], star_dimensions(logs))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin\b", plan)) == 1
    assert "BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()
