"""Reads of stored runs touch the partitions that they need."""

from __future__ import annotations

from glob import glob

import pytest

from starloom.operators.versions import in_window
from starloom.plans import pipeline as P
from starloom.plans import warehouse as W
from starloom.sources.logs import Logs
from tests.few_rows import PARENTS, check, row, write_logs


@pytest.fixture(autouse=True)
def whole_plans(spark):
    """Plans with all of their filters."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partition_filters(df) -> str:
    return plan(df).partition("PartitionFilters: [")[2].partition("PushedFilters")[0]


def test_a_window_of_captures_is_a_range_of_partitions(spark, scratch):
    source = Logs(spark, write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": [row("sales_order", k, k) for k in (1, 2, 3)]}))
    log = P.ChangeLog(spark, f"{scratch}/log")
    for n in (2, 3, 4):
        P.ingest_batch(source, log, check(n))
    window = in_window(log["sales_order"], check(2), check(3))
    assert "run" in partition_filters(window) and " > " in partition_filters(window)
    assert {str(r.checked_at) for r in window.collect()} <= {str(check(3))}
    assert log["sales_order"].count() == sum(in_window(log["sales_order"], lo, hi).count() for lo, hi in (
        (None, check(2)), (check(2), check(3)), (check(3), None)))


def test_many_runs_read_as_few_do(spark, scratch, monkeypatch):
    logs = Logs(spark, write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": [row("sales_order", k, k) for k in (1, 2, 3)]}))
    wh = W.Warehouse(spark, f"{scratch}/wh")
    P.catch_up(logs, wh, [check(1), check(2)])
    # A stopped attempt: its rows must not be seen.
    wh.write_run("fact_sales_order", wh.fact(), check(9))
    named = sorted(map(tuple, wh.fact().collect()))
    assert "run" in partition_filters(wh.fact()) and "Join" not in plan(wh.fact())
    monkeypatch.setattr(W, "NAMED_RUNS", 1)
    joined = W.Warehouse(spark, f"{scratch}/wh")
    assert joined.last_commit().since(None) is None and "Join" in plan(joined.fact())
    assert sorted(map(tuple, joined.fact().collect())) == named
    P.run_window(logs, joined, check(3))
    assert [r.sales_order_id for r in joined.fact().orderBy("sales_record_id").collect()] == [1, 2, 3]


def test_a_load_writes_as_few_files_as_its_rows_need(spark, scratch):
    orders = [row("sales_order", k, k) for k in range(1, 41)] + [row("sales_order", 50, 41, staff_id=9)]
    wh = W.Warehouse(spark, f"{scratch}/wh")
    P.run_window(Logs(spark, write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": orders})), wh, check(50))
    assert (wh.fact().count(), wh.rejects().count(), wh.order_versions().count()) == (40, 1, 41)
    run = W.run_id(check(50))
    for table in ("fact_sales_order", "order_versions", "rejects"):
        assert 1 <= len(glob(f"{scratch}/wh/{table}/run={run}/**/*.parquet", recursive=True)) <= 2
    assert not glob(f"{scratch}/wh/_staged/*")
