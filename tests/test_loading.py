"""Orders that can't be loaded at first, in runs, after a reload and in streams."""

from __future__ import annotations

import pytest

from starloom.plans import jobs
from starloom.plans import pipeline as P
from starloom.plans.warehouse import Warehouse
from starloom.sources.logs import Logs
from tests.few_rows import PARENTS, check, row, write_logs


@pytest.fixture()
def waiting(spark, scratch):
    """Order 1 comes before its buyer, and again after it; order 2 only before."""
    orders = [row("sales_order", k, 1, counterparty_id=2) for k in (1, 2)]
    orders += [row("sales_order", 3, 1), {**orders[0], "checked_at": check(3)}, row("sales_order", 4, 3)]
    buyers = PARENTS["counterparty"] + [row("counterparty", 2, 2)]
    return write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": orders, "counterparty": buyers})


def ids(wh):
    return {r.sales_order_id: r.sales_record_id for r in wh.fact().collect()}


def refused(wh):
    return sorted(r.key_value for r in wh.rejects().where("table_name = 'fact_sales_order'").collect())


def test_a_refused_order_is_loaded_when_captured_again(spark, waiting, scratch):
    wh, logs = Warehouse(spark, f"{scratch}/wh"), Logs(spark, waiting)
    P.run_window(logs, wh, check(1))
    assert ids(wh) == {3: 3} and refused(wh) == [1, 2]
    result = {r.table_name: r for r in P.run_window(logs, wh, check(3)).summary.collect()}["fact_sales_order"]
    assert ids(wh) == {1: 1, 3: 3, 4: 4} and refused(wh) == [2]
    assert (result.rows_after, result.loaded, result.rejected) == (3, 2, 0)
    assert P.run_window(logs, wh, check(3)).skipped and ids(wh) == {1: 1, 3: 3, 4: 4}


def test_an_order_that_stays_invalid_is_refused_once(spark, scratch):
    first = row("sales_order", 1, 1, design_id=9)  # a design that never comes
    source_dir = write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": [first, {**first, "checked_at": check(2)}]})
    wh, logs = Warehouse(spark, f"{scratch}/wh"), Logs(spark, source_dir)
    for n in (1, 2):
        P.run_window(logs, wh, check(n))
        assert ids(wh) == {} and refused(wh) == [1]


def test_reload_after_given_runs(spark, waiting, scratch):
    found = jobs.rejects_reload(spark, waiting, f"{scratch}/out", ends=[check(1), check(2)]).collect()
    assert {r.sales_order_id: (r.loaded, r.rejected_at) for r in found} == {1: (True, check(1)), 2: (True, check(1))}
