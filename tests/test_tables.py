"""The stored tables: their declaration, dropping and folding."""

from __future__ import annotations

from starloom.operators.calendar import dim_date
from starloom.plans import jobs
from starloom.plans import pipeline as P
from starloom.plans.warehouse import Warehouse
from starloom.schemas import CHANGING_DIMENSIONS, WAREHOUSE
from starloom.sources.logs import Logs
from tests.few_rows import PARENTS, check, row, write_logs


def contents(wh):
    return {name: sorted(map(repr, wh.table(name).collect())) for name in [*CHANGING_DIMENSIONS, "fact_sales_order", "order_versions"]}


def test_all_tables_exist_before_the_first_load(spark, scratch):
    wh = Warehouse(spark, scratch).create(dim_date(spark))
    found = P.described_columns(wh).collect()
    assert len(found) == 59 and {r.table_name for r in found} == set(WAREHOUSE)
    assert all(r["rows"] == (4018 if r.table_name == "dim_date" else 0) and r.nulls == 0 for r in found)
    fact = [(r.position, r.column_name, r.data_type, r.required) for r in found if r.table_name == "fact_sales_order"]
    assert fact[0] == (1, "sales_record_id", "bigint", True) and fact[9][1:3] == ("unit_price", "decimal(10,2)")
    assert {(r.table_name, r.column_name) for r in found if not r.required} == {
        ("dim_counterparty", "counterparty_legal_address_line_2"), ("dim_counterparty", "counterparty_legal_district"),
        ("dim_counterparty", "counterparty_legal_city"), ("dim_location", "address_line_2"), ("dim_location", "district"),
        ("dim_date", "day_name"), ("dim_date", "month_name"),
        ("dim_transaction", "sales_order_id"), ("dim_transaction", "purchase_order_id")}


def test_no_row_survives_a_new_start(spark, scratch):
    first = write_logs(spark, f"{scratch}/first", PARENTS | {"sales_order": [row("sales_order", k, 1) for k in (1, 2, 3)]})
    second = write_logs(spark, f"{scratch}/second", PARENTS | {"sales_order": [row("sales_order", 7, 1)]})
    for source_dir, orders in ((first, {1, 2, 3}), (second, {7})):
        columns = jobs.warehouse_init(spark, source_dir, out_dir=f"{scratch}/out").collect()
        assert {r["rows"] for r in columns if r.table_name == "fact_sales_order"} == {len(orders)}
        assert {r.sales_order_id for r in Warehouse(spark, f"{scratch}/out/warehouse").fact().collect()} == orders


def test_folding_changes_no_read_and_no_later_run(spark, scratch):
    orders = [row("sales_order", k, n) for k, n in ((1, 1), (2, 1), (1, 2), (3, 3))]
    places = PARENTS["address"] + [row("address", 1, 2, city="elsewhere"), row("address", 2, 2)]
    logs = Logs(spark, write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": orders, "address": places}))
    folded, plain = Warehouse(spark, f"{scratch}/folded"), Warehouse(spark, f"{scratch}/plain")
    for wh in (folded, plain):
        P.catch_up(logs, wh, [check(1), check(2)])
    before = contents(folded)
    result = {r.table_name: tuple(r)[1:] for r in P.fold_all(folded).collect()}
    assert result["fact_sales_order"] == (2, 3, 3, 0) and result["dim_location"] == (2, 3, 2, 0)
    assert contents(Warehouse(spark, f"{scratch}/folded")) == before
    assert {r.table_name: tuple(r)[1:] for r in P.fold_all(folded).collect()} == result
    assert P.run_window(logs, folded, check(2)).skipped
    for wh in (folded, plain):
        P.run_window(logs, wh, check(3))
    assert contents(folded) == contents(plain) != before


def test_a_base_that_differs_is_not_used(spark, scratch, monkeypatch):
    logs = Logs(spark, write_logs(spark, f"{scratch}/in", PARENTS | {"sales_order": [row("sales_order", 1, 1)]}))
    wh = Warehouse(spark, f"{scratch}/wh")
    P.run_window(logs, wh, check(1))
    before, write = contents(wh), Warehouse.write_run
    monkeypatch.setattr(Warehouse, "write_run", lambda self, name, df, *rest: write(self, name, df.limit(0), *rest))
    assert wh.fold("fact_sales_order") == (1, 1)
    assert contents(Warehouse(spark, f"{scratch}/wh")) == before
