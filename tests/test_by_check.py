"""Runs per check against the same runs loaded one by one, and streams fed file by file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starloom.operators.checks import check_foreign_keys, check_keys_and_nulls
from starloom.operators.versions import distinct_captures, latest_row_versions
from starloom.plans import by_check, jobs
from starloom.plans import pipeline as P
from starloom.plans.deletions import Deletions
from starloom.plans.warehouse import Warehouse
from starloom.schemas import CHANGING_DIMENSIONS, CHECKED_AT, ROW_SEQ, SOURCE_ORDER, STAR_SOURCES, source
from starloom.sources import packets
from starloom.sources.logs import Logs


def same(a, b):
    rows = lambda df: sorted(map(repr, df.select(*a.columns).collect()))
    return rows(a) == rows(b)


@pytest.fixture(scope="module")
def yearly(spark, small, tmp_path_factory):
    """The logs as if one check a year had captured them, so that loading check by check is quick."""
    folder = str(tmp_path_factory.mktemp("yearly"))
    for name in SOURCE_ORDER:
        t = source(name)
        end = F.make_date(F.year(CHECKED_AT), F.lit(12), F.lit(31)).cast("timestamp_ntz")
        place = F.row_number().over(Window.partitionBy(end).orderBy(CHECKED_AT, ROW_SEQ, t.key)).cast("int")
        log = Logs(spark, small)[name].withColumn(ROW_SEQ, place).withColumn(CHECKED_AT, end)
        log.select(*t.log_schema.names).write.parquet(f"{folder}/{t.log_name}.parquet")
    return folder


def test_all_checks_at_once_equal_runs_one_by_one(spark, yearly, scratch):
    logs, wh = Logs(spark, yearly), Warehouse(spark, f"{scratch}/wh")
    ends = [r[0] for r in logs["sales_order"].select(CHECKED_AT).distinct().orderBy(CHECKED_AT).collect()]
    P.catch_up(logs, wh, ends)
    assert len(ends) >= 3 and same(wh.fact(), by_check.fact(logs))
    rows = {r.table_name: r["rows"] for r in P.table_rows(wh).collect()}
    assert {r.table_name: r["rows"] for r in by_check.table_rows(logs).collect()}.items() <= rows.items()
    whole = Warehouse(spark, f"{scratch}/whole")
    P.load_each_check(logs, whole)
    assert all(same(wh.table(name), whole.table(name)) for name in [*CHANGING_DIMENSIONS, "fact_sales_order"])
    refused = [w.rejects().where("table_name = 'fact_sales_order'").select("key_value", F.array_sort("reasons").alias("reasons")) for w in (wh, whole)]
    assert same(*refused)
    history = by_check.fact_current_history(logs)
    assert history.where("valid_to is null").count() == wh.fact().select("sales_order_id").distinct().count()
    assert history.count() > history.where("valid_to is null").count()


def test_a_reference_that_comes_later_does_not_admit_an_order(spark, data_dir):
    logs = Logs(spark, os.path.join(data_dir, "sf0.01"))
    first = by_check.order_versions(logs).where("sales_order_id = 6").orderBy("sales_record_id").first()
    assert first.loaded_at is None and first.passes


def test_rejected_orders_are_loaded_once_their_references_are_there(spark, small, scratch):
    # Order 1 made up to come before its counterparty, order 2 with a date that is none.
    for name in STAR_SOURCES:
        log = Logs(spark, small)[name]
        if name == "sales_order":
            log = log.where("sales_order_id <= 3").withColumn("agreed_payment_date", F.when(
                F.col("sales_order_id") == 2, "2024-02-31").otherwise(F.col("agreed_payment_date")))
            early = log.where("sales_order_id = 1").agg(F.min(CHECKED_AT)).first()[0]
            buyer = log.where("sales_order_id = 1").first().counterparty_id
        log.write.parquet(f"{scratch}/in/{source(name).log_name}.parquet")
    late = Logs(spark, small)["counterparty"].withColumn(CHECKED_AT, F.when(
        F.col("counterparty_id") == buyer, F.lit("2030-01-01").cast("timestamp_ntz")).otherwise(F.col(CHECKED_AT)))
    late.write.mode("overwrite").parquet(f"{scratch}/in/counterparty.parquet")

    wh = lambda: Warehouse(spark, f"{scratch}/out/warehouse")
    first = jobs.rejects_reload(spark, f"{scratch}/in", f"{scratch}/out").collect()
    by_order = {r.sales_order_id: r for r in first}
    assert by_order[1].loaded and by_order[1].failed_columns == ""
    assert min(r.rejected_at for r in first if r.sales_order_id == 1) == early
    assert not by_order[2].loaded and by_order[2].failed_columns == "agreed_payment_date"
    loaded = {r.sales_record_id for r in first if r.loaded}
    ids = [r.sales_record_id for r in wh().fact().collect()]
    assert loaded <= set(ids) and len(ids) == len(set(ids))
    assert wh().rejects().where("table_name = 'fact_sales_order'").count() == len(first) - len(loaded)
    again = jobs.rejects_reload(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert {r.sales_record_id for r in again} == {r.sales_record_id for r in first if not r.loaded}
    assert not any(r.loaded for r in again) and wh().fact().count() == len(ids)


def test_loading_takes_up_where_the_warehouse_ends(spark, small, scratch):
    logs, wh = Logs(spark, small), Warehouse(spark, f"{scratch}/wh")
    for hi in ("2024-12-31 00:00:00", "2024-06-30 00:00:00", "2025-03-31 00:00:00", None, None):
        P.run_window(logs, wh, hi)
    assert wh.fact().count() == wh.fact().drop("sales_record_id").distinct().count()
    assert wh.dimension("dim_transaction").count() == logs["transaction"].select("transaction_id").distinct().count()


# Streams


def feed(spark, source_dir, names, folder, part, parts):
    """Adds one of several files of each table to a folder, as a writer would."""
    for name in names:
        rows = spark.read.parquet(f"{source_dir}/{name}.parquet").where(F.pmod(F.xxhash64("*"), F.lit(parts)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def in_three_steps(spark, source_dir, names, scratch, run):
    """Runs a stream over two files of each table, then again when a third has come."""
    for part in (0, 1):
        feed(spark, source_dir, names, f"{scratch}/in", part, 3)
    run(f"{scratch}/in", f"{scratch}/out")
    feed(spark, source_dir, names, f"{scratch}/in", 2, 3)
    return run(f"{scratch}/in", f"{scratch}/out")


# Tracing and validation on rows made up for the tests


def test_deletions_hide_keys_until_captured_again(spark, small, scratch):
    logs, hi = Logs(spark, small), "2025-06-01 00:00:00"
    store = Deletions(spark, f"{scratch}/deletions")
    held = {"address": logs["address"].select("address_id").where("address_id != 1")}
    assert [r.key_value for r in store.capture(logs, held, hi).collect()] == [1]
    assert store.capture(logs, held, hi).count() == 1
    assert store.current_rows(logs, "address", hi).where("address_id = 1").count() == 0
    assert store.current_rows(logs, "address", "2025-05-31 00:00:00").where("address_id = 1").count() == 1


def test_key_and_reference_checks_find_each_kind_of_fault(spark, small):
    dims = {"dim_design": spark.createDataFrame([(1, "a", "b", "c"), (1, "a", "b", "c"), (2, None, "b", "c")],
                                                "design_id long, design_name string, file_location string, file_name string")}
    found = {(r.key_value, r.problem, r.column_name, r["rows"]) for r in check_keys_and_nulls(dims, None).collect()}
    assert found == {(1, "duplicate_key", "design_id", 2), (2, "null", "design_name", 1)}
    from starloom.plans.star import star_dimensions

    logs = Logs(spark, small)
    order = logs["sales_order"].limit(1).select(*source("sales_order").columns).withColumns(
        {"design_id": F.lit(-5).cast("long"), "agreed_payment_date": F.lit("2050-01-01")})
    faults = {(r.column_name, r.missing_value) for r in check_foreign_keys(order, star_dimensions(logs)).collect()}
    assert {("design_id", "-5"), ("agreed_payment_date", "2050-01-01")} <= faults


# Packets


def test_packets_of_a_check_form_one_array_over_several_files(spark, small, scratch, monkeypatch):
    import json

    monkeypatch.setattr(packets, "SPREAD", 50)
    log = distinct_captures(Logs(spark, small)["address"], "address_id")
    packets.write_packets(packets.packet_rows(log, "address"), scratch)
    texts = packets.read_packet_texts(spark, scratch, "address")
    lines = texts.orderBy(CHECKED_AT, "first_row").collect()
    first = [r for r in lines if r[CHECKED_AT] == lines[0][CHECKED_AT]]
    array = json.loads("".join(r.value for r in first))
    assert len(array) == log.where(F.col(CHECKED_AT) == F.lit(lines[0][CHECKED_AT])).count() > 1
    good, bad = packets.import_packets(texts, "address")
    assert same(good, log) and bad.count() == 0


def test_packet_import_rejects_what_it_cannot_read(spark):
    # Made up for the test.
    values = ['[{"currency_id": 1, "currency_code": "GBP"},', '{"currency_id": null}]', "[7]", "{broken", '[{"currency_id": "x"}]', None]
    texts = spark.createDataFrame([(f"currency/{i}", i, v) for i, v in enumerate(values)], "packet string, first_row int, value string")
    good, bad = packets.import_packets(texts.withColumn(CHECKED_AT, F.lit("2024-01-01").cast("timestamp_ntz")), "currency")
    assert [(r.currency_id, r.currency_code, r.created_at) for r in good.collect()] == [(1, "GBP", None)]
    assert {r.position: r.reasons for r in bad.collect()} == {
        1: ["missing:currency_id"], 2: ["not_object"], 3: ["not_json"], 4: ["type:currency_id"], 5: ["not_json"]}
