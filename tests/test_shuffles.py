"""What is shuffled and parsed, and that results don't depend on it."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators import checks
from starloom.plans.star import build_star
from starloom.schemas import CHECKED_AT, source
from starloom.sources import packets
from starloom.sources.logs import Logs
from tests.few_rows import PARENTS, check, row, write_logs


def test_orders_are_judged_without_being_dealt_out_by_currency(spark, scratch, monkeypatch):
    orders = [row("sales_order", 1, 1), row("sales_order", 2, 1, currency_id=9), row("sales_order", 3, 1, staff_id=None)]
    logs = Logs(spark, write_logs(spark, scratch, PARENTS | {"sales_order": orders}))
    want = {1: [], 2: ["foreign_key:currency_id"], 3: ["null:sales_staff_id"]}
    reasons = lambda star: {r.sales_order_id: r.reasons for r in star.judged.collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = build_star(logs)
        assert "hashpartitioning(currency_id" not in star.judged._jdf.queryExecution().executedPlan().toString()
        assert reasons(star) == want
        monkeypatch.setattr(checks, "NAMED_IDS", 0)
        assert reasons(build_star(logs)) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_current_orders_are_found_with_one_shuffle_by_order(spark, scratch):
    orders = [row("sales_order", 1, 1), row("sales_order", 1, 2, units_sold=7), row("sales_order", 1, 3, units_sold=7, last_updated=check(2)),
              row("sales_order", 2, 1)]
    current = build_star(Logs(spark, write_logs(spark, scratch, PARENTS | {"sales_order": orders}))).current_facts()
    assert current._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(sales_order_id") == 1
    assert {r.sales_order_id: r.units_sold for r in current.collect()} == {1: 7, 2: 5}


def test_packet_elements_are_not_parsed_for_every_column(spark):
    texts = spark.createDataFrame([("currency/1", 0, "[]")], "packet string, first_row int, value string").withColumn(
        CHECKED_AT, F.lit("2024-01-01").cast("timestamp_ntz"))
    good, _ = packets.import_packets(texts, "sales_order")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") + plan.count("get_json_object(") < len(source("sales_order").columns)


def test_repeated_captures_are_written_once(spark, scratch):
    orders = [row("sales_order", k, 1) for k in (1, 2, 2, 3)]
    log = Logs(spark, write_logs(spark, f"{scratch}/logs", {"sales_order": orders}))["sales_order"]
    packets.write_packets(packets.packet_objects(log, "sales_order"), f"{scratch}/packets")
    good, bad = packets.read_packets(spark, f"{scratch}/packets", "sales_order")
    assert bad.count() == 0
    assert sorted(map(str, good.collect())) == sorted(map(str, log.distinct().select(*good.columns).collect()))
