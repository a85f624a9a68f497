"""Warehouse runs, streams and plans on the small tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from starloom.operators.versions import latest_row_versions
from starloom.plans import jobs, pipeline as P, reports
from starloom.plans.reconcile import reconcile
from starloom.plans.warehouse import Warehouse
from starloom.sources.extract import extract_window
from starloom.sources.logs import Logs

ENDS = ["2024-06-30 00:00:00", "2025-03-31 00:00:00", "2026-01-01 00:00:00"]


def counts(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_runs_one_by_one_equal_one_rebuild(spark, small, scratch):
    logs = Logs(spark, small)
    inc, full = Warehouse(spark, f"{scratch}/inc"), Warehouse(spark, f"{scratch}/full")
    P.catch_up(logs, inc, ENDS)
    P.run_window(logs, full, ENDS[-1])
    result = counts(reconcile(inc, full))
    for name in ["dim_counterparty", "dim_currency", "dim_design", "dim_location", "dim_staff"]:
        assert result[name][2] == 0, name
    # Facts differ only where an earlier run rejected a version for a reference a later run supplied.
    rejected = inc.rejects().where("table_name = 'fact_sales_order'").count()
    assert result["fact_current"][2] <= rejected


def test_replaying_a_published_run_changes_nothing(spark, small, scratch):
    logs = Logs(spark, small)
    wh = Warehouse(spark, f"{scratch}/wh")
    P.run_window(logs, wh, ENDS[0])
    P.run_window(logs, wh, ENDS[1])
    before = (wh.fact().count(), wh.dimension("dim_counterparty").count(), wh.commits().count())
    assert P.run_window(logs, wh, ENDS[1]).skipped
    assert P.run_window(logs, wh, ENDS[0]).skipped
    assert (wh.fact().count(), wh.dimension("dim_counterparty").count(), wh.commits().count()) == before


def test_a_stopped_run_is_invisible_and_its_retry_is_clean(spark, small, scratch):
    logs = Logs(spark, small)
    clean, broken = Warehouse(spark, f"{scratch}/clean"), Warehouse(spark, f"{scratch}/broken")
    for wh in (clean, broken):
        P.run_window(logs, wh, ENDS[0])
    P.run_window(logs, clean, ENDS[1])
    # The stopped attempt wrote raw partitions but never published.
    _, deltas = P.transform_batch(logs, ENDS[0], ENDS[1])
    broken.write_run("dim_counterparty", deltas["dim_counterparty"], ENDS[1])
    broken.write_run("fact_sales_order", spark.createDataFrame([], broken.fact().schema), ENDS[1])
    assert broken.dimension("dim_counterparty").count() == Warehouse(
        spark, f"{scratch}/broken").dimension("dim_counterparty").count()
    P.run_window(logs, broken, ENDS[1])
    assert counts(P.table_rows(broken)) == counts(P.table_rows(clean))
    assert broken.fact().exceptAll(clean.fact()).count() == 0


def test_ingest_runs_capture_each_change_once(spark, small, scratch):
    source = Logs(spark, small)
    log = P.ChangeLog(spark, f"{scratch}/log")
    first = counts(P.ingest_batch(source, log, "2024-01-01 00:00:00"))
    second = counts(P.ingest_batch(source, log, "2025-01-01 00:00:00"))
    again = counts(P.ingest_batch(source, log, "2025-01-01 00:00:00"))
    assert all(v[0] == 0 for v in again.values()) and len(again) == 11
    assert log.watermark() == dt.datetime(2025, 1, 1)
    captured = log["sales_order"].drop("checked_at", "row_seq")
    expected = extract_window(source["sales_order"], "sales_order", hi="2025-01-01 00:00:00")
    assert captured.exceptAll(expected).count() == 0 and expected.exceptAll(captured).count() == 0
    assert first["sales_order"][0] + second["sales_order"][0] == expected.count()
    # Within a run, the newest version of a key has the highest position.
    w = log["sales_order"]
    newest = latest_row_versions(w, "sales_order_id")
    top = w.groupBy("sales_order_id", "checked_at").agg(F.max("last_updated").alias("m"))
    assert newest.join(top, ["sales_order_id", "checked_at"]).where("last_updated != m").count() == 0


def test_report_plans_stay_in_the_jvm_and_push_filters(spark, small):
    plan = reports.sales_by_country(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    windowed = jobs.dim_design(spark, small, None, "2024-01-01 00:00:00")
    scan = windowed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(checked_at), LessThanOrEqual(checked_at" in scan


def test_history_equals_one_refresh_per_check(spark, small):
    """Brute force: run the refresh for every check of both logs in turn."""
    from starloom.operators import dimensions as D
    from starloom.operators import history as Hi

    logs = Logs(spark, small)
    cp, ad = logs["counterparty"], logs["address"]
    checks = sorted({r[0] for r in cp.select("checked_at").union(ad.select("checked_at")).distinct().collect()})
    expected = []
    prev = None
    for c in checks:
        for r in D.counterparty_refresh(cp, ad, prev, c).collect():
            expected.append((r["counterparty_id"], c) + tuple(r)[1:])
        prev = c
    got = Hi.counterparty_history(cp, ad)
    rows = [(r["counterparty_id"], r["valid_from"]) + tuple(r)[3:] for r in got.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    current = got.where("valid_to IS NULL").drop("valid_from", "valid_to")
    full = D.dim_counterparty(cp, ad)
    assert current.exceptAll(full).count() == 0 and full.exceptAll(current).count() == 0


def test_dimension_upsert_equals_a_full_build_and_replays_unchanged(spark, small, scratch):
    lo, hi = "2025-06-01 00:00:00", "2025-07-01 00:00:00"
    got = jobs.dimension_upsert(spark, small, lo, hi, out_dir=f"{scratch}/u")
    full = jobs.dim_counterparty(spark, small, None, hi)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    from starloom.operators import dimensions as D
    from starloom.plans.snapshots import SnapshotTable

    table = SnapshotTable(spark, f"{scratch}/u")
    delta = jobs.counterparty_refresh(spark, small, lo, hi)
    table.publish(D.upsert(table.current(), delta, "counterparty_id"), hi)
    again = table.current()
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_compacted_dimensions_read_the_same(spark, small, scratch):
    logs = Logs(spark, small)
    plain, folded = Warehouse(spark, f"{scratch}/plain"), Warehouse(spark, f"{scratch}/folded")
    lo = None
    for hi in ENDS:
        P.run_window(logs, plain, hi, compact_every=0)
        P.run_window(logs, folded, hi, compact_every=2)
        lo = hi
    assert folded.commits().where(F.col("table_name").endswith("_base")).count() > 0
    for name in ["dim_counterparty", "dim_staff", "dim_location"]:
        a, b = plain.dimension(name), Warehouse(spark, f"{scratch}/folded").dimension(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert counts(P.table_rows(plain)) == counts(P.table_rows(folded))


def test_partitions_of_a_stopped_attempt_stay_hidden_after_later_runs(spark, small, scratch):
    logs = Logs(spark, small)
    clean, broken = Warehouse(spark, f"{scratch}/clean"), Warehouse(spark, f"{scratch}/broken")
    for wh in (clean, broken):
        P.run_window(logs, wh, ENDS[0])
    # An attempt at (ENDS[0], ENDS[1]] stops after writing; the next run covers (ENDS[0], ENDS[2]].
    _, deltas = P.transform_batch(logs, ENDS[0], ENDS[1])
    broken.write_run("dim_counterparty", deltas["dim_counterparty"].limit(1), ENDS[1])
    broken.write_run("fact_sales_order", broken.fact().limit(3), ENDS[1])
    for wh in (clean, broken):
        P.run_window(logs, wh, ENDS[2])
    assert counts(P.table_rows(broken)) == counts(P.table_rows(clean))
    assert broken.fact().exceptAll(clean.fact()).count() == 0
    source = Logs(spark, small)
    log = P.ChangeLog(spark, f"{scratch}/log")
    P.ingest_batch(source, log, ENDS[0])
    log.write_run("sales_order", source["sales_order"].limit(5), ENDS[1])
    P.ingest_batch(source, log, ENDS[2])
    expected = extract_window(source["sales_order"], "sales_order", hi=ENDS[2])
    got = log["sales_order"].drop("checked_at", "row_seq")
    assert got.count() == expected.count()


def test_a_scheduled_run_after_a_failed_load_covers_both_windows(spark, small, scratch):
    source = Logs(spark, small)
    log, wh = P.ChangeLog(spark, f"{scratch}/log"), Warehouse(spark, f"{scratch}/wh")
    P.scheduled_run(source, log, wh, ENDS[0], f"{scratch}/d")
    P.ingest_batch(source, log, ENDS[1])  # its load never ran
    P.scheduled_run(source, log, wh, ENDS[2], f"{scratch}/d")
    clean_log, clean = P.ChangeLog(spark, f"{scratch}/log2"), Warehouse(spark, f"{scratch}/wh2")
    for hi in ENDS:
        P.scheduled_run(source, clean_log, clean, hi, f"{scratch}/d2")
    for name in ["dim_counterparty", "dim_staff", "dim_location", "dim_design", "dim_currency"]:
        a, b = wh.dimension(name), clean.dimension(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert wh.fact().count() + wh.rejects().where("table_name = 'fact_sales_order'").count() == \
        clean.fact().count() + clean.rejects().where("table_name = 'fact_sales_order'").count()
