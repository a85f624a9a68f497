"""Runnable jobs over the change logs in ``source_dir``.

Every job takes ``(spark, source_dir)`` plus keyword parameters with defaults
and returns a DataFrame. Jobs that keep state (a warehouse, a change log,
packets) write it under a fresh folder inside the session's
``spark.checkpoint.dir``, which a cluster shares between executors.

Run windows default to one month of checks, ``DEFAULT_RUN``; the defaults of
the warehouse jobs load the history before the window first, so the window is
applied to a warehouse as it stood.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.currency import currency_names
from starloom.functions.time import ts_lit
from starloom.operators import checks as C
from starloom.operators import dimensions as D
from starloom.operators import facts as FA
from starloom.operators import history as H
from starloom.operators import quality as Q
from starloom.operators import tracing as TR
from starloom.operators import versions as V
from starloom.operators.analytics import sales_summary
from starloom.operators.calendar import dim_date
from starloom.plans import by_check
from starloom.plans import pipeline as P
from starloom.plans.snapshots import SnapshotTable
from starloom.plans.star import build_star, star_dimensions
from starloom.plans.warehouse import Warehouse
from starloom.schemas import CHECKED_AT, SOURCE_ORDER, STAR_SOURCES, source
from starloom.session import work_dir
from starloom.sources import packets as PK
from starloom.sources.extract import DEFAULT_WATERMARK, extract_window
from starloom.sources.logs import Logs

# A month of checks used as the default run window (lo, hi].
DEFAULT_RUN = ("2025-06-01 00:00:00", "2025-07-01 00:00:00")
# Default point in time for snapshots.
DEFAULT_AS_OF = "2024-06-30 00:00:00"
# Default backlog: published up to the first value, then one run per later value.
DEFAULT_BACKLOG = ("2024-12-31 00:00:00", ["2025-03-31 00:00:00", "2025-06-30 00:00:00",
                                            "2025-09-30 00:00:00", "2026-01-01 00:00:00"])


# Change logs ----------------------------------------------------------------------


def extract_incremental(spark: SparkSession, source_dir: str, table: str = "sales_order",
                        lo=DEFAULT_WATERMARK, hi=None) -> DataFrame:
    return extract_window(Logs(spark, source_dir)[table], table, lo, hi)


def changelog_read_batch(spark: SparkSession, source_dir: str, table: str = "sales_order",
                         checked_at=None) -> DataFrame:
    """One check's captures of one table; the table's newest check by default."""
    log = Logs(spark, source_dir)[table]
    b = ts_lit(checked_at) if checked_at is not None else log.agg(F.max(CHECKED_AT)).scalar()
    return V.distinct_captures(log.where(F.col(CHECKED_AT) == b), source(table).key)


def changelog_history(spark: SparkSession, source_dir: str, table: str = "address", hi=None) -> DataFrame:
    return V.version_history(Logs(spark, source_dir)[table], source(table).key, hi)


def latest_row_versions(spark: SparkSession, source_dir: str, table: str = "counterparty", hi=None) -> DataFrame:
    return V.latest_row_versions(Logs(spark, source_dir)[table], source(table).key, hi)


def source_snapshot_as_of(spark: SparkSession, source_dir: str, table: str = "staff",
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    t = source(table)
    return V.snapshot_as_of(Logs(spark, source_dir)[table], t.key, t.columns, as_of)


def ingest_manifest(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1]) -> DataFrame:
    return P.ingest_manifest(Logs(spark, source_dir), lo, hi)


def packet_json_export(spark: SparkSession, source_dir: str, table: str = "sales_order",
                       out_dir: str | None = None) -> DataFrame:
    """Encode every captured row as its packet object and write the packets."""
    log = Logs(spark, source_dir)[table]
    PK.write_packets(PK.packet_objects(log, table), out_dir or work_dir(spark, "packets"))
    return PK.packet_rows(log, table)


# Dimensions and the fact -----------------------------------------------------------


def dim_counterparty(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    logs = Logs(spark, source_dir)
    return D.dim_counterparty(logs["counterparty"], logs["address"], lo, hi)


def dim_staff(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    logs = Logs(spark, source_dir)
    return D.dim_staff(logs["staff"], logs["department"], lo, hi)


def dim_currency(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return D.dim_currency(Logs(spark, source_dir)["currency"], currency_names(spark), lo, hi)


def dim_design(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return D.dim_design(Logs(spark, source_dir)["design"], lo, hi)


def dim_location(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return D.dim_location(Logs(spark, source_dir)["address"], lo, hi)


def dim_payment_type(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return D.dim_payment_type(Logs(spark, source_dir)["payment_type"], lo, hi)


def dim_transaction(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return D.dim_transaction(Logs(spark, source_dir)["transaction"], lo, hi)


def cascade_address(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1]) -> DataFrame:
    logs = Logs(spark, source_dir)
    return D.cascade_address(logs["counterparty"], logs["address"], lo, hi)


def cascade_department(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1]) -> DataFrame:
    logs = Logs(spark, source_dir)
    return D.cascade_department(logs["staff"], logs["department"], lo, hi)


def counterparty_refresh(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1]) -> DataFrame:
    logs = Logs(spark, source_dir)
    return D.counterparty_refresh(logs["counterparty"], logs["address"], lo, hi)


def staff_refresh(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1]) -> DataFrame:
    logs = Logs(spark, source_dir)
    return D.staff_refresh(logs["staff"], logs["department"], lo, hi)


def fact_sales_order(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return FA.fact_delta(Logs(spark, source_dir)["sales_order"], lo, hi)


def fact_record_ids(spark: SparkSession, source_dir: str, hi=None) -> DataFrame:
    return FA.fact_record_ids(Logs(spark, source_dir)["sales_order"], hi)


def fact_append(spark: SparkSession, source_dir: str, hi=None, out_dir: str | None = None) -> DataFrame:
    """Load everything up to ``hi`` (the newest check) as one run; the warehouse's fact after it."""
    wh = Warehouse(spark, f"{out_dir or work_dir(spark, 'fact')}/warehouse")
    P.run_window(Logs(spark, source_dir), wh, hi)
    return wh.fact()


def fact_current(spark: SparkSession, source_dir: str, hi=None) -> DataFrame:
    return build_star(Logs(spark, source_dir), hi).fact_current


def dimension_upsert(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1],
                     out_dir: str | None = None) -> DataFrame:
    """Apply the run's counterparty delta to the dimension as it stood at
    ``lo``, write the result as a new snapshot and publish it as current."""
    logs = Logs(spark, source_dir)
    target = D.dim_counterparty(logs["counterparty"], logs["address"], None, lo)
    delta = D.counterparty_refresh(logs["counterparty"], logs["address"], lo, hi)
    table = SnapshotTable(spark, out_dir or work_dir(spark, "dim_counterparty"))
    table.publish(target, lo)
    table.publish(D.upsert(table.current(), delta, "counterparty_id"), hi)
    return table.current()


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.conform_types(Logs(spark, source_dir)["sales_order"])


def check_keys_and_nulls(spark: SparkSession, source_dir: str, hi=None) -> DataFrame:
    logs = Logs(spark, source_dir)
    dims = star_dimensions(logs, hi)
    return C.check_keys_and_nulls(dims, FA.fact_delta(logs["sales_order"], None, hi))


def check_foreign_keys(spark: SparkSession, source_dir: str, hi=None) -> DataFrame:
    logs = Logs(spark, source_dir)
    return C.check_foreign_keys(V.up_to(logs["sales_order"], hi), star_dimensions(logs, hi))


def transform_manifest(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1]) -> DataFrame:
    """Rows of each of the six star deltas of a window, and whether any."""
    logs = Logs(spark, source_dir)
    deltas = P.star_deltas(logs, lo, hi, targets=P.STAR_TARGETS)
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in deltas.items()
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.select("table_name", "row_count", (F.col("row_count") > 0).alias("has_new_rows"),
                         ts_lit(hi).alias(CHECKED_AT))


# Warehouse runs ---------------------------------------------------------------------------


def ingest_batch(spark: SparkSession, source_dir: str, first_hi="2025-06-01 00:00:00",
                 hi="2025-07-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Two scheduled extractions into a fresh change log: the first backfills
    from 2020-01-01 to ``first_hi``, the second captures ``[first_hi, hi)``;
    returns the second run's manifest."""
    log = P.ChangeLog(spark, out_dir or work_dir(spark, "changelog"))
    source_tables = Logs(spark, source_dir)
    P.ingest_batch(source_tables, log, first_hi)
    return P.ingest_batch(source_tables, log, hi)


def transform_batch(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1],
                    out_dir: str | None = None) -> DataFrame:
    store = P.DeltaStore(spark, out_dir or work_dir(spark, "deltas"))
    manifest, _ = P.transform_batch(Logs(spark, source_dir), lo, hi, store)
    return manifest.select("table_name", "row_count", "has_new_rows", "hi")


def load_batch(spark: SparkSession, source_dir: str, lo=DEFAULT_RUN[0], hi=DEFAULT_RUN[1],
               out_dir: str | None = None) -> DataFrame:
    """Publish everything up to ``lo``, then load run ``(lo, hi]``."""
    root = out_dir or work_dir(spark, "warehouse")
    logs, wh = Logs(spark, source_dir), Warehouse(spark, f"{root}/warehouse")
    P.run_window(logs, wh, lo, f"{root}/deltas")
    return P.run_window(logs, wh, hi, f"{root}/deltas").summary


def scheduled_run(spark: SparkSession, source_dir: str, first_hi="2025-06-01 00:00:00",
                  hi="2025-07-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Two scheduled runs on a fresh change log and warehouse; returns the
    second run's load summary."""
    root = out_dir or work_dir(spark, "scheduled")
    source_tables = Logs(spark, source_dir)
    log, wh = P.ChangeLog(spark, f"{root}/changelog"), Warehouse(spark, f"{root}/warehouse")
    P.scheduled_run(source_tables, log, wh, first_hi, f"{root}/deltas")
    return P.scheduled_run(source_tables, log, wh, hi, f"{root}/deltas")


def initial_backfill(spark: SparkSession, source_dir: str, hi=None, out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "backfill")
    return P.initial_backfill(Logs(spark, source_dir), Warehouse(spark, f"{root}/warehouse"), hi)


def warehouse_init(spark: SparkSession, source_dir: str, hi=None, out_dir: str | None = None) -> DataFrame:
    """Drop and create all warehouse tables, load everything up to ``hi`` (the newest check), and describe what is stored."""
    wh = Warehouse(spark, f"{out_dir or work_dir(spark, 'init')}/warehouse").recreate(dim_date(spark))
    P.run_window(Logs(spark, source_dir), wh, hi)
    return P.described_columns(wh)


def quarter_ends(logs: Logs) -> list:
    """The newest check of each quarter of a year in the logs of the star."""
    checks = [logs[t].select(CHECKED_AT) for t in STAR_SOURCES]
    newest = reduce(lambda a, b: a.unionByName(b), checks).groupBy(F.date_trunc("quarter", CHECKED_AT).alias("quarter")).agg(
        F.max(CHECKED_AT).alias("end"))
    return [r.end for r in newest.orderBy("end").collect()]


def warehouse_compaction(spark: SparkSession, source_dir: str, ends: list | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the runs with the given ``ends`` (one per quarter), then fold the partitions they left into one per table."""
    logs, wh = Logs(spark, source_dir), Warehouse(spark, f"{out_dir or work_dir(spark, 'compaction')}/warehouse")
    P.catch_up(logs, wh, ends or quarter_ends(logs))
    return P.fold_all(wh)


def catch_up_batches(spark: SparkSession, source_dir: str, published_to=DEFAULT_BACKLOG[0],
                     ends=tuple(DEFAULT_BACKLOG[1]), out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "catchup")
    logs, wh = Logs(spark, source_dir), Warehouse(spark, f"{root}/warehouse")
    P.run_window(logs, wh, published_to)
    return P.catch_up(logs, wh, list(ends))


def incremental_rebuild_check(spark: SparkSession, source_dir: str, ends=tuple(DEFAULT_BACKLOG[1]),
                              out_dir: str | None = None) -> DataFrame:
    """Load the runs one by one from empty and rebuild in one run; compare."""
    from starloom.plans.reconcile import reconcile

    root = out_dir or work_dir(spark, "reconcile")
    logs = Logs(spark, source_dir)
    inc, full = Warehouse(spark, f"{root}/incremental"), Warehouse(spark, f"{root}/rebuild")
    P.catch_up(logs, inc, list(ends))
    P.run_window(logs, full, list(ends)[-1])
    return reconcile(inc, full)


# Quality and history ------------------------------------------------------------------------


def _logs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return Logs(spark, source_dir).all()


def changelog_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.changelog_duplicates(_logs(spark, source_dir))


def late_changes(spark: SparkSession, source_dir: str, limit_minutes: float = 16) -> DataFrame:
    return Q.late_changes(_logs(spark, source_dir), limit_minutes)


def version_order_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.version_order_conflicts(_logs(spark, source_dir))


def missing_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.missing_parents(_logs(spark, source_dir))


def changelog_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {source(n).log_name: Logs(spark, source_dir)[n] for n in SOURCE_ORDER}
    tables["stage_log"] = spark.read.parquet(f"{source_dir.rstrip('/')}/stage_log.parquet")
    return Q.changelog_profile(tables)


def change_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.change_volume_by_day(_logs(spark, source_dir))


def stage_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(
        "event_id string, stage string, log_stream string, logged_at timestamp_ntz, message string"
    ).parquet(f"{source_dir.rstrip('/')}/stage_log.parquet")


def error_windows(spark: SparkSession, source_dir: str, threshold: int = 1) -> DataFrame:
    return Q.error_windows(stage_log(spark, source_dir), threshold)


def counterparty_history(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = Logs(spark, source_dir)
    return H.counterparty_history(logs["counterparty"], logs["address"])


def order_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = Logs(spark, source_dir)
    return TR.order_settlement(logs["sales_order"], logs["transaction"], logs["payment"])


def change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.change_audit(_logs(spark, source_dir))


def stage_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.stage_outcomes(stage_log(spark, source_dir))


def orders_as_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(Logs(spark, source_dir))
    return TR.orders_as_sold(star.fact_current, staff_history(spark, source_dir), counterparty_history(spark, source_dir),
                             star.dims["dim_currency"])


def dashboard_refresh(spark: SparkSession, source_dir: str, hi=None, out_dir: str | None = None) -> DataFrame:
    """Publish everything up to ``hi`` (the newest check), then the summary that the sales reports read."""
    root = out_dir or work_dir(spark, "dashboard")
    wh = Warehouse(spark, f"{root}/warehouse")
    P.run_window(Logs(spark, source_dir), wh, hi)
    summary = SnapshotTable(spark, f"{root}/sales_summary")
    summary.publish(sales_summary(wh.fact(), wh.dimension("dim_location"), wh.dimension("dim_design"), wh.dimension("dim_currency")),
                    wh.last_commit().hi)
    return summary.current()


def fact_current_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_check.fact_current_history(Logs(spark, source_dir))


def rejects_reload(spark: SparkSession, source_dir: str, out_dir: str | None = None, ends: list | None = None) -> DataFrame:
    """Load the warehouse by runs with the given ``ends``, or one per check, then load what they rejected and is valid by now."""
    wh = Warehouse(spark, f"{out_dir or work_dir(spark, 'reload')}/warehouse")
    if wh.last_commit() is None:
        if ends:
            P.catch_up(Logs(spark, source_dir), wh, ends)
        else:
            P.load_each_check(Logs(spark, source_dir), wh)
    return P.reload_rejects(wh)


def staff_history(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = Logs(spark, source_dir)
    return H.staff_history(logs["staff"], logs["department"])
