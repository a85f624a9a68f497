"""Applying rows that have just arrived to a star that is already published.

The result is that of one run per check (see ``starloom.plans.by_check``), but
only the keys that the arrivals can change are read and written: changed rows,
the children of changed parents, the captured orders, and refused orders that
refer to any of these. What the steps share is checkpointed: it is small, and
a cached plan would be computed anew whenever a table that it reads is written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.facts import assign_serial_ids
from starloom.plans import by_check
from starloom.plans import pipeline as P
from starloom.plans.warehouse import Commit, Warehouse, run_id
from starloom.schemas import CHECKED_AT, FACT_REFERENCES, STAR_SOURCES, WAREHOUSE, source
from starloom.sources.logs import Logs

# The source table whose keys a dimension has.
KEYED_BY = {"dim_counterparty": "counterparty", "dim_currency": "currency", "dim_design": "design",
            "dim_location": "address", "dim_staff": "staff"}
# Which column of a child refers to which parent.
PARENT_OF = {"counterparty": ("legal_address_id", "address"), "staff": ("department_id", "department")}
# The fact's references to changing dimensions, by the source table that has the ids.
REFERS_TO = [(column, KEYED_BY[dimension]) for column, dimension, _ in FACT_REFERENCES if dimension != "dim_date"]


def union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def ids(rows: DataFrame, table: str, column: str | None = None) -> DataFrame:
    """Distinct ids of a source table that ``rows`` hold in a column (its key): ``table_name``, ``id``."""
    return rows.select(F.lit(table).alias("table_name"), F.col(column or source(table).key).alias("id")).where("id is not null").distinct()


def of(keys: DataFrame, table: str) -> DataFrame:
    return keys.where(F.col("table_name") == table).select("id").distinct()


class SomeKeys(Logs):
    """The history of some keys in ``logs``, and of the parents that these refer to."""

    def __init__(self, logs: Logs, keys: DataFrame):
        super().__init__(logs.spark, logs.root)
        self.rows = {name: logs.of_keys(name, of(keys, name)).checkpoint() for name in ("counterparty", "staff", "currency", "design")}
        for child, (column, parent) in PARENT_OF.items():
            wanted = of(keys.unionByName(ids(self.rows[child], parent, column)), parent)
            self.rows[parent] = logs.of_keys(parent, wanted).checkpoint()

    def __getitem__(self, table: str) -> DataFrame:
        return self.rows[source(table).name]


def checks_of(arrived: Logs) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """The oldest and the newest check of each table that has rows."""
    found = union([arrived[t].agg(F.min(CHECKED_AT).alias("oldest"), F.max(CHECKED_AT).alias("newest")).select(
        F.lit(source(t).name).alias("table_name"), "oldest", "newest") for t in STAR_SOURCES]).collect()
    return {r.table_name: (r.oldest, r.newest) for r in found if r.oldest is not None}


def changed_keys(logs: Logs, arrived: Logs, tables: list[str]) -> DataFrame:
    """What rows of ``tables`` can change: their own keys, and children that ever referred to a changed parent."""
    found = [ids(arrived[name], name) for name in tables]
    for child, (column, parent) in PARENT_OF.items():
        if parent in tables:
            parents = of(ids(arrived[parent], parent), parent)
            found.append(ids(logs[child].join(parents, F.col(column) == F.col("id"), "left_semi"), child))
    return union([logs.spark.createDataFrame([], "table_name string, id long"), *found]).distinct()


def referring(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ids of orders in ``rows``, which has the fact's columns, that refer to any of the keys."""
    refers = F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(column).alias("id")) for column, table in REFERS_TO]))
    return rows.select("sales_order_id", refers.alias("to")).select("sales_order_id", "to.*").join(
        keys, ["table_name", "id"], "left_semi").select(F.col("sales_order_id").alias("id"))


def presence(logs: Logs, dimensions: list[str]) -> DataFrame:
    return union([by_check.present_from(logs, name).select(
        F.lit(KEYED_BY[name]).alias("table_name"), F.col(WAREHOUSE[name].key).alias("id"), "present_from") for name in dimensions])


def judged_orders(wh: Warehouse, captured: DataFrame, some: SomeKeys, last: Commit) -> DataFrame:
    """``captured`` versions judged as by ``by_check.judged``, with their record ids.

    ``was_loaded`` tells whether the fact has a version (null: it is new), and
    ``loaded`` whether it should. New versions take the ids after the last one.
    """
    known = wh.order_versions(captured).select(
        F.col("sales_order_id").alias("_order"), F.col("version").alias("_version"), F.col("sales_record_id").alias("known_id"),
        F.col("loaded").alias("was_loaded"), "reloaded")
    met = captured.join(known, (F.col("sales_order_id") == F.col("_order")) & (F.col("version") == F.col("_version")), "left").drop(
        "_order", "_version").checkpoint()
    new = assign_serial_ids(met.where("known_id is null"), "first_checked_at", "sales_order_id", "first_row_seq", start=last.next_record_id)
    numbered = new.unionByName(met.where("known_id is not null").withColumn("sales_record_id", F.col("known_id"))).drop("known_id")
    reloaded = F.coalesce("reloaded", F.lit(False))
    return by_check.judged(numbered, some).withColumns({"reloaded": reloaded, "loaded": F.col("loaded_at").isNotNull() | reloaded})


def write_dimension(wh: Warehouse, name: str, some: SomeKeys, keys: DataFrame, run: int) -> tuple[int, int]:
    """Writes the rows of ``keys`` that changed; returns by how many rows the dimension grew, and how many were written."""
    table = WAREHOUSE[name]
    sides = [by_check.dimension_rows(some, name), wh.dimension(name)]
    now, then = [rows.join(of(keys, KEYED_BY[name]), F.col(table.key) == F.col("id"), "left_semi").select(
        F.col(table.key).alias("id"), F.struct(*table.columns).alias(side)) for side, rows in zip(("now", "then"), sides, strict=True)]
    both = now.join(then, "id", "full").where("not now <=> then").checkpoint()
    written, new, gone = both.agg(F.count("now"), F.count_if(F.col("then").isNull()), F.count_if(F.col("now").isNull())).first()
    if written:
        wh.write_run(name, both.where("now is not null").select("now.*"), run)
    if gone:
        wh.remove(name, both.where("now is null").select("then.*"), run)
    return new - gone, written


def write_rejects(wh: Warehouse, refused: DataFrame, keys: DataFrame, run: int) -> dict[str, int]:
    """Replaces the rejects of ``keys`` (by warehouse table) by ``refused``; returns how many are new in each table."""
    before = wh.rejects().join(keys.withColumnRenamed("id", "key_value"), ["table_name", "key_value"], "left_semi").select(*refused.columns)
    sides = union([refused.withColumn("side", F.lit(1)), before.withColumn("side", F.lit(-1))])
    changes = sides.groupBy(*refused.columns).agg(F.sum("side").alias("side")).where("side != 0").checkpoint()
    counts = {(r.table_name, r.side): r["count"] for r in changes.groupBy("table_name", F.signum("side").cast("int").alias("side")).count().collect()}
    if any(side > 0 for _, side in counts):
        wh.write_run("rejects", changes.where("side > 0").drop("side"), run)
    if any(side < 0 for _, side in counts):
        wh.remove("rejects", changes.where("side < 0"), run)
    return {name: n for (name, side), n in counts.items() if side > 0}


def load_arrivals(logs: Logs, before: Logs, arrived: Logs, wh: Warehouse) -> None:
    """Bring the star to where one run per check of ``logs`` leaves it, given that it was there ``before`` rows ``arrived``.

    Record ids follow the checks of orders. So orders of a check that isn't
    newer than all before change the ids of later ones, and then, as for the
    first rows of all, the star is computed as a whole.
    """
    last, checks = wh.last_commit(), checks_of(arrived)
    if not checks:
        return
    oldest = checks["sales_order"][0] if "sales_order" in checks else None
    if last is None or last.orders_until is None or (oldest is not None and oldest <= last.orders_until):
        P.load_each_check(logs, wh)
        return
    hi = max(newest for _, newest in checks.values())
    run = max(run_id(hi), last.run_id + 1)
    parents = [t for t in checks if t != "sales_order"]
    keys = changed_keys(logs, arrived, parents).checkpoint()
    changed = {r.table_name for r in keys.select("table_name").distinct().collect()}
    dimensions = [name for name, table in KEYED_BY.items() if table in changed]

    # Orders to judge: those that arrived, and refused ones that refer to a changed key.
    orders = [referring(P.refused_versions(wh), keys)]
    if oldest is not None:
        orders.append(arrived["sales_order"].select(F.col("sales_order_id").alias("id")))
    if dimensions and any(checks[t][0] <= last.hi for t in parents):
        # A row of an earlier check may show that a key came later than it seemed: its loaded orders are judged again.
        now = presence(SomeKeys(logs, keys), dimensions).withColumnRenamed("present_from", "since")
        lost = presence(SomeKeys(before, keys), dimensions).join(now, ["table_name", "id"], "left").where(
            "since is null or since > present_from").select("table_name", "id").checkpoint()
        if not lost.isEmpty():
            orders.append(referring(wh.fact(), lost))
    orders = union(orders).where("id is not null").distinct().checkpoint()
    captured = by_check.captured_versions(logs.of_keys("sales_order", orders)).checkpoint()
    some = SomeKeys(logs, union([keys, *[ids(captured, table, column) for column, table in REFERS_TO]]).distinct().checkpoint())

    stats = {r.table_name: [r.rows_after, 0, 0] for r in P.summary_of(wh).collect()}
    refused, judged_keys = [], []
    for name in dimensions:
        grown, written = write_dimension(wh, name, some, keys, run)
        stats[name] = [stats[name][0] + grown, written, 0]
        own = of(keys, KEYED_BY[name])
        rows = by_check.refreshed_rows(some, name).withColumn("reasons", by_check.missing_columns(name)).where(F.size("reasons") > 0)
        refused.append(P.reject_rows(name, rows.join(own, F.col(WAREHOUSE[name].key) == F.col("id"), "left_semi").select(
            *WAREHOUSE[name].columns, F.col("valid_from").alias("rejected_at"), "reasons"), WAREHOUSE[name].key))
        judged_keys.append(own.select(F.lit(name).alias("table_name"), "id"))

    new = 0
    if not orders.isEmpty():
        versions = judged_orders(wh, captured, some, last).checkpoint()
        there, loaded = F.coalesce("was_loaded", F.lit(False)), F.col("loaded")
        new, added, removed = versions.agg(F.count_if(F.col("was_loaded").isNull()), F.count_if(loaded & ~there), F.count_if(~loaded & there)).first()
        if added:
            wh.write_run("fact_sales_order", by_check.with_dates(versions.where(loaded & ~there)).select(
                *WAREHOUSE["fact_sales_order"].columns), run)
        if removed:
            wh.remove("fact_sales_order", versions.where(~loaded & there), run)
        wh.write_versions(versions.where(~loaded.eqNullSafe(F.col("was_loaded"))), run)
        stats["fact_sales_order"] = [stats["fact_sales_order"][0] + added - removed, added, 0]
        refused.append(P.reject_rows("fact_sales_order", versions.where(~loaded).withColumn(
            "rejected_at", F.col("first_checked_at")).select(*P.REFUSED_COLUMNS, "reasons"), "sales_order_id"))
        judged_keys.append(orders.select(F.lit("fact_sales_order").alias("table_name"), "id"))
    if refused:
        for name, n in write_rejects(wh, union(refused), union(judged_keys), run).items():
            stats[name][2] = n
    stats["dim_date"][1:] = [0, 0]
    wh.publish(last.hi, max(hi, last.hi), [(name, *counts) for name, counts in stats.items()], last.next_record_id + new, run,
               checks["sales_order"][1] if "sales_order" in checks else last.orders_until)
