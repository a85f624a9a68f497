"""The scheduled job: ingest, transform and load one run.

* **Ingest** captures every source row whose ``last_updated`` lies in
  ``[lo, hi)`` (``lo`` is the last committed watermark) into the append-only
  change log, one partition per table and run, tagged with ``checked_at = hi``
  and a position; it commits its manifest after the data, and the manifest's
  ``hi`` is the next watermark.
* **Transform** turns the captures of a run window ``(lo, hi]`` into the six
  star deltas, skipping targets whose inputs did not change, and writes them
  with a manifest.
* **Load** validates the deltas, appends accepted rows to the warehouse and
  publishes the run once (see ``starloom.plans.warehouse``).

Each stage passes a manifest-sized result to the next; rows travel only
through storage. A failed stage publishes nothing, so the next attempt
repeats the same window, and a window already published is a no-op.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.currency import currency_names
from starloom.functions.dates import date_from_text
from starloom.functions.time import ts_lit
from starloom.operators import dimensions as D
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START, dim_date
from starloom.operators.checks import AGREED_DATE_COLUMNS
from starloom.operators.facts import DELTA_COLUMNS, assign_serial_ids, fact_columns, version_hash
from starloom.operators.versions import first_captures, in_window, up_to
from starloom.plans import by_check
from starloom.plans.star import rejection_reasons
from starloom.plans.warehouse import DIMENSIONS, NAMED_RUNS, TABLES, Warehouse, of_runs, run_id
from starloom.schemas import CHANGING_DIMENSIONS, CHECKED_AT, ROW_SEQ, SOURCE_ORDER, SOURCES, STAR_SOURCES, WAREHOUSE, source
from starloom.sources.extract import DEFAULT_WATERMARK, extract_window
from starloom.sources.files import Staged, exists
from starloom.sources.logs import Logs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("has_new_rows", T.BooleanType(), False),
    T.StructField("lo", T.TimestampNTZType(), True),
    T.StructField("hi", T.TimestampNTZType(), False),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_after", T.LongType(), False),
    T.StructField("loaded", T.LongType(), False),
    T.StructField("rejected", T.LongType(), False),
])

# Which source tables each star target is built from.
TARGET_INPUTS = {
    "dim_counterparty": ["counterparty", "address"],
    "dim_currency": ["currency"],
    "dim_design": ["design"],
    "dim_location": ["address"],
    "dim_staff": ["staff", "department"],
    "dim_payment_type": ["payment_type"],
    "dim_transaction": ["transaction"],
    "fact_sales_order": ["sales_order"],
}
STAR_TARGETS = ["dim_counterparty", "dim_currency", "dim_design", "dim_location", "dim_staff",
                "fact_sales_order"]
# Refused rows keep their times to the microsecond.
REJECT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Tables that a load writes at the same time.
WRITERS = 8
# What the rejects keep of an order version, beside its reasons.
REFUSED_COLUMNS = ["sales_record_id", *DELTA_COLUMNS, "last_updated", "first_checked_at", "first_row_seq", "version", "rejected_at"]


def _dt(v) -> dt.datetime | None:
    if v is None or isinstance(v, dt.datetime):
        return v
    return dt.datetime.fromisoformat(str(v))


def in_parallel(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions (one table each) from a few driver
    threads, so that small jobs share the cluster instead of queueing."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def _count_and(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


# Change-log store -----------------------------------------------------------------


class ChangeLog(Logs):
    """The append-only change log written by ingest, under ``root``.

    ``<root>/<log name>/run=<id>/`` holds one run's captures; ``<root>/_manifests``
    holds one file per committed run. Reads see committed runs only: partitions
    of a stopped attempt stay invisible even after later runs commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"))

    def manifests(self) -> DataFrame:
        if not exists(self.spark, f"{self.root}/_manifests"):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifests")

    def watermark(self) -> dt.datetime | None:
        """The ``hi`` of the last committed run."""
        row = self.manifests().agg(F.max("hi").alias("hi")).collect()
        return row[0]["hi"] if row else None

    def __getitem__(self, table: str) -> DataFrame:
        t = source(table)
        if not exists(self.spark, f"{self.root}/_manifests") or not exists(self.spark, f"{self.root}/{t.log_name}"):
            return self.spark.createDataFrame([], t.log_schema)
        schema = T.StructType([*t.log_schema.fields, T.StructField("run", T.LongType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{t.log_name}")
        committed = self.manifests().select(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', hi)").alias("run"))
        # A run's id is its check, so that a window of checks is a range of partitions.
        checked_at = F.expr("timestampadd(MICROSECOND, run, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        return of_runs(rows, committed.distinct()).withColumn(CHECKED_AT, checked_at).select(*t.log_schema.names)

    def write_run(self, table: str, rows: DataFrame, hi) -> None:
        (
            rows.withColumn("run", F.lit(run_id(hi)).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run").parquet(f"{self.root}/{source(table).log_name}")
        )

    def commit(self, manifest: list[tuple]) -> None:
        self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifests")


def capture(rows: DataFrame, table: str, hi) -> DataFrame:
    """Tag extracted rows as one capture at ``hi``: ``checked_at = hi`` and
    ``row_seq`` from 0 in order of key, then ``last_updated`` (so the newest
    version of a key in a run has the highest position), numbered without
    moving the run into one task."""
    t = source(table)
    tagged = rows.withColumn(CHECKED_AT, ts_lit(hi)).withColumn("_h", F.xxhash64(*t.columns))
    numbered = assign_serial_ids(tagged, CHECKED_AT, t.key, ["last_updated", "_h"], start=-1,
                                 id_column=ROW_SEQ)
    return numbered.withColumn(ROW_SEQ, F.col(ROW_SEQ).cast("int")).select(*t.log_schema.names)


def ingest_batch(source_tables: Logs, log: ChangeLog, hi, tables: list[str] | None = None) -> DataFrame:
    """Capture all changes since the last committed watermark (or 2020-01-01)
    up to ``hi`` into the change log, then commit the manifest.

    Returns one row per source table: ``table_name``, ``row_count``,
    ``has_new_rows``, ``lo`` and ``hi``. A run whose window is empty (``hi``
    at or before the watermark) writes nothing and commits nothing.
    """
    hi = _dt(hi)
    lo = log.watermark() or DEFAULT_WATERMARK
    names = tables or SOURCE_ORDER
    manifest = []
    def ingest_one(name: str) -> int:
        rows, obs = _count_and(capture(extract_window(source_tables[name], name, lo, hi), name, hi), name)
        log.write_run(name, rows, hi)
        return int(obs.get["n"])

    counts = in_parallel({n: (lambda n=n: ingest_one(n)) for n in names}) if hi > lo else {}
    for name in names:
        n = counts.get(name, 0)
        manifest.append((source(name).name, n, n > 0, lo, hi))
    if hi > lo:
        log.commit(manifest)
    return log.spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def ingest_manifest(logs: Logs, lo, hi) -> DataFrame:
    """For a run window ``(lo, hi]`` of an existing log: per source table, the
    captured rows (exact repeats once), whether there are any, and ``hi``."""
    parts = []
    for name in SOURCE_ORDER:
        t = source(name)
        w = in_window(logs[name], lo, hi).dropDuplicates([t.key, CHECKED_AT, ROW_SEQ])
        parts.append(w.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(t.name).alias("table_name"), "row_count"))
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    return counts.select(
        "table_name", "row_count", (F.col("row_count") > 0).alias("has_new_rows"),
        ts_lit(hi).alias(CHECKED_AT),
    )


def changed_tables(logs: Logs, lo, hi) -> dict[str, bool]:
    """Which source tables have captures in ``(lo, hi]``; at most a row of each is looked at."""
    found = reduce(lambda a, b: a.unionByName(b), [
        in_window(logs[name], lo, hi).select(F.lit(source(name).name).alias("name")).limit(1) for name in SOURCE_ORDER]).collect()
    return {source(name).name: any(r.name == source(name).name for r in found) for name in SOURCE_ORDER}


# Transform --------------------------------------------------------------------------


def fact_load_delta(sales_order: DataFrame, lo, hi) -> DataFrame:
    """Order versions captured in ``(lo, hi]`` in the fact delta's shape, plus
    ``last_updated``, their first capture in the window, and ``version``, the
    hash by which the load recognises those it has met before."""
    return first_captures(in_window(sales_order, lo, hi), SOURCES["sales_order"].columns).select(
        *fact_columns(), "last_updated", "first_checked_at", "first_row_seq", version_hash().alias("version"))


def star_deltas(logs: Logs, lo, hi, changed: dict[str, bool] | None = None,
                names: DataFrame | None = None, targets: list[str] | None = None) -> dict[str, DataFrame]:
    """Star deltas of window ``(lo, hi]``: the five changing dimensions, the two
    declared ones, and the fact (with its load columns). Targets none of whose
    inputs changed (per ``changed``, by source table name) are left out."""
    names = names if names is not None else currency_names(logs.spark)
    builders = {
        "dim_counterparty": lambda: D.counterparty_refresh(logs["counterparty"], logs["address"], lo, hi),
        "dim_currency": lambda: D.dim_currency(logs["currency"], names, lo, hi),
        "dim_design": lambda: D.dim_design(logs["design"], lo, hi),
        "dim_location": lambda: D.dim_location(logs["address"], lo, hi),
        "dim_staff": lambda: D.staff_refresh(logs["staff"], logs["department"], lo, hi),
        "dim_payment_type": lambda: D.dim_payment_type(logs["payment_type"], lo, hi),
        "dim_transaction": lambda: D.dim_transaction(logs["transaction"], lo, hi),
        "fact_sales_order": lambda: fact_load_delta(logs["sales_order"], lo, hi),
    }
    wanted = [target for target in targets or list(builders)
              if changed is None or any(changed.get(s, False) for s in TARGET_INPUTS[target])]
    return in_parallel({target: builders[target] for target in wanted})


class DeltaStore:
    """Star deltas of each transform run: ``<root>/<target>/run=<id>/`` and a
    manifest file per run in ``<root>/_manifests``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, target: str, df: DataFrame, hi) -> int:
        rows, obs = _count_and(df, target)
        (rows.withColumn("run", F.lit(run_id(hi)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(f"{self.root}/{target}"))
        return int(obs.get["n"])

    def read(self, target: str, hi) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{target}").where(
            F.col("run") == F.lit(run_id(hi))).drop("run")

    def commit(self, manifest: list[tuple]) -> None:
        self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifests")


def transform_batch(logs: Logs, lo, hi, store: DeltaStore | None = None,
                    changed: dict[str, bool] | None = None,
                    report: bool = True) -> tuple[DataFrame | None, dict[str, DataFrame]]:
    """Build the star deltas of ``(lo, hi]``, write each non-empty one for the
    run, and report which have rows. Returns the manifest (six rows, the five
    dimensions and the fact) and the written deltas (as read back). Without a
    store the deltas stay lazy, and ``report=False`` skips counting them."""
    spark = logs.spark
    deltas = star_deltas(logs, lo, hi, changed)
    counts: dict[str, int] = {}
    written: dict[str, DataFrame] = {}
    if store is not None:
        counts = in_parallel({t: (lambda t=t, df=df: store.write(t, df, hi)) for t, df in deltas.items()})
        written = {t: store.read(t, hi) for t in deltas if counts[t]}
    else:
        written = dict(deltas)
        if not report:
            return None, written
        counts = in_parallel({t: df.count for t, df in deltas.items()})
    manifest = [(t, counts.get(t, 0), counts.get(t, 0) > 0, _dt(lo), _dt(hi)) for t in STAR_TARGETS]
    if store is not None:
        store.commit(manifest)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA), written


# Load -----------------------------------------------------------------------------------


def dimension_rejections(name: str, delta: DataFrame) -> DataFrame:
    """Delta rows with ``reasons``: null required columns and keys held by
    more than one row of the delta."""
    t = WAREHOUSE[name]
    dup = delta.groupBy(t.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        t.key, F.lit(True).alias("_dup"))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in t.required]
    reasons.append(F.when(F.col("_dup"), F.lit(f"duplicate_key:{t.key}")))
    return delta.join(dup, t.key, "left").withColumn(
        "reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull())).drop("_dup")


@dataclass
class LoadResult:
    summary: DataFrame
    skipped: bool


def reject_rows(table: str, df: DataFrame, key: str) -> DataFrame:
    cols = [c for c in df.columns if c != "reasons"]
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                     "reasons", F.to_json(F.struct(*cols), REJECT_JSON).alias("row"))


def unloaded_orders(wh: Warehouse, versions: DataFrame, next_id: int) -> DataFrame:
    """The captured order versions that the fact lacks, with their record ids.

    A version met for the first time is numbered after ``next_id`` (``is_new``).
    One that was refused before and is captured again keeps its record id.
    Only the versions of the captured orders are looked up.
    """
    known = wh.order_versions(versions).select(
        F.col("sales_order_id").alias("_order"), F.col("version").alias("_version"), F.col("sales_record_id").alias("known_id"), "loaded")
    met = versions.join(known, (F.col("sales_order_id") == F.col("_order")) & (F.col("version") == F.col("_version")), "left").drop(
        "_order", "_version")
    new = assign_serial_ids(met.where("known_id is null"), "first_checked_at", "sales_order_id", "first_row_seq", start=next_id)
    again = met.where("not loaded").withColumn("sales_record_id", F.col("known_id"))
    return new.unionByName(again).withColumn("is_new", F.col("known_id").isNull()).drop("known_id", "loaded")


def load_batch(wh: Warehouse, deltas: dict[str, DataFrame], lo, hi,
               calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END) -> LoadResult:
    """Validate and apply one run's deltas, dimensions before the fact, then
    publish the run. A run at or before the last published one changes nothing.

    Dimension rows with null required columns or repeated keys are rejected.
    Order versions that aren't in the fact yet are numbered after the last
    published id, in first-capture order, and rejected when a date is not
    valid, a required column is null, or a reference is missing from the
    dimensions after this run or from the calendar. A rejected version that a
    later run captures again is loaded then if it has become valid, and leaves
    the rejects.
    """
    spark = wh.spark
    last = wh.last_commit()
    if last is not None and run_id(hi) <= last.run_id:
        return LoadResult(summary_of(wh), skipped=True)
    created_now = not wh.exists()
    wh.create(dim_date(spark, calendar_start, calendar_end))
    calendar_rows = (calendar_end - calendar_start).days + 1
    this_run = run_id(hi)
    facts_before = fact_rows(wh)
    rejects: list[DataFrame] = []
    valid = F.size("reasons") == 0

    def load_dimension(name: str) -> tuple[int, int]:
        judged, obs = dimension_rejections(name, deltas[name]), Observation(name)
        counted = judged.observe(obs, F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("refused"))
        wh.write_run(name, counted.where(valid).select(*WAREHOUSE[name].columns), hi)
        if obs.get["refused"]:
            rejects.append(reject_rows(name, judged.where(~valid), WAREHOUSE[name].key))
        return obs.get["accepted"], obs.get["refused"]

    next_id = last.next_record_id if last else 0
    tasks: dict[str, Callable[[], object]] = {n: (lambda n=n: load_dimension(n)) for n in DIMENSIONS if deltas.get(n) is not None}
    staged = None
    if deltas.get("fact_sales_order") is not None:
        # Several writes read these versions, and they don't depend on the dimensions.
        staged = Staged(spark, wh.path("_staged"))
        tasks = {"fact_sales_order": lambda: staged.write(unloaded_orders(wh, deltas["fact_sales_order"], next_id))} | tasks
    done = in_parallel(tasks, WRITERS)
    versions = done.pop("fact_sales_order", None)
    stats = dict.fromkeys([*DIMENSIONS, "fact_sales_order"], (0, 0)) | done

    def load_fact() -> int:
        """Load the valid versions; the number of new ones, each of which took an id, accepted or not."""
        if versions is None:
            return 0
        judged = rejection_reasons(versions, {name: wh.keys(name, this_run) for name in DIMENSIONS}, calendar_start, calendar_end)
        obs = Observation("fact_sales_order")
        counted = judged.observe(obs, F.count_if("is_new").alias("new"), F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("refused"),
                                 F.count_if(valid & ~F.col("is_new")).alias("freed"))
        wh.write_run("fact_sales_order", by_check.with_dates(counted.where(valid)).select(*WAREHOUSE["fact_sales_order"].columns), hi)
        found = obs.get
        stats["fact_sales_order"] = (found["accepted"], found["refused"])

        def note_versions() -> None:
            wh.write_versions(judged.where(F.col("is_new") | valid).select(
                "sales_order_id", "version", "sales_record_id", valid.alias("loaded"), F.lit(False).alias("reloaded")), hi)

        def free_rejects() -> None:
            passed = judged.where(valid & ~F.col("is_new")).select(F.col("sales_record_id").cast("string").alias("_passed"))
            wh.remove("rejects", wh.rejects().where("table_name = 'fact_sales_order'").join(
                passed, F.get_json_object("row", "$.sales_record_id") == F.col("_passed"), "left_semi"), hi)

        def note_rejects() -> None:
            if found["freed"]:
                free_rejects()
            if found["refused"]:
                rejects.append(reject_rows("fact_sales_order", judged.where(~valid & F.col("is_new")).withColumn(
                    "rejected_at", ts_lit(hi)).select(*REFUSED_COLUMNS, "reasons"), "sales_order_id"))
            write_rejects()

        in_parallel({"versions": note_versions, "rejects": note_rejects})
        return found["new"]

    def write_rejects() -> None:
        if rejects:
            wh.write_run("rejects", reduce(lambda a, b: a.unionByName(b), rejects), hi)

    if versions is None:
        write_rejects()
    after = in_parallel({"fact": load_fact, "dimensions": lambda: _dimension_rows(wh, DIMENSIONS, this_run)})
    next_id += after["fact"]
    rows_after = after["dimensions"] | {"fact_sales_order": facts_before + stats["fact_sales_order"][0]}
    published = [(n, rows_after[n], *stats[n]) for n in stats]
    published.append(("dim_date", calendar_rows, calendar_rows if created_now else 0, 0))
    wh.publish(lo, hi, published, next_id)
    if staged is not None:
        staged.remove()
    return LoadResult(summary_of(wh), skipped=False)


def load_each_check(logs: Logs, wh: Warehouse) -> None:
    """Bring the star to where one run per check of ``logs`` leaves it, in one commit.

    The state follows from all checks at once (see ``starloom.plans.by_check``).
    Only rows that differ from the published ones are written, and rows that a
    check arriving late has made wrong are taken out; readers see the star
    before or after all of it. Done again, it changes nothing.
    """
    wh.create(dim_date(wh.spark))
    hi = newest_check(logs, STAR_SOURCES)
    if hi is None:
        return
    last = wh.last_commit()
    run = max(run_id(hi), last.run_id + 1) if last else run_id(hi)
    # Versions that were loaded from the rejects stay loaded.
    reloaded = wh.order_versions().where("reloaded").select("sales_order_id", "version", "reloaded")
    versions = by_check.judged_versions(logs).join(reloaded, ["sales_order_id", "version"], "left").withColumn(
        "loaded", F.col("loaded_at").isNotNull() | F.col("reloaded").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    tables = {name: by_check.dimension_rows(logs, name) for name in CHANGING_DIMENSIONS}
    tables["fact_sales_order"] = by_check.with_dates(versions.where("loaded")).select(
        *WAREHOUSE["fact_sales_order"].columns)
    tables["order_versions"] = versions.select("sales_order_id", "version", "sales_record_id", "loaded",
                                               F.coalesce("reloaded", F.lit(False)).alias("reloaded"))
    refused = [reject_rows("fact_sales_order", versions.where("not loaded").withColumn(
        "rejected_at", F.col("first_checked_at")).select(*REFUSED_COLUMNS, "reasons"), "sales_order_id")]
    for name in CHANGING_DIMENSIONS:
        rows = by_check.refreshed_rows(logs, name).withColumn("reasons", by_check.missing_columns(name))
        refused.append(reject_rows(name, rows.where(F.size("reasons") > 0).select(
            *WAREHOUSE[name].columns, F.col("valid_from").alias("rejected_at"), "reasons"), WAREHOUSE[name].key))
    tables["rejects"] = reduce(lambda a, b: a.unionByName(b), refused)

    stars = [*CHANGING_DIMENSIONS, "fact_sales_order"]

    def write(name: str) -> dict | None:
        rows = tables[name]
        if last is not None:
            published = wh.table(name).select(*rows.columns)
            wh.remove(name, published.subtract(rows), run)
            rows = rows.subtract(published)
        obs = Observation(name)
        if name == "order_versions":
            return wh.write_versions(rows, run)
        of_table = (lambda t: F.col("table_name") == t) if name == "rejects" else (lambda t: F.lit(t == name))
        counts = [F.count(F.when(of_table(t), 1)).alias(t) for t in stars]
        wh.write_run(name, rows.observe(obs, *counts), run)
        return obs.get

    counts = in_parallel({name: (lambda name=name: write(name)) for name in tables})
    rows_after = _dimension_rows(wh, CHANGING_DIMENSIONS, run) | {"fact_sales_order": versions.where("loaded").count()}
    stats = [(n, rows_after[n], counts[n].get(n) or 0, counts["rejects"].get(n) or 0) for n in stars]
    calendar_rows = wh.dim_date().count()
    stats.append(("dim_date", calendar_rows, 0 if last else calendar_rows, 0))
    next_id = versions.agg(F.max("sales_record_id")).first()[0] or 0
    wh.publish(last.hi if last else None, hi, stats, next_id, run, newest_check(logs, ["sales_order"]))
    versions.unpersist()


RELOAD_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) if c in AGREED_DATE_COLUMNS else WAREHOUSE["fact_sales_order"].schema[c]
      for c in WAREHOUSE["fact_sales_order"].columns],
    T.StructField("last_updated", T.TimestampNTZType()), T.StructField("rejected_at", T.TimestampNTZType()),
    T.StructField("version", T.LongType())])


def refused_versions(wh: Warehouse) -> DataFrame:
    """The order versions among the rejects: ``table_name`` and ``row`` as stored there, and the version's columns."""
    held = wh.rejects().where("table_name = 'fact_sales_order'")
    return held.select("table_name", "row", F.from_json("row", RELOAD_SCHEMA, REJECT_JSON).alias("v")).select("table_name", "row", "v.*")


def reload_rejects(wh: Warehouse) -> DataFrame:
    """Validate the order versions among the rejects again, against the dimensions as published now.

    Those that pass are appended to the fact and leave the rejects, in one
    commit. Returns each version validated: ``loaded`` tells whether it passed,
    ``failed_columns`` what still fails.
    """
    last = wh.last_commit()
    run = last.run_id + 1
    rows = refused_versions(wh)
    calendar = wh.dim_date().agg(F.min("date_id").alias("start"), F.max("date_id").alias("end")).first()
    judged = rejection_reasons(rows, {name: wh.dimension(name) for name in DIMENSIONS}, calendar.start, calendar.end)
    # Stored, so that what is returned doesn't change with the tables it came from.
    wh.write_run("reloads", judged, run)
    judged = wh.spark.read.schema(T.StructType([*judged.schema.fields, T.StructField("run", T.LongType())])).parquet(
        wh.path("reloads")).where(F.col("run") == run).drop("run")
    passing = judged.where(F.size("reasons") == 0)
    loaded = passing.count()
    if loaded:
        wh.write_run("fact_sales_order", by_check.with_dates(passing).select(*WAREHOUSE["fact_sales_order"].columns), run)
        wh.write_versions(passing.select("sales_order_id", "version", "sales_record_id", F.lit(True).alias("loaded"),
                                         F.lit(True).alias("reloaded")), run)
        wh.remove("rejects", passing, run)
        before = summary_of(wh).collect()
        wh.publish(last.hi, last.hi, [
            (r.table_name, r.rows_after + loaded, loaded, 0) if r.table_name == "fact_sales_order" else (r.table_name, r.rows_after, 0, 0)
            for r in before], last.next_record_id, run, last.orders_until)
    failed = F.array_sort(F.array_distinct(F.transform("reasons", lambda r: F.substring_index(r, ":", -1))))
    return judged.select("sales_record_id", "sales_order_id", "last_updated", "rejected_at",
                         (F.size("reasons") == 0).alias("loaded"), F.array_join(failed, ",").alias("failed_columns"))


def _dimension_rows(wh: Warehouse, names: list[str], through_run: int) -> dict[str, int]:
    """Rows of dimensions including ``through_run``, counted in one job from their keys alone."""
    keys = [wh.keys(name, through_run).select(F.lit(name).alias("t"), F.col(WAREHOUSE[name].key).cast("long").alias("k")) for name in names]
    counts = reduce(lambda a, b: a.unionByName(b), keys).groupBy("t").agg(F.count_distinct("k").alias("n")).collect()
    return dict.fromkeys(names, 0) | {r.t: r.n for r in counts}


def fact_rows(wh: Warehouse) -> int:
    """Rows of the fact, as the last run's record tells."""
    found = summary_of(wh).where("table_name = 'fact_sales_order'").select("rows_after").collect()
    return int(found[0].rows_after) if found else 0


def summary_of(wh: Warehouse) -> DataFrame:
    """The last published run's row per warehouse table: rows after it, rows
    it loaded and rows it rejected."""
    last = wh.last_commit()
    if last is None:
        return wh.spark.createDataFrame([], SUMMARY_SCHEMA)
    return wh.commits().where((F.col("run_id") == F.lit(last.run_id)) & F.col("table_name").isin(TABLES + ["dim_date"])).select(
        "table_name", "rows_after", "loaded", "rejected")


# Whole runs --------------------------------------------------------------------------------


def newest_check(logs: Logs, tables: list[str] | None = None) -> dt.datetime:
    """The newest ``checked_at`` of the given logs (all by default); one
    aggregate row per table reaches the driver."""
    parts = [logs[t].agg(F.max(CHECKED_AT).alias("m")) for t in (tables or SOURCE_ORDER)]
    return reduce(lambda a, b: a.unionByName(b), parts).agg(F.max("m")).collect()[0][0]


# Runs a dimension may accumulate as per-run partitions before they are folded
# into a base snapshot: a day of 15-minute runs.
COMPACT_EVERY = 96


def run_window(logs: Logs, wh: Warehouse, hi, deltas_root: str | None = None,
               changed: dict[str, bool] | None = None, compact_every: int = COMPACT_EVERY) -> LoadResult:
    """Transform and load what ``logs`` captured after the last published run,
    up to ``hi``, into ``wh``, then compact the dimensions if ``compact_every``
    runs have accumulated. The window always starts where the warehouse ends, so
    no capture is loaded twice or left out."""
    hi = _dt(hi) if hi is not None else newest_check(logs)
    wh.create(dim_date(logs.spark))
    if wh.is_committed(hi):
        return LoadResult(summary_of(wh), skipped=True)
    last = wh.last_commit()
    lo = last.hi if last else None
    changed = changed or changed_tables(logs, lo, hi)
    store = DeltaStore(logs.spark, deltas_root) if deltas_root else None
    _, deltas = transform_batch(logs, lo, hi, store, changed, report=False)
    result = load_batch(wh, deltas, lo, hi)
    maybe_compact(wh, compact_every)
    return result


def maybe_compact(wh: Warehouse, every: int) -> bool:
    """Fold the partitions of every dimension, and of what is known of order
    versions, once ``every`` runs were published since the last fold, so that
    reading one never resolves more than ``every`` runs (at most ``NAMED_RUNS``). The fact is as large
    as its history; ``fold_all`` folds it too, when a schedule says so."""
    if not every:
        return False
    pending = wh.runs_since_fold(DIMENSIONS[0])
    if pending is not None and len(pending) < min(every, NAMED_RUNS):
        return False
    wh.fold_tables([*DIMENSIONS, "order_versions"])
    return True


def fold_all(wh: Warehouse) -> DataFrame:
    """Fold the changing dimensions, the fact and what is known of order versions.

    One row per table of the star: ``table_name``, ``runs_folded`` (runs that
    loaded rows into it), ``rows_loaded`` by them, ``rows_after``, and
    ``differing``, the keys that a reader would see changed: always 0, as a
    base that differs isn't used.
    """
    names = [*CHANGING_DIMENSIONS, "fact_sales_order"]
    folded = wh.fold_tables([*names, "order_versions"])
    rows = wh.spark.createDataFrame([(n, *folded[n]) for n in names], "table_name string, rows_after long, differing long")
    loaded = wh.commits().where("loaded > 0").groupBy("table_name").agg(
        F.count_distinct("run_id").alias("runs_folded"), F.sum("loaded").alias("rows_loaded"))
    return rows.join(loaded, "table_name", "left").select(
        "table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("runs_folded", "rows_loaded")], "rows_after", "differing")


def described_columns(wh: Warehouse) -> DataFrame:
    """Every column of every warehouse table as stored: ``table_name``,
    ``position``, ``column_name``, ``data_type``, ``required``, ``rows`` of the
    table and ``nulls`` in the column."""
    def described(name: str) -> DataFrame:
        columns = wh.declared_columns(name)
        counts = wh.table(name).agg(F.count("*").alias("rows"), *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in columns])
        each = [F.struct(F.lit(n).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.lit(f.metadata["required"]).alias("required"), "rows", F.col(f.name).alias("nulls"))
                for n, f in enumerate(columns, 1)]
        return counts.select(F.explode(F.array(*each)).alias("c")).select(F.lit(name).alias("table_name"), "c.*")

    return reduce(lambda a, b: a.unionByName(b), [described(name) for name in WAREHOUSE])


def scheduled_run(source_tables: Logs, log: ChangeLog, wh: Warehouse, hi, deltas_root: str) -> DataFrame:
    """Ingest, transform and load one run ending at ``hi``; stages whose inputs
    did not change do nothing. Returns the load summary with ``hi``.

    The load window starts at the warehouse's last published run, not at the
    change log's watermark: if a load failed after its ingest committed, the
    next run transforms and loads both windows' captures.
    """
    last = wh.last_commit() if wh.exists() else None
    watermark = log.watermark()
    manifest = ingest_batch(source_tables, log, hi)
    changed = {r["table_name"]: r["has_new_rows"] for r in manifest.collect()}
    lo = last.hi if last is not None else None
    # A warehouse behind the change log still owes earlier captures, so this
    # run's flags alone cannot tell which targets may be skipped.
    lagging = watermark is not None and (lo is None or lo < watermark)
    result = run_window(log, wh, hi, deltas_root, None if lagging else changed)
    return result.summary.withColumn("hi", ts_lit(hi))


def initial_backfill(logs: Logs, wh: Warehouse, hi, deltas_root: str | None = None) -> DataFrame:
    """Build the whole warehouse as one run over every capture up to ``hi``.
    Returns one row per warehouse table: ``table_name``, ``rows``, ``rejected``."""
    hi = _dt(hi) if hi is not None else newest_check(logs)
    run_window(logs, wh, hi, deltas_root)
    return summary_of(wh).select(F.col("table_name"), F.col("rows_after").alias("rows"), "rejected")


def catch_up(logs: Logs, wh: Warehouse, ends: list, deltas_root: str | None = None) -> DataFrame:
    """Apply runs ``(previous end, end]`` in order, each committed before the
    next; runs already published are skipped. Returns rows per table."""
    for hi in ends:
        run_window(logs, wh, hi, deltas_root)
    return table_rows(wh)


def table_rows(wh: Warehouse) -> DataFrame:
    """Rows of every warehouse table as published."""
    return summary_of(wh).select("table_name", F.col("rows_after").alias("rows"))
