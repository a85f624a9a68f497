"""A warehouse of Parquet files, published run by run through a commit log.

Layout under ``root``:

* ``<dimension>/run=<id>/`` - the dimension rows a run inserted or replaced;
* ``fact_sales_order/run=<id>/`` - the fact versions a run appended;
* ``rejects/run=<id>/`` - rows a run refused, with their reasons;
* ``order_versions/run=<id>/order_range=<n>/`` - the order versions a run met first or loaded;
* ``<table>_base/run=<id>/`` - a table as folded into one partition after a run;
* ``<table>_removed/run=<id>/`` - keys whose rows from earlier runs a run took out;
* ``dim_date/`` - the calendar, written once;
* ``_commits/`` - one small file per published run (one row per table).

A run writes its partitions first and publishes last by appending its commit
record, a single file. Readers only read partitions of runs up to the last
committed run, so they see the warehouse before or after a run, never in
between; a stopped attempt leaves partitions no reader looks at, and the
retried run overwrites exactly those partitions (dynamic partition overwrite).

Dimensions are stored as per-run deltas and resolved on read (the newest run
wins for each key), so a run writes only the rows it changed instead of
rewriting whole dimensions; ``fold`` turns a table's partitions into one.

Every table exists, typed and empty, before the first run: ``run=0`` holds no
rows, but the declared columns and which of them are required. ``recreate``
starts a new generation of all tables in a folder of its own; the files of the
one before stay where no reader looks, for whoever cleans up the storage.
Run ids are the run end ``hi`` in microseconds, so runs sort by time; a change
that ends no later than the last run takes the id after it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import ts_lit
from starloom.schemas import CHANGING_DIMENSIONS, DECLARED_DIMENSIONS, WAREHOUSE
from starloom.sources.files import exists, matching

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("lo", T.TimestampNTZType(), True),
    T.StructField("hi", T.TimestampNTZType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_after", T.LongType(), False),
    T.StructField("loaded", T.LongType(), False),
    T.StructField("rejected", T.LongType(), False),
    T.StructField("next_record_id", T.LongType(), False),
    # The newest check of an order; versions of a later one are numbered after all others.
    T.StructField("orders_until", T.TimestampNTZType(), True),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("key_value", T.LongType(), True),
    T.StructField("reasons", T.ArrayType(T.StringType()), False),
    T.StructField("row", T.StringType(), True),
])

# What is known of a version of an order, told apart by a hash of its columns: its
# record id, and whether it is in the fact, or got there from the rejects.
VERSION_SCHEMA = T.StructType([
    T.StructField("sales_order_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("sales_record_id", T.LongType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("reloaded", T.BooleanType()),
    T.StructField("order_range", T.LongType()),
])
# Neighbouring order ids whose versions lie together.
ORDER_RANGE = 1 << 20
# Ranges of which a read may name each; one that touches more reads all.
NAMED_RANGES = 1000

REMOVED_SCHEMA = T.StructType([T.StructField("removed_key", T.StringType(), False)])

# Run ids that a filter on partitions names; more are joined.
NAMED_RUNS = 1000
# Run ids that may be broadcast: 8 MB of them.
BROADCAST_RUNS = 1_000_000

# The partition that holds a table's declaration.
DECLARED = 0

DIMENSIONS = CHANGING_DIMENSIONS + DECLARED_DIMENSIONS
TABLES = DIMENSIONS + ["fact_sales_order"]


def run_id(hi) -> int:
    """The id of the run ending at ``hi``: microseconds since 1970 (no time zone). An id stands for itself."""
    if isinstance(hi, int):
        return hi
    if isinstance(hi, str):
        hi = dt.datetime.fromisoformat(hi)
    delta = hi - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def removal_key(name: str) -> Column:
    """What tells the rows of a table apart when some are taken out."""
    if name == "rejects":
        return F.sha2(F.concat_ws(" ", "table_name", "row"), 256)
    if name == "order_versions":
        return F.concat_ws(" ", "sales_order_id", "version")
    return F.col(WAREHOUSE[name].key).cast("string")


def order_range(column: str = "sales_order_id") -> Column:
    """The range of neighbouring ids that an id belongs to."""
    return F.floor(F.col(column) / ORDER_RANGE)


def in_ranges(rows: DataFrame, keys: DataFrame, column: str, range_column: str) -> DataFrame:
    """``rows`` from the partitions of ``range_column`` that hold any of the ids in ``column`` of ``keys``.

    The ranges are named in the filter, so that no other partition is read.
    """
    touched = keys.select(order_range(column).alias("touched")).distinct().limit(NAMED_RANGES + 1).collect()
    if len(touched) > NAMED_RANGES:
        return rows
    return rows.where(F.col(range_column).isin([r.touched for r in touched if r.touched is not None]))


def of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` whose ``run`` is one of ``runs``.

    A few runs are named in the filter, so that only their partitions are read
    and no join is planned. More are sent to every task while their number allows.
    """
    named = runs.select("run").distinct().limit(NAMED_RUNS + 1).collect()
    if len(named) <= NAMED_RUNS:
        return rows.where(F.col("run").isin([r.run for r in named]))
    return rows.join(F.broadcast(runs) if runs.count() <= BROADCAST_RUNS else runs, "run", "left_semi")


@dataclass
class Commit:
    run_id: int
    lo: dt.datetime | None
    hi: dt.datetime
    next_record_id: int
    orders_until: dt.datetime | None
    # The ids of the newest runs, this one first: all of them, or one more than NAMED_RUNS.
    recent: list[int]

    def since(self, run: int | None) -> list[int] | None:
        """The published runs after ``run`` (None: all), or None if they are too many to name."""
        if len(self.recent) > NAMED_RUNS and (run is None or run < self.recent[-1]):
            return None
        return [r for r in self.recent if run is None or r > run]


class Warehouse:
    """The star schema under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.home = root.rstrip("/")
        made = [int(name.partition("=")[2]) for name in matching(spark, f"{self.home}/generation=*")
                if exists(spark, f"{self.home}/{name}/_commits")]
        self._use(f"{self.home}/generation={max(made)}" if made else self.home)

    def _use(self, root: str) -> None:
        self.root = root
        self._last: Commit | None = None
        self._last_known = False
        self._created = False
        self._bases: dict[str, int] | None = None

    # Paths and commit log -------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self) -> bool:
        """Whether the warehouse has been created (its commit log exists)."""
        if self._created:
            return True
        self._created = exists(self.spark, self.path("_commits"))
        return self._created

    def create(self, calendar: DataFrame) -> "Warehouse":
        """Create the nine tables, the calendar with its days and the others
        empty, and then the commit log. An existing warehouse is left as it is."""
        if self.exists():
            return self

        def declare(name: str) -> None:
            table = WAREHOUSE[name]
            schema = T.StructType([T.StructField(f.name, f.dataType, True, {"required": f.name in table.required}) for f in table.schema])
            rows = calendar if name == "dim_date" else self.spark.createDataFrame([], schema)
            to = self.path(name) if name == "dim_date" else f"{self.path(name)}/run={DECLARED}"
            (rows.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema])
             .coalesce(1).write.mode("ignore").parquet(to))

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(declare, WAREHOUSE))
        self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(self.path("_commits"))
        self._created = True
        return self

    def recreate(self, calendar: DataFrame) -> "Warehouse":
        """Drop all tables and create them anew; no row written before is seen again."""
        made = [int(name.partition("=")[2]) for name in matching(self.spark, f"{self.home}/generation=*")]
        self._use(f"{self.home}/generation={max(made, default=0) + 1}")
        return self.create(calendar)

    def declared_columns(self, name: str) -> list[T.StructField]:
        """A table's columns as stored, with ``required`` in their metadata."""
        at = self.path(name) if name == "dim_date" else f"{self.path(name)}/run={DECLARED}"
        return self.spark.read.parquet(at).schema.fields

    def commits(self) -> DataFrame:
        """Every published run's commit rows."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path("_commits"))

    def last_commit(self) -> Commit | None:
        """The newest published run (its record and the ids of recent runs reach the driver)."""
        if self._last_known:
            return self._last
        if not self.exists():
            return None
        newest = F.max(F.struct("next_record_id", "lo", "hi", "orders_until")).alias("newest")
        runs = self.commits().groupBy("run_id").agg(newest).orderBy(F.desc("run_id")).limit(NAMED_RUNS + 1).collect()
        self._last_known = True
        if runs:
            r = runs[0].newest
            self._last = Commit(runs[0].run_id, r.lo, r.hi, r.next_record_id, r.orders_until, [run.run_id for run in runs])
        return self._last

    def is_committed(self, hi) -> bool:
        last = self.last_commit()
        return last is not None and run_id(hi) <= last.run_id

    def publish(self, lo, hi, stats: list[tuple[str, int, int, int]], next_record_id: int,
                run: int | None = None, orders_until=None) -> None:
        """Append the run's commit record: one file, written last. ``run`` is its id if not that of ``hi``,
        ``orders_until`` the newest check of an order if not ``hi``."""
        last, bases = self.last_commit(), self._folded()
        run = run_id(hi) if run is None else run
        record = (_as_dt(lo), _as_dt(hi), int(next_record_id), _as_dt(orders_until or hi))
        rows = [(run, *record[:2], name, int(after), int(loaded), int(rejected), *record[2:]) for name, after, loaded, rejected in stats]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("_commits"))
        earlier = [r for r in last.recent if r != run] if last else []
        self._last, self._last_known = Commit(run, *record, [run, *earlier][:NAMED_RUNS + 1]), True
        self._bases = bases | {name.removesuffix("_base"): run for name, *_ in stats if name.endswith("_base")}

    # Reading published tables ----------------------------------------------

    def _runs(self, name: str, schema: T.StructType, through_run: int | None = None) -> DataFrame:
        """The rows of ``name`` from its base, if it was folded, and from later runs, without those that a later run took out."""
        folded = self._folded().get(name)
        rows = self._written(name, schema, through_run, folded)
        if folded is not None:
            rows = self._read(f"{name}_base", schema).where(F.col("run") == folded).unionByName(rows)
        if not exists(self.spark, self.path(f"{name}_removed")):
            return rows
        removed = self._written(f"{name}_removed", REMOVED_SCHEMA, through_run, folded).groupBy("removed_key").agg(
            F.max("run").alias("removed_by"))
        return (rows.join(removed, removal_key(name) == F.col("removed_key"), "left")
                .where("removed_by is null or run >= removed_by").drop("removed_key", "removed_by"))

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.LongType())])).parquet(self.path(name))

    def _written(self, name: str, schema: T.StructType, through_run: int | None = None, after: int | None = None) -> DataFrame:
        """Partitions of ``name`` from published runs later than ``after``, and
        from the run ``through_run`` if one is being loaded. Those of a stopped
        attempt are left out, whatever runs are published after it."""
        last, loading = self.last_commit(), [] if through_run is None else [through_run]
        if not (last or loading) or not exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("run", T.LongType())]))
        rows, published = self._read(name, schema), last.since(after) if last else []
        if published is not None:
            return rows.where(F.col("run").isin([*published, *loading]))
        runs = self.commits().select(F.col("run_id").alias("run"))
        runs = runs.unionByName(self.spark.createDataFrame([(r,) for r in loading], "run long")).distinct()
        return of_runs(rows if after is None else rows.where(F.col("run") > after), runs)

    def dimension(self, name: str, through_run: int | None = None) -> DataFrame:
        """The current rows of a dimension: for each key, its row from the
        newest published run.
        ``through_run`` also includes a run being loaded but not yet published."""
        t = WAREHOUSE[name]
        rows = self._runs(name, t.schema, through_run)
        w = Window.partitionBy(t.key).orderBy(F.col("run").desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*t.columns)

    def keys(self, name: str, through_run: int | None = None) -> DataFrame:
        """The keys of a dimension; one that several runs wrote occurs as often."""
        return self._runs(name, WAREHOUSE[name].schema, through_run).select(WAREHOUSE[name].key)

    def runs_since_fold(self, name: str) -> list[int] | None:
        """The runs published since a table was folded (or ever), or None if they are too many to name."""
        last = self.last_commit()
        return last.since(self._folded().get(name)) if last else []

    def _folded(self) -> dict[str, int]:
        """The run after which each folded table was folded last; the commit
        log records that in rows named ``<table>_base``."""
        if self._bases is None:
            self._bases = {} if self.last_commit() is None else {
                r.table_name.removesuffix("_base"): r.run for r in self.commits().where(F.col("table_name").endswith("_base"))
                .groupBy("table_name").agg(F.max("run_id").alias("run")).collect()}
        return self._bases

    def fact(self) -> DataFrame:
        """Every published fact version."""
        return self._runs("fact_sales_order", WAREHOUSE["fact_sales_order"].schema).drop("run")

    def rejects(self) -> DataFrame:
        return self._runs("rejects", REJECT_SCHEMA).drop("run")

    def order_versions(self, orders: DataFrame | None = None) -> DataFrame:
        """Every known order version, or those of the ``sales_order_id`` in ``orders``, read from their ranges only."""
        rows = self._runs("order_versions", VERSION_SCHEMA)
        if orders is not None:
            rows = in_ranges(rows, orders, "sales_order_id", "order_range").join(
                orders.select("sales_order_id").distinct(), "sales_order_id", "left_semi")
        newest = F.max_by(F.struct("sales_record_id", "loaded", "reloaded"), "run").alias("newest")
        return rows.groupBy("sales_order_id", "version").agg(newest).select("sales_order_id", "version", "newest.*")

    def write_versions(self, rows: DataFrame, hi) -> None:
        """Record what the run ending at ``hi`` made of order versions."""
        self.write_run("order_versions", rows.withColumn("order_range", order_range()).select(*VERSION_SCHEMA.names), hi, ["order_range"])

    def dim_date(self) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE["dim_date"].schema).parquet(self.path("dim_date"))

    def table(self, name: str) -> DataFrame:
        if name == "fact_sales_order":
            return self.fact()
        if name == "dim_date":
            return self.dim_date()
        if name in ("rejects", "order_versions"):
            return getattr(self, name)()
        return self.dimension(name)

    # Writing a run ------------------------------------------------------------

    def write_run(self, name: str, df: DataFrame, hi, within: list[str] | None = None) -> None:
        """Write (or overwrite) one table's partition for the run ending at ``hi``, divided by the columns ``within``."""
        (
            df.withColumn("run", F.lit(run_id(hi)).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run", *(within or [])).parquet(self.path(name))
        )

    def remove(self, name: str, rows: DataFrame, hi) -> None:
        """Take ``rows`` that earlier runs wrote out of a table, with the run ending at ``hi``."""
        self.write_run(f"{name}_removed", rows.select(removal_key(name).alias("removed_key")), hi)

    def fold(self, name: str) -> tuple[int, int]:
        """``fold_tables`` for one table."""
        return self.fold_tables([name])[name]

    def fold_tables(self, names: list[str]) -> dict[str, tuple[int, int]]:
        """Fold the partitions of each table into one base, which later reads start from.

        A base is written beside the partitions and read back. It counts only
        if both hold the same rows, which a checksum over all columns tells
        whatever their order. All bases that do are published in one commit.
        Returns each table's rows, and how many keys differ: 0, unless the base
        isn't used. A fold that stops part-way changes nothing, and neither
        does a second one.
        """
        last = self.last_commit()
        if last is None:
            return dict.fromkeys(names, (0, 0))
        done = [name for name in names if self._folded().get(name) == last.run_id]
        equal: list[str] = []

        def write_base(name: str) -> tuple[int, int]:
            before = self.table(name)
            if name in done:
                return before.count(), 0
            schema = VERSION_SCHEMA if name == "order_versions" else WAREHOUSE[name].schema
            rows = before.withColumn("order_range", order_range()) if name == "order_versions" else before
            self.write_run(f"{name}_base", rows.select(*schema.names), last.run_id, ["order_range"] if name == "order_versions" else None)
            after = self._read(f"{name}_base", schema).where(F.col("run") == last.run_id).select(*before.columns)
            held, now = checksum(before), checksum(after)
            if held == now:
                equal.append(name)
                return held[0], 0
            different = before.exceptAll(after).unionByName(after.exceptAll(before))
            return held[0], different.select(removal_key(name)).distinct().count()

        with ThreadPoolExecutor(max_workers=4) as pool:
            found = dict(zip(names, pool.map(write_base, names)))
        if equal:
            self.publish(last.lo, last.hi, [(f"{name}_base", found[name][0], 0, 0) for name in equal], last.next_record_id, last.run_id, last.orders_until)
        return found


def checksum(rows: DataFrame) -> tuple:
    """The number of rows, and sums over two hashes of each row that don't depend on the rows' order."""
    columns = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    whole = lambda x: F.sum(x.cast("decimal(38,0)"))
    return tuple(rows.agg(F.count("*"), whole(F.xxhash64(*columns)), whole(F.xxhash64(F.lit(1), *columns))).first())


def _as_dt(v):
    if v is None or isinstance(v, dt.datetime):
        return v
    return dt.datetime.fromisoformat(str(v))


__all__ = ["Commit", "DIMENSIONS", "TABLES", "Warehouse", "run_id", "ts_lit"]
