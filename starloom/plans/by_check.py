"""The warehouse that results from one run per check, computed for all checks at once.

With a run for every check, a dimension key is there from the first check at
which one of its refreshed rows was valid. A version of an order is loaded by
the first check that captures it when it is valid and all its references are
there. Both follow from the logs by grouping and joining, however many checks
there are and in whatever order they arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.currency import currency_names
from starloom.functions.dates import date_from_text, is_invalid_date_text
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START, dim_date
from starloom.operators.checks import AGREED_DATE_COLUMNS
from starloom.operators.facts import DELTA_COLUMNS, assign_serial_ids, fact_columns, version_hash
from starloom.operators.history import counterparty_history, staff_history, versions_by_check
from starloom.schemas import CHANGING_DIMENSIONS, CHECKED_AT, FACT_REFERENCES, ROW_SEQ, SOURCES, WAREHOUSE
from starloom.sources.logs import Logs

FACT_COLUMNS = WAREHOUSE["fact_sales_order"].columns


def refreshed_rows(logs: Logs, dimension: str) -> DataFrame:
    """Every row that the runs emit for a dimension, with its check in ``valid_from``."""
    if dimension == "dim_counterparty":
        return counterparty_history(logs["counterparty"], logs["address"])
    if dimension == "dim_staff":
        return staff_history(logs["staff"], logs["department"])
    if dimension == "dim_currency":
        names = F.broadcast(currency_names(logs.spark))
        return versions_by_check(logs["currency"], "currency_id").join(names, "currency_code", "left")
    if dimension == "dim_location":
        return versions_by_check(logs["address"], "address_id").withColumnRenamed("address_id", "location_id")
    return versions_by_check(logs["design"], "design_id")


def missing_columns(dimension: str) -> Column:
    """Why a dimension refuses a row: its required columns that are null."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in WAREHOUSE[dimension].required]))


def dimension_rows(logs: Logs, dimension: str) -> DataFrame:
    """A dimension after all runs: the newest valid row of each key."""
    t = WAREHOUSE[dimension]
    newest = F.max_by(F.struct(*t.columns), "valid_from").alias("newest")
    return refreshed_rows(logs, dimension).where(F.size(missing_columns(dimension)) == 0).groupBy(t.key).agg(newest).select("newest.*")


def present_from(logs: Logs, dimension: str) -> DataFrame:
    """Each key of a dimension with the first check after which the warehouse has it, ``present_from``."""
    t = WAREHOUSE[dimension]
    return refreshed_rows(logs, dimension).where(F.size(missing_columns(dimension)) == 0).groupBy(t.key).agg(F.min("valid_from").alias("present_from"))


def with_dates(versions: DataFrame) -> DataFrame:
    """Agreed dates as dates."""
    return versions.withColumns({c: date_from_text(c) for c in AGREED_DATE_COLUMNS})


def captured_versions(sales_order: DataFrame) -> DataFrame:
    """Every version of the orders in the fact's columns (agreed dates as text), with ``last_updated``,
    its first capture, all checks that captured it (``captures``) and its hash (``version``)."""
    capture = F.struct(CHECKED_AT, ROW_SEQ)
    return sales_order.groupBy(*SOURCES["sales_order"].columns).agg(
        F.min(capture).alias("first"), F.collect_set(CHECKED_AT).alias("captures")).select(
        *fact_columns(), "last_updated", F.col(f"first.{CHECKED_AT}").alias("first_checked_at"),
        F.col(f"first.{ROW_SEQ}").alias("first_row_seq"), "captures", version_hash().alias("version"))


def judged_versions(logs: Logs) -> DataFrame:
    """Every version of every order, numbered and judged."""
    return judged(assign_serial_ids(captured_versions(logs["sales_order"]), "first_checked_at", "sales_order_id", "first_row_seq"), logs)


def judged(numbered: DataFrame, logs: Logs) -> DataFrame:
    """``captured_versions`` that have record ids, with the check that loaded each.

    ``logs`` hold at least the history of what the orders refer to. Instead of
    ``captures`` there are ``loaded_at`` (null if no check did), ``reasons`` (why
    the first check refused it), ``passes`` (whether it is valid against
    everything there in the end) and ``failed_columns``, what is wrong even then.
    """
    given = [c for c in numbered.columns if c not in ("captures", *FACT_COLUMNS)]
    lacking: dict[str, Column] = {c: F.col(c).isNull() for c in DELTA_COLUMNS}
    reasons = [F.when(is_invalid_date_text(c), F.lit(f"type:{c}")) for c in AGREED_DATE_COLUMNS]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in DELTA_COLUMNS]
    ready = []
    for column, dimension, _ in FACT_REFERENCES:
        if dimension == "dim_date":
            value = date_from_text(column) if column in AGREED_DATE_COLUMNS else F.col(column)
            unknown = ~F.coalesce(value.between(F.lit(DEFAULT_START), F.lit(DEFAULT_END)), F.lit(False))
            lacking[column] |= unknown
        else:
            value = F.col(column)
            known = present_from(logs, dimension).select(
                F.col(WAREHOUSE[dimension].key).alias(f"_key_{column}"), F.col("present_from").alias(f"_from_{column}"))
            numbered = numbered.join(known, F.col(column) == F.col(f"_key_{column}"), "left")
            since = F.col(f"_from_{column}")
            lacking[column] |= since.isNull()
            unknown = since.isNull() | (since > F.col("first_checked_at"))
            ready.append(since)
        reasons.append(F.when(value.isNotNull() & unknown, F.lit(f"foreign_key:{column}")))
    for column in AGREED_DATE_COLUMNS:
        lacking[column] |= is_invalid_date_text(column)
    failed = F.array_compact(F.array(*[F.when(lacking[c], F.lit(c)) for c in sorted(lacking)]))
    since = F.greatest(*ready)
    loaded = F.when(F.size("failed") == 0, F.array_min(F.filter("captures", lambda c: c >= F.col("since"))))
    return numbered.withColumns({"failed": failed, "since": since}).select(
        *FACT_COLUMNS, *given, loaded.alias("loaded_at"),
        F.array_compact(F.array(*reasons)).alias("reasons"), (F.size("failed") == 0).alias("passes"),
        F.array_join("failed", ",").alias("failed_columns"))


def order_versions(logs: Logs) -> DataFrame:
    """``judged_versions`` with agreed dates as dates."""
    return with_dates(judged_versions(logs))


def fact(logs: Logs) -> DataFrame:
    """The fact after all runs: each loaded version once."""
    return order_versions(logs).where("loaded_at is not null").select(*FACT_COLUMNS)


def table_rows(logs: Logs) -> DataFrame:
    """Rows of each warehouse table after all runs: ``table_name``, ``rows``."""
    tables = {name: present_from(logs, name) for name in CHANGING_DIMENSIONS}
    tables |= {"dim_date": dim_date(logs.spark), "fact_sales_order": fact(logs)}
    return reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])


def fact_current_history(logs: Logs) -> DataFrame:
    """The current version of every order as of each run: a row whenever it changes, valid from that run's end.

    An order's current version is the greatest by ``last_updated``, then record
    id, of those loaded; a late version older than it changes nothing.
    """
    newest = F.struct("last_updated_date", "last_updated_time", "sales_record_id")
    loaded = order_versions(logs).where("loaded_at is not null").withColumn("newest", newest)
    by_order = Window.partitionBy("sales_order_id").orderBy("loaded_at", "newest")
    so_far = F.max("newest").over(by_order.rowsBetween(Window.unboundedPreceding, -1))
    last_of_run = Window.partitionBy("sales_order_id", "loaded_at").orderBy(F.col("newest").desc())
    changes = (loaded.withColumn("before", so_far).withColumn("nth", F.row_number().over(last_of_run))
               .where("nth = 1 and (before is null or newest > before)"))
    valid_to = F.lead("loaded_at").over(Window.partitionBy("sales_order_id").orderBy("loaded_at"))
    rest = [c for c in FACT_COLUMNS if c not in ("sales_order_id", "sales_record_id")]
    return changes.select("sales_order_id", F.col("loaded_at").alias("valid_from"), valid_to.alias("valid_to"), "sales_record_id", *rest)
