"""Validation of star rows before they are published, and of source references.

The warehouse's types, primary keys, required columns and foreign keys are
enforced here as DataFrame operations, so a load can quarantine failing rows
with a reason instead of failing part-way.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_text, is_invalid_date_text
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START
from starloom.operators.versions import distinct_captures, latest_row_versions
from starloom.schemas import CHECKED_AT, FACT_REFERENCES, REFERENCES, ROW_SEQ, SOURCES, WAREHOUSE
from starloom.session import work_dir

AGREED_DATE_COLUMNS = ["agreed_delivery_date", "agreed_payment_date"]
# Missing ids that are sent to every task; more are joined by a shuffle.
NAMED_IDS = 100_000


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform_types(sales_order: DataFrame) -> DataFrame:
    """Rows and columns whose non-null agreed date text is not a valid date,
    with the text exactly as stored."""
    rows = distinct_captures(sales_order, "sales_order_id")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 is_invalid_date_text(c).alias("bad"))
        for c in AGREED_DATE_COLUMNS
    ])
    return (
        rows.select("sales_order_id", CHECKED_AT, ROW_SEQ, F.explode(pairs).alias("p"))
        .where("p.bad")
        .select("sales_order_id", CHECKED_AT, ROW_SEQ, "p.column_name", "p.raw_value")
    )


def null_columns(required: list[str]) -> Column:
    """Array of the names of required columns that are null in a row."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )


def keys_and_nulls(table_name: str, df: DataFrame, key: str, required: list[str],
                   key_value: str | None = None, check_duplicates: bool = True) -> DataFrame:
    """Null required columns and duplicate keys of one table.

    One row per key value, problem and column with the number of offending
    rows. Both parts aggregate with a map-side partial count.
    """
    kv = key_value or key
    nulls = (
        df.select(F.col(kv).alias("key_value"), F.explode(null_columns(required)).alias("column_name"))
        .groupBy("key_value", "column_name").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "key_value", F.lit("null").alias("problem"),
                "column_name", "rows")
    )
    if not check_duplicates:
        return nulls
    dups = (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
                F.lit("duplicate_key").alias("problem"), F.lit(key).alias("column_name"), "rows")
    )
    return nulls.unionByName(dups)


def check_keys_and_nulls(dims: dict[str, DataFrame], fact_versions: DataFrame | None) -> DataFrame:
    """Duplicate primary keys and nulls in required columns of the star tables.

    ``dims`` maps dimension names to their rows; ``fact_versions`` holds the
    fact delta rows (without serial ids), keyed for reporting by order id.
    """
    parts = []
    for name, df in dims.items():
        t = WAREHOUSE[name]
        parts.append(keys_and_nulls(name, df, t.key, t.required))
    if fact_versions is not None:
        fact = WAREHOUSE["fact_sales_order"]
        required = [c for c in fact.required if c in fact_versions.columns]
        parts.append(keys_and_nulls("fact_sales_order", fact_versions, "sales_order_id", required,
                                    check_duplicates=False))
    return _union_all(parts)


def valid_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows of a dimension that pass the key and required-column checks:
    no required column is null and the key is held by exactly one row."""
    t = WAREHOUSE[name]
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in t.required])
    clean = df.where(cond)
    dup_keys = df.groupBy(t.key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(t.key)
    return clean.join(dup_keys, t.key, "left_anti")


def reference_flags(fact_rows: DataFrame, dims: dict[str, DataFrame],
                    calendar_start: dt.date = DEFAULT_START,
                    calendar_end: dt.date = DEFAULT_END, referring: DataFrame | None = None) -> DataFrame:
    """Add ``_ref_<column>`` booleans: true when the reference is null or found.

    ``fact_rows`` are in the fact delta's shape with agreed dates as text (the
    agreed dates are checked after conversion). The calendar is the contiguous
    generated range, so a date reference is a range test and needs no join.
    For the others, the ids that dimensions lack are looked up first, among the
    distinct ids of ``referring``: rows that hold every reference of
    ``fact_rows`` and may be cheaper to read. Facts never meet the dimensions,
    so they aren't dealt out by a column such as the currency, a few values of
    which hold them all.
    """
    links = [link for link in FACT_REFERENCES if link[1] != "dim_date"]
    missing = unmatched_references(fact_rows if referring is None else referring, dims, links)
    named = missing.limit(NAMED_IDS + 1).collect()
    out = fact_rows
    lo, hi = F.lit(calendar_start), F.lit(calendar_end)
    for col, dim, _ in FACT_REFERENCES:
        flag = f"_ref_{col}"
        if dim == "dim_date":
            value = date_from_text(col) if col in AGREED_DATE_COLUMNS else F.col(col)
            out = out.withColumn(flag, value.isNull() | value.between(lo, hi))
            continue
        if len(named) > NAMED_IDS:
            lacking = missing.where(F.col("column_name") == col).select(F.col("missing_id").alias("_lacking"))
        else:
            ids = [(r.missing_id,) for r in named if r.column_name == col]
            if not ids:
                out = out.withColumn(flag, F.lit(True))
                continue
            lacking = F.broadcast(fact_rows.sparkSession.createDataFrame(ids, "_lacking long"))
        out = out.join(lacking, F.col(col) == F.col("_lacking"), "left").withColumn(flag, F.col("_lacking").isNull()).drop("_lacking")
    return out


def unmatched_references(facts: DataFrame, dims: dict[str, DataFrame], links: list[tuple[str, str, str]]) -> DataFrame:
    """The ids that ``facts`` refer to and ``dims`` lack: ``column_name``, ``missing_id``.

    Facts are reduced to their distinct ids, before any shuffle, and only those
    meet the dimensions.
    """
    used = facts.select(F.explode(_references(links)).alias("r")).select("r.*").where("missing_id is not null").distinct()
    held = _union_all([dims[dim].select(F.lit(col).alias("column_name"), F.col(key).cast("long").alias("missing_id"))
                       for col, dim, key in links])
    return used.join(held, ["column_name", "missing_id"], "left_anti")


def missing_references(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``unmatched_references``, written to the shared folder, as they are few:
    so Spark knows their size when it plans a join with them."""
    missing = unmatched_references(facts, dims, [link for link in FACT_REFERENCES if link[1] != "dim_date"])
    path = work_dir(facts.sparkSession, "missing-references")
    missing.write.parquet(path)
    return facts.sparkSession.read.schema(missing.schema).parquet(path)


def _references(links: list[tuple[str, str, str]]) -> Column:
    return F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).cast("long").alias("missing_id")) for col, _, _ in links])


def check_foreign_keys(sales_order: DataFrame, dims: dict[str, DataFrame],
                       calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END) -> DataFrame:
    """Fact versions whose non-null reference is missing from the warehouse.

    ``sales_order`` holds captures of orders; ``dims`` the built dimensions, of
    which only valid rows count. The calendar has every day of its range, so
    dates need no join. Versions are told apart only once they are known to
    miss something: facts as a whole aren't shuffled.
    """
    from starloom.operators.facts import fact_columns

    versions = SOURCES["sales_order"].columns
    facts = sales_order.select(*fact_columns(), "last_updated", F.struct(*versions).alias("version"))
    links = [link for link in FACT_REFERENCES if link[1] != "dim_date"]
    missing = missing_references(facts, {name: valid_rows(name, df) for name, df in dims.items()})
    by_id = (facts.select("version", "last_updated", "sales_order_id", F.explode(_references(links)).alias("r"))
             .select("version", "last_updated", "sales_order_id", "r.*").join(missing, ["column_name", "missing_id"])
             .withColumn("missing_value", F.col("missing_id").cast("string")))

    days = [col for col, dim, _ in FACT_REFERENCES if dim == "dim_date"]
    day = lambda col: date_from_text(col) if col in AGREED_DATE_COLUMNS else F.col(col)
    outside = F.filter(F.array(*[F.struct(F.lit(col).alias("column_name"), day(col).alias("day")) for col in days]),
                       lambda d: ~d.day.between(F.lit(calendar_start), F.lit(calendar_end)))
    by_day = facts.select("version", "last_updated", "sales_order_id", F.explode(outside).alias("d")).select(
        "version", "last_updated", "sales_order_id", "d.column_name", F.date_format("d.day", "yyyy-MM-dd").alias("missing_value"))
    columns = ["sales_order_id", "last_updated", "column_name", "missing_value"]
    return by_id.select("version", *columns).unionByName(by_day).distinct().select(*columns)


def missing_parents(logs: dict[str, DataFrame]) -> DataFrame:
    """Current source rows whose references point at no row of the parent log.

    ``logs`` maps source names to change logs. A reference is reported when it
    is null (except in ``transaction``, whose order ids are null by design) or
    when no row of the parent log ever had that id.
    """
    parts = []
    latest_cache: dict[str, DataFrame] = {}
    for child, col, parent in REFERENCES:
        ck, pk = SOURCES[child].key, SOURCES[parent].key
        if child not in latest_cache:
            latest_cache[child] = latest_row_versions(logs[child], ck)
        latest = latest_cache[child].select(F.col(ck).alias("child_key"), F.col(col).alias("ref"))
        parent_ids = logs[parent].select(F.col(pk).alias("ref")).distinct()
        dangling = latest.where(F.col("ref").isNotNull()).join(parent_ids, "ref", "left_anti")
        if child != "transaction":
            dangling = dangling.unionByName(latest.where(F.col("ref").isNull()))
        parts.append(dangling.select(
            F.lit(child).alias("child_table"), "child_key", F.lit(col).alias("column_name"),
            F.col("ref").alias("missing_id"),
        ))
    return _union_all(parts)
