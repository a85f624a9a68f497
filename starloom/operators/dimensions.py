"""Dimension rows for a run window ``(lo, hi]`` of checks.

A run refreshes the dimension rows of keys whose latest version was captured
in the window. Two dimensions are denormalised joins of a child table to a
parent (counterparty to its legal address, staff to their department); their
rows must also be re-emitted when only the parent changed. All of them are one
operator, :func:`joined_refresh`:

1. take the latest child and the latest parent as of ``hi``;
2. keep a child if its own latest version, or the latest version of the parent
   it points at *now*, was captured after ``lo``;
3. left-join the kept children to the latest parents and project.

Taking the latest child before matching means a child that moved away from a
changed parent is not revived with an old row.

Plans: the latest-version windows shuffle on each table's own key. For a
bounded run window, each log is first filtered by a semi join against the
small set of keys the window touches, so a run shuffles and ranks only the
rows of affected keys, not the whole history; adaptive execution broadcasts
whichever side its runtime statistics show to be small and splits skewed
parent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import ts_lit
from starloom.operators.versions import in_window, latest_row_versions, up_to
from starloom.schemas import CHECKED_AT, WAREHOUSE

UNDEFINED_LOCATION = "Undefined"

# Address fields copied into the counterparty dimension, with their new names.
COUNTERPARTY_ADDRESS_FIELDS = [
    ("address_line_1", "counterparty_legal_address_line_1"),
    ("address_line_2", "counterparty_legal_address_line_2"),
    ("district", "counterparty_legal_district"),
    ("city", "counterparty_legal_city"),
    ("postal_code", "counterparty_legal_postal_code"),
    ("country", "counterparty_legal_country"),
    ("phone", "counterparty_legal_phone_number"),
]


def _latest_changed(log: DataFrame, key: str, lo, hi) -> DataFrame:
    """Latest version as of ``hi`` of each key captured in the window.

    A key captured in the window has its latest version (as of ``hi``) in the
    window. For a bounded window only those keys' rows are ranked: the log is
    filtered map-side by a semi join against the window's (small) key set
    before the per-key window shuffles anything.
    """
    if lo is None:
        return latest_row_versions(log, key, hi)
    keys = in_window(log, lo, hi).select(key).distinct()
    rows = up_to(log, hi).join(keys, key, "left_semi")
    return latest_row_versions(rows, key).where(F.col(CHECKED_AT) > ts_lit(lo))


def joined_refresh(child_log: DataFrame, child_key: str, child_ref: str,
                   parent_log: DataFrame, parent_key: str,
                   lo, hi, *, direct: bool = True, cascaded: bool = True) -> DataFrame:
    """Latest children to re-emit for window ``(lo, hi]``, joined to their
    latest parent.

    ``direct`` keeps children changed in the window; ``cascaded`` keeps
    unchanged children whose current parent changed in the window. The result
    has the child's columns and the parent's columns prefixed ``p_``.

    For a bounded window only the keys the window touches are ranked: the
    children changed in it, the children that ever pointed at a parent
    changed in it, and the parents those children point at now. Each key set
    is small and filters its log by a semi join before the per-key window.
    """
    if lo is None:
        latest_child = latest_row_versions(child_log, child_key, hi)
        latest_parent = latest_row_versions(parent_log, parent_key, hi)
        kept = latest_child if direct else latest_child.limit(0)
    else:
        lo_ts = ts_lit(lo)
        child_rows, parent_rows = up_to(child_log, hi), up_to(parent_log, hi)
        changed_parents = in_window(parent_log, lo, hi).select(F.col(parent_key).alias(child_ref)).distinct()
        wanted = []
        if direct:
            wanted.append(in_window(child_log, lo, hi).select(child_key))
        if cascaded:
            wanted.append(child_rows.join(changed_parents, child_ref, "left_semi").select(child_key))
        child_keys = wanted[0]
        for w in wanted[1:]:
            child_keys = child_keys.unionByName(w)
        latest_child = latest_row_versions(child_rows.join(child_keys.distinct(), child_key, "left_semi"), child_key)
        parent_keys = latest_child.select(F.col(child_ref).alias(parent_key)).where(
            F.col(parent_key).isNotNull()).distinct()
        latest_parent = latest_row_versions(parent_rows.join(parent_keys, parent_key, "left_semi"), parent_key)
        changed = F.col(CHECKED_AT) > lo_ts
        parent_changed = F.col(f"p_{CHECKED_AT}") > lo_ts
        keep = (changed if direct else F.lit(False)) | (
            (~changed & parent_changed.isNotNull() & parent_changed) if cascaded else F.lit(False))
        parent = latest_parent.select([F.col(c).alias(f"p_{c}") for c in latest_parent.columns])
        joined = latest_child.join(parent, F.col(child_ref) == F.col(f"p_{parent_key}"), "left")
        return joined.where(keep)

    parent = latest_parent.select([F.col(c).alias(f"p_{c}") for c in latest_parent.columns])
    return kept.join(parent, F.col(child_ref) == F.col(f"p_{parent_key}"), "left")


def counterparty_shape(rows: DataFrame) -> DataFrame:
    return rows.select(
        "counterparty_id",
        "counterparty_legal_name",
        *[F.col(f"p_{src}").alias(dst) for src, dst in COUNTERPARTY_ADDRESS_FIELDS],
    )


def staff_shape(rows: DataFrame) -> DataFrame:
    return rows.select(
        "staff_id",
        "first_name",
        "last_name",
        F.col("p_department_name").alias("department_name"),
        default_location(F.col("p_location")).alias("location"),
        "email_address",
    )


def default_location(location: Column) -> Column:
    """A null staff location becomes ``Undefined``; empty strings stay empty."""
    return F.coalesce(location, F.lit(UNDEFINED_LOCATION))


def dim_counterparty(counterparty: DataFrame, address: DataFrame, lo=None, hi=None) -> DataFrame:
    """Counterparties changed in the window, joined to their latest legal address."""
    return counterparty_shape(
        joined_refresh(counterparty, "counterparty_id", "legal_address_id", address, "address_id",
                       lo, hi, direct=True, cascaded=False))


def cascade_address(counterparty: DataFrame, address: DataFrame, lo, hi=None) -> DataFrame:
    """Unchanged counterparties whose current legal address changed in the window."""
    return counterparty_shape(
        joined_refresh(counterparty, "counterparty_id", "legal_address_id", address, "address_id",
                       lo, hi, direct=False, cascaded=True))


def counterparty_refresh(counterparty: DataFrame, address: DataFrame, lo=None, hi=None) -> DataFrame:
    """Direct and cascaded counterparty rows of the window, each key once."""
    return counterparty_shape(
        joined_refresh(counterparty, "counterparty_id", "legal_address_id", address, "address_id",
                       lo, hi))


def dim_staff(staff: DataFrame, department: DataFrame, lo=None, hi=None) -> DataFrame:
    """Staff changed in the window, joined to their latest department."""
    return staff_shape(
        joined_refresh(staff, "staff_id", "department_id", department, "department_id",
                       lo, hi, direct=True, cascaded=False))


def cascade_department(staff: DataFrame, department: DataFrame, lo, hi=None) -> DataFrame:
    """Unchanged staff whose current department changed in the window."""
    return staff_shape(
        joined_refresh(staff, "staff_id", "department_id", department, "department_id",
                       lo, hi, direct=False, cascaded=True))


def staff_refresh(staff: DataFrame, department: DataFrame, lo=None, hi=None) -> DataFrame:
    """Direct and cascaded staff rows of the window, each key once."""
    return staff_shape(
        joined_refresh(staff, "staff_id", "department_id", department, "department_id", lo, hi))


def dim_currency(currency: DataFrame, names: DataFrame, lo=None, hi=None) -> DataFrame:
    """Currencies changed in the window with the ISO 4217 name of their code.

    ``names`` is the fixed ISO list (under 200 rows), so it is broadcast. A
    code not in the list, in any other case or with blanks, gets a null name.
    """
    changed = _latest_changed(currency, "currency_id", lo, hi)
    return changed.join(F.broadcast(names), "currency_code", "left").select(
        "currency_id", "currency_code", "currency_name"
    )


def dim_design(design: DataFrame, lo=None, hi=None) -> DataFrame:
    """Designs changed in the window, without audit timestamps."""
    return _latest_changed(design, "design_id", lo, hi).select(*WAREHOUSE["dim_design"].columns)


def dim_location(address: DataFrame, lo=None, hi=None) -> DataFrame:
    """Addresses changed in the window, keyed as ``location_id``."""
    cols = WAREHOUSE["dim_location"].columns[1:]
    return _latest_changed(address, "address_id", lo, hi).select(
        F.col("address_id").alias("location_id"), *cols
    )


def dim_payment_type(payment_type: DataFrame, lo=None, hi=None) -> DataFrame:
    """Payment types changed in the window."""
    return _latest_changed(payment_type, "payment_type_id", lo, hi).select(
        *WAREHOUSE["dim_payment_type"].columns
    )


def dim_transaction(transaction: DataFrame, lo=None, hi=None) -> DataFrame:
    """Transactions changed in the window; either order id may be null."""
    return _latest_changed(transaction, "transaction_id", lo, hi).select(
        *WAREHOUSE["dim_transaction"].columns
    )


def upsert(target: DataFrame, delta: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """Apply ``delta`` to ``target`` by ``key``: new keys are inserted, existing
    keys have every column replaced (nulls included), nothing is deleted.

    If the delta holds a key more than once, its last row wins, where "last"
    is the greatest ``order`` (required in that case; without it the delta must
    be unique by key). Written as an anti join plus a union, so it runs on any
    file format; a catalog with ``MERGE`` support can use ``mergeInto`` instead.
    """
    if order is not None:
        w = Window.partitionBy(key).orderBy(order.desc())
        delta = delta.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    cols = target.columns
    return target.join(delta.select(key), key, "left_anti").unionByName(delta.select(*cols))


__all__ = [
    "cascade_address", "cascade_department", "changed_keys", "counterparty_refresh",
    "default_location", "dim_counterparty", "dim_currency", "dim_design", "dim_location",
    "dim_payment_type", "dim_staff", "dim_transaction", "joined_refresh", "staff_refresh", "upsert",
]
