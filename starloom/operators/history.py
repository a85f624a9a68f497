"""History of the joined dimensions, rebuilt from the change logs.

Each run ``(previous check, c]`` re-emits a child's dimension row when the
child itself was captured at ``c`` or the parent it points at as of ``c`` was.
Rather than running one refresh per check, the history is computed for all
checks at once:

* child events: every captured child version, with the parent version valid
  at that check (an as-of join on the parent key);
* parent events: every captured parent version, with each child version that
  points at that parent and is valid at that check.

Both are equi-joins on the parent key with a range condition on validity
intervals (``valid_from <= c < valid_to``), so they shuffle on the parent key
only; each child version matches at most one parent version per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.dimensions import COUNTERPARTY_ADDRESS_FIELDS, default_location
from starloom.schemas import CHECKED_AT, ROW_SEQ


def versions_by_check(log: DataFrame, key: str) -> DataFrame:
    """One version per key and check (the last position in the check), with
    its validity interval ``[valid_from, valid_to)`` in check time."""
    in_check = Window.partitionBy(key, CHECKED_AT).orderBy(F.col(ROW_SEQ).desc())
    by_key = Window.partitionBy(key).orderBy("valid_from")
    return (
        log.withColumn("_rn", F.row_number().over(in_check)).where("_rn = 1").drop("_rn", ROW_SEQ)
        .withColumnRenamed(CHECKED_AT, "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(by_key))
    )


def _valid_at(from_col: str, to_col: str, at: str):
    return (F.col(from_col) <= F.col(at)) & (F.col(to_col).isNull() | (F.col(at) < F.col(to_col)))


def joined_history(child_log: DataFrame, child_key: str, child_ref: str,
                   parent_log: DataFrame, parent_key: str) -> DataFrame:
    """Every (child key, check) at which the child's dimension row is emitted,
    with the child columns and the parent columns prefixed ``p_``, and
    ``valid_from`` (the check) and ``valid_to`` (the key's next emission)."""
    child = versions_by_check(child_log, child_key)
    parent = versions_by_check(parent_log, parent_key)
    parent = parent.select([F.col(c).alias(f"p_{c}") for c in parent.columns])
    child_cols = [c for c in child.columns if c not in ("valid_from", "valid_to")]
    parent_cols = [c for c in parent.columns if c not in ("p_valid_from", "p_valid_to")]

    on_child = (
        child.withColumn("_at", F.col("valid_from"))
        .join(parent, (F.col(child_ref) == F.col(f"p_{parent_key}"))
              & _valid_at("p_valid_from", "p_valid_to", "_at"), "left")
        .select(*child_cols, *parent_cols, "_at")
    )
    on_parent = (
        parent.withColumn("_at", F.col("p_valid_from"))
        .join(child, (F.col(child_ref) == F.col(f"p_{parent_key}"))
              & (F.col("valid_from") < F.col("_at"))
              & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))), "inner")
        .select(*child_cols, *parent_cols, "_at")
    )
    nxt = Window.partitionBy(child_key).orderBy("valid_from")
    return (
        on_child.unionByName(on_parent)
        .withColumnRenamed("_at", "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(nxt))
    )


def counterparty_history(counterparty: DataFrame, address: DataFrame) -> DataFrame:
    """History of each counterparty's dimension row, one row per refresh."""
    h = joined_history(counterparty, "counterparty_id", "legal_address_id", address, "address_id")
    return h.select(
        "counterparty_id", "valid_from", "valid_to", "counterparty_legal_name",
        *[F.col(f"p_{src}").alias(dst) for src, dst in COUNTERPARTY_ADDRESS_FIELDS],
    )


def staff_history(staff: DataFrame, department: DataFrame) -> DataFrame:
    """History of each staff member's dimension row, one row per refresh."""
    h = joined_history(staff, "staff_id", "department_id", department, "department_id")
    return h.select(
        "staff_id", "valid_from", "valid_to", "first_name", "last_name",
        F.col("p_department_name").alias("department_name"),
        default_location(F.col("p_location")).alias("location"), "email_address",
    )
