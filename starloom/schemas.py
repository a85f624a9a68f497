"""Declared schemas, keys and references of the source tables and the warehouse.

Schemas are declared once here and never inferred: a small change packet can
hold a column that is null in every row, which inference would type wrongly.

Every change-log row carries the source columns followed by two capture
columns: ``checked_at`` (the time of the poll that captured it, one value per
packet) and ``row_seq`` (its position inside that packet).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

CHECKED_AT = "checked_at"
ROW_SEQ = "row_seq"
CAPTURE_COLUMNS = (CHECKED_AT, ROW_SEQ)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class SourceTable:
    """One operational table whose changes are captured into a log.

    ``log_name`` is the name of the stored log, ``name`` the table's name in
    the source system (they differ only for ``transaction``, stored as ``txn``).
    """

    name: str
    log_name: str
    key: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def log_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [T.StructField(CHECKED_AT, TS, True), T.StructField(ROW_SEQ, T.IntegerType(), True)]
        )


SOURCES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        SourceTable("address", "address", "address_id", _struct(
            ("address_id", T.LongType()), ("address_line_1", T.StringType()),
            ("address_line_2", T.StringType()), ("district", T.StringType()),
            ("city", T.StringType()), ("postal_code", T.StringType()),
            ("country", T.StringType()), ("phone", T.StringType()),
            ("created_at", TS), ("last_updated", TS))),
        SourceTable("counterparty", "counterparty", "counterparty_id", _struct(
            ("counterparty_id", T.LongType()), ("counterparty_legal_name", T.StringType()),
            ("legal_address_id", T.LongType()), ("commercial_contact", T.StringType()),
            ("delivery_contact", T.StringType()), ("created_at", TS), ("last_updated", TS))),
        SourceTable("currency", "currency", "currency_id", _struct(
            ("currency_id", T.LongType()), ("currency_code", T.StringType()),
            ("created_at", TS), ("last_updated", TS))),
        SourceTable("department", "department", "department_id", _struct(
            ("department_id", T.LongType()), ("department_name", T.StringType()),
            ("location", T.StringType()), ("manager", T.StringType()),
            ("created_at", TS), ("last_updated", TS))),
        SourceTable("design", "design", "design_id", _struct(
            ("design_id", T.LongType()), ("created_at", TS), ("design_name", T.StringType()),
            ("file_location", T.StringType()), ("file_name", T.StringType()),
            ("last_updated", TS))),
        SourceTable("staff", "staff", "staff_id", _struct(
            ("staff_id", T.LongType()), ("first_name", T.StringType()),
            ("last_name", T.StringType()), ("department_id", T.LongType()),
            ("email_address", T.StringType()), ("created_at", TS), ("last_updated", TS))),
        SourceTable("sales_order", "sales_order", "sales_order_id", _struct(
            ("sales_order_id", T.LongType()), ("created_at", TS), ("last_updated", TS),
            ("design_id", T.LongType()), ("staff_id", T.LongType()),
            ("counterparty_id", T.LongType()), ("units_sold", T.IntegerType()),
            ("unit_price", MONEY), ("currency_id", T.LongType()),
            ("agreed_delivery_date", T.StringType()), ("agreed_payment_date", T.StringType()),
            ("agreed_delivery_location_id", T.LongType()))),
        SourceTable("purchase_order", "purchase_order", "purchase_order_id", _struct(
            ("purchase_order_id", T.LongType()), ("created_at", TS), ("last_updated", TS),
            ("staff_id", T.LongType()), ("counterparty_id", T.LongType()),
            ("item_code", T.StringType()), ("item_quantity", T.IntegerType()),
            ("item_unit_price", MONEY), ("currency_id", T.LongType()),
            ("agreed_delivery_date", T.StringType()), ("agreed_payment_date", T.StringType()),
            ("agreed_delivery_location_id", T.LongType()))),
        SourceTable("payment_type", "payment_type", "payment_type_id", _struct(
            ("payment_type_id", T.LongType()), ("payment_type_name", T.StringType()),
            ("created_at", TS), ("last_updated", TS))),
        SourceTable("transaction", "txn", "transaction_id", _struct(
            ("transaction_id", T.LongType()), ("transaction_type", T.StringType()),
            ("sales_order_id", T.LongType()), ("purchase_order_id", T.LongType()),
            ("created_at", TS), ("last_updated", TS))),
        SourceTable("payment", "payment", "payment_id", _struct(
            ("payment_id", T.LongType()), ("created_at", TS), ("last_updated", TS),
            ("transaction_id", T.LongType()), ("counterparty_id", T.LongType()),
            ("payment_amount", MONEY), ("currency_id", T.LongType()),
            ("payment_type_id", T.LongType()), ("paid", T.BooleanType()),
            ("payment_date", T.StringType()), ("company_ac_number", T.LongType()),
            ("counterparty_ac_number", T.LongType()))),
    ]
}

# Source tables in the order the extract visits them.
SOURCE_ORDER = [
    "address", "counterparty", "currency", "department", "design", "staff",
    "sales_order", "purchase_order", "payment_type", "transaction", "payment",
]

# The source tables the star schema is built from.
STAR_SOURCES = ["address", "counterparty", "currency", "department", "design", "staff", "sales_order"]

# References between source tables: (child, column, parent).
REFERENCES = [
    ("counterparty", "legal_address_id", "address"),
    ("sales_order", "agreed_delivery_location_id", "address"),
    ("purchase_order", "agreed_delivery_location_id", "address"),
    ("staff", "department_id", "department"),
    ("sales_order", "design_id", "design"),
    ("sales_order", "staff_id", "staff"),
    ("sales_order", "counterparty_id", "counterparty"),
    ("sales_order", "currency_id", "currency"),
    ("purchase_order", "staff_id", "staff"),
    ("purchase_order", "counterparty_id", "counterparty"),
    ("purchase_order", "currency_id", "currency"),
    ("payment", "transaction_id", "transaction"),
    ("payment", "counterparty_id", "counterparty"),
    ("payment", "currency_id", "currency"),
    ("payment", "payment_type_id", "payment_type"),
    ("transaction", "sales_order_id", "sales_order"),
    ("transaction", "purchase_order_id", "purchase_order"),
]


def source(name: str) -> SourceTable:
    """Look a source table up by its source name or its log name."""
    if name in SOURCES:
        return SOURCES[name]
    for t in SOURCES.values():
        if t.log_name == name:
            return t
    raise KeyError(name)


@dataclass(frozen=True)
class WarehouseTable:
    """A star-schema table: its key, schema and which columns may be null."""

    name: str
    key: str
    schema: T.StructType
    nullable: frozenset[str] = frozenset()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


WAREHOUSE: dict[str, WarehouseTable] = {
    t.name: t
    for t in [
        WarehouseTable("dim_counterparty", "counterparty_id", _struct(
            ("counterparty_id", T.LongType()), ("counterparty_legal_name", T.StringType()),
            ("counterparty_legal_address_line_1", T.StringType()),
            ("counterparty_legal_address_line_2", T.StringType()),
            ("counterparty_legal_district", T.StringType()),
            ("counterparty_legal_city", T.StringType()),
            ("counterparty_legal_postal_code", T.StringType()),
            ("counterparty_legal_country", T.StringType()),
            ("counterparty_legal_phone_number", T.StringType())),
            frozenset({"counterparty_legal_address_line_2", "counterparty_legal_district",
                       "counterparty_legal_city"})),
        WarehouseTable("dim_currency", "currency_id", _struct(
            ("currency_id", T.LongType()), ("currency_code", T.StringType()),
            ("currency_name", T.StringType()))),
        WarehouseTable("dim_date", "date_id", _struct(
            ("date_id", T.DateType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
            ("day", T.IntegerType()), ("day_of_week", T.IntegerType()),
            ("day_name", T.StringType()), ("month_name", T.StringType()),
            ("quarter", T.IntegerType())),
            frozenset({"day_name", "month_name"})),
        WarehouseTable("dim_design", "design_id", _struct(
            ("design_id", T.LongType()), ("design_name", T.StringType()),
            ("file_location", T.StringType()), ("file_name", T.StringType()))),
        WarehouseTable("dim_location", "location_id", _struct(
            ("location_id", T.LongType()), ("address_line_1", T.StringType()),
            ("address_line_2", T.StringType()), ("district", T.StringType()),
            ("city", T.StringType()), ("postal_code", T.StringType()),
            ("country", T.StringType()), ("phone", T.StringType())),
            frozenset({"address_line_2", "district"})),
        WarehouseTable("dim_payment_type", "payment_type_id", _struct(
            ("payment_type_id", T.LongType()), ("payment_type_name", T.StringType()))),
        WarehouseTable("dim_staff", "staff_id", _struct(
            ("staff_id", T.LongType()), ("first_name", T.StringType()),
            ("last_name", T.StringType()), ("department_name", T.StringType()),
            ("location", T.StringType()), ("email_address", T.StringType()))),
        WarehouseTable("dim_transaction", "transaction_id", _struct(
            ("transaction_id", T.LongType()), ("transaction_type", T.StringType()),
            ("sales_order_id", T.LongType()), ("purchase_order_id", T.LongType())),
            frozenset({"sales_order_id", "purchase_order_id"})),
        WarehouseTable("fact_sales_order", "sales_record_id", _struct(
            ("sales_record_id", T.LongType()), ("sales_order_id", T.LongType()),
            ("created_date", T.DateType()), ("created_time", T.StringType()),
            ("last_updated_date", T.DateType()), ("last_updated_time", T.StringType()),
            ("sales_staff_id", T.LongType()), ("counterparty_id", T.LongType()),
            ("units_sold", T.IntegerType()), ("unit_price", MONEY),
            ("currency_id", T.LongType()), ("design_id", T.LongType()),
            ("agreed_payment_date", T.DateType()), ("agreed_delivery_date", T.DateType()),
            ("agreed_delivery_location_id", T.LongType()))),
    ]
}

# The five dimensions refreshed from the change logs, in load order.
CHANGING_DIMENSIONS = ["dim_counterparty", "dim_currency", "dim_design", "dim_location", "dim_staff"]

# Dimensions the schema declares but the sales star does not reference.
DECLARED_DIMENSIONS = ["dim_payment_type", "dim_transaction"]

# The fact's references to dimensions: (fact column, dimension, dimension key).
FACT_REFERENCES = [
    ("created_date", "dim_date", "date_id"),
    ("last_updated_date", "dim_date", "date_id"),
    ("agreed_payment_date", "dim_date", "date_id"),
    ("agreed_delivery_date", "dim_date", "date_id"),
    ("sales_staff_id", "dim_staff", "staff_id"),
    ("counterparty_id", "dim_counterparty", "counterparty_id"),
    ("currency_id", "dim_currency", "currency_id"),
    ("design_id", "dim_design", "design_id"),
    ("agreed_delivery_location_id", "dim_location", "location_id"),
]
