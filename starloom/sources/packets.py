"""The JSON packet archive of the change logs.

A packet holds the rows one check captured from one table, as a JSON array of
objects in position order. Its text format: keys in source column order,
``", "`` between items and ``": "`` after keys; integers as numbers; booleans
``true``/``false``; nulls written as ``null``, never omitted; timestamps as
``"yyyy-MM-dd HH:mm:ss.ffffff"`` strings (always six fraction digits);
decimals as strings with their scale (``"2.61"``); date text unchanged; and
every character outside printable ASCII escaped as ``\\uXXXX``.

In the archive each element is a text line of its own, labelled with its check
and position; the lines of a check, in order, are its array. So a check of any
size is written by many tasks, and no row holds more than one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import json_string
from starloom.functions.time import TIMESTAMP_TEXT_FORMAT
from starloom.operators.versions import distinct_captures
from starloom.schemas import CHECKED_AT, ROW_SEQ, source

# Check times in folder names: no colons, which many file systems reject.
CHECK_LABEL_FORMAT = "yyyy-MM-dd HH_mm_ss.SSSSSS"
# Accepted timestamp text on import: with or without a six-digit fraction.
IMPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Positions that one file of the archive may hold of a check.
SPREAD = 100_000


def json_value(c: str, dtype: T.DataType) -> Column:
    """The JSON text of one column value in the archive's format."""
    col = F.col(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        text = col.cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("true")).otherwise(F.lit("false"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.concat(F.lit('"'), F.date_format(col, TIMESTAMP_TEXT_FORMAT), F.lit('"'))
    elif isinstance(dtype, T.DecimalType):
        text = F.concat(F.lit('"'), col.cast("string"), F.lit('"'))
    else:
        text = json_string(col)
    return F.when(col.isNull(), F.lit("null")).otherwise(text)


def json_object(schema: T.StructType) -> Column:
    """A row's source columns as one JSON object in the archive's format."""
    items = [F.concat(F.lit(f'"{f.name}": '), json_value(f.name, f.dataType)) for f in schema.fields]
    return F.concat(F.lit("{"), F.concat_ws(", ", *items), F.lit("}"))


def packet_rows(log: DataFrame, table: str) -> DataFrame:
    """One row per captured row (exact repeats once): ``table_name``,
    ``checked_at``, ``row_seq`` and its ``json`` object."""
    t = source(table)
    return distinct_captures(log, t.key).select(
        F.lit(t.name).alias("table_name"), CHECKED_AT, ROW_SEQ, json_object(t.schema).alias("json")
    )


def by_file(rows: DataFrame) -> DataFrame:
    """Rows dealt out to the archive's files: by month of the check, and by position for large checks."""
    return rows.withColumns({"check_month": F.date_format(CHECKED_AT, "yyyy-MM"), "file_no": F.floor(F.col(ROW_SEQ) / SPREAD)}).repartition(
        "check_month", "file_no")


def packet_objects(log: DataFrame, table: str) -> DataFrame:
    """``packet_rows`` for ``write_packets``: with repeats, which it drops, and dealt out
    before they are encoded, as columns take less room in a shuffle than texts."""
    t = source(table)
    return by_file(log).select(F.lit(t.name).alias("table_name"), CHECKED_AT, ROW_SEQ, json_object(t.schema).alias("json"), "check_month", "file_no")


def packet_lines(rows: DataFrame) -> DataFrame:
    """The archive's lines for ``packet_rows``: ``table_name``, ``check``, ``row_seq`` and the ``value``,
    an element with the array's bracket or comma around it.

    The ends of each check go to every task: polls every 15 minutes are 35,000 rows a year.
    """
    ends = rows.groupBy("table_name", CHECKED_AT).agg(F.min(ROW_SEQ).alias("_first"), F.max(ROW_SEQ).alias("_last"))
    opens, closes = F.col(ROW_SEQ) == F.col("_first"), F.col(ROW_SEQ) == F.col("_last")
    return rows.join(F.broadcast(ends), ["table_name", CHECKED_AT]).select(
        *[c for c in ("check_month", "file_no") if c in rows.columns], "table_name", F.date_format(CHECKED_AT, CHECK_LABEL_FORMAT).alias("check"), ROW_SEQ,
        F.concat(F.when(opens, "[").otherwise(""), "json", F.when(closes, "]").otherwise(",")).alias("value"))


def write_packets(rows: DataFrame, root: str) -> None:
    """Write the packets of ``packet_rows`` or ``packet_objects``; checks without rows produce none.

    Lines read ``<check>\t<position>\t<value>`` and lie in text files by table
    and month of the check, as a file for every 15-minute check would be tiny.
    A month's lines are spread over several files by position. Writing a month
    again replaces that month's folder only. Repeats of a line meet where it is
    written, and are dropped there.
    """
    one_line = Window.partitionBy("table_name", "check_month", "check", ROW_SEQ, "value", "file_no").orderBy("value")
    (packet_lines(rows if "file_no" in rows.columns else by_file(rows)).withColumn("_nth", F.row_number().over(one_line)).where("_nth = 1")
     .sortWithinPartitions("table_name", "check_month", "check", ROW_SEQ)
     .select("table_name", "check_month", F.concat_ws("\t", "check", F.col(ROW_SEQ).cast("string"), "value").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "check_month").text(root))


def read_packet_texts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The archive's lines of one table: ``packet`` (table and check), ``checked_at``, ``first_row`` and ``value``.

    A line may hold one element or, as older writers left them, many or a whole array.
    """
    t = source(table)
    lines = (spark.read.option("basePath", root).schema("value string, table_name string, check_month string")
             .text(root).where(F.col("table_name") == t.name).select("table_name", F.split("value", "\t", 3).alias("_parts")))
    part = lambda n: F.get("_parts", F.lit(n))
    return lines.select(
        F.concat_ws("/", "table_name", part(0)).alias("packet"),
        F.try_to_timestamp(part(0), F.lit(CHECK_LABEL_FORMAT)).cast("timestamp_ntz").alias(CHECKED_AT),
        part(1).try_cast("int").alias("first_row"), part(2).alias("value"))


def import_packets(texts: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed change-log rows from packet texts, and what was rejected.

    Prices may be JSON numbers or strings, timestamps may lack a fraction, and
    columns other than the key may be absent, which leaves them null. An element
    that is not an object, lacks the key or has it null, or holds a value that
    cannot take the column's type is rejected with its packet, position and
    reasons. So is a text that is no part of a JSON array.
    """
    t = source(table)
    inner = F.regexp_replace(F.regexp_replace("value", r"^\s*\[", ""), r"[,\]]\s*$", "")
    parsed = texts.withColumn("elements", F.from_json(F.concat(F.lit("["), inner, F.lit("]")), "array<string>"))
    placed = F.col(CHECKED_AT).isNotNull() & F.col("first_row").isNotNull()
    broken = parsed.where(~(placed & F.col("elements").isNotNull())).select(
        "packet", F.col("first_row").alias("position"), F.col("value").alias("element"), F.array(F.lit("not_json")).alias("reasons"))
    elements = parsed.where(placed).select("packet", CHECKED_AT, "first_row", F.posexplode("elements").alias("pos", "element"))
    opts = {"timestampNTZFormat": IMPORT_TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in t.schema.fields])
    # Exploding one struct keeps what was parsed: else Spark parses the element again for every column and check.
    once = F.explode(F.array(F.struct(
        F.from_json("element", t.schema, opts).alias("r"), F.from_json("element", as_text).alias("raw"),
        F.json_object_keys("element").alias("keys"))))
    typed = elements.select(
        "packet", CHECKED_AT, (F.col("first_row") + F.col("pos")).cast("int").alias(ROW_SEQ), "element", once.alias("p")).select(
        "packet", CHECKED_AT, ROW_SEQ, "element", "p.*")
    reasons = [F.when(F.col("keys").isNull(), F.lit("not_object"))]
    for f in t.schema.fields:
        raw = F.col(f"raw.{f.name}")
        reasons.append(F.when(raw.isNotNull() & F.col(f"r.{f.name}").isNull(), F.lit(f"type:{f.name}")))
        if f.name == t.key:
            reasons.append(F.when(F.col("keys").isNotNull() & raw.isNull(), F.lit(f"missing:{f.name}")))
    judged = typed.withColumn("reasons", F.array_compact(F.array(*reasons)))
    good = judged.where(F.size("reasons") == 0).select(*[F.col(f"r.{c}").alias(c) for c in t.columns], CHECKED_AT, ROW_SEQ)
    bad = judged.where(F.size("reasons") > 0).select("packet", F.col(ROW_SEQ).alias("position"), "element", "reasons")
    return good, bad.unionByName(broken)


def read_packets(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Read one table's packets under ``root``: (typed rows, rejects)."""
    return import_packets(read_packet_texts(spark, root, table), table)


def load_packets(spark: SparkSession, root: str, table: str, rejects_dir: str) -> DataFrame:
    """Read one table's packets under ``root``; rejects are written to ``rejects_dir``."""
    good, bad = read_packets(spark, root, table)
    bad.write.mode("append").parquet(rejects_dir)
    return good
