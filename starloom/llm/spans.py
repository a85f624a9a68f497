"""Positions of pattern matches inside whole texts, from built-in functions alone.

Patterns are Java regular expressions; positions count code points, the end is
exclusive. Matches of one pattern are the leftmost ones and don't overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,at:bigint,until:bigint,match:string,before:string,after:string>"


def with_matches(docs: DataFrame, patterns: dict[str, str], text_col: str = "text", near: int = 0) -> DataFrame:
    """Replaces the text by ``<kind>_gaps`` and ``<kind>_found`` for each pattern:
    the length of the text before, between and after the matches, with up to
    ``near`` characters at either end of it; and the matches themselves."""
    text = F.col(text_col)
    end = lambda gap: F.struct(F.length(gap).cast("long").alias("size"), F.left(gap, F.lit(near)).alias("first"),
                               F.right(gap, F.lit(near)).alias("last"))
    return docs.select(*[c for c in docs.columns if c != text_col], *[
        c for kind, pattern in patterns.items() for c in (
            F.transform(F.split(text, pattern, -1), end).alias(f"{kind}_gaps"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"{kind}_found"))])


def spans(kind: str, holds: Callable[[Column], Column]) -> Column:
    """The matches of ``kind`` for which ``holds`` is true, with their positions and surroundings, in order."""
    gaps, found = F.col(f"{kind}_gaps"), F.col(f"{kind}_found")
    rows = F.zip_with(
        F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.slice(gaps, F.lit(2), F.size(gaps)),
                   lambda a, b: F.struct(a["size"].alias("size"), a["last"].alias("before"), b["first"].alias("after"))),
        found, lambda gap, match: F.struct(gap["size"].alias("size"), gap["before"].alias("before"),
                                           gap["after"].alias("after"), match.alias("match")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        at = done["at"] + x["size"]
        until = at + F.length(x["match"])
        span = F.struct(F.lit(kind).alias("kind"), at.alias("at"), until.alias("until"), x["match"].alias("match"),
                        x["before"].alias("before"), x["after"].alias("after")).cast(SPAN)
        more = F.when(F.coalesce(holds(x["match"]), F.lit(False)), F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(until.cast("long").alias("at"), more.alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(rows, start, step, lambda done: done["spans"])).otherwise(start["spans"])


def in_order(found: Column, kinds: list[str]) -> Column:
    """Spans sorted by start, then by the order of ``kinds``."""
    place = lambda x: F.array_position(F.array(*[F.lit(k) for k in kinds]), x["kind"])
    return F.transform(
        F.array_sort(F.transform(found, lambda x: F.struct(x["at"].alias("at"), place(x).alias("place"), x.alias("span")))),
        lambda x: x["span"])


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["at"].cast("string"), x["until"].cast("string"))), ",")


def number_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
