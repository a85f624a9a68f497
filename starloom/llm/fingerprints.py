"""Fingerprints that tell whether two texts are equal, how alike they are, and where they differ.

A fingerprint is a Merkle tree: the document's sections end at blank lines,
their paragraphs at line ends, and a paragraph's runs after ``RUN`` words. Every
node's hash is made from its children's, so equal roots mean equal texts, and
an edit changes only the branches above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 8
RUNS = rf"(?:\s*+\S++){{1,{RUN}}}+\s*+|\s++"


def _parts(text: Column, after: str) -> Column:
    """``text`` cut behind each match of ``after``, nothing left out."""
    return F.filter(F.split(text, f"(?<={after})", -1), lambda part: part != "")


def tree(text: Column) -> Column:
    """The sections of a text, each as ``run,run;run``: hashes of runs, by paragraph. Null counts as empty."""
    run = lambda x: F.lower(F.lpad(F.hex(F.xxhash64(x)), 16, "0"))
    paragraph = lambda x: F.array_join(F.transform(F.regexp_extract_all(x, F.lit(RUNS), F.lit(0)), run), ",")
    section = lambda x: F.array_join(F.transform(_parts(x, r"\n"), paragraph), ";")
    return F.transform(_parts(F.coalesce(text, F.lit("")), r"\n\n"), section)


def fingerprint(sections: Column) -> Column:
    """The fingerprint of a ``tree``: its root, a slash, then its sections, joined by points.

    The root comes from the whole hashes; of each run's, eight digits are shown.
    """
    digest = lambda x: F.sha2(x, 256)
    nodes = F.transform(sections, lambda s: digest(F.array_join(F.transform(F.split(s, ";"), digest), "")))
    shown = F.regexp_replace(F.array_join(sections, "."), "([0-9a-f]{8})[0-9a-f]{8}", "$1")
    return F.concat(digest(F.array_join(nodes, "")), F.lit("/"), shown)


def runs(fingerprint: Column) -> Column:
    """The hashes of all runs in a fingerprint."""
    return F.filter(F.split(F.substring_index(fingerprint, "/", -1), "[.;,]"), lambda x: x != "")


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the part of their distinct runs that two fingerprints share; 1 if their roots are equal."""
    a, b = F.array_distinct(runs(one)), F.array_distinct(runs(other))
    shared, every = 2 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(F.substring_index(one, "/", 1) == F.substring_index(other, "/", 1), 1.0).otherwise(
        F.coalesce(F.try_divide(shared, every), F.lit(0.0)))


def changed(one: Column, other: Column) -> Column:
    """Where ``other`` differs: the numbers, from 0, of its paragraphs that ``one`` lacks."""
    paragraphs = lambda x: F.split(F.substring_index(x, "/", -1), "[.;]")
    known = paragraphs(one)
    places = F.transform(paragraphs(other), lambda p, i: F.when(~F.array_contains(known, p), i))
    return F.array_compact(places)


def fingerprinted(docs: DataFrame, text_cols: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column named in ``text_cols``, under the name given there.

    Rows are treated one by one and nothing is shuffled.
    """
    trees = docs.withColumns({f"_{name}": tree(F.col(c)) for c, name in text_cols.items()})
    return trees.withColumns({name: fingerprint(F.col(f"_{name}")) for name in text_cols.values()}).drop(
        *[f"_{name}" for name in text_cols.values()])
