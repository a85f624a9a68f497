"""Secrets in texts, told apart from examples by how many owners have the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import join_groups, written
from starloom.llm.spans import in_order, spans, with_matches

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "pem": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+",
    "jwt": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
}
KINDS = list(PATTERNS)


def value(kind, match):
    """The secret itself: what an assignment assigns, else the whole match."""
    return F.when(kind == "assign", F.regexp_extract(match, ASSIGNED, 2)).otherwise(match)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "repository",
            owner_col: str = "owner", example_owners: int = 3, example_repositories: int = 5) -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of ``kind``, ``at``, ``until``, ``hash``,
    ``owners``, ``repositories``, ``live``.

    Every match in a whole text is a candidate. Its hash is counted over the
    corpus by distinct repositories and distinct owners. A value that
    ``example_owners`` owners or ``example_repositories`` repositories share is
    a copied example; one that fewer have looks live. Null owners and
    repositories count as one each. Null and empty texts have no spans.
    Repeated rows give the same result once each.
    """
    origin = {"repository": repository_col, "owner": owner_col}
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in origin.items()])
    assigned = lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6
    every = F.concat(*[spans(kind, assigned if kind == "assign" else lambda m: F.lit(True)) for kind in KINDS])
    found = written(with_matches(rows, PATTERNS).select(
        "id", "repository", "owner", F.transform(in_order(every, KINDS), lambda x: F.struct(
            x["kind"].alias("kind"), x["at"].alias("at"), x["until"].alias("until"),
            F.sha2(value(x["kind"], x["match"]), 256).alias("hash"))).alias("spans")), "secrets")

    candidates = found.select("id", "repository", "owner", F.explode("spans").alias("span")).select("*", "span.*").drop("span")
    # Spark counts distinct values in steps, so a value copied everywhere doesn't meet in one task.
    shared = candidates.groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"),
        F.count("*").alias("uses")).withColumn(
        "live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
    judged = join_groups(candidates, shared, "hash", "uses", F.xxhash64("id", "at"))
    order = F.struct("at", F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("place"),
                     F.struct("kind", "at", "until", "hash", "owners", "repositories", "live").alias("span"))
    per_document = judged.groupBy("id").agg(F.array_sort(F.collect_set(order)).alias("spans"))
    return found.select("id").distinct().join(per_document, "id", "left").select(
        "id", F.coalesce(F.transform("spans", lambda x: x["span"]), F.array()).alias("spans"))
