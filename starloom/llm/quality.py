"""Document quality from a classifier, and from what it finds on the same host and path.

The classifier sees a text alone. Sites differ, though, and where a text leaves
doubt its neighbours help: their rate of good documents is the prior that the
text's own evidence changes. Rates of sparse paths shrink towards their host's,
and those of sparse hosts towards the whole corpus's, as far as the spread
between hosts and paths suggests (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import ROW, join_groups, with_row_keys, without, written
from starloom.llm.shingles import NgramHasher

# Shares of a text's bytes that the classifier uses.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:'\"()-", "!?", "|", "#$%&*+/<=>@[\\]^_`{}~")
FEATURES = len(CLASSES) + 3
# A text of so many bytes counts for half of what a long one does.
SHORT = 100


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by ``size`` and ``features``: the shares of the byte classes and of bytes beyond
    ASCII, the length of words, and the share of words that repeat the one before."""
    hashed = NgramHasher(1)
    kind = np.zeros(256, dtype=np.int64)
    for k, characters in enumerate(CLASSES):
        kind[list(characters.encode())] = k + 1
    kind[128:] = len(CLASSES) + 1
    for batch in batches:
        rows = np.zeros((len(batch), FEATURES), dtype=np.float32)
        sizes = np.zeros(len(batch), dtype=np.int64)
        for i, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            sizes[i] = len(data)
            if len(data):
                counts = np.bincount(kind, weights=np.bincount(data, minlength=256), minlength=len(CLASSES) + 2)
                words, _ = hashed.words(data, sizes[i: i + 1])
                rows[i, :-2] = counts[1:] / len(data)
                rows[i, -2:] = np.log1p(len(data) / (1 + len(words))), (words[1:] == words[:-1]).sum() / (1 + len(words))
        columns = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*[batch.column(c) for c in columns], pa.array(sizes), pa.ListArray.from_arrays(
            pa.array(np.arange(len(batch) + 1, dtype=np.int32) * FEATURES), pa.array(rows.ravel()))], [*columns, "size", "features"])


def fitted(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant last."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty * len(x)] * (x.shape[1] - 1) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    plain = weights[:-1] / scale
    return np.append(plain, weights[-1] - plain @ centre)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def strength(groups: DataFrame, rate: str, towards: Column) -> float:
    """How many documents the prior of a group counts for, from the spread of the groups' rates around it.

    The method of moments: a beta variable's variance is m (1 - m) / (strength + 1),
    and chance alone makes a group's rate spread by m (1 - m) / n.
    """
    within = towards * (1 - towards)
    spread, chance, whole = groups.where("n > 1").agg(
        F.avg(F.pow(F.col(rate) - towards, 2)), F.avg(within / F.col("n")), F.avg(within)).first()
    if not whole or spread <= chance:
        return 1e6
    return float(min(max(whole / (spread - chance) - 1, 1.0), 1e6))


def quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host",
            path_col: str = "path", label_col: str = "quality", most_labels: int = 20_000) -> DataFrame:
    """One row per document: ``id``, ``evidence``, ``site_rate``, ``posterior``, ``good``.

    ``evidence`` is the classifier's probability that the text is good; it is
    fitted on at most ``most_labels`` labelled documents, those with the
    smallest hashes of their ids. ``site_rate`` is the rate expected on the
    document's path without itself, and ``posterior`` combines both; ``good``
    means one half or more.

    Null hosts and paths are a host and a path. Null and empty texts have
    no evidence of their own. Without labels of both kinds there is no evidence, and all
    documents are good. Repeated rows are judged one by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("host", host_col), ("path", path_col))])
    kind = docs.schema[id_col].dataType.simpleString()
    seen = written(rows.mapInArrow(described, f"id {kind}, host string, path string, size long, features array<float>"), "features")

    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("label"))
    # Labels of other documents don't count.
    known = written(known.join(seen.select("id"), "id", "left_semi"), "labels")
    # A cut by hash leaves little more than the sample to sort, however many labels there are.
    part = min(1.0, 1.2 * most_labels / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(part * 1_000_000))
    order = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sample = seen.join(drawn, "id").orderBy(order, "id").limit(most_labels).select("features", "label").collect()
    good = np.array([r.label for r in sample], dtype=float)
    if len(set(good)) < 2:
        return seen.select("id", *[F.lit(1.0).alias(c) for c in ("evidence", "site_rate", "posterior")], F.lit(True).alias("good"))
    weights, base = fitted(np.array([r.features for r in sample], dtype=float), good), float(good.mean())

    score = sum((F.element_at("features", k + 1) * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    start = float(np.log(base / (1 - base)))
    score = (score - start) * F.col("size") / (F.col("size") + SHORT) + start
    judged = seen.select("id", "host", F.concat_ws("\n", "host", "path").alias("site"), F.greatest(F.least(
        1 / (1 + F.exp(-score)), F.lit(1 - 1e-6)), F.lit(1e-6)).alias("evidence"))

    paths = written(judged.groupBy("host", "site").agg(F.sum("evidence").alias("sum"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    overall = F.lit(hosts.agg(F.sum("sum") / F.sum("n")).first()[0] if not paths.isEmpty() else base)
    weight = strength(hosts.withColumn("rate", F.col("sum") / F.col("n")), "rate", overall)
    hosts = hosts.select("host", ((overall * weight + F.col("sum")) / (weight + F.col("n"))).alias("host_rate"))
    paths = written(paths.join(hosts, "host").drop("host"), "rates")
    weight = strength(paths.withColumn("rate", F.col("sum") / F.col("n")), "rate", F.col("host_rate"))

    placed = join_groups(judged, paths, "site", "n", F.xxhash64("id"))
    others = (F.col("host_rate") * weight + F.col("sum") - F.col("evidence")) / (weight + F.col("n") - 1)
    rated = placed.withColumn("site_rate", F.greatest(F.least(others, F.lit(1 - 1e-6)), F.lit(1e-6)))
    # The classifier starts from the labels' rate; the site's takes its place.
    posterior = 1 / (1 + F.exp(-(logit(F.col("evidence")) - logit(F.lit(base)) + logit(F.col("site_rate")))))
    return rated.withColumn("posterior", posterior).select("id", "evidence", "site_rate", "posterior", (F.col("posterior") >= 0.5).alias("good"))


def without_bad(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """``docs`` without those that ``quality`` finds bad; all columns are kept.

    If ids repeat, a label counts for each row with its id, and each is judged by its own text.
    """
    keyed = with_row_keys(docs, id_col)
    known = labels.join(keyed.select(id_col, ROW), id_col)
    return without(keyed, quality(keyed, known, id_col=ROW, **columns).where("not good"), ROW).drop(ROW)
