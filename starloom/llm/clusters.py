"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import written

# Larger components would overflow a squared distance.
LARGEST = 1 << 27
# Rotated coordinates that are stored.
LEADING = 16
# By how much, relative to the squared lengths, rounding may raise a bound.
ROUNDING = 1e-6
# Vectors compared at a time.
ROWS = 8192


def whole_numbers(vectors: DataFrame, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, have other than ``dims`` components, or have one
    that is null, not finite or beyond ``LARGEST`` after scaling are left out.
    """
    parts = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False)))
    return vectors.where((F.size(vector_col) == dims) & usable).select(
        F.col(id_col).alias("id"), parts.cast("array<int>").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _rotated(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates along ``axes``, and the length of what they leave."""
    vectors = vectors.astype(np.float64)
    leading = vectors @ axes
    return leading, np.sqrt(np.maximum((vectors ** 2).sum(axis=1) - (leading ** 2).sum(axis=1), 0))


def rotated(vectors: DataFrame, leading: int = LEADING) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` stored with their coordinates along the principal axes and the length of the rest, and those axes."""
    dims = len(vectors.first().vector)
    axes = np.eye(dims)[:, :min(leading, dims)]
    if len(vectors.take(2)) == 2:
        model = PCA(k=axes.shape[1], inputCol="point", outputCol="rotated").fit(
            vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("point")))
        axes = model.pc.toArray()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rest = _rotated(_matrix(batch.column("vector")), axes)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * axes.shape[1]), pa.array(near.ravel()))
            yield pa.record_batch([*batch.columns, lists, pa.array(rest)], ["id", "vector", "leading", "rest"])

    kind = vectors.schema["id"].dataType.simpleString()
    return written(vectors.mapInArrow(project, f"id {kind}, vector array<int>, leading array<double>, rest double"), "rotated"), axes


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance.

    The squared distance of the leading coordinates, plus the squared
    difference of the remaining lengths, is never above the squared distance
    itself. The exact distance to the centroid with the least bound rules out
    those whose bound is larger; the others are compared exactly.
    """
    centre, left = _rotated(centroids, axes)
    square = lambda x: (x ** 2).sum(axis=1)
    bounds = square(leading)[:, None] + square(centre) - 2 * leading @ centre.T + (rest[:, None] - left) ** 2
    bounds -= ROUNDING * ((square(leading) + rest ** 2)[:, None] + square(centre) + left ** 2)
    best = bounds.argmin(axis=1)
    least = square(vectors - centroids[best])
    for k in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, k] <= least) & (best != k))
        found = square(vectors[open_] - centroids[k])
        nearer = (found < least[open_]) | ((found == least[open_]) & (k < best[open_]))
        best[open_[nearer]], least[open_[nearer]] = k, found[nearer]
    return best, least


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    for whole in batches:
        for at in range(0, len(whole), ROWS):
            batch = whole.slice(at, ROWS)
            vectors = _matrix(batch.column("vector")).astype(np.int64)
            yield batch, vectors, *nearest(vectors, _matrix(batch.column("leading")), batch.column("rest").to_numpy(), centroids, axes)


def _moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids, axes):
            np.add.at(counts, cluster, 1)
            for k in np.unique(cluster):
                totals[k] += points[cluster == k].sum(axis=0)
        yield pa.record_batch([pa.array(range(len(counts)), pa.int32()), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))],
                              ["cluster", "n", "total"])

    dims = range(centroids.shape[1])
    found = vectors.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in dims]).alias("total")).where("n > 0").collect()
    moved = centroids.copy()
    for r in found:
        moved[r.cluster] = [x // r.n for x in r.total]
    return moved


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64, scale: int = 1024,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector (see ``whole_numbers``): ``id``, ``cluster``, ``distance``, and of its cluster
    ``cluster_inertia`` and ``centroid``, with ``inertia`` over all.

    Lloyd's algorithm on whole numbers, from the ``k`` vectors whose ids have
    the smallest hashes. Distances are squared Euclidean ones; of equally near
    centroids the first wins. It ends after ``rounds`` rounds, or when no
    centroid moves. Only centroids pass through the driver.

    Fewer vectors than ``k`` give as many centroids. Repeated rows count each
    time, and equal starting points leave clusters empty. An empty table gives
    no rows.
    """
    spark = vectors.sparkSession
    whole = whole_numbers(vectors, dims, scale, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = [r.vector for r in whole.orderBy(order, "vector").limit(k).collect()]
    kind = whole.schema["id"].dataType.simpleString()
    schema = f"id {kind}, cluster int, distance long"
    if not start:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, centroid array<long>, inertia long")
    centroids = np.array(start, dtype=np.int64)
    stored, axes = rotated(whole)
    for _ in range(rounds):
        moved = _moved(stored, centroids, axes)
        if (moved == centroids).all():
            break
        centroids = moved

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = written(stored.mapInArrow(label, schema), "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    told = spark.createDataFrame([(c, total, centroids[c].tolist(), sum(inertia.values())) for c, total in inertia.items()],
                                 "cluster int, cluster_inertia long, centroid array<long>, inertia long")
    return found.join(F.broadcast(told), "cluster").select("id", "cluster", "distance", "cluster_inertia", "centroid", "inertia")
