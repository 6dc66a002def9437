"""Clusters of vectors around centroids, by the threshold algorithm.

Components are turned into integers, so that distances, sums and centroids are
exact and don't depend on how Spark deals out the rows.  To find a vector's
nearest centroid, every dimension keeps its centroids sorted by value.  The
search walks outward from the vector's own value in all dimensions at once and
measures each centroid when it first comes up.  A centroid that has not come up
is at least as far away in every dimension as the walk has come, so the search
ends once the sum of those squared distances exceeds the best distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize

#: Integer steps per unit of a component.
STEPS = 64
#: Components from this size on would take squared distances beyond 64 bits.
TOO_LARGE = 1 << 21
#: Vectors compared at once in a task.
ROWS_AT_ONCE = 4096


class CentroidWalk:
    """Finds the nearest of several integer centroids (one per row)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        ends = np.full((1, centroids.shape[1]), 1 << 40)
        #: Each dimension's centroid values in ascending order, between two that are never reached.
        self.values = np.concatenate((-ends, np.take_along_axis(centroids, self.order, axis=0), ends))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the squared distance of each vector's nearest centroid; of equally near ones, the first."""
        count, dims = len(self.centroids), np.arange(vectors.shape[1])
        number, best = np.full(len(vectors), count), np.full(len(vectors), np.iinfo(np.int64).max)
        high = np.empty(vectors.shape, np.int64)
        for d in dims:
            high[:, d] = np.searchsorted(self.values[:, d], vectors[:, d])
        low, seen, rows = high - 1, np.zeros((len(vectors), count), bool), np.arange(len(vectors))
        while len(rows):
            below, above = vectors - self.values[low, dims], self.values[high, dims] - vectors
            down = below <= above
            frontier = np.minimum(below, above)
            new = np.zeros_like(seen)
            new[np.arange(len(rows))[:, None], self.order[np.where(down, low, high) - 1, dims]] = True
            new &= ~seen
            seen |= new
            low, high = low - down, high + ~down
            at, centroid = np.nonzero(new)
            measured = np.full(seen.shape, np.iinfo(np.int64).max)
            measured[at, centroid] = ((vectors[at] - self.centroids[centroid]) ** 2).sum(axis=1)
            first = measured.argmin(axis=1)
            distance = measured[np.arange(len(rows)), first]
            better = (distance < best[rows]) | ((distance == best[rows]) & (first < number[rows]))
            number[rows[better]], best[rows[better]] = first[better], distance[better]
            # An equally near centroid with a smaller number may still come up, so a tie goes on.
            left = ((frontier**2).sum(axis=1) <= best[rows]) & ~seen.all(axis=1)
            vectors, low, high, seen, rows = vectors[left], low[left], high[left], seen[left], rows[left]
        return number, best


def _matrices(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in slices of ``ROWS_AT_ONCE``, with their ``cells`` as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            yield rows, rows.column("cells").flatten().to_numpy().reshape(-1, dims).astype(np.int64)


def _moved(cells: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids replaced by the mean, rounded down, of the vectors nearest to them; those without any stay."""
    count, dims = centroids.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, sums, sizes = CentroidWalk(centroids), np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for _, vectors in _matrices(batches, dims):
            number, _ = walk.nearest(vectors)
            np.add.at(sums, number, vectors)
            sizes += np.bincount(number, minlength=count)
        place = np.arange(count * dims)
        held = np.repeat(sizes > 0, dims)
        columns = (place // dims, place % dims, np.repeat(sizes, dims), sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(c[held]) for c in columns], names=["cluster", "dim", "size", "total"])

    parts = cells.select("cells").mapInArrow(add_up, "cluster bigint, dim bigint, size bigint, total bigint")
    # One row per component of a centroid, however many vectors there are.
    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("size", "total")]
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dim").agg(*exact).collect():
        moved[row["cluster"], row["dim"]] = int(row["total"]) // int(row["size"])
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64) -> DataFrame:
    """Group ``vectors(vec_id, embedding)`` around ``clusters`` centroids.

    Components are multiplied by ``STEPS`` and rounded down.  The first
    centroids are the vectors with the smallest SHA-256 of ``1:<vec_id>``.  Each
    of ``rounds`` rounds assigns all vectors and moves the centroids; then all
    vectors are assigned once more.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors; null beyond 64 bits) and ``centroid``.  Vectors that are
    null, of another length, or hold null, non-finite or ``TOO_LARGE``
    components are left out.  Repeated rows each count.  With fewer vectors
    than ``clusters``, each starts a cluster; without any, the result is empty.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    kept = vectors.filter((F.size("embedding") == dims) & fits).select("vec_id", cells.alias("cells"))
    kept = materialize(kept, "vector-cells")
    name = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(name, "cells").limit(clusters).collect()
    centroids = np.array([r["cells"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(kept, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = CentroidWalk(centroids)
        for rows, held in _matrices(batches, dims):
            number, distance = walk.nearest(held)
            columns = [rows.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    assigned = materialize(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "assigned-vectors")
    totals = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()
    inertia = sum(int(r["total"]) for r in totals)
    rows = [(r["cluster"], *(x if x < 1 << 63 else None for x in (int(r["total"]), inertia)), centroids[r["cluster"]].tolist()) for r in totals]
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per cluster.
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
