"""Exact k-means over integer vectors, with most centroids ruled out by a projection.

Every vector's distances to a few pivots are computed once.  Together they fix
the vector as the apex of a simplex over the pivots, a point with one
coordinate per pivot.  The Euclidean distance of two such points is never more
than that of the vectors, and with one apex mirrored never less, so a centroid
whose least distance exceeds another's greatest can't be the nearest.  The
centroids that stay are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import fresh_folder, write_parquet

SCALE = 1024
#: Vectors that the pivots are learned from.  More rule out more centroids, never change a result.
SAMPLE = 16_384
#: Rounds over the sample whose centroids become pivots.
PIVOT_ROUNDS = (0, 1, 3, 10)
#: A pivot this close to the others' span, in parts of its distance, adds nothing.
FLAT = 1e-2


def whole_vectors(batch: pa.RecordBatch, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Rows with a vector of ``size`` finite components, and these times ``SCALE``, rounded down.

    Squared distances must fit 64 bits, so components from about 2**(30 - log2(size) / 2)
    on are not accepted either.
    """
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), size), False))
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(values * SCALE)
        good = (np.abs(values) < (1 << 30) / np.sqrt(size)).all(axis=1)
    return batch.filter(pa.array(good)), values[good].astype(np.int64)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one integer point."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


class Simplex:
    """Pivots, and the coordinates that distances to them stand for."""

    def __init__(self, pivots: np.ndarray):
        kept = pivots[:1]
        sides = np.zeros((0, 0))
        for pivot in pivots[1:]:
            # The new pivot's place over those before it: a row of the triangle.
            row = self._place(kept, sides, pivot[None])[0]
            if row[-1] > FLAT * np.sqrt(squared_distances(pivot[None], kept[0])[0]) > 0:
                sides = np.block([[sides, np.zeros((len(sides), 1))], [row[None]]])
                kept = np.vstack([kept, pivot])
        self.pivots, self.sides = kept, sides

    @staticmethod
    def _place(pivots: np.ndarray, sides: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        squares = np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(np.float64)
        right = (squares[:, :1] - squares[:, 1:] + (sides**2).sum(axis=1)) / 2
        flat = np.linalg.solve(sides, right.T).T if len(sides) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of vectors by their distances to the pivots; the last is the height."""
        return self._place(self.pivots, self.sides, vectors)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, float]:
    """Each vector's nearest centroid (ties: the smaller number), and the share of pairs compared.

    ``apexes`` and ``tops`` are the coordinates of vectors and centroids.
    """
    flat = (apexes[:, None, :-1] - tops[None, :, :-1]) ** 2
    flat = flat.sum(axis=2)
    high, top = apexes[:, None, -1], tops[None, :, -1]
    # Rounding moves a height most where it is near 0.
    slack = 1e-5 * np.sqrt(flat.max(axis=1, initial=1.0) + (high[:, 0] + top.max()) ** 2)[:, None] + 1e-3
    least = flat * (1 - 1e-9) + np.maximum(np.abs(high - top) - slack, 0) ** 2
    most = flat * (1 + 1e-9) + (high + top + slack) ** 2
    open_ = least <= most.min(axis=1, keepdims=True)
    found = np.argmax(open_, axis=1)
    unsure = open_.sum(axis=1) > 1
    exact = np.full(open_.shape, np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, c] & unsure)
        exact[rows, c] = squared_distances(vectors[rows], centroid)
    found[unsure] = np.argmin(exact[unsure], axis=1)
    return found, float(open_[unsure].sum() / max(open_.size, 1))


def sample_pivots(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of several rounds over a sample.

    Centroids of all vectors pass close by these, so their apexes are low and
    the least and greatest distances to them differ little.
    """
    points = sample[:clusters]
    path = [points]
    for _ in range(max(PIVOT_ROUNDS)):
        found = np.argmin(np.stack([squared_distances(sample, p) for p in points], axis=1), axis=1)
        points = np.stack([sample[found == c].sum(axis=0) // max((found == c).sum(), 1) if (found == c).any() else p for c, p in enumerate(points)])
        path.append(points)
    return np.concatenate([path[r] for r in PIVOT_ROUNDS])


def _numbers(batch: pa.RecordBatch, name: str, kind: str) -> np.ndarray:
    """A column of equally long binary values as a matrix."""
    data = b"".join(batch.column(name).to_pylist())
    return np.frombuffer(data, kind).reshape(batch.num_rows, -1)


def _binary(values: np.ndarray, kind: str) -> pa.Array:
    values = np.ascontiguousarray(values.astype(kind))
    ends = np.arange(len(values) + 1, dtype=np.int32) * (values.shape[1] * values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])


@dataclass
class Clusters:
    """Final centroids and every vector's (vec_id, cluster, distance)."""

    centroids: np.ndarray
    assigned: DataFrame

    def figures(self) -> DataFrame:
        """One row per cluster with members: (cluster, cluster_inertia, inertia, centroid_sha256).

        Inertia is the distance summed over the cluster's vectors, and over all.
        The digest is that of the centroid's components as decimal numbers joined by commas.
        """
        summed = {r["cluster"]: r["d"] for r in self.assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
        rows = [
            (c, d, sum(summed.values()), hashlib.sha256(",".join(map(str, self.centroids[c].tolist())).encode()).hexdigest())
            for c, d in summed.items()
        ]
        return self.assigned.sparkSession.createDataFrame(
            rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        )


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3
) -> Clusters:
    """Cluster the vectors of ``embeddings`` (vec_id, embedding).

    Only vectors with exactly ``size`` components, none null or non-finite, take
    part.  The first centroids are those whose ``seed:vec_id`` has the smallest
    SHA-256; with fewer vectors there are fewer clusters.  Equal vectors may
    start several centroids: the smallest number then takes them all, and a
    centroid without vectors stays where it is.  Repeated ids are separate
    vectors; a null id is hashed as empty.  An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = whole_vectors(batch, size)
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), _binary(vectors, "<i8")], names=["vec_id", "vector"])

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.mapInArrow(keep, "vec_id bigint, vector binary").orderBy(place, "vector").limit(max(clusters, SAMPLE)).collect()
    if not first:
        return Clusters(np.zeros((0, size), np.int64), spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"))
    sample = np.stack([np.frombuffer(r["vector"], "<i8") for r in first])
    centroids, simplex = sample[:clusters], Simplex(sample_pivots(sample, clusters))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = whole_vectors(batch, size)
            apexes = _binary(simplex.apexes(vectors), "<f8")
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), _binary(vectors, "<i4"), apexes], names=["vec_id", "vector", "apex"])

    # Written once: every round reads the distances from here.
    points = write_parquet(rows.mapInArrow(project, "vec_id bigint, vector binary, apex binary"), fresh_folder(spark, "vectors"))

    def sums(centroids: np.ndarray) -> DataFrame:
        tops = simplex.apexes(centroids)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                vectors = _numbers(batch, "vector", "<i4").astype(np.int64)
                found, _ = nearest(vectors, _numbers(batch, "apex", "<f8"), centroids, tops)
                for c in np.unique(found):
                    total[c] += vectors[found == c].sum(axis=0)
                    count[c] += (found == c).sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
                names=["cluster", "count", "sums"],
            )

        parts = points.select("vector", "apex").mapInArrow(add, "cluster int, count bigint, sums array<bigint>")
        return parts.select("cluster", "count", F.posexplode("sums")).groupBy("cluster", "pos").agg(
            F.sum("count").alias("count"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")
        )

    for _ in range(rounds):
        moved = centroids.copy()
        # One row per centroid and component.
        for row in sums(centroids).where("count > 0").collect():
            moved[row["cluster"], row["pos"]] = int(row["sum"]) // row["count"]
        if (moved == centroids).all():
            break  # no later round would change anything
        centroids = moved
    tops = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _numbers(batch, "vector", "<i4").astype(np.int64)
            found, _ = nearest(vectors, _numbers(batch, "apex", "<f8"), centroids, tops)
            gap = vectors - centroids[found]
            distance = pa.array(np.einsum("ij,ij->i", gap, gap))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), distance], names=["vec_id", "cluster", "distance"])

    assigned = points.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    return Clusters(centroids, write_parquet(assigned, fresh_folder(spark, "clusters")))
