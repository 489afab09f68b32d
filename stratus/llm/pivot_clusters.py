"""Clusters of vectors around moving centroids, with exact integer arithmetic.

Every round assigns each vector to its nearest centroid and moves the centroids
to the means of their vectors. After the first round the centroids stand as
fixed pivots: each vector's distances to them are stored once. In later rounds
Ptolemy's inequality, applied to fixed pairs of pivots, gives a lower bound for
the distance to each centroid; only centroids whose bound does not rule them out
are compared with the vector itself.

The driver holds the centroids alone; sums are formed per task and added by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import job_folder


@dataclass(frozen=True)
class ClusterPlan:
    """``clusters`` centroids of ``size`` components, moved ``rounds`` times; components are taken in steps of 1 / ``scale``."""

    clusters: int = 16
    rounds: int = 3
    size: int = 64
    scale: int = 64


LARGEST = 1 << 27  # components beyond it could overflow a squared distance of 64 components
SLACK = 1e-12  # far above the rounding error of a bound, relative to its terms
BLOCK = 4096  # vectors compared at a time


def fixed_point(vectors: DataFrame, plan: ClusterPlan) -> DataFrame:
    """``vec_id`` and ``values``, the components as integers, of the usable vectors."""
    scaled = lambda x: F.floor(x.cast("double") * plan.scale)
    # A comparison with NaN is false here only through the explicit test: Spark orders NaN above all numbers.
    usable = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * plan.scale) <= LARGEST), F.lit(False))
    whole = (F.size("embedding") == plan.size) & F.forall("embedding", usable)
    return vectors.where(whole).select("vec_id", F.transform("embedding", lambda x: scaled(x).cast("int")).alias("values"))


def first_centroids(points: DataFrame, plan: ClusterPlan) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; rows without an id come last."""
    key = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(key.asc_nulls_last(), "values").limit(plan.clusters).select("values").collect()
    return np.array([r["values"] for r in rows], dtype=np.int64).reshape(-1, plan.size)


def squared_distances(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centre."""
    out = np.empty((len(values), len(centres)), dtype=np.int64)
    for k, centre in enumerate(centres):
        apart = values - centre
        out[:, k] = np.einsum("ij,ij->i", apart, apart)
    return out


@dataclass(frozen=True)
class Pivots:
    """Fixed points and pairs of them: each with the one farthest from it."""

    points: np.ndarray

    def pairs(self) -> list[tuple[int, int, float]]:
        between = squared_distances(self.points, self.points)
        paired = {tuple(sorted((p, int(row.argmax())))) for p, row in enumerate(between)}
        return [(p, s, float(np.sqrt(between[p, s]))) for p, s in sorted(paired) if between[p, s]]

    def lower_bounds(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """A distance that each vector has at least to each centroid, from its squared distances to the pivots.

        Ptolemy: d(v, c) d(p, s) >= |d(v, p) d(c, s) - d(v, s) d(c, p)|. Rounding only ever lowers the bound.
        """
        own, other = np.sqrt(cached), np.sqrt(squared_distances(centroids, self.points))
        best = np.zeros((len(cached), len(centroids)))
        for p, s, apart in self.pairs():
            left, right = own[:, p, None] * other[None, :, s], own[:, s, None] * other[None, :, p]
            np.maximum(best, (np.abs(left - right) - SLACK * (left + right)) / apart, out=best)
        return best * (1 - SLACK)


def nearest(values: np.ndarray, centroids: np.ndarray, pivots: Pivots | None = None,
            cached: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (ties: the smaller number) and the squared distance to it."""
    if pivots is None:
        exact = squared_distances(values, centroids)
    else:
        rows = np.arange(len(values))
        guess = cached.argmin(axis=1)
        apart = values - centroids[guess]
        reached = np.einsum("ij,ij->i", apart, apart)
        bounds = pivots.lower_bounds(cached, centroids)
        open_ = bounds * bounds * (1 - SLACK) <= reached[:, None]
        exact = np.full(open_.shape, np.iinfo(np.int64).max)
        for k in range(len(centroids)):
            left = np.flatnonzero(open_[:, k])
            exact[left, k] = squared_distances(values[left], centroids[k:k + 1])[:, 0]
        exact[rows, guess] = reached
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(values)), cluster]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def blocks(batches: Iterator[pa.RecordBatch], plan: ClusterPlan, n_pivots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray | None]]:
    """Parts of the batches with their vectors and, if stored, their distances to the pivots."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, matrix(part.column("values"), plan.size), matrix(part.column("cached"), n_pivots) if n_pivots else None


def moved(points: DataFrame, centroids: np.ndarray, plan: ClusterPlan, pivots: Pivots | None) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; without vectors they stay."""
    n_pivots = len(pivots.points) if pivots else 0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), plan.size + 1), dtype=np.int64)
        for _, values, cached in blocks(batches, plan, n_pivots):
            cluster, _ = nearest(values, centroids, pivots, cached)
            for k in np.unique(cluster):
                own = values[cluster == k]
                total[k, :-1] += own.sum(axis=0)
                total[k, -1] += len(own)
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "sums"])

    parts = points.mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("i", "part"))
    added = parts.groupBy("cluster", "i").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    totals = {(r["cluster"], r["i"]): int(r["total"]) for r in added.collect()}  # clusters x components
    result = centroids.copy()
    for k in {cluster for cluster, _ in totals}:
        result[k] = [totals[k, i] // totals[k, plan.size] for i in range(plan.size)]
    return result


def with_pivot_distances(points: DataFrame, pivots: Pivots, plan: ClusterPlan, path: str) -> DataFrame:
    """``points`` with ``cached``, the squared distances to the pivots, stored at ``path``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values, _ in blocks(batches, plan, 0):
            distances = squared_distances(values, pivots.points)
            yield part.append_column("cached", pa.array(distances.tolist(), pa.list_(pa.int64())))

    stored = points.mapInArrow(measure, "vec_id long, values array<int>, cached array<long>")
    stored.write.parquet(path)
    return points.sparkSession.read.schema(stored.schema).parquet(path)


def assignments(points: DataFrame, centroids: np.ndarray, plan: ClusterPlan, pivots: Pivots | None) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    n_pivots = len(pivots.points) if pivots else 0

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values, cached in blocks(batches, plan, n_pivots):
            cluster, distance = nearest(values, centroids, pivots, cached)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, plan: ClusterPlan = ClusterPlan()) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` per usable row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out. A
    vector is usable if it has exactly ``plan.size`` components, all finite and at
    most ``LARGEST / plan.scale`` in size; other rows, null vectors too, give no
    row. Each repeated row counts and gives a row. Rows without a ``vec_id`` are
    clustered, and start a cluster only if there are too few others. Equal
    distances go to the smaller cluster number. With fewer vectors than
    clusters there are fewer clusters; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    work = job_folder(spark, "clusters")
    points, pivots = fixed_point(vectors, plan), None
    centroids = first_centroids(points, plan)
    if len(centroids):
        for done in range(plan.rounds):
            centroids = moved(points, centroids, plan, pivots)
            if done == 0:
                pivots = Pivots(centroids)
                points = with_pivot_distances(points, pivots, plan, f"{work}/points")
        found = assignments(points, centroids, plan, pivots)
    else:
        found = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    found.write.parquet(f"{work}/assigned")
    assigned = spark.read.schema("vec_id long, cluster int, distance long").parquet(f"{work}/assigned")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(k, total, sum(inertia.values()), centroids[k].tolist()) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
