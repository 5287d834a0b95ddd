"""Exact k-means over a table of vectors.

Vectors are turned into whole numbers first, so results don't depend on the order in
which anything is added up. Between rounds every vector keeps its nearest and
second-nearest centroid, an upper bound of the distance to the first and a lower bound
of the distance to all others:

1. While the bounds stay apart after the centroids' moves, a vector keeps its centroid
   and nothing is computed.
2. Otherwise the search starts from the closer of the two remembered centroids and goes
   through that centroid's neighbours from near to far. It ends at the first neighbour
   outside a ball that shrinks with every closer centroid found.
3. Survivors are compared by their exact squared distance.

Each round is one pass over the vectors, written to the shared work area. Only the
centroids, whose number is fixed, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import limit_batches, saved

# Squared distances between vectors below this size fit a 64-bit number, for up to 64 components.
LARGEST = 1 << 27
SLACK = 1e-9  # relative; covers the rounding of distances, which only ever costs an extra comparison
CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
STATE = "vec_id long, vector array<int>, nearest int, second int, upper double, lower double, distance long"


class Centroids:
    """Centroids with each one's neighbours sorted by distance, and how far each has just moved."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None) -> None:
        self.places = places
        apart = np.stack([distances(places, np.broadcast_to(c, places.shape)) for c in places])
        np.fill_diagonal(apart, -1.0)  # each centroid is its own first neighbour, also if another has the same place
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        moves = np.zeros(len(places)) if before is None else distances(places, before)
        self.moves = moves
        self.others_moved = np.array([np.delete(moves, i).max(initial=0.0) for i in range(len(places))])


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(squared(a, b).astype(np.float64))


def search(x: np.ndarray, centroids: Centroids, first: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest and second-nearest centroid of each vector with their squared distances.

    ``first`` and ``other`` are the remembered centroids. Of equally near ones the smaller number wins.
    """
    places = centroids.places
    best, second = first.copy(), other.copy()
    best_d, second_d = squared(x, places[best]), squared(x, places[second])
    if len(places) == 1:
        return best, second, best_d, np.full(len(x), np.iinfo(np.int64).max)
    swap = (second_d < best_d) | ((second_d == best_d) & (second < best))
    best[swap], second[swap] = other[swap], first[swap]
    best_d[swap], second_d[swap] = second_d[swap], best_d[swap]
    start, met, radius = best.copy(), second.copy(), np.sqrt(best_d)
    left = np.arange(len(x))
    for step in range(1, len(places)):
        ball = (radius[left] + np.sqrt(second_d[left])) * (1 + SLACK)
        left = left[centroids.apart[start[left], step] <= ball]
        if not len(left):
            break
        c = centroids.order[start[left], step]
        new = c != met[left]
        rows, c = left[new], c[new]
        d = squared(x[rows], places[c])
        nearest = (d < best_d[rows]) | ((d == best_d[rows]) & (c < best[rows]))
        nearer = ~nearest & (d < second_d[rows])
        to = rows[nearest]
        second[to], second_d[to] = best[to], best_d[to]
        best[to], best_d[to] = c[nearest], d[nearest]
        second[rows[nearer]], second_d[rows[nearer]] = c[nearer], d[nearer]
    return best, second, best_d, second_d


def reassign(x: np.ndarray, state: tuple[np.ndarray, ...], centroids: Centroids) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid, upper and lower bound and squared distance after the centroids' moves."""
    nearest, second, upper, lower = (column.copy() for column in state)
    upper += centroids.moves[nearest]
    lower -= centroids.others_moved[nearest]
    if len(centroids.places) > 1:
        lower = np.maximum(lower, centroids.apart[nearest, 1] / 2)
    open_rows = np.flatnonzero(upper * (1 + SLACK) >= lower)
    upper[open_rows] = distances(x[open_rows], centroids.places[nearest[open_rows]])
    rows = open_rows[upper[open_rows] * (1 + SLACK) >= lower[open_rows]]
    if len(rows):
        best, runner_up, best_d, second_d = search(x[rows], centroids, nearest[rows], second[rows])
        nearest[rows], second[rows] = best, runner_up
        upper[rows], lower[rows] = np.sqrt(best_d), np.sqrt(second_d)
    return nearest, second, upper, lower, squared(x, centroids.places[nearest])


def assign(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """One pass over all vectors: each with its centroid, bounds and squared distance."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            state = tuple(batch[name].to_numpy() for name in ("nearest", "second", "upper", "lower"))
            nearest, second, upper, lower, distance = reassign(x, state, centroids)
            columns = [nearest.astype(np.int32), second.astype(np.int32), upper, lower, distance]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], *map(pa.array, columns)],
                names=["vec_id", "vector", "nearest", "second", "upper", "lower", "distance"],
            )

    return vectors.mapInArrow(compute, STATE)


def whole_vectors(embeddings: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (each component times ``scale``, rounded down) of the usable rows."""
    values = embeddings["embedding"]
    usable = (F.size(values) == components) & F.forall(values, lambda v: F.abs(v.cast("double")) < LARGEST / scale)
    return embeddings.where(usable).select(
        embeddings["vec_id"].cast("long").alias("vec_id"),
        F.transform(values, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector"),
    )


def first_places(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64)


def mean_places(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.get("vector", i).cast("long")).alias(f"s{i}") for i in range(before.shape[1])]
    places = before.copy()
    for row in assigned.groupBy("nearest").agg(F.count("*").alias("n"), *sums).collect():
        places[row["nearest"]] = [row[f"s{i}"] // row["n"] for i in range(before.shape[1])]
    return places


def centroid_clusters(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256
) -> DataFrame:
    """The cluster of each vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``
    and ``centroid``.

    Reads ``vec_id`` and ``embedding`` only. A vector is left out if it is null, hasn't exactly
    ``components`` components, or has one that is null, not finite or too large for exact distances
    (``LARGEST`` after scaling). Rows repeated with one id are clustered each; with fewer vectors than
    ``clusters`` each starts a cluster of its own; an empty table gives an empty result. Of equally near
    centroids the one with the smaller number counts.
    """
    limit_batches(embeddings.sparkSession)
    vectors = saved(whole_vectors(embeddings, components, scale), "whole-vectors")
    places = first_places(vectors, clusters)
    started = vectors.select(
        "vec_id", "vector", F.lit(0).alias("nearest"), F.lit(min(1, max(0, len(places) - 1))).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
    )
    if not len(places):
        return embeddings.sparkSession.createDataFrame([], CLUSTERED)
    assigned = saved(assign(started, Centroids(places)), "assigned-vectors")
    for _ in range(rounds):
        before, places = places, mean_places(assigned, places)
        assigned = saved(assign(assigned, Centroids(places, before)), "assigned-vectors")
    totals = assigned.groupBy("nearest").agg(F.sum("distance").alias("total")).collect()
    inertia = sum(row["total"] for row in totals)
    spark = embeddings.sparkSession
    summary = spark.createDataFrame(
        [(row["nearest"], row["total"], inertia, places[row["nearest"]].tolist()) for row in totals],
        "nearest int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(summary), "nearest").select(
        "vec_id", F.col("nearest").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid"
    )

