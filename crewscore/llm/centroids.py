"""Clusters vectors around centroids (k-means) in exact integer arithmetic.

Each vector keeps a lower bound of its distance to every centroid, with the round in which that
distance was last computed.  All centroids' positions in all rounds are kept too, so a bound
loosens by how far the centroid is from where it was in that round, not by the sum of its moves
since.  Only centroids whose loosened bound does not rule them out are measured again, exactly.

The vectors never leave their tasks: a round reads the last round's table, writes the next one,
and sends home one sum per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from crewscore.session import fresh_folder

#: Largest component, after scaling, whose distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors measured at once.
CHUNK = 2048

_STATE = "vec_id long, point array<int>, cluster int, distance long, low array<float>, seen array<tinyint>"


def whole_vectors(vectors: DataFrame, components: int = 64, scale: int = 64, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """(vec_id, point): vectors of the right length without missing or infinite components.

    A component x becomes floor(scale * x).  One beyond +-2**27 raises an error, as its squared
    distances would not fit 64 bits.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
            .filter((F.size("vector") == components) & finite)
            .select("vec_id", F.transform("vector", lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int"))
                    .otherwise(F.raise_error("a vector is too long to be clustered").cast("int"))).alias("point")))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose IDs have the smallest digests: a sample that no partitioning changes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = (points.select(digest.alias("digest"), "point").orderBy(F.asc_nulls_last("digest"), "point")
            .limit(count).collect())
    return np.array([row["point"] for row in rows], np.int64)


def _column(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _nearest(points: np.ndarray, cluster: np.ndarray, low: np.ndarray, seen: np.ndarray,
             history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroids and squared distances; bounds are renewed in place.  Also counts measurements."""
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]).astype(float) ** 2).sum(2))
    rows = np.arange(len(points))
    own = ((points - history[now, cluster]) ** 2).sum(1)
    bounds = low - moved[seen, np.arange(low.shape[1])]
    # Rounding errors stay far below the margin; a centroid as near as the own one is always measured.
    open_ = bounds <= np.sqrt(own)[:, None] * (1 + 1e-6) + 1e-3
    open_[rows, cluster] = False
    distance = np.full(low.shape, np.iinfo(np.int64).max)
    distance[rows, cluster] = own
    for number in range(low.shape[1]):
        near = np.flatnonzero(open_[:, number])
        distance[near, number] = ((points[near] - history[now, number]) ** 2).sum(1)
    open_[rows, cluster] = True
    low[open_] = np.sqrt(distance[open_].astype(float)) * (1 - 1e-6)
    seen[open_] = now
    cluster = distance.argmin(1)
    return cluster, distance[rows, cluster], int(open_.sum())


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The state after one more round, computed once and kept in the shared folder."""
    shared = state.sparkSession.sparkContext.broadcast(history)
    width, count = history.shape[2], history.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, CHUNK) for at in range(0, len(batch), CHUNK)):
                points = _matrix(part.column("point"), width).astype(np.int64)
                low = _matrix(part.column("low"), count).astype(np.float64)
                seen = _matrix(part.column("seen"), count).astype(np.int8)
                cluster, distance, _ = _nearest(points, part.column("cluster").to_numpy(), low, seen, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("point"), pa.array(cluster.astype(np.int32)), pa.array(distance),
                     _column(low.astype(np.float32)), _column(seen)],
                    ["vec_id", "point", "cluster", "distance", "low", "seen"])

    path = fresh_folder(state.sparkSession, "clusters")
    state.mapInArrow(assign, _STATE).write.parquet(path)
    return state.sparkSession.read.schema(_STATE).parquet(path)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean vector, rounded down; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            np.add.at(sums, cluster, _matrix(batch.column("point"), centroids.shape[1]))
            sizes += np.bincount(cluster, minlength=len(sizes))
        number, place = np.indices(sums.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(sums.reshape(-1)),
                                          pa.array(sizes[number])], ["cluster", "place", "total", "size"])

    totals = (state.select("cluster", "point").mapInArrow(add, "cluster int, place int, total long, size long")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("size")).collect())
    means = centroids.copy()
    for number, place, total, size in totals:
        if size:
            means[number, place] = int(total) // size
    return means


def cluster(points: DataFrame, count: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every point, and the final centroids, one in each row.

    Every round assigns the points to their nearest centroid, the smaller number on ties, and moves
    the centroids to their points' means; at the end the points are assigned once more.  Distances
    are squared.  Equal points and repeated IDs all count; with fewer points than ``count`` there
    are fewer centroids, and without points there are none.
    """
    if not 1 <= rounds <= 100:
        raise ValueError("rounds must be between 1 and 100")
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    history = centroids[None]
    unknown = lambda kind: F.array_repeat(F.lit(0).cast(kind), len(centroids))
    state = _assigned(points.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                                    unknown("float").alias("low"), unknown("tinyint").alias("seen")), history)
    for _ in range(rounds):
        history = np.concatenate([history, _means(state, history[-1])[None]])
        state = _assigned(state, history)
    return state.select("vec_id", "cluster", "distance"), history[-1]


def with_summary(spark: SparkSession, assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The assigned points with their cluster's and the whole inertia and their centroid's digest."""
    digests = [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for number, centroid in enumerate(centroids.tolist())]
    sums = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(number, sums.get(number, 0), sum(sums.values()), digest) for number, digest in digests]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])
