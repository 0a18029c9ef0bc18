"""Clusters of vectors around centroids, with distances worked out only where they can matter.

Every vector keeps the distances to its nearest and to its second centroid from
the round in which it was last compared with all of them. The centroids of all
rounds are kept too. Later the stored distances are loosened by how far each
centroid lies from where it stood in that round. A way there and back so counts
for nothing, while a sum over rounds could only grow. Where the loosened bounds
leave a doubt, the vector is compared with all centroids again, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import attach_row
from churnscope.llm.vectors import matrix, squared_distances, whole_vectors
from churnscope.session import materialise, new_run_dir

#: ``nearest`` and ``second`` are the distances of round ``since``, when all centroids were compared.
STATE = "id long, vector array<long>, cluster int, since int, nearest double, second double"
#: Share of the distances by which bounds must differ; far above the error of their square roots.
SAFE = 1e-9


def in_doubt(cluster: np.ndarray, since: np.ndarray, nearest: np.ndarray, second: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Which vectors may have another nearest centroid now, the last of ``history``, than in round ``since``.

    ``history`` holds the centroids of all rounds. The own centroid has come
    nearer or gone away by its displacement at most, any other one by the
    largest displacement of the others.
    """
    moved = np.sqrt(((history - history[-1]) ** 2.0).sum(axis=2))
    most = np.argmax(moved, axis=1)
    others = moved.copy()
    others[np.arange(len(moved)), most] = 0
    away = np.where(cluster == most[since], others.max(axis=1)[since], moved.max(axis=1)[since])
    upper, lower = nearest + moved[since, cluster], second - away
    return ~(upper + SAFE * (upper + second) < lower)


def _assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Every vector with its nearest centroid of the last round; of equally near ones the first."""
    now = len(history) - 1

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cluster, since, nearest, second = (batch[c].to_numpy().copy() for c in ("cluster", "since", "nearest", "second"))
            again = np.flatnonzero((since < 0) | in_doubt(cluster, since, nearest, second, history))
            if len(again):
                squares = squared_distances(matrix(batch["vector"])[again], history[-1])
                cluster[again], since[again] = squares.argmin(axis=1), now
                two = np.sqrt(np.sort(squares, axis=1)[:, :2].astype(float))
                nearest[again], second[again] = two[:, 0], two[:, 1] if squares.shape[1] > 1 else np.inf
            yield pa.record_batch([batch["id"], batch["vector"], *map(pa.array, (cluster, since, nearest, second))],
                                  names=["id", "vector", "cluster", "since", "nearest", "second"])

    return state.mapInArrow(task, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid. One row per cluster comes back."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row.cluster] = [s // row.n for s in row[2:]]
    return moved


def fit(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (``id``, ``vector``) after ``rounds`` moves of the centroids in ``start``.

    Returns ``id``, ``vector`` and ``cluster``, and the centroids. Vectors and
    centroids are whole numbers, all of one size. Equally near centroids: the
    first. Each round's table is written to the shared checkpoint folder, and
    of it only sums per cluster reach the driver. Repeated rows count each.
    """
    folder, history = new_run_dir(vectors.sparkSession, "clusters"), start[None]
    fresh = {"cluster": F.lit(0), "since": F.lit(-1), "nearest": F.lit(0.0), "second": F.lit(0.0)}
    state = vectors.select("id", "vector", *(c.alias(name) for name, c in fresh.items()))
    for number in range(rounds + 1):
        state = materialise(_assign(state, history), f"{folder}/{number}")
        if number < rounds:
            history = np.concatenate([history, _means(state, history[-1])[None]])
    return state.select("id", "vector", "cluster"), history[-1]


def drawn(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors (all, if fewer) whose hashed ids are smallest; an even draw that any run repeats."""
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id is not null").orderBy(by_hash, "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64)


def clusters(table: DataFrame, count: int = 40, rounds: int = 5, size: int = 64, factor: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), inertia and centroid digest of every vector of ``table``.

    The table has ``vec_id`` and ``embedding``; other columns don't matter.
    Vectors that are null, of another size or hold a null or a component that
    isn't finite are left out. An empty table gives an empty result.
    """
    vectors = whole_vectors(table, "vec_id", "embedding", factor, size)
    start = drawn(vectors, count, seed)
    spark = table.sparkSession
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    members, centroids = fit(vectors, start, rounds)
    names = [(i, c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(names, "cluster int, centroid array<long>, centroid_sha256 string")
    apart = F.aggregate(F.zip_with("vector", "centroid", lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda a, b: a + b)
    placed = members.join(F.broadcast(named), "cluster").select("id", "cluster", apart.alias("distance"), "centroid_sha256")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    return placed.join(F.broadcast(attach_row(inertia, total)), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    return clusters(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
