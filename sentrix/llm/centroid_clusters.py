"""Clustering of vectors around centroids, in integer arithmetic.

Two centroids share a bisecting plane, and the side of the plane on which a
vector lies says which of them is nearer.  The integer normals and thresholds
of all pairs are worked out once a round; then every vector plays a tournament:
the nearest centroid so far meets the next one in a linear sign test, and the
loser is out.  After ``k - 1`` tests one centroid is left, and only its distance
is computed.  All sums are exact, so results don't depend on how rows are
partitioned.

What reaches the driver is a sum per cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentrix.llm.storage import stored

#: Greatest size of a scaled component; beyond it sign tests could leave 64 bits (at up to 64 components).
LARGEST = 1 << 27


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(normals, thresholds) for each ordered pair: vector x is nearer to
    centroid j than to i exactly when normals[i, j] . x > thresholds[i, j]."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None, :, :] - centroids[:, None, :]), squares[None, :] - squares[:, None]


def winners(vectors: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each vector; equal distances favour the smaller number."""
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("ij,ij->i", vectors, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    out = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if len(out) and max(out.max(), -out.min()) > LARGEST:
        raise ValueError(f"a scaled component is larger than {LARGEST}")
    return out


def _sums(centroids: np.ndarray):
    """For each cluster, the number and the componentwise sum of its vectors in a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = bisectors(centroids)
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _vectors(batch, centroids.shape[1])
            cluster = winners(vectors, *planes)
            np.add.at(count, cluster, 1)
            np.add.at(total, cluster, vectors)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used, pa.int32()), "members": pa.array(count[used]),
            "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = bisectors(centroids)
        for batch in batches:
            vectors = _vectors(batch, centroids.shape[1])
            cluster = winners(vectors, *planes)
            apart = vectors - centroids[cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster, pa.int32()), pa.array((apart * apart).sum(axis=1))],
                ["id", "cluster", "distance"])
    return run


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    parts = rows.select("vector").mapInArrow(_sums(centroids), "cluster int, members long, total array<long>")
    exact = "decimal(38,0)"
    sums = (parts.select("cluster", "members", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
            .agg(F.sum(F.col("part").cast(exact)).alias("total"), F.sum("members").alias("members")))
    out = centroids.copy()
    for row in sums.collect():
        out[row["cluster"], row["at"]] = int(row["total"]) // row["members"]
    return out


def whole_vectors(vector: Column, width: int) -> Column:
    """True for vectors of ``width`` components, none of them null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == width) & finite, F.lit(False))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: float = 64.0, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    Components count as floor(``scale`` * x) and distances are squared.  The
    first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<id>``, in that order; each round assigns every vector and moves
    every centroid to the floor of its vectors' mean.

    Vectors of another width, or with null or non-finite components, are left
    out.  Rows that repeat an id or a vector all count and all return.  Rows
    without id are assigned but never start a centroid.  With fewer than ``k``
    vectors there are as many clusters as vectors; an empty table gives an
    empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    rows = stored(vectors.where(whole_vectors(F.col(vector_col), width))
                  .select(F.col(id_col).alias("id"), whole.alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").select("vector", order.alias("order")).orderBy("order", "vector").limit(k)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, width)
    if not len(centroids):
        rows = rows.limit(0)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)
    kind = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(c, x, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, x in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
