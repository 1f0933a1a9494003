"""Exact nearest neighbours by integer inner product.

Queries are cut into tiles and candidates into shards; every tile meets every
shard once, as one matrix product from which each query keeps its best
candidates.  A query's lists are then merged in groups of ``FAN_IN`` until one
is left, so no task ever holds all of a query's candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries in a tile, candidates in a shard, and lists merged at once.
TILE, SHARD, FAN_IN = 1024, 8192, 16


def _matrix(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors end in zeros."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(float))
    return out


def _best(k: int, scale: float):
    def run(table: pa.Table) -> pa.Table:
        rows = []
        queries, shard = table.filter(table.column("query")), table.filter(pc.invert(table.column("query")))
        if queries.num_rows and shard.num_rows:
            shard = shard.sort_by("vec_id")
            ids, names = shard.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            part = queries.column("part")[0].as_py()
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (queries, shard))
            right = _matrix(shard.column("vector"), width, scale)
            left = _matrix(queries.column("vector"), width, scale)
            for at in range(0, len(left), 256):
                scores = left[at:at + 256] @ right.T
                own = ids[None, :] == names[at:at + 256, None]
                # One number orders by score, then by smaller id (the columns' order).
                order = scores * len(ids) - np.arange(len(ids))
                order[own] = -np.inf
                top = np.argpartition(order, -k, axis=1)[:, -k:] if k < len(ids) else np.tile(np.arange(len(ids)), (len(order), 1))
                for name, s, o, t in zip(names[at:at + 256].tolist(), scores, order, top):
                    t = t[np.argsort(-o[t])]
                    t = t[o[t] > -np.inf]
                    rows.append((name, part, [{"lost": -x, "vec_id": i} for x, i in
                                              zip(s[t].astype(np.int64).tolist(), ids[t].tolist())]))
        kind = pa.list_(pa.struct([("lost", pa.int64()), ("vec_id", pa.int64())]))
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()),
                         "part": pa.array([r[1] for r in rows], pa.int64()),
                         "best": pa.array([r[2] for r in rows], kind)})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other rows of every query row.

    Components count as floor(``scale`` * x) and the score is their inner
    product (exact while scores times shard size stay below 2**53).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query has fewer rows if there are fewer candidates.
    Rows without id, without vector or with a null or non-finite component take
    no part.  Of rows that repeat an id, the smallest vector counts.  Shorter
    vectors are taken to end in zeros.  Extra columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.withColumn("_query", is_query).where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("vec_id"))
            .agg(F.min(vector_col).alias("vector"), F.max("_query").alias("query")))
    size = vectors.agg(F.count(F.when(is_query, 1)).alias("queries"), F.count("*").alias("all")).first()
    tiles, shards = max(1, -(-size["queries"] // TILE)), max(1, -(-size["all"] // SHARD))
    tile, shard = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)), F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    queries = rows.where("query").select("vec_id", "vector", F.lit(True).alias("query"), tile.alias("tile"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("part"))
    candidates = rows.select("vec_id", "vector", F.lit(False).alias("query"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"), shard.alias("part"))
    lists = (queries.union(candidates).groupBy("tile", "part")
             .applyInArrow(_best(k, scale), "query_id long, part long, best array<struct<lost:long, vec_id:long>>"))
    while shards > 1:
        shards = -(-shards // FAN_IN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged.alias("best"))
    return (lists.select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.lost")).alias("score")))
