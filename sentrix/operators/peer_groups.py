"""Peer groups: assigning entities to groups and describing each group.

Groups come either from a categorical column (the normalised segment) or
from k-means centroids over standardised features.  Group ids, centroids and
per-group statistics are small (bounded by the number of groups) and become
literals or broadcast frames; entity rows never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentrix.functions.expressions import segment_key
from sentrix.operators import kmeans
from sentrix.operators.frames import collect_small, small_frame, unpivot
from sentrix.session import checkpoint_dir
from sentrix.sources.sinks import materialize

MAX_GROUPS = 100_000


# --------------------------------------------------------------------------
# Groups from a categorical column


def segment_group_ids(df: DataFrame, segment_col: str = "segment") -> dict:
    """{normalised segment: id}, ids 0.. in ascending order of the normalised text."""
    rows = collect_small(df.select(segment_key(segment_col).alias("k")).distinct(), MAX_GROUPS, "segments")
    return {k: i for i, k in enumerate(sorted(r["k"] for r in rows if r["k"] is not None))}


def with_segment_groups(df: DataFrame, ids: dict, segment_col: str = "segment",
                        group_col: str = "cluster_id") -> DataFrame:
    """Add ``peer_group`` (normalised segment) and its integer id."""
    mapping = F.create_map(*[x for k, i in ids.items() for x in (F.lit(k), F.lit(i))])
    key = segment_key(segment_col)
    return df.withColumn("peer_group", key).withColumn(group_col, F.element_at(mapping, key).cast("int"))


# --------------------------------------------------------------------------
# Nearest-centroid assignment


def nearest_centroid(features: list, centroids: list):
    """(cluster_id, distance) struct of the nearest centroid; ties go to the lower id."""
    cands = []
    for i, c in enumerate(centroids):
        sq = None
        for f, v in zip(features, c):
            term = F.pow(F.col(f) - F.lit(float(v)), 2)
            sq = term if sq is None else sq + term
        cands.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(i).alias("cluster_id")))
    return F.array_min(F.array(*cands))


def assign_clusters(points: DataFrame, features: list, centroids: list, id_col: str) -> DataFrame:
    """(id, cluster_id, distance) against given centroids."""
    best = nearest_centroid(features, centroids)
    return points.select(id_col, best["cluster_id"].alias("cluster_id"), best["distance"].alias("distance"))


def stamp_assignments(assigned: DataFrame, id_col: str, model_version: str, as_of: str,
                      score_date: str, object_type: str = "account") -> DataFrame:
    """Assignment-log rows: version, object, as-of and score dates, cluster."""
    return assigned.select(
        F.lit(model_version).alias("model_version"), F.lit(object_type).alias("object_type"),
        F.col(id_col).alias("object_id"), F.to_date(F.lit(as_of)).alias("as_of_date"),
        F.to_date(F.lit(score_date)).alias("score_date"), F.col("cluster_id").cast("int").alias("cluster_id"))


def latest_assignment(log: DataFrame, keys: list) -> DataFrame:
    """Per key: the assignment with the greatest score_date, then later
    as_of_date, then lower cluster_id.  One aggregate, combined map-side."""
    best = F.max(F.struct("score_date", "as_of_date", (-F.col("cluster_id")).alias("neg_cluster")))
    return (log.groupBy(*keys).agg(best.alias("b"))
            .select(*keys, "b.score_date", "b.as_of_date", (-F.col("b.neg_cluster")).cast("int").alias("cluster_id")))


def unassigned(snapshot: DataFrame, log: DataFrame, id_col: str, log_id_col: str) -> DataFrame:
    """Snapshot rows whose entity has no row in the assignment log."""
    return snapshot.join(log.select(F.col(log_id_col).alias(id_col)).distinct(), id_col, "left_anti")


# --------------------------------------------------------------------------
# k-means


@dataclass(frozen=True)
class KMeansFit:
    """Centroids numbered in ascending order of their coordinates, so the
    numbering does not depend on the run that found them."""

    centroids: list
    cost: float

    @property
    def k(self) -> int:
        return len(self.centroids)


#: Independent pieces of work (one-vs-rest forests) submitted at once.
#: Each fit is a chain of small Spark jobs; running a few together keeps
#: the executors busy.
CONCURRENT_FITS = 4


def in_parallel(fn, items: list) -> list:
    """``fn`` over ``items`` from a few driver threads, results in order."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(CONCURRENT_FITS, len(items)))) as pool:
        return list(pool.map(fn, items))


def kmeans_fits(points: DataFrame, features: list, ks: list, max_iter: int = 300, n_init: int = 10, seed: int = 7,
                tol: float = 1e-4) -> dict:
    """{k: best of ``n_init`` seeded k-means runs} by within-cluster sum of
    squares; ties go to the earlier run.  All runs share their passes over
    ``points``, which should be materialised by the caller."""
    rows = points.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]).persist()
    try:
        found = kmeans.fit(rows, ks, n_init, max_iter, seed, tol)
    finally:
        rows.unpersist()
    return {k: KMeansFit(sorted(centroids.tolist()), float(cost)) for k, (cost, centroids) in found.items()}


def kmeans_fit(points: DataFrame, features: list, k: int = 8, max_iter: int = 300, n_init: int = 10,
               seed: int = 7, tol: float = 1e-4) -> KMeansFit:
    """``kmeans_fits`` for one number of clusters."""
    return kmeans_fits(points, features, [k], max_iter, n_init, seed, tol)[k]


def centroids_frame(spark, fit: KMeansFit, features: list) -> DataFrame:
    return spark.createDataFrame(
        [(i, f, float(c[j]), fit.cost) for i, c in enumerate(fit.centroids) for j, f in enumerate(features)],
        "cluster_id int, feature string, centroid double, cost double")


# --------------------------------------------------------------------------
# Silhouette


#: Blocks that the distinct points are dealt to, of at least so many points each, and the most sums a block may hold.
SILHOUETTE_BLOCKS, SILHOUETTE_BLOCK_ROWS, SILHOUETTE_BLOCK_SUMS = 24, 2_000, 1 << 22
#: Points of two blocks whose distances are held at once; so few stay in the processor's cache.
SILHOUETTE_TILE = (32, 1024)


def _reduced_points(points: DataFrame, features: list, group_cols: list, cell: float) -> DataFrame:
    """(g0.., x0.., w): distinct coordinates and groups with their multiplicity."""
    coords = [F.col(f).cast("double") for f in features]
    if cell > 0:
        coords = [F.round(c / cell) * cell for c in coords]
    named = [F.col(g).alias(f"g{i}") for i, g in enumerate(group_cols)] + [c.alias(f"x{i}") for i, c in enumerate(coords)]
    kept = points.select(*named)
    return kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).cast("double").alias("w"))


def _distance_sums(width: int, groupings: int, n_groups: int):
    """Weighted distances from the points of two blocks to each other's groups."""
    import numpy as np
    import pandas as pd

    def group_weights(codes, w):
        """(groups, weights): a row per group that the points are in, a column per point."""
        present, at = np.unique(codes, return_inverse=True)
        weights, at = np.zeros((len(present), len(w))), at.reshape(-1, groupings)
        for i in range(groupings):
            weights[at[:, i], np.arange(len(w))] = w
        return (present[1:], weights[1:]) if len(present) and present[0] < 0 else (present, weights)

    def per_pair(pair: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table, apart = table.sort_values("second", kind="stable"), pair[0] != pair[1]
        x = np.ascontiguousarray(table[[f"x{i}" for i in range(width)]].to_numpy(float).T)
        codes, w = table[[f"c{i}" for i in range(groupings)]].to_numpy(), table["w"].to_numpy(float)
        middle = int((~table["second"].to_numpy(bool)).sum())
        few, many = SILHOUETTE_TILE
        left = [slice(j, min(j + few, middle)) for j in range(0, middle, few)]
        theirs = [group_weights(codes[rows], w[rows]) for rows in left] if apart else []
        sums, buffers = np.zeros((n_groups, len(w))), np.empty((2, few, many))
        for i in range(middle if apart else 0, len(w), many):
            cols = slice(i, min(i + many, len(w)))
            groups, weights = group_weights(codes[cols], w[cols])
            for j, rows in enumerate(left):
                total, part = buffers[:, :rows.stop - rows.start, :cols.stop - i]
                total[:] = 0
                for k in range(width):
                    np.subtract(x[k, rows, None], x[k, cols], out=part)
                    np.multiply(part, part, out=part)
                    np.add(total, part, out=total)
                np.sqrt(total, out=total)
                sums[groups, rows] += weights @ total.T
                if apart:
                    sums[theirs[j][0], cols] += theirs[j][1] @ total
        return table[["pid", "w", *[f"c{i}" for i in range(groupings)]]].assign(
            sums=[row.tobytes() for row in np.ascontiguousarray(sums.T)])

    return per_pair


def _point_silhouettes(sizes: list):
    """Sum of weighted silhouettes for each grouping, from the distance sums of whole points.
    ``sizes`` lists the number of members of each grouping's groups."""
    import numpy as np
    import pandas as pd

    def run(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("pid", kind="stable")
        pids = table["pid"].to_numpy()
        first = np.flatnonzero(np.concatenate(([True], pids[1:] != pids[:-1])))
        sums = np.add.reduceat(np.frombuffer(b"".join(table["sums"]), float).reshape(len(table), -1), first)
        w, out, start = table["w"].to_numpy(float)[first], {}, 0
        for i, n in enumerate(map(np.array, sizes)):
            own = table[f"c{i}"].to_numpy()[first] - start
            s, rows = np.zeros(len(first)), np.flatnonzero(own >= 0)
            rows = rows[n[own[rows]] > 1]
            if len(n) > 1 and len(rows):
                mine, apart = own[rows], sums[rows, start:start + len(n)]
                a = apart[np.arange(len(rows)), mine] / (n[mine] - 1)
                apart = apart / n
                apart[np.arange(len(rows)), mine] = np.inf
                b = apart.min(axis=1)
                most = np.maximum(a, b)
                s[rows] = np.divide(b - a, most, out=np.zeros(len(rows)), where=most != 0)
            out[f"s{i}"] = [float(s @ w)]
            start += len(n)
        return pd.DataFrame({**out, "w": [w.sum()]})

    return run


def silhouettes(points: DataFrame, features: list, group_cols: list, cell: float = 0.0) -> DataFrame:
    """Mean silhouette over Euclidean distance, and the number of groups, for
    several groupings of the same points: one row with a struct per grouping.

    For each point, a = mean distance to the other members of its group and
    b = the smallest mean distance to another group's members;
    s = (b - a) / max(a, b), 0 for a singleton or when max(a, b) = 0.

    Mean distances need every pair of points, so the work is quadratic;
    rows are never paired in a join.  Points are first reduced to distinct
    coordinates and groups with multiplicities (``cell`` > 0 snaps them to a
    grid of that width first, trading exactness for size) and dealt to blocks.
    Every two blocks meet in one task, which measures each distance once, for
    both points and all groupings.  The number of blocks stays the same until
    their sums outgrow a task, so what is shuffled grows with the points.
    """
    spark = points.sparkSession
    keys = _reduced_points(points, features, group_cols, cell)
    reduced = materialize(keys.withColumn("pid", F.xxhash64(*[c for c in keys.columns if c != "w"])),
                          f"{checkpoint_dir(spark)}/silhouette-points")
    coded, sizes, found, start = reduced, [], [], 0
    for i in range(len(group_cols)):
        rows = collect_small(reduced.groupBy(f"g{i}").agg(F.sum("w").alias("n")), MAX_GROUPS, "group sizes")
        known = [r for r in rows if r[0] is not None]
        codes = spark.createDataFrame([(r[0], start + j) for j, r in enumerate(known)],
                                      f"g{i} {reduced.schema[f'g{i}'].dataType.simpleString()}, c{i} int")
        coded = coded.join(F.broadcast(codes), f"g{i}", "left").fillna(-1, [f"c{i}"])
        sizes.append([r["n"] for r in known])
        found.append(len(rows))
        start += len(known)
    count = reduced.count()
    blocks = max(1, min(SILHOUETTE_BLOCKS, -(-count // SILHOUETTE_BLOCK_ROWS)), -(-count * start // SILHOUETTE_BLOCK_SUMS))
    own = F.pmod(F.col("pid"), F.lit(blocks))
    columns = ["pid", "w", *[f"c{i}" for i in range(len(group_cols))]]
    met = (coded.select(*columns, *[f"x{i}" for i in range(len(features))], own.alias("own"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
           .withColumn("second", F.col("own") > F.col("other"))
           .groupBy(F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    code_types = ", ".join(f"c{i} int" for i in range(len(group_cols)))
    sums = met.applyInPandas(_distance_sums(len(features), len(group_cols), start),
                             f"pid bigint, w double, {code_types}, sums binary")
    shares = max(1, -(-count * blocks * start // SILHOUETTE_BLOCK_SUMS))
    totals = sums.groupBy(F.pmod(F.xxhash64("pid"), F.lit(shares))).applyInPandas(
        _point_silhouettes(sizes), ", ".join(f"s{i} double" for i in range(len(group_cols))) + ", w double")
    return totals.agg(*[F.struct((F.sum(f"s{i}") / F.sum("w")).alias("silhouette"),
                                 F.lit(found[i]).cast("bigint").alias("n_groups")).alias(g)
                        for i, g in enumerate(group_cols)])


def silhouette(points: DataFrame, features: list, group_col: str, cell: float = 0.0) -> DataFrame:
    """(silhouette, n_groups) of one grouping, as in ``silhouettes``."""
    return silhouettes(points, features, [group_col], cell).select(f"{group_col}.*")


# --------------------------------------------------------------------------
# Group descriptions


def histograms(long: DataFrame, keys: list, bins: int = 10) -> DataFrame:
    """Equal-width histogram per key over ``value`` (nulls dropped).

    Bins are numbered 1..bins, bin i covers [xbeg, xend) and the last is
    closed; a constant value v spans v - 0.5 to v + 0.5.  Empty bins are kept
    with count 0; item_percent = 100 * count / non-null values of the key.
    """
    vals = long.where(F.col("value").isNotNull())
    ranges = vals.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                     F.count(F.lit(1)).alias("n"))
    ranges = ranges.select(
        *keys, "n",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    ranges = small_frame(ranges.withColumn("width", (F.col("hi") - F.col("lo")) / bins),
                         MAX_GROUPS, "histogram ranges")
    binned = vals.join(ranges, keys).select(
        *keys, F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")) + 1, F.lit(bins))
        .cast("int").alias("xbin"))
    counts = binned.groupBy(*keys, "xbin").agg(F.count(F.lit(1)).alias("item_count"))
    grid = ranges.select(*keys, "lo", "width", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("xbin"))
    return (grid.join(counts, [*keys, "xbin"], "left")
            .select(*keys, "xbin",
                    (F.col("lo") + (F.col("xbin") - 1) * F.col("width")).alias("xbeg"),
                    (F.col("lo") + F.col("xbin") * F.col("width")).alias("xend"),
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                    (F.coalesce("item_count", F.lit(0)) * 100.0 / F.col("n")).alias("item_percent")))


def feature_histograms(df: DataFrame, features: list, bins: int = 10, group_col: str | None = None) -> DataFrame:
    ids = [group_col] if group_col else []
    long = unpivot(df.select(*ids, *features), ids, features)
    return histograms(long, [*ids, "feature"], bins)


def cluster_report(rows: DataFrame, features: list, group_col: str = "cluster_id") -> DataFrame:
    """Per (group, feature): number of groups, rows in the group and the mean."""
    per_group = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("row_count"),
                                            *[F.avg(f).alias(f) for f in features])
    per_group = small_frame(per_group, MAX_GROUPS, "group summary")
    with_n = per_group.withColumn("n_clusters", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))
    long = unpivot(with_n, [group_col, "n_clusters", "row_count"], features, value="avg_value")
    return (long.select(group_col, "feature", "n_clusters", F.col("row_count").cast("bigint"), "avg_value")
            .orderBy(group_col, "feature"))


def cluster_importance(rows: DataFrame, features: list, group_ids: list, group_col: str = "cluster_id",
                       num_trees: int = 20, max_depth: int = 5, seed: int = 11) -> DataFrame:
    """Per group, impurity importance of each feature in a seeded one-vs-rest forest."""
    from pyspark.ml.classification import RandomForestClassifier

    spark = rows.sparkSession
    data = (VectorAssembler(inputCols=features, outputCol="_x", handleInvalid="keep")
            .transform(rows.select(group_col, *[F.col(f).cast("double") for f in features]))
            .select(group_col, "_x").persist())
    def fit(g):
        labelled = data.select(F.when(F.col(group_col) == g, 1.0).otherwise(0.0).alias("_y"), "_x")
        model = RandomForestClassifier(featuresCol="_x", labelCol="_y", numTrees=num_trees,
                                       maxDepth=max_depth, seed=seed).fit(labelled)
        imp = model.featureImportances.toArray()
        return [(int(g), f, float(imp[i])) for i, f in enumerate(features)]

    try:
        out = [row for rows in in_parallel(fit, list(group_ids)) for row in rows]
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "cluster_id int, feature string, feature_importance double")
