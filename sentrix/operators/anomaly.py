"""Peer-group anomaly scoring.

Two scorers:

* z-score: per anomaly feature, the weighted z-score of an entity against its
  peer group; summed over features and normalised by the lowest and highest
  sums the group's statistics allow.
* percentile rank: per anomaly feature, the entity's average-rank percentile
  in its group, turned into a weighted distance from the median, averaged and
  min-max scaled over all entities.

Per-group statistics are one wide aggregate (map-side combined, so a hot
group costs no more than any other), and they are broadcast back: their size
is bounded by groups x features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentrix.operators.frames import small_frame, unpivot
from sentrix.operators.ordered import cumulative_before
from sentrix.session import checkpoint_dir
from sentrix.sources.sinks import materialize

#: Upper bound on peer groups whose statistics are broadcast.
MAX_GROUPS = 100_000
#: A value is common if it makes up one in so many of all values; so there are at most this many.
COMMON_VALUES = 1000


def _stat(kind: str, feature: str) -> str:
    return f"{kind}__{feature}"


def group_stats_wide(df: DataFrame, features: list, group_col: str = "cluster_id", ddof: int = 0) -> DataFrame:
    """One row per group: avg, min, max and std of every feature's non-null values."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(_stat("avg", f)), F.min(f).cast("double").alias(_stat("min", f)),
                 F.max(f).cast("double").alias(_stat("max", f)), std(f).alias(_stat("std", f))]
    return df.groupBy(group_col).agg(*aggs)


def group_stats_long(wide: DataFrame, features: list, group_col: str = "cluster_id") -> DataFrame:
    """(group, feature, avg_value, min_value, max_value, std_value) from the wide statistics."""
    entries = [F.struct(F.lit(f).alias("feature"),
                        F.col(_stat("avg", f)).alias("avg_value"), F.col(_stat("min", f)).alias("min_value"),
                        F.col(_stat("max", f)).alias("max_value"), F.col(_stat("std", f)).alias("std_value"))
               for f in features]
    return wide.select(group_col, F.explode(F.array(*entries)).alias("s")).select(group_col, "s.*")


def feature_score(x, avg, std, w_pos: float, w_neg: float):
    """Weighted z deviation: z * w+ above the mean, |z| * w- below it, 0 at the
    mean, for a non-positive or missing deviation, or for a null value."""
    z = (x - avg) / std
    return (F.when(x.isNull() | std.isNull() | (std <= 0), F.lit(0.0))
            .when(x > avg, z * F.lit(w_pos))
            .when(x < avg, F.abs(z) * F.lit(w_neg))
            .otherwise(F.lit(0.0)))


def score_features(rows: DataFrame, stats_wide: DataFrame, weights: dict, group_col: str = "cluster_id") -> DataFrame:
    """Rows joined to their group's statistics, with ``fs__<feature>`` scores added.

    The statistics frame is evaluated once, size-checked and broadcast.
    """
    stats = small_frame(stats_wide, MAX_GROUPS, "peer-group statistics")
    joined = rows.join(stats, group_col)
    scores = [feature_score(F.col(f), F.col(_stat("avg", f)), F.col(_stat("std", f)), *weights[f])
              .alias(f"fs__{f}") for f in weights]
    return joined.select(*rows.columns, *scores)


def feature_score_details(scored: DataFrame, features: list, ids: list) -> DataFrame:
    """Long form: one row per (entity, feature) with raw value and score."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("feature_value"),
                        F.col(f"fs__{f}").alias("feature_score")) for f in features]
    return scored.select(*ids, F.explode(F.array(*entries)).alias("d")).select(*ids, "d.*")


def score_bounds(stats_wide: DataFrame, weights: dict, group_col: str = "cluster_id") -> DataFrame:
    """(group, lo, hi): least and greatest achievable summed score.

    Per feature P = (max - avg)/std * w+ and N = |min - avg|/std * w-;
    hi adds greatest(P, N, 0) and lo least(P, N, 0); a feature with no
    positive deviation adds 0 to both.
    """
    his, los = [], []
    for f, (wp, wn) in weights.items():
        a, lo_v, hi_v, s = (F.col(_stat(k, f)) for k in ("avg", "min", "max", "std"))
        p = (hi_v - a) / s * F.lit(wp)
        n = F.abs(lo_v - a) / s * F.lit(wn)
        ok = s.isNotNull() & (s > 0)
        his.append(F.when(ok, F.greatest(p, n, F.lit(0.0))).otherwise(F.lit(0.0)))
        los.append(F.when(ok, F.least(p, n, F.lit(0.0))).otherwise(F.lit(0.0)))
    return stats_wide.select(group_col, reduce(lambda x, y: x + y, los).alias("lo"),
                             reduce(lambda x, y: x + y, his).alias("hi"))


def anomaly_scores(scored: DataFrame, bounds: DataFrame, features: list, ids: list,
                   group_col: str = "cluster_id") -> DataFrame:
    """(sum of feature scores - lo) / (hi - lo), unclamped; groups with hi = lo give no rows."""
    total = F.lit(0.0)
    for f in features:
        total = total + F.col(f"fs__{f}")
    b = small_frame(bounds, MAX_GROUPS, "peer-group score bounds")
    return (scored.select(*ids, group_col, total.alias("_total"))
            .join(b, group_col)
            .where(F.col("hi") != F.col("lo"))
            .select(*ids, group_col, ((F.col("_total") - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("anomaly_score")))


# --------------------------------------------------------------------------
# Percentile-rank scoring


def normalize_weights(weights: DataFrame) -> DataFrame:
    """(feature, pos_weight, neg_weight): absolute values, each 0 turned to 1,
    then each side divided by its total so it sums to 1."""
    fixed = weights.select(
        "feature",
        *[F.when(F.abs(F.col(c)) == 0, F.lit(1.0)).otherwise(F.abs(F.col(c))).alias(c)
          for c in ("pos_weight", "neg_weight")])
    everything = Window.partitionBy()  # a handful of features
    return fixed.select("feature", *[(F.col(c) / F.sum(c).over(everything)).alias(c)
                                     for c in ("pos_weight", "neg_weight")])


def peer_percentiles(rows: DataFrame, features: list, id_col: str, group_col: str) -> DataFrame:
    """(id, group, feature, value, pct): average rank of the value in its group
    (ties share the mean of their ranks, ranks from 1) divided by group size.

    Values are first aggregated to distinct (group, feature, value) counts;
    the count of smaller values comes from a range-partitioned running sum,
    so even a group holding most rows is spread over many tasks.  Values that
    many rows share, like 0, are looked up from a broadcast table instead of
    bringing their rows together.
    """
    keys = [group_col, "feature", "value"]
    long = unpivot(rows.select(id_col, group_col, *features), [id_col, group_col], features)
    counts = long.groupBy(group_col, "feature", "value").agg(F.count(F.lit(1)).alias("n_eq"))
    ranked = cumulative_before(counts, [group_col, "feature"], "value", ["n_eq"])
    sizes = small_frame(long.groupBy(group_col, "feature").agg(F.count(F.lit(1)).alias("n_group")),
                        MAX_GROUPS, "peer-group sizes")
    total = sizes.agg(F.sum("n_group")).first()[0] or 0
    pct = materialize(ranked.join(sizes, [group_col, "feature"]).select(
        *keys, ((F.col("before_n_eq") + (F.col("n_eq") + 1) / 2.0) / F.col("n_group")).alias("pct"),
        (F.col("n_eq") * COMMON_VALUES >= total).alias("common")), f"{checkpoint_dir(rows.sparkSession)}/peer-percentiles")
    common = F.broadcast(pct.where("common").drop("common"))
    others = long.join(common, keys, "left_anti").join(pct.where("not common").drop("common"), keys)
    return long.join(common, keys).unionByName(others)


#: Steps of the binary search over a group's quantiles, of which there are 2 ** SEARCH_STEPS - 1.
SEARCH_STEPS = 10


def approx_peer_percentiles(rows: DataFrame, features: list, id_col: str, group_col: str, k: int = 1600) -> DataFrame:
    """Approximate ``peer_percentiles`` from a mergeable rank sketch per group and feature.

    Tasks sketch their own rows and only sketches are shuffled, so a group that
    holds a third of the rows, or a value that fills a group, weighs no more
    than others.  Evenly spaced quantiles are read off each merged sketch, and
    a value finds its place among them by binary search.  The midpoint between
    the shares of smaller and of not-larger values estimates its average rank.

    The error is about 0.2 % of the group for ``k`` = 1600 (it shrinks as ``k``
    grows) plus half the quantiles' spacing.  Larger values never get smaller
    estimates.
    """
    long = unpivot(rows.select(id_col, group_col, *features), [id_col, group_col], features)
    n = 1 << SEARCH_STEPS
    ranks = F.array(*[F.lit(i / n) for i in range(1, n)])
    sketches = long.groupBy(group_col, "feature").agg(F.kll_sketch_agg_double("value", k).alias("sketch"),
                                                      F.count(F.lit(1)).alias("n_group"))
    # Stored once: a sketch made anew, after a lost task, could rank values a little differently.
    quantiles = materialize(sketches.select(group_col, "feature", "n_group",
                                            F.kll_sketch_get_quantile_double("sketch", ranks).alias("q")),
                            f"{checkpoint_dir(rows.sparkSession)}/peer-quantiles")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(SEARCH_STEPS))])

    def passed(smaller):
        """Number of leading quantiles for which ``smaller`` holds."""
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(smaller(F.element_at("q", at + step)), at + step).otherwise(at))

    value = F.col("value")
    both = passed(lambda q: q < value) + passed(lambda q: q <= value)
    est = both / (2.0 * n) + 1.0 / (2.0 * F.col("n_group"))
    return (long.join(quantiles, [group_col, "feature"])
            .select(id_col, group_col, "feature", "value", F.least(F.lit(1.0), est).alias("pct")))


def rank_distances(percentiles: DataFrame, weights: DataFrame) -> DataFrame:
    """2 * |0.5 - pct| * w, with w+ above the median and w- otherwise."""
    w = F.broadcast(weights)  # one row per anomaly feature
    return percentiles.join(w, "feature").withColumn(
        "distance", F.lit(2.0) * F.abs(F.lit(0.5) - F.col("pct"))
        * F.when(F.col("pct") > 0.5, F.col("pos_weight")).otherwise(F.col("neg_weight")))


def rank_anomaly_scores(distances: DataFrame, id_col: str, group_col: str) -> DataFrame:
    """accumulated_score = 100 x mean distance; anomaly_score is its min-max
    scaling over all entities (null when every entity scores the same)."""
    acc = distances.groupBy(id_col, group_col).agg((F.avg("distance") * 100.0).alias("accumulated_score"))
    # Stored once: the range and the result both need it.
    acc = materialize(acc, f"{checkpoint_dir(distances.sparkSession)}/accumulated-scores")
    rng = acc.agg(F.min("accumulated_score").alias("lo"), F.max("accumulated_score").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    scaled = (F.lit(None).cast("double") if lo is None or hi == lo
              else (F.col("accumulated_score") - F.lit(lo)) / F.lit(hi - lo))
    return acc.withColumn("anomaly_score", scaled)
