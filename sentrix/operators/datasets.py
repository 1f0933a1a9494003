"""Training sets: joining entity tables, labels, sampling and splitting.

Sampling and splitting are exact and reproducible: each entity gets a
seeded 64-bit hash, and "the first n entities in hash order" is found with a
range-partitioned running count rather than a global sort in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentrix.operators.ordered import cumulative_before


def seeded_hash(seed: int, *cols):
    """A 64-bit pseudo-random order key per entity; the same seed gives the same order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def first_n_in_hash_order(entities: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, |entities|) distinct entities, chosen by seeded hash order."""
    keyed = entities.select(id_col).distinct().select(id_col, seeded_hash(seed, id_col).alias("_h"),
                                                      F.lit(1).alias("_one"))
    ranked = cumulative_before(keyed, [], ["_h", id_col], ["_one"])
    return ranked.where(F.col("before__one") < n).select(id_col)


# --------------------------------------------------------------------------
# Assembling a normalised feature set


def assemble_dataset(party: DataFrame, snapshot: DataFrame, split: DataFrame | None, members: list,
                     mode: str = "train", party_id: str = "party_id", acct_col: str = "acct_no") -> DataFrame:
    """Entity ⋈ one date of aggregates ⋈ split, projected to the feature set.

    ``members`` are ``features.Member`` rows.  Features whose source is
    ``party`` come from the entity table, the others from the aggregates;
    each is named ``feat<feature_id>``.  ``train`` keeps split flag 1,
    ``test`` flag 0; ``deploy`` ignores the split and drops the label.
    """
    ids = [m for m in members if m.status == "id"]
    labels = [m for m in members if m.status == "label"]
    feats = [m for m in members if m.status == "feat"]
    p = party.select([F.col(c).alias(f"p__{c}") for c in party.columns])
    s = snapshot.select([F.col(c).alias(f"s__{c}") for c in snapshot.columns])
    j = p.join(s, F.col(f"p__{party_id}") == F.col(f"s__{acct_col}"))
    if mode != "deploy":
        flag = 1 if mode == "train" else 0
        sp = split.where(F.col("is_in_train") == flag).select(F.col("instance_id").alias("_iid"))
        j = j.join(sp, F.col(f"p__{party_id}") == F.col("_iid"), "left_semi")

    def src(m):
        return F.col(f"p__{m.feature}") if m.source == "party" else F.col(f"s__{m.feature}")

    out = [src(m).alias(m.feature) for m in ids]
    if mode != "deploy":
        out += [src(m).alias(m.feature) for m in labels]
    out += [src(m).alias(m.alias) for m in feats]
    return j.select(*out)


# --------------------------------------------------------------------------
# Labels, sampling and history


def entity_labels(snapshots: DataFrame, id_col: str = "acct_no", label: str = "bust_out") -> DataFrame:
    return snapshots.select(id_col, label).distinct()


def balance_classes(labels: DataFrame, rate: float, seed: int, id_col: str = "acct_no",
                    label: str = "bust_out", positive: str = "Y", negative: str = "N") -> DataFrame:
    """Every positive entity plus exactly min(int(p / rate - p), pool) negatives.

    An entity with both labels sits in both pools.  With ``rate`` >= 1 or no
    positives, only positives are returned.
    """
    pos = labels.where(F.col(label) == positive).select(id_col).distinct()
    pool = labels.where(F.col(label) == negative).select(id_col).distinct()
    p = pos.count()
    n = int(p / rate - p) if rate > 0 else 0
    chosen = first_n_in_hash_order(pool, id_col, n, seed) if n > 0 else pool.limit(0)
    return (pos.withColumn(label, F.lit(positive))
            .unionByName(chosen.withColumn(label, F.lit(negative))))


def sampled_history(snapshots: DataFrame, entities: DataFrame, id_col: str = "acct_no") -> DataFrame:
    """Every distinct snapshot row of the given entities."""
    return snapshots.join(entities.select(id_col).distinct(), id_col, "left_semi").dropDuplicates()


def forward_label(snapshots: DataFrame, horizon: int = 1, id_col: str = "acct_no",
                  date_col: str = "fc_agg_summary_date", label: str = "bust_out",
                  target: str = "target") -> DataFrame:
    """The label ``horizon`` rows later within the entity (null past the end);
    horizon 0 is the row's own label."""
    if horizon == 0:
        return snapshots.withColumn(target, F.col(label))
    w = Window.partitionBy(id_col).orderBy(date_col)
    return snapshots.withColumn(target, F.lead(label, horizon).over(w))


def holdout_latest(df: DataFrame, id_col: str = "acct_no", date_col: str = "fc_agg_summary_date") -> DataFrame:
    """Flag each entity's latest row(s) as ``is_holdout``."""
    latest = F.max(date_col).over(Window.partitionBy(id_col))
    return df.withColumn("is_holdout", F.col(date_col) == latest)


def grouped_split(df: DataFrame, test_size: float, seed: int, group_col: str = "acct_no") -> DataFrame:
    """Add ``is_test``: whole groups in seeded hash order until at least
    ceil(test_size x rows) rows are in test."""
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    target = math.ceil(test_size * total)
    keyed = sizes.withColumn("_h", seeded_hash(seed, group_col))
    ranked = cumulative_before(keyed, [], ["_h", group_col], ["_n"])
    flags = ranked.select(group_col, (F.col("before__n") < F.lit(target)).alias("is_test"))
    return df.join(flags, group_col)


def row_split(df: DataFrame, test_size: float, seed: int, keys: list) -> DataFrame:
    """Add ``is_test`` to exactly ceil(test_size x rows) rows chosen in seeded hash order of ``keys``."""
    total = df.count()
    target = math.ceil(test_size * total)
    keyed = df.withColumn("_h", seeded_hash(seed, *keys)).withColumn("_one", F.lit(1))
    ranked = cumulative_before(keyed, [], ["_h", *keys], ["_one"])
    return ranked.withColumn("is_test", F.col("before__one") < target).drop("_h", "_one", "before__one")
