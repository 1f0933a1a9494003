"""Feature catalogs and feature preparation.

A feature set is described either by a coded catalog (one row per column,
with role, type, clustering and anomaly flags and two anomaly weights) or by
a normalised membership table joined to feature metadata.  Both resolve to a
``FeatureSpec``, a small driver-side description used to build column
expressions.  Everything that touches entity rows stays a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentrix.functions.expressions import col

#: Catalog codes.
ML_ID, ML_FEATURE, ML_LABEL = 1, 2, 3
DS_NUMERIC, DS_CATEGORICAL = 1, 2

#: A feature set larger than this is treated as a catalog error.
MAX_SET_COLUMNS = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of one feature set."""

    set_id: object
    set_version: object
    id_column: str | None
    label: str | None
    features: list = field(default_factory=list)
    numeric: list = field(default_factory=list)
    categorical: list = field(default_factory=list)
    cluster_numeric: list = field(default_factory=list)
    cluster_categorical: list = field(default_factory=list)
    anomaly: list = field(default_factory=list)
    weights: dict = field(default_factory=dict)

    @property
    def cluster(self) -> list:
        return self.cluster_numeric + self.cluster_categorical

    @property
    def profile_columns(self) -> list:
        """Numeric clustering features, then anomaly features not already listed."""
        out = list(self.cluster_numeric)
        out += [c for c in self.anomaly if c not in out]
        return out


def catalog_rows(catalog: DataFrame, set_id, set_version) -> DataFrame:
    return catalog.where((F.col("model_id") == set_id) & (F.col("model_version") == set_version))


def feature_roles(catalog: DataFrame, set_id, set_version) -> DataFrame:
    """One row per catalog column of a coded feature set with its resolved role."""
    rows = catalog_rows(catalog, set_id, set_version).dropDuplicates(["column_name"])
    cluster = F.col("is_cluster") == 1
    return rows.select(
        "column_name",
        F.when(F.col("ml_type") == ML_ID, "id").when(F.col("ml_type") == ML_LABEL, "label")
         .otherwise("feature").alias("role"),
        (cluster & (F.col("ds_type") == DS_NUMERIC)).alias("cluster_numeric"),
        (cluster & (F.col("ds_type") == DS_CATEGORICAL)).alias("cluster_categorical"),
        (F.col("is_anomaly") == 1).alias("anomaly"),
        F.col("anomaly_pos_weight").cast("double").alias("pos_weight"),
        F.col("anomaly_neg_weight").cast("double").alias("neg_weight"),
    )


def resolve_feature_spec(catalog: DataFrame, set_id, set_version) -> FeatureSpec:
    """Collect a coded feature set (a few dozen rows) into a ``FeatureSpec``."""
    rows = (catalog_rows(catalog, set_id, set_version).dropDuplicates(["column_name"])
            .limit(MAX_SET_COLUMNS + 1).collect())
    if not rows:
        raise ValueError(f"feature set {set_id} v{set_version} is not in the catalog")
    if len(rows) > MAX_SET_COLUMNS:
        raise ValueError(f"feature set {set_id} v{set_version} has too many columns")
    rows = sorted(rows, key=lambda r: r["column_name"])
    ids = [r["column_name"] for r in rows if r["ml_type"] == ML_ID]
    labels = [r["column_name"] for r in rows if r["ml_type"] == ML_LABEL]
    feats = [r for r in rows if r["ml_type"] == ML_FEATURE]
    return FeatureSpec(
        set_id=set_id, set_version=set_version,
        id_column=ids[0] if ids else None,
        label=labels[0] if labels else None,
        features=[r["column_name"] for r in feats],
        numeric=[r["column_name"] for r in feats if r["ds_type"] == DS_NUMERIC],
        categorical=[r["column_name"] for r in feats if r["ds_type"] == DS_CATEGORICAL],
        cluster_numeric=[r["column_name"] for r in rows if r["is_cluster"] == 1 and r["ds_type"] == DS_NUMERIC],
        cluster_categorical=[r["column_name"] for r in rows
                             if r["is_cluster"] == 1 and r["ds_type"] == DS_CATEGORICAL],
        anomaly=[r["column_name"] for r in rows if r["is_anomaly"] == 1],
        weights={r["column_name"]: (float(r["anomaly_pos_weight"]), float(r["anomaly_neg_weight"]))
                 for r in rows if r["is_anomaly"] == 1},
    )


def weights_frame(spark, spec: FeatureSpec) -> DataFrame:
    """(feature, pos_weight, neg_weight) of the anomaly features."""
    return spark.createDataFrame(
        [(f, *spec.weights[f]) for f in spec.anomaly],
        "feature string, pos_weight double, neg_weight double")


# --------------------------------------------------------------------------
# Normalised catalogs


def feature_set_members(membership: DataFrame, metadata: DataFrame, set_id: str) -> DataFrame:
    """Members of a normalised feature set with source, role, type and dataset alias."""
    members = membership.where(F.col("model_id") == set_id).select("feature_id").distinct()
    return (members.join(metadata, "feature_id")
            .select("feature_id", "feature", "source", "status", "ds_type",
                    F.concat(F.lit("feat"), F.col("feature_id").cast("string")).alias("column_alias")))


@dataclass(frozen=True)
class Member:
    feature_id: int
    feature: str
    source: str
    status: str
    ds_type: str

    @property
    def alias(self) -> str:
        return f"feat{self.feature_id}"


def resolve_members(membership: DataFrame, metadata: DataFrame, set_id: str) -> list:
    rows = feature_set_members(membership, metadata, set_id).collect()
    if not rows:
        raise ValueError(f"feature set {set_id} has no members")
    return sorted((Member(r["feature_id"], r["feature"], r["source"], r["status"], r["ds_type"])
                   for r in rows), key=lambda m: m.feature_id)


# --------------------------------------------------------------------------
# Row preparation


def snapshot_at(snapshots: DataFrame, spec: FeatureSpec, as_of: str, id_column: str = "acct_no",
                date_column: str = "fc_agg_summary_date") -> DataFrame:
    """Id, date and the clustering and anomaly features of one as-of date.

    ``snapshots`` must already hold one row per (id, date).
    """
    return (snapshots.where(F.col(date_column) == F.to_date(F.lit(as_of)))
            .select(id_column, date_column, *spec.profile_columns))


def fill_missing(df: DataFrame, columns: list) -> DataFrame:
    """Nulls in the given numeric columns become 0."""
    return df.na.fill(0, subset=list(columns))


def clean_rows(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rows without any null; exact duplicates removed when ``dedupe``."""
    out = df.na.drop(how="any")
    return out.dropDuplicates() if dedupe else out


def labelled_matrix(df: DataFrame, features: list, label: str = "bust_out",
                    keys: tuple = ("acct_no", "fc_agg_summary_date")) -> DataFrame:
    """Features as one array of doubles and a Y/N label as 1/0."""
    return df.select(
        *keys,
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.when(F.col(label) == "Y", 1).when(F.col(label) == "N", 0).alias("label"))


def yes_no_label(c) -> "F.Column":
    return F.when(col(c) == "Y", 1).when(col(c) == "N", 0)


# --------------------------------------------------------------------------
# Categorical encodings



#: More distinct levels than this in one categorical column is an error.
MAX_LEVELS = 100_000


def category_levels(df: DataFrame, columns: list, trim: bool = True) -> DataFrame:
    """(column_name, value, code): distinct non-null values per column, coded
    0..n-1 in ascending binary order.  Trimmed unless ``trim`` is False."""
    parts = None
    for c in columns:
        v = F.trim(F.col(c)) if trim else F.col(c)
        part = df.select(F.lit(c).alias("column_name"), v.cast("string").alias("value")) \
                 .where(F.col("value").isNotNull()).distinct()
        parts = part if parts is None else parts.unionByName(part)
    # Numbering runs one task per column, so refuse a column with more levels
    # than an encoding may hold before any task has to sort them all.
    too_many = (parts.groupBy("column_name").count().where(F.col("count") > MAX_LEVELS)
                .select("column_name").limit(1).collect())
    if too_many:
        raise ValueError(f"column {too_many[0][0]} has more than {MAX_LEVELS} levels to encode")
    w = Window.partitionBy("column_name").orderBy("value")
    return parts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def collect_levels(levels: DataFrame) -> dict:
    """Small driver copy of encoder levels: {column: [value, ...]} in code order."""
    rows = levels.limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError("too many categorical levels to encode")
    out: dict = {}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["code"])):
        out.setdefault(r["column_name"], []).append(r["value"])
    return out


def apply_label_codes(df: DataFrame, encoders: dict, trim: bool = True, strict: bool = False) -> DataFrame:
    """Replace categorical values with their integer code (null stays null).

    An unseen value becomes null; with ``strict`` it raises when evaluated.
    """
    out = df
    for c, values in encoders.items():
        mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
        v = F.trim(F.col(c)) if trim else F.col(c)
        coded = F.try_element_at(mapping, v)
        if strict:
            coded = F.coalesce(coded, F.raise_error(F.concat(F.lit(f"value of {c} not seen before: "), v)).cast("int"))
        out = out.withColumn(c, F.when(v.isNull(), F.lit(None).cast("int")).otherwise(coded))
    return out


def one_hot_names(encoders: dict) -> list:
    """(column, value, output name) per stored level.  The name is
    ``<column>_<value>``; Spark matches names without regard to case, so
    levels that differ only in case (``Retail``, ``RETAIL``) get their code
    appended to stay distinct."""
    plain = [(c, v, f"{c}_{v}") for c, values in encoders.items() for v in values]
    folded: dict = {}
    for _, _, name in plain:
        folded[name.lower()] = folded.get(name.lower(), 0) + 1
    out = []
    for c, v, name in plain:
        if folded[name.lower()] > 1:
            name = f"{name}_{encoders[c].index(v)}"
        out.append((c, v, name))
    return out


def one_hot_columns(encoders: dict) -> list:
    return [name for _, _, name in one_hot_names(encoders)]


def one_hot(df: DataFrame, encoders: dict, drop_source: bool = True) -> DataFrame:
    """One 0/1 column per stored level (see ``one_hot_names``); no level is
    dropped.  Values are compared as stored.  A null or unseen value gives
    all zeros.
    """
    extra = [F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias(name) for c, v, name in one_hot_names(encoders)]
    keep = [c for c in df.columns if not (drop_source and c in encoders)]
    return df.select(*keep, *extra)


def infer_feature_types(df: DataFrame, exclude: list) -> DataFrame:
    """'numeric' when every non-null value of a column parses as a number, else
    'categorical'.  Type suffixes of literals, as in ``7F`` or ``1D``, are not numbers."""
    columns = [c for c in df.columns if c not in exclude]
    aggs = [F.count_if(F.col(c).isNotNull() & (F.col(c).cast("string").try_cast("double").isNull()
                                               | F.col(c).cast("string").rlike(r"[0-9.][dDfF]\s*$")))
            .alias(c) for c in columns]
    counts = df.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad")) for c in columns])).alias("s"))
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.when(F.col("s.bad") == 0, "numeric").otherwise("categorical").alias("ds_type"))


def categorical_domain(party: DataFrame, split: DataFrame,
                       columns=("segment", "kyc_status", "party_type", "bust_out")) -> DataFrame:
    """Distinct combinations of the given columns among training parties."""
    train = split.where(F.col("is_in_train") == 1).select(F.col("instance_id").alias("party_id"))
    return party.join(train, "party_id", "left_semi").select(*columns).distinct()


# --------------------------------------------------------------------------
# Standardisation


@dataclass(frozen=True)
class Scaler:
    """Fitted means and population deviations, kept with a model."""

    columns: list
    means: list
    stds: list

    def transform(self, df: DataFrame, passthrough: bool = True) -> DataFrame:
        scaled = {c: (F.col(c) - F.lit(m)) / F.lit(s) if s and s > 0 else F.lit(0.0)
                  for c, m, s in zip(self.columns, self.means, self.stds)}
        return df.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])

    def to_rows(self):
        return [(c, m, s) for c, m, s in zip(self.columns, self.means, self.stds)]


def fit_scaler(df: DataFrame, columns: list) -> Scaler:
    """One aggregate pass for mean and population deviation of each column."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    return Scaler(list(columns), [row[f"m_{i}"] for i in range(len(columns))],
                  [row[f"s_{i}"] for i in range(len(columns))])


# --------------------------------------------------------------------------
# Trailing behavioural features from raw transactions


def month_ends(year: int) -> list:
    import calendar
    import datetime as dt
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]


def in_windows(txns: DataFrame, as_of_dates: list, days: int = 30, extra: tuple = ()) -> DataFrame:
    """Every distinct transaction once for each as-of date whose window covers its event date."""
    dates = F.array(*[F.lit(d) for d in as_of_dates])
    columns = ["party_id", "amount", "txn_type", *extra]
    return (txns.dropDuplicates(["txn_id"]).select(*columns, F.to_date("txn_ts").alias("d"))
            .select(*columns, F.explode(F.filter(dates, lambda a: (a >= F.col("d")) & (F.date_sub(a, days) < F.col("d"))))
                    .alias("as_of_date")))


def _window_totals() -> list:
    return [F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_sum"), F.max("amount").alias("amount_max"),
            F.sum(F.when(F.col("txn_type") == "cash_advance", F.col("amount")).otherwise(0.0)).alias("cash_advance_sum")]


def trailing_features(parties: DataFrame, txns: DataFrame, as_of_dates: list, days: int = 30,
                      posted_within: int | None = None) -> DataFrame:
    """Per party and as-of date: count, sum, max and cash-advance sum of amounts
    of transactions whose event date lies in (as_of - days, as_of]; zero-filled.
    With ``posted_within``, only what was posted so many days after the as-of date.

    Each transaction is expanded to the (at most a few) as-of dates whose
    window covers it, so no join against the date list is needed, and the
    aggregate combines map-side before its shuffle.
    """
    if posted_within is None:
        windowed = in_windows(txns, as_of_dates, days)
    else:
        windowed = in_windows(txns, as_of_dates, days, ("posted_ts",)).where(posted_in_time(F.col("as_of_date"), posted_within))
    agg = windowed.groupBy("party_id", "as_of_date").agg(*_window_totals())
    dates = F.array(*[F.lit(d) for d in as_of_dates])
    grid = parties.select("party_id").distinct().select("party_id", F.explode(dates).alias("as_of_date"))
    return (grid.join(agg, ["party_id", "as_of_date"], "left")
            .select("party_id", "as_of_date",
                    F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
                    F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
                    F.coalesce("amount_max", F.lit(0.0)).alias("amount_max"),
                    F.coalesce("cash_advance_sum", F.lit(0.0)).alias("cash_advance_sum")))


def posted_in_time(as_of, grace_days: int):
    """Whether a transaction had been posted when the features of its as-of date were computed."""
    return F.coalesce(F.to_date("posted_ts") <= F.date_add(as_of, grace_days), F.lit(False))


def restated_features(parties: DataFrame, txns: DataFrame, as_of_dates: list, days: int = 30,
                      grace_days: int = 3) -> DataFrame:
    """``trailing_features`` of the (party, as-of date) pairs that late postings made wrong.

    The features of a date are first computed ``grace_days`` later; what is
    posted after that is late.  ``late_count`` counts a pair's late
    transactions and ``first_amount_sum`` is its amount as first computed.
    Event and posting time are compared in one aggregate, combined map-side.
    """
    known = posted_in_time(F.col("as_of_date"), grace_days)
    agg = in_windows(txns, as_of_dates, days, ("posted_ts",)).groupBy("party_id", "as_of_date").agg(
        F.count_if(~known).alias("late_count"),
        F.sum(F.when(known, F.col("amount")).otherwise(0.0)).alias("first_amount_sum"), *_window_totals())
    return agg.where("late_count > 0").join(parties.select("party_id").distinct(), "party_id", "left_semi")
