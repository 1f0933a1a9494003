"""Choosing explanation cohorts from test-set predictions.

Predictions carry ``instance_id``, ``target``, ``prediction`` and
``confidence`` (confidence in the predicted class).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Outcome groups by (target, prediction).
OUTCOMES = {"TP": (1, 1), "FN": (1, 0), "FP": (0, 1), "TN": (0, 0)}


def outcome_label():
    """TP / FN / FP / TN of a prediction row."""
    t, p = F.col("target"), F.col("prediction")
    return (F.when((t == 1) & (p == 1), "TP").when((t == 1) & (p == 0), "FN")
            .when((t == 0) & (p == 1), "FP").when((t == 0) & (p == 0), "TN"))


def outcome_cohorts(predictions: DataFrame, groups: list) -> DataFrame:
    """Rows of the chosen outcome groups with their ``cohort`` label.

    The groups are disjoint, so one filter replaces a union of selections.
    """
    unknown = [g for g in groups if g not in OUTCOMES]
    if unknown or not groups:
        raise ValueError(f"unknown outcome groups {unknown}; choose from {sorted(OUTCOMES)}")
    return (predictions.withColumn("cohort", outcome_label())
            .where(F.col("cohort").isin(list(groups))))


def true_negative_extremes(predictions: DataFrame, rule: str = "count", value: float = 10,
                           ends=("top",)) -> DataFrame:
    """The most (``top``) or least (``bottom``) confident true negatives.

    ``rule = 'count'`` takes ``value`` rows (at least 1); ``'fraction'``
    takes int(value x all predictions) rows (value at most 1).  Ties go to
    the lower instance_id; with both ends, rows in both are kept twice.
    """
    if rule == "count":
        if int(value) < 1:
            raise ValueError("a count must be at least 1")
        n = int(value)
    elif rule == "fraction":
        if float(value) > 1.0:
            raise ValueError("a fraction must be at most 1")
        n = int(float(value) * predictions.count())
    else:
        raise ValueError("rule must be 'count' or 'fraction'")
    bad = [e for e in ends if e not in ("top", "bottom")]
    if bad or not ends:
        raise ValueError(f"unknown ends {bad}; choose top and/or bottom")
    tn = predictions.where((F.col("target") == 0) & (F.col("prediction") == 0))
    parts = []
    for end in ends:
        order = F.col("confidence").desc() if end == "top" else F.col("confidence").asc()
        # A top-k: each task keeps its own n best rows before one merge.
        parts.append(tn.orderBy(order, F.col("instance_id").asc()).limit(n)
                     .withColumn("cohort", F.lit("TN")))
    return reduce(DataFrame.unionByName, parts)
