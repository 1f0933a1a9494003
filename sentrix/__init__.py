"""sentrix: financial-crime analytics on Spark.

Peer-group anomaly scoring, bust-out and account-takeover classifiers,
model evaluation and explanation, and alerting with auditable suppression,
written as DataFrame, Spark ML and Structured Streaming jobs.

Layout:
    sources/    reading raw tables, sinks (idempotent appends, partition
                replacement, versioned tables), model registry, run lineage
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks (features, datasets,
                peer groups, anomaly scores, forests, models, evaluation,
                cohorts, explanation, alerts)
    plans/      jobs composed from operators; each takes (spark, data_dir);
                ``lifecycle`` holds the train / evaluate / score entry points
    streaming/  Structured Streaming ingestion and scoring

Run a job from the command line with ``python -m sentrix <module>.<job> <data_dir>``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (Pandas UDFs, mapInPandas) are
# shipped with their code, so executors need no installed copy of the
# package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
