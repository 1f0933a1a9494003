"""Run one job from the command line, for schedulers and spark-submit.

    python -m sentrix peer_anomaly.peer_anomaly_scores_job /data/fincrime
    python -m sentrix lifecycle.bustout_score /data/fincrime --output /lake/out/scores

The job is ``<module>.<function>`` of ``sentrix.plans`` or
``sentrix.streaming``, called with (spark, data_dir).  Its result is
written as Parquet to ``--output`` (which must not exist yet), or its
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module or not func:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    for package in ("sentrix.plans", "sentrix.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, func):
            return getattr(mod, func)
    raise SystemExit(f"no job {name!r} in sentrix.plans or sentrix.streaming")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sentrix", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. peer_anomaly.peer_anomaly_scores_job")
    parser.add_argument("data_dir", help="folder holding one Parquet data set per input table")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    from sentrix.session import build_session

    job = resolve(args.job)
    spark = build_session()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
