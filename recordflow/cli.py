"""Run one job from the command line.

    spark-submit --py-files recordflow.zip -m recordflow lines.yearly_max_temperature /data/tables
    python -m recordflow words.top_words /data/tables --show 20
    python -m recordflow flows.flow_json_decode /data/tables --out /data/out/decoded

The job is ``<module>.<function>`` of ``recordflow.plans``; it receives the
session and the table folder. The result is shown, written as Parquet with
``--out``, or its physical plan printed with ``--explain`` (jobs that write
side outputs still write them).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """Find ``module.function`` in ``recordflow.plans``."""
    module_name, _, func_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"give the job as <module>.<function>, got {name!r}")
    module = importlib.import_module(f"recordflow.plans.{module_name}")
    job = getattr(module, func_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {func_name!r} in recordflow.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordflow", description="Run a recordflow job over a folder of tables.")
    parser.add_argument("job", help="<module>.<function> in recordflow.plans, e.g. lines.yearly_max_temperature")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    parser.add_argument("--explain", action="store_true",
                        help="print the result's formatted physical plan instead of showing rows")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"recordflow {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
