"""Run a named job: ``python -m rowsmith JOB SOURCE_FOLDER OUTPUT_FOLDER [--format parquet|json]``.

JOB is ``module.function`` under ``rowsmith.plans`` or ``rowsmith.streaming.jobs``
(for example ``logs.web_access_logs`` or ``orders.run_customer_country_totals``).
The result is written to OUTPUT_FOLDER/result; a ``run_*`` job also writes its
rejects and counters beside it and prints the counters as one JSON line.
Use with ``spark-submit`` on a cluster; the session comes from the submitter.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession

from rowsmith.errors import JobResult


def resolve(job: str):
    """The job function named ``module.function``."""
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("JOB must be module.function, for example logs.web_access_logs")
    for package in ("rowsmith.plans", "rowsmith.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise SystemExit(f"unknown job {job}")


def main(argv: list[str] | None = None) -> int:
    """Run one job and write its outputs."""
    parser = argparse.ArgumentParser(prog="rowsmith", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rowsmith {args.job}").getOrCreate()
    out = resolve(args.job)(spark, args.source)
    if isinstance(out, JobResult):
        print(json.dumps(out.write(args.output, args.format), default=str))
    else:
        out.write.format(args.format).mode("errorifexists").save(f"{args.output}/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
