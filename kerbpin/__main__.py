"""CLI entry point: ``python -m kerbpin JOB --input DIR [--output DIR]``, or ``--list``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from kerbpin.catalog import jobs
from kerbpin.lake import Lake
from kerbpin.sinks.reports import print_report

_SESSION_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbpin", description="Run one of the library's jobs."
    )
    parser.add_argument(
        "job", nargs="?", metavar="JOB", help="the job to run; see --list"
    )
    parser.add_argument(
        "--list", action="store_true", help="list the jobs and what they do"
    )
    parser.add_argument(
        "--input", metavar="DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--output", metavar="DIR", help="the folder for the tables that it stores"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the requested job from the ``offered`` registry, which defaults to the ticket jobs.

    If the job writes no tables itself, its result is saved in ``--output`` under the job's name.
    """
    offered = offered or jobs()
    parser = _parser()
    args = parser.parse_args(argv)
    if args.list:
        for name, job in offered.items():
            print(f"{name:<31}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    if args.job not in offered or not args.input:
        parser.error("name one of the jobs in --list, and its --input")
    if not all("=" in pair for pair in args.conf):
        parser.error("--conf takes KEY=VALUE")

    spark_conf = _SESSION_SETTINGS | dict(pair.split("=", 1) for pair in args.conf)
    spark = (
        SparkSession.builder.appName(f"kerbpin {args.job}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    job = offered[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, args.output)
    else:
        result_df = job(spark, args.input)
        if args.output:
            result_df = Lake(spark, args.output).table(args.job).overwrite(result_df)
    print_report(args.job, result_df, args.rows)


if __name__ == "__main__":
    main()
