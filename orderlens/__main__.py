"""Command line: run the whole analysis, or one job, on a folder of tables.

    python -m orderlens run SOURCE OUTPUT        # every stored result, resumable
    python -m orderlens show JOB SOURCE [-n 20]  # print one job's result
    python -m orderlens list                     # the available jobs

SOURCE holds customers.parquet, shop_orders.parquet and order_items.parquet.
Spark settings (master, spark.checkpoint.dir, ...) come from spark-submit or
spark-defaults.conf as usual.
"""

from __future__ import annotations

import argparse
import inspect

from orderlens import jobs


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="write every stored result under OUTPUT, skipping finished ones")
    run.add_argument("source")
    run.add_argument("output")
    show = sub.add_parser("show", help="print the result of one job")
    show.add_argument("job", choices=_job_names())
    show.add_argument("source")
    show.add_argument("-n", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("orderlens").getOrCreate()
    if args.command == "run":
        jobs.analytics_run(spark, args.source, args.output).show(truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.source).show(args.n, truncate=False)


if __name__ == "__main__":
    main()
