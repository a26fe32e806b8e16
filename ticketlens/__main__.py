"""Run one job over a folder of tables and write its result.

    spark-submit --py-files ticketlens.zip ticketlens/__main__.py <job> <tables_dir> <output_path> [--format parquet]
    python -m ticketlens <job> <tables_dir> <output_path> [--format parquet]
    python -m ticketlens --list

``<job>`` is the name of a function in ``ticketlens.plans`` (for example
``revenue_by_engineer_initiative`` or ``feed_to_clean_tickets``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import ticketlens.plans


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(ticketlens.plans.__path__):
        module = importlib.import_module(f"ticketlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ticketlens-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
