"""Run one job from the command line and write its result.

    spark-submit --py-files cinelake.zip cinelake/__main__.py <job> <data_dir> <output> [--format parquet]
    python -m cinelake --list

``<job>`` is the name of a function of ``(spark, data_dir)`` in one of the
``cinelake.plans`` modules, e.g. ``top_cooccurring_movies``.  The result is
written to ``<output>`` (overwritten), so a rerun replaces it.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from typing import Callable

from cinelake.plans import loads, movies, posts, raters, ratings, recommend, streams, workouts

MODULES = [ratings, loads, raters, movies, posts, workouts, recommend, streams]


def jobs() -> dict[str, Callable]:
    """Every plan function taking exactly (spark, data_dir), by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name.endswith("_job"):
                continue
            params = inspect.signature(fn).parameters
            required = [p for p in params if params[p].default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in table or not (args.data_dir and args.output):
        parser.error("give a known job, a data folder and an output path (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cinelake-{args.job}").getOrCreate()
    table[args.job](spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
