"""Run one job from the command line.

    python -m glowmart <job> <input-folder> [--set NAME=VALUE ...] [--output PATH] [--master URL]

``<input-folder>`` holds the raw tables as ``<table>.parquet``. The result is
shown, or written as Parquet to ``--output``. Jobs that write tables put
them below the session's ``spark.checkpoint.dir``. ``--set`` passes one of the job's
parameters as JSON; what isn't JSON is taken as text:

    python -m glowmart next_crawl /data/raw --set max_page=3
    python -m glowmart compare_audiences /data/raw --set 'audiences={"dry": {"skin_type": ["Dry"]}}'
"""

from __future__ import annotations

import argparse
import inspect
import json

from glowmart import entrypoints
from glowmart.session import builder


def jobs() -> dict:
    """Every job entry point, by name."""
    return {
        name: fn for name, fn in vars(entrypoints).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == entrypoints.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def parameters(job, settings: list[str]) -> dict:
    """The ``NAME=VALUE`` settings as arguments of ``job``; names that it doesn't take are refused."""
    known = list(inspect.signature(job).parameters)[2:]
    chosen = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if not given or name not in known:
            raise ValueError(f"{setting!r} sets no parameter of {job.__name__}; it takes {', '.join(known) or 'none'}")
        try:
            chosen[name] = json.loads(value)
        except json.JSONDecodeError:
            chosen[name] = value
    return chosen


def main(argv=None) -> None:
    """Parse the command line, run the job, show or write its result."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m glowmart", description="Run one warehouse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    try:
        chosen = parameters(known[args.job], args.set)
    except ValueError as wrong:
        parser.error(str(wrong))

    spark = builder(f"glowmart-{args.job}", master=args.master).getOrCreate()
    result = known[args.job](spark, args.folder, **chosen)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
