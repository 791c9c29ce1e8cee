"""Run one named job over a folder of Parquet tables.

    python -m tessera JOB ROOT [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the whole result is
saved as Parquet (the path must not exist yet).  ``python -m tessera --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tessera.plans import catalogue, climate, listening, recommender, sailing, storage, text
from tessera.session import build_session

MODULES = (catalogue, climate, listening, recommender, sailing, storage, text)


def jobs() -> dict[str, object]:
    """Every public ``(spark, root)`` job defined in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if sig.return_annotation not in ("DataFrame", DataFrame):
                continue
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = build_session(app_name=f"tessera-{args.job}")
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
