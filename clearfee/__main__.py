"""Run one job over a landing area and write its result as Parquet.

    python -m clearfee JOB LANDING_ROOT OUTPUT [--checkpoint-dir DIR] [--cores N]
    python -m clearfee --list

On a cluster, submit the same module with spark-submit; the session then
comes from the cluster and ``--cores`` is ignored.
"""

from __future__ import annotations

import argparse
import sys

from clearfee.plans import ingest, lake, landing_run, master, pricing, repair, settlement, transactions
from clearfee.streaming import ingest as streaming

MODULES = (ingest, transactions, settlement, pricing, master, lake, landing_run, repair, streaming)


def jobs() -> dict:
    """Every public job function that needs no more than (spark, landing_root)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and fn.__module__ == module.__name__
                    and code.co_varnames[:2] == ("spark", "root")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clearfee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="landing area folder")
    parser.add_argument("output", nargs="?", help="folder for the result (must not exist)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints")
    parser.add_argument("--cores", default="*", help="local cores when no cluster is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.root and args.output) or args.job not in available:
        parser.error("give a job (see --list), a landing root and an output folder")
    from pyspark.sql import SparkSession

    from clearfee.session import configure, local_session

    active = SparkSession.getActiveSession()
    spark = configure(active) if active else local_session(
        args.cores, checkpoint_dir=args.checkpoint_dir)
    available[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
