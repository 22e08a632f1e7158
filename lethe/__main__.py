r"""Run one ready-made job over a folder of library tables and save its result.

    python -m lethe <job> <tables folder> <output folder> [--show N]
    python -m lethe --list

The steps of a round can name their date, stand-in and snapshot folders, so that
each reads what the one before wrote:

    python -m lethe review_round <tables> <result> --as-of 2027-01-01 --target <round>
    python -m lethe erase_from_buckets <tables> <result> --as-of 2027-01-01 \
        --snapshot <round>/reviewed --target <erased> --stand-in 1
    python -m lethe resume_erasure ...   (the same options, after a stopped run)

``purge_round`` runs the whole round in one go; the next round starts from its folder:

    python -m lethe purge_round <tables> <outcomes> --as-of 2027-01-01 --owner 1 \\
        --stand-in 1 --target <round>       (add --resume after a stop)
    python -m lethe purge_round <round> <outcomes> --as-of 2028-01-01 --target <next round>

The result is written as Parquet to the output folder, which must not exist
yet.  On a cluster, submit this module with spark-submit and set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from lethe.plans import queries
from lethe.policy import as_utc


def jobs() -> dict:
    return {name.removeprefix("run_"): fn for name, fn in vars(queries).items()
            if name.startswith("run_") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lethe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder with one Parquet file or folder per table")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--as-of", type=lambda text: as_utc(datetime.fromisoformat(text)),
                        help="date of the round, UTC")
    parser.add_argument("--stand-in", type=int, help="account that takes over references")
    parser.add_argument("--owner", type=int, help="account that owns new purge buckets")
    parser.add_argument("--user-id", type=int, help="account to erase on request")
    parser.add_argument("--resume", action="store_true", default=None, help="finish a round that stopped")
    parser.add_argument("--target", help="folder of the snapshot that the job writes")
    parser.add_argument("--snapshot", help="earlier snapshot whose tables replace those of the folder")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see --list")
    job = available[args.job]
    options = {name: getattr(args, name) for name in ("as_of", "stand_in", "owner", "user_id", "resume", "target", "snapshot")
               if getattr(args, name) is not None}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = (SparkSession.builder.appName(f"lethe-{args.job}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    result = job(spark, args.tables, **options)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
