"""Run one job from the command line.

    python -m civiq civiq.plans.ingest.ingest_daily_feed /data/tables --out /data/out/store
    python -m civiq civiq.operators.feed.delta_size_per_day_job /data/tables --show 20

The job is named by its dotted path and called as ``job(spark, data_dir)``; the
result is written as Parquet to ``--out`` (a new folder) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from civiq.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m civiq", description="Run a civiq job.")
    parser.add_argument("job", help="dotted path of a job taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = build_session("civiq-cli", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
