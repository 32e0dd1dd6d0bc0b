"""Run one job from the command line and write its result as Parquet.

    spark-submit tessera/__main__.py tessera.jobs.ratings:genre_rating_stats /data/tables /data/out

The first argument names a job function ``module:function`` taking (spark, tables_dir).
"""

from __future__ import annotations

import argparse
import importlib

from tessera.config import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    parser.add_argument("job", help="job function as module:function, e.g. tessera.jobs.ratings:genre_rating_stats")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="new folder to write the result to (Parquet)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = build_session()
    job(spark, args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
