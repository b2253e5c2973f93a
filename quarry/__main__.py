"""Run one job from the command line.

    python -m quarry plans.words:word_frequency /data/tables --show 10
    python -m quarry plans.listing:file_inventory /data/tables --out /data/reports/inventory

The job is ``quarry.<module>.<function>`` taking (spark, data_dir). Its result is printed
(``--show``) and/or written as Parquet (``--out``, replacing an earlier result).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quarry.sources.files import write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", help="module:function below the quarry package, e.g. plans.words:word_frequency")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(f"quarry.{module}"), name)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        write_parquet(result, args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
