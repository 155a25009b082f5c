"""Run one salesmart job: python -m salesmart JOB SOURCE_DIR [--out PATH] [--show N].

With --out the result is written as Parquet; otherwise the first rows are shown.
The exit code is 1 if a step of refresh_all failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for the five source tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(args.job == "refresh_all" and result.where("status = 'failed'").count() > 0)


if __name__ == "__main__":
    sys.exit(main())
