"""Command line: run a cleaning profile over a landing folder.

    python -m sluice --profile unordered --landing s3a://bucket/raw \\
        --csv s3a://bucket/transformed/transformed_data --jdbc-url jdbc:postgresql://db/intake \\
        --table transformed_data --jdbc-option user=etl --jdbc-option password=...
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sluice.plans.pipeline import PROFILES, run_pipeline


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description="Clean a landing folder into a CSV export and a table.")
    parser.add_argument("--profile", choices=PROFILES, required=True)
    parser.add_argument("--landing", required=True, help="folder of landed CSV, JSON and XML files")
    parser.add_argument("--csv", required=True, help="CSV output (a file for ordered, a folder for unordered)")
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument("--table", default="transformed_data")
    parser.add_argument("--jdbc-option", action="append", default=[], help="key=value, repeatable")
    parser.add_argument("--csv-parts", action="store_true",
                        help="ordered profile: write a directory of CSV parts in order instead of one file")
    args = parser.parse_args(argv)
    options = dict(opt.split("=", 1) for opt in args.jdbc_option)
    spark = SparkSession.builder.appName("sluice").getOrCreate()
    rows = run_pipeline(spark, args.landing, args.profile, args.csv, args.jdbc_url, args.table, options,
                        single_file=not args.csv_parts)
    print(f"loaded {rows.count()} rows")


if __name__ == "__main__":
    main()
