"""Command line: ``python -m starcut masked-subset ...`` or
``spark-submit --py-files starcut.zip starcut/__main__.py masked-subset ...``.

Runs the masked subset from its input files and prints the stage row counts.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from starcut.plans.masked_subset import run_masked_subset


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starcut")
    sub = parser.add_subparsers(dest="job", required=True)
    ms = sub.add_parser("masked-subset", help="sample claims and write a masked, joinable subset")
    ms.add_argument("--members", required=True, help="member text files (comma lines with a header)")
    ms.add_argument("--layout", required=True, help="member layout file")
    ms.add_argument("--claims", required=True, help="claim CSV files with a header")
    ms.add_argument("--providers", required=True, help="provider CSV files with a header")
    ms.add_argument("--words", required=True, help="word lists as Parquet (list_name, idx, word)")
    ms.add_argument("--output", required=True, help="output folder (overwritten)")
    ms.add_argument("--crosswalks", required=True, help="folder for the key crosswalks, outside the output folder")
    ms.add_argument("--seed", type=int, default=42)
    ms.add_argument("--percent", type=float, default=5.0)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starcut {args.job}").getOrCreate()
    counts = run_masked_subset(spark, args.members, args.layout, args.claims, args.providers,
                               spark.read.parquet(args.words), args.output, args.crosswalks, seed=args.seed, percent=args.percent)
    print(json.dumps(counts, sort_keys=True))


if __name__ == "__main__":
    main()
