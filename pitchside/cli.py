"""Command line: run the wage report on delimited player and league files.

    python -m pitchside report --players DIR --leagues DIR [--style tokens|raw|numeric]
                               [--k 3] [--output DIR] [--table NAME]

Without ``--output`` or ``--table`` the report is shown on the console.
The session comes from ``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pitchside.plans import files, reports
from pitchside.sources.sinks import replace_table


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pitchside")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="top clubs, leagues and nationalities by mean wage")
    report.add_argument("--players", required=True, help="folder or glob of player part files")
    report.add_argument("--leagues", required=True, help="folder or glob of league part files")
    report.add_argument("--style", choices=reports.STYLES, default="tokens")
    report.add_argument("--k", type=int, default=3, help="groups kept per category")
    report.add_argument("--output", help="folder to write the report to (replaced)")
    report.add_argument("--table", help="catalog table to save the report as (replaced)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("pitchside-report").getOrCreate()
    report = files.wage_report_from_files(spark, args.players, args.leagues, args.style, args.k)
    if args.output:
        files.write_report(report, args.output)
    if args.table:
        replace_table(report, args.table)
    if not args.output and not args.table:
        report.show(truncate=False)


if __name__ == "__main__":
    main()
