"""Run the report job from the command line.

    python -m orderpay ORDERS_FOLDER PAYMENTS_FOLDER OUTPUT_FOLDER \
        [--year 2025] [--approved] [--fraud] [--zone America/Sao_Paulo] \
        [--format parquet] [--master local[*]]

Reads the order CSV and payment JSON folders, writes the report to the output
folder (replacing it) and prints how many rows were written.
"""

from __future__ import annotations

import argparse

from orderpay.plans.file_jobs import run_report_job
from orderpay.schemas import DEFAULT_TIME_ZONE, DEFAULT_YEAR
from orderpay.session import build_session
from orderpay.sources.sinks import REPORT_FORMATS


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderpay", description="Declined-but-legitimate payment report.")
    parser.add_argument("orders", help="folder (or glob) of ';'-separated order CSV files")
    parser.add_argument("payments", help="folder (or glob) of payment JSON Lines files")
    parser.add_argument("output", help="report folder, replaced by the run")
    parser.add_argument("--year", type=int, default=DEFAULT_YEAR)
    parser.add_argument("--approved", action="store_true", help="select approved attempts instead of declined ones")
    parser.add_argument("--fraud", action="store_true", help="select attempts the check flagged as fraud")
    parser.add_argument("--zone", default=DEFAULT_TIME_ZONE)
    parser.add_argument("--format", default="parquet", choices=REPORT_FORMATS)
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    spark = build_session("orderpay-report", args.master)
    rows = run_report_job(
        spark,
        args.orders,
        args.payments,
        args.output,
        format=args.format,
        year=args.year,
        approved=args.approved,
        fraud=args.fraud,
        zone=args.zone,
    ).count()
    print(f"{rows} report rows written to {args.output}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
