"""Command line for the batch jobs, for use with spark-submit.

    spark-submit --py-files basketry.zip basketry/cli.py segment  --lines <parquet> --out <folder>
    spark-submit --py-files basketry.zip basketry/cli.py reports  --segments <csv export> --out <folder>
    spark-submit --py-files basketry.zip basketry/cli.py ingest   --uploads <parquet> --out <folder>
    spark-submit --py-files basketry.zip basketry/cli.py stream   --landing <folder> --state <folder>

The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from basketry.schemas import RAW_LINES_SCHEMA
from basketry.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="basketry")
    sub = parser.add_subparsers(dest="command", required=True)
    seg = sub.add_parser("segment", help="raw invoice lines to the stored segment table")
    seg.add_argument("--lines", required=True)
    seg.add_argument("--out", required=True)
    rep = sub.add_parser("reports", help="the five static report tables from a segment export")
    rep.add_argument("--segments", required=True)
    rep.add_argument("--out", required=True)
    ing = sub.add_parser("ingest", help="decode uploaded workbooks into invoice lines")
    ing.add_argument("--uploads", required=True)
    ing.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="clean arriving load files and keep per-customer RFM current")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--files-per-batch", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"basketry-{args.command}")
    if args.command == "segment":
        from basketry.plans.pipeline import run_segmentation
        run_segmentation(spark, spark.read.schema(RAW_LINES_SCHEMA).parquet(args.lines), args.out)
    elif args.command == "reports":
        from basketry.plans.pipeline import build_static_reports
        from basketry.sources.segment_export import read_segment_export, validate_segments
        build_static_reports(validate_segments(read_segment_export(spark, args.segments)), args.out).show(truncate=False)
    elif args.command == "ingest":
        from basketry.plans.ingest import ingest
        ingest(spark, spark.read.parquet(args.uploads), args.out)
    elif args.command == "stream":
        from basketry.streaming import rfm_upsert
        query = rfm_upsert.start_rfm_upsert(spark, args.landing, args.state, f"{args.state}/checkpoint",
                                            args.files_per_batch, available_now=False)
        query.awaitTermination()


if __name__ == "__main__":
    main()
