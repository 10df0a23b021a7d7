"""Command line: run the export and report jobs on flow tables or CSV files.

    spark-submit -m flowsentinel export  --csv <path> --out <folder>
    spark-submit -m flowsentinel report  --tables <folder> --out <folder>
    spark-submit -m flowsentinel quality --tables <folder> --out <folder> --from-csv

``--csv`` is a CSV file, or a folder whose files are read at any depth.
``--tables`` holds ``flow_log.parquet`` (or, with ``--from-csv``, the landed
``flow_files.parquet`` and ``flow_csv_lines.parquet``).  ``export`` writes
enriched flows by protocol, the three alert tables and the summary CSV, and
from ``--csv`` the quality report too; ``report`` writes the ten strongest
alerts per detector; ``quality`` writes the ingest quality report.  Results go
to ``--out`` as Parquet (CSV for the summary).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.operators.enrich import enrich_flows, parse_timestamp
from flowsentinel.operators.profiling import quality_report
from flowsentinel.plans import jobs
from flowsentinel.session import apply_cluster_settings, use_utc
from flowsentinel.sources.csv_files import scan_flow_files
from flowsentinel.sources.sinks import write_parquet
from flowsentinel.sources.tables import load_flow_files, load_flow_lines, load_flow_log


def _flows(spark: SparkSession, csv: str | None, tables: str, from_csv: bool, mode: str) -> DataFrame:
    if csv:
        return scan_flow_files(spark, csv, mode)
    if from_csv:
        return jobs.scan_landed_flows(load_flow_files(spark, tables), load_flow_lines(spark, tables), mode)
    return load_flow_log(spark, tables)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowsentinel", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["export", "report", "quality"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="CSV file, or folder of CSV files")
    source.add_argument("--tables", help="folder with the flow tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--from-csv", action="store_true", help="read the landed CSV files")
    parser.add_argument("--mode", default="PERMISSIVE", help="CSV read mode")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flowsentinel-{args.job}").getOrCreate()
    apply_cluster_settings(spark)
    use_utc(spark)
    if args.job == "export" and args.csv:
        jobs.export_csv_files(spark, args.csv, args.out, args.mode).show(truncate=False)
        return
    flows = _flows(spark, args.csv, args.tables, args.from_csv, args.mode)
    if args.job == "export":
        jobs.export_flows(flows, args.out).show(truncate=False)
    elif args.job == "report":
        write_parquet(jobs.detection_report(enrich_flows(flows)), args.out)
    else:
        write_parquet(quality_report(parse_timestamp(flows)), args.out)


if __name__ == "__main__":
    main()
