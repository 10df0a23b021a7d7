"""Composed jobs: landed CSV files to typed tables, exports and reports.

Jobs take DataFrames and output folders and run Spark actions.  Each
output is written in overwrite mode, so a rerun after a stop at any point
rewrites the same content.  Where a job has several outputs it
materializes the expensive part once (the written, column-pruned Parquet
table) and derives the rest from it, so the source is read once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.operators import detectors as det
from flowsentinel.operators import profiling
from flowsentinel.operators.enrich import enrich_flows, parse_timestamp
from flowsentinel.operators.landing import classify_lines
from flowsentinel.schema import ENRICHED_COLUMNS, FLOW_COLUMNS, FLOW_SCHEMA
from flowsentinel.session import materialize
from flowsentinel.sources.csv_files import read_flow_csv, scan_flow_files
from flowsentinel.sources.csv_lines import landed_lines, latest_landings, parse_flow_lines
from flowsentinel.sources.sinks import (
    write_flow_csv,
    write_parquet,
    write_parquet_partitioned,
    write_summary_csv,
)

SUMMARY_SCHEMA = "anomaly_type STRING, cases_detected BIGINT"


def scan_landed_flows(files: DataFrame, lines: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Flow rows of the landed files (newest landing per file name), timestamp as text."""
    return parse_flow_lines(landed_lines(lines, latest_landings(files)), mode)


def archive_flows(flows: DataFrame, path: str) -> DataFrame:
    """Write flows with parsed timestamps as a typed Parquet table; return it read back."""
    spark = flows.sparkSession
    write_parquet(parse_timestamp(flows).select(*FLOW_COLUMNS), path)
    return spark.read.parquet(path)


def quarantine_lines(files: DataFrame, lines: DataFrame, flows_path: str,
                     quarantine_path: str) -> DataFrame:
    """Split landed data lines into loaded flows and a quarantine with a reason.

    Well-formed lines go to ``flows_path`` as typed rows; malformed ones go
    to ``quarantine_path`` as (file_name, line_no, line, reason).  Lines are
    parsed once, into a table in the shared folder that both writes read.
    Returns the quarantine read back.
    """
    spark = files.sparkSession
    classified = materialize(
        classify_lines(latest_landings(files), lines)
        .select("file_name", F.col("line_no").cast("int"), "line", "reason", *FLOW_COLUMNS), "classified-lines")
    write_parquet(parse_timestamp(classified.where(F.col("reason").isNull()).select(*FLOW_COLUMNS)), flows_path)
    write_parquet(classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                  quarantine_path)
    return spark.read.parquet(quarantine_path)


def partitioned_schema(schema, column: str = "protocol"):
    """The schema of a table written partitioned by ``column``: that column moves last."""
    fields = [f for f in schema.fields if f.name != column]
    return T.StructType(fields + [schema[column]])


def exported_flows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The enriched table of an export; its schema is given, since an empty table has no files."""
    schema = enrich_flows(spark.createDataFrame([], FLOW_SCHEMA)).select(*ENRICHED_COLUMNS).schema
    return spark.read.schema(partitioned_schema(schema)).parquet(f"{out_dir}/flows")


def exported_alerts(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The alert tables of an export, by detector."""
    return {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
            for name, df in det.detect_each(exported_flows(spark, out_dir)).items()}


def export_flows(flows: DataFrame, out_dir: str) -> DataFrame:
    """The full export: enriched Parquet by protocol, three alert tables, a summary CSV.

    ``flows`` has the twelve schema columns, timestamp as text.  The source
    is read once: the enriched table is written first, and the detectors
    read it back column-pruned.  Returns the summary read back from its CSV.
    """
    spark = flows.sparkSession
    write_parquet_partitioned(enrich_flows(flows).select(*ENRICHED_COLUMNS), f"{out_dir}/flows")
    alerts = det.detect_each(exported_flows(spark, out_dir))
    # The three alert tables are independent jobs; submitting them together
    # lets the scheduler run their stages side by side.
    with ThreadPoolExecutor(max_workers=len(alerts)) as pool:
        for done in [pool.submit(write_parquet, df, f"{out_dir}/{name}")
                     for name, df in alerts.items()]:
            done.result()
    write_summary_csv(det.detection_summary(exported_alerts(spark, out_dir)), f"{out_dir}/summary")
    return read_summary(spark, f"{out_dir}/summary")


def export_csv_files(spark: SparkSession, path: str, out_dir: str, mode: str = "PERMISSIVE") -> DataFrame:
    """The full export and a quality report of the CSV files at or below ``path``.

    Writes ``flows``, ``port_scan``, ``ddos``, ``exfiltration``, ``summary``
    and ``quality`` under ``out_dir``, replacing what was there.  The files are
    parsed once; all else reads the written flows.  Returns all alerts, read back.
    """
    export_flows(scan_flow_files(spark, path, mode), out_dir)
    write_parquet(profiling.quality_report(exported_flows(spark, out_dir).select(*FLOW_COLUMNS)),
                  f"{out_dir}/quality")
    return det.tag_alerts(exported_alerts(spark, out_dir))


def detection_report(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest alerts of each detector in one narrow table; nothing is written."""
    top = det.top_alerts(det.detect_each(enriched, ordered=False, one_pass=True), k)
    measure = F.coalesce("distinct_ports", "distinct_sources", "total_bytes_sent")
    return top.select(
        "detector", F.col("rank").cast("int"), "src_ip", "dst_ip", "hour",
        measure.cast("bigint").alias("measure"), "total_connections", "label",
    )


def assemble_dataset(table_flows: DataFrame, csv_flows: DataFrame, path: str) -> DataFrame:
    """Union both flow sources, write them as time-ordered CSV, return the anomaly mix.

    The mix is computed from the written folder read back as the loader
    reads it, which also proves the round trip.
    """
    spark = table_flows.sparkSession
    union = parse_timestamp(table_flows).unionByName(parse_timestamp(csv_flows))
    write_flow_csv(union, path)
    return profiling.profile_anomaly_mix(read_flow_csv(spark, path))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A summary CSV folder read back with typed columns."""
    return spark.read.schema(SUMMARY_SCHEMA).option("header", True).csv(path)
