"""Query entry points for landed CSV files, sinks and the export jobs.

Each function takes a session and the folder holding the flow tables.
Jobs that write put their outputs in a fresh folder under the shared
checkpoint folder of the session and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.operators import detectors as det
from flowsentinel.operators import landing, profiling, traffic
from flowsentinel.operators.enrich import enrich_flows, parse_timestamp
from flowsentinel.plans import jobs
from flowsentinel.plans.common import enriched_flow_log, parsed_flow_log
from flowsentinel.plans.sql_common import ENRICHED_FLOWS_CTE, PARSED_FLOWS_CTE
from flowsentinel.plans.upsert import apply_landings
from flowsentinel.schema import ENRICHED_COLUMNS
from flowsentinel.session import scratch_path, use_utc
from flowsentinel.sources.csv_files import read_flow_csv
from flowsentinel.sources.sinks import (
    write_flow_csv,
    write_parquet,
    write_parquet_partitioned,
    write_summary_csv,
)
from flowsentinel.sources.tables import load_flow_files, load_flow_lines, load_flow_log


def _landed(spark: SparkSession, folder: str, mode: str = "PERMISSIVE") -> DataFrame:
    use_utc(spark)
    return jobs.scan_landed_flows(load_flow_files(spark, folder), load_flow_lines(spark, folder), mode)


def landed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the landed CSV files read permissively (bad fields NULL, rows kept)."""
    return _landed(spark, folder)


def landed_flows_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the landed CSV files, malformed lines dropped."""
    return _landed(spark, folder, "DROPMALFORMED")


def malformed_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: data lines and how many are malformed or carry a bad time."""
    use_utc(spark)
    return landing.malformed_line_counts(load_flow_files(spark, folder), load_flow_lines(spark, folder))


def header_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: whether its header fits the fixed schema, and how many data lines follow."""
    return landing.check_headers(load_flow_files(spark, folder), load_flow_lines(spark, folder))


def landing_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: how late it arrived after its newest flow, and its landing number."""
    use_utc(spark)
    return landing.file_landing_lateness(load_flow_files(spark, folder), load_flow_lines(spark, folder))


def sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: landings, re-deliveries, header-only files, data lines, late files."""
    use_utc(spark)
    return landing.sensor_file_profile(load_flow_files(spark, folder), load_flow_lines(spark, folder))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landed lines with a reason; well-formed ones are loaded beside them."""
    use_utc(spark)
    out = scratch_path(spark, "quarantine")
    return jobs.quarantine_lines(load_flow_files(spark, folder), load_flow_lines(spark, folder),
                                 f"{out}/flows", f"{out}/quarantine")


def archived_landed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV flows kept as a typed Parquet table, read back."""
    return jobs.archive_flows(_landed(spark, folder), scratch_path(spark, "archive"))


def merged_flows(spark: SparkSession, folder: str) -> DataFrame:
    """flow_log rows and landed CSV rows in one table, every duplicate kept."""
    return load_flow_log(spark, folder).unionByName(_landed(spark, folder))


def assembled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Both flow sources written as one time-ordered CSV; returns its anomaly mix."""
    return jobs.assemble_dataset(load_flow_log(spark, folder), _landed(spark, folder),
                                 scratch_path(spark, "dataset"))


def full_export(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files to enriched Parquet, alert tables and a summary CSV."""
    return jobs.export_flows(_landed(spark, folder), scratch_path(spark, "export"))


def full_export_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """The export job with flow_log as its source."""
    use_utc(spark)
    return jobs.export_flows(load_flow_log(spark, folder), scratch_path(spark, "export"))


def landed_detection_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest alerts per detector over the landed files; writes nothing."""
    return jobs.detection_report(enrich_flows(_landed(spark, folder)))


def landed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest quality report of the landed files as one long table."""
    return profiling.quality_report(parse_timestamp(_landed(spark, folder)))


def landed_feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten enriched rows of the landed files in a fixed order."""
    return traffic.preview_features(enrich_flows(_landed(spark, folder)))


def port_scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Port-scan alerts written to their own Parquet folder and read back."""
    path = scratch_path(spark, "port_scan")
    write_parquet(det.detect_port_scan(enriched_flow_log(spark, folder)), path)
    return spark.read.parquet(path)


def _enriched_schema(spark: SparkSession, folder: str):
    return jobs.partitioned_schema(enriched_flow_log(spark, folder).select(*ENRICHED_COLUMNS).schema)


def read_partitioned_flows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The protocol-partitioned enriched table; protocol is read as text, never inferred."""
    return spark.read.schema(schema).parquet(path)


def partitioned_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched flows written partitioned by protocol and read back (protocol last)."""
    path = scratch_path(spark, "flows_by_protocol")
    write_parquet_partitioned(enriched_flow_log(spark, folder).select(*ENRICHED_COLUMNS), path)
    return read_partitioned_flows(spark, path, _enriched_schema(spark, folder))


def summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The detection summary written as a one-part headered CSV and read back."""
    path = scratch_path(spark, "summary")
    write_summary_csv(
        det.detection_summary(det.detect_each(enriched_flow_log(spark, folder), ordered=False, one_pass=True)), path
    )
    return jobs.read_summary(spark, path)


def flow_csv(spark: SparkSession, folder: str) -> DataFrame:
    """flow_log written as time-ordered headered CSV and read back as the loader reads it."""
    path = scratch_path(spark, "flows_csv")
    write_flow_csv(parsed_flow_log(spark, folder), path)
    return parse_timestamp(read_flow_csv(spark, path))


def protocol_partition_summary(enriched_by_protocol: DataFrame,
                               protocols: list[str] | None = None) -> DataFrame:
    """Per protocol partition: flows, bytes sent, off-hours and internal-source flows.

    A ``protocols`` filter on the partition column prunes the other
    partition folders at planning time.
    """
    rows = enriched_by_protocol
    if protocols is not None:
        rows = rows.where(F.col("protocol").isin(*protocols))
    return rows.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
        F.count_if(F.col("is_off_hours") == 1).alias("off_hours_flows"),
        F.count_if(F.col("is_internal_src") == 1).alias("internal_source_flows"),
    )


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every protocol partition of the written enriched output."""
    return protocol_partition_summary(partitioned_flows(spark, folder))


def redelivery_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive keyed by file name after applying every landing; re-deliveries replace."""
    use_utc(spark)
    return apply_landings(spark, scratch_path(spark, "archive_by_name"),
                          load_flow_files(spark, folder), load_flow_lines(spark, folder))


PARTITIONED_FLOWS_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT timestamp, src_ip, dst_ip, src_port, dst_port, bytes_sent, bytes_received, duration_ms,
       packets, flag, label, hour, day_of_week, is_off_hours, ratio_bytes, bytes_per_packet,
       is_internal_src, port_category, protocol
FROM enriched"""

# Written as CSV and read back: empty strings come back as NULL.
FLOW_CSV_SQL = f"""WITH {PARSED_FLOWS_CTE}
SELECT timestamp, nullif(src_ip, '') AS src_ip, nullif(dst_ip, '') AS dst_ip, src_port, dst_port,
       nullif(protocol, '') AS protocol, bytes_sent, bytes_received, duration_ms, packets,
       nullif(flag, '') AS flag, nullif(label, '') AS label
FROM parsed"""

PARTITION_SUMMARY_SQL = f"""WITH {ENRICHED_FLOWS_CTE}
SELECT protocol, count(*) AS flows, sum(bytes_sent)::BIGINT AS total_bytes_sent,
       count(*) FILTER (WHERE is_off_hours = 1) AS off_hours_flows,
       count(*) FILTER (WHERE is_internal_src = 1) AS internal_source_flows
FROM enriched GROUP BY protocol"""
