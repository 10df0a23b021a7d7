"""Readers and writers: flow tables, landed CSV files and the output sinks."""

from flowsentinel.sources.csv_lines import (
    PARSE_MODES,
    landed_lines,
    latest_landings,
    parse_flow_lines,
    split_flow_lines,
)
from flowsentinel.sources.csv_files import read_flow_csv
from flowsentinel.sources.sinks import (
    write_flow_csv,
    write_parquet,
    write_parquet_partitioned,
    write_summary_csv,
)
from flowsentinel.sources.tables import load_flow_files, load_flow_lines, load_flow_log

__all__ = [
    "PARSE_MODES",
    "landed_lines",
    "latest_landings",
    "load_flow_files",
    "load_flow_lines",
    "load_flow_log",
    "parse_flow_lines",
    "read_flow_csv",
    "split_flow_lines",
    "write_flow_csv",
    "write_parquet",
    "write_parquet_partitioned",
    "write_summary_csv",
]
