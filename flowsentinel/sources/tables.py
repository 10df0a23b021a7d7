"""Readers for the flow tables kept as Parquet in one folder.

* ``flow_log``       - one row per captured connection, timestamp still text
* ``flow_files``     - one row per landed CSV export file
* ``flow_csv_lines`` - one row per physical line of those files

Only the needed columns are read; filters placed on the result reach the
Parquet scan through Catalyst's pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentinel.schema import FLOW_COLUMNS


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_flow_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw flow table: the twelve schema columns in order, timestamp as text."""
    return _table(spark, folder, "flow_log").select(*FLOW_COLUMNS)


def load_flow_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files: file_id, file_name, sensor, landed_at."""
    return _table(spark, folder, "flow_files").select("file_id", "file_name", "sensor", "landed_at")


def load_flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the landed files: file_id, line_no, line."""
    return _table(spark, folder, "flow_csv_lines").select("file_id", "line_no", "line")
