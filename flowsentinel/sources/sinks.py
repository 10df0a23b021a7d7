"""Output sinks: Parquet folders, protocol-partitioned Parquet and CSV.

Every sink overwrites its target.  Sinks are the only actions in the
library besides the jobs in ``flowsentinel.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions.timestamps import TIMESTAMP_FORMAT
from flowsentinel.schema import FLOW_COLUMNS


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet (an empty table keeps its schema)."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, column: str = "protocol") -> None:
    """Overwrite ``path`` with one Parquet subfolder per value of ``column``.

    Overwrite replaces every earlier partition, including values absent now
    (static overwrite); NULL goes to Spark's default-partition folder.  No
    shuffle is added: each task writes one file per protocol value it holds,
    so a dominant protocol is still written by every task in parallel.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path)
    )


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV folder holding a single part file.

    The summary is a handful of rows, so one task writes it.
    """
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_flow_csv(flows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV in time order, NULL times last.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``, NULL as an empty
    field, and padded text keeps its blanks (Spark trims them on write by
    default), so ``read_flow_csv`` reads the folder back to the same rows.  The
    global sort is a range-partitioned sort: each part file holds one time
    range and the part files follow each other in time.  A hash of the row
    breaks ties, so a time shared by very many rows (NULL above all) is
    split over several part files instead of one task.
    """
    (
        flows.select(*FLOW_COLUMNS)
        .orderBy(F.col("timestamp").asc_nulls_last(), F.xxhash64(*FLOW_COLUMNS))
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
