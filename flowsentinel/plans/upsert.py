"""A flow archive keyed by file name, where a re-delivery replaces earlier rows.

The archive is two Parquet tables.  ``flows`` holds the rows of every landing
applied so far, ``landings`` which landing of which file they belong to.
Applying landings appends to both and rewrites nothing, so the cost of an
update grows with what landed, not with the archive.  Readers see, per file
name, the rows of its newest landing alone.

A landing no newer than the one already archived changes nothing, which makes
replays idempotent.  Landings are recorded after their rows are written: rows
of an update that was cut off have no record and are never seen.  Rows of
replaced landings stay on disk; ``copy_archive`` makes an archive without them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.operators.enrich import parse_timestamp
from flowsentinel.schema import FLOW_COLUMNS, FLOW_SCHEMA
from flowsentinel.session import materialize
from flowsentinel.sources.csv_lines import landed_lines, parse_flow_lines

LANDING_SCHEMA = "file_name string, landed_at timestamp, file_id bigint, update_id string"
ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("update_id", T.StringType())]
    + [T.StructField(f.name, T.TimestampType() if f.name == "timestamp" else f.dataType)
       for f in FLOW_SCHEMA.fields]
)


def _newest_per_name(landings: DataFrame) -> DataFrame:
    """The last landing of each file name in order of landing time, then file_id."""
    order = F.struct("landed_at", "file_id", *[c for c in landings.columns if c == "update_id"])
    return landings.groupBy("file_name").agg(F.max(order).alias("_last")).select("file_name", "_last.*")


def _current_landings(spark: SparkSession, archive_path: str, before: datetime | None = None) -> DataFrame:
    landings = spark.read.schema(LANDING_SCHEMA).parquet(f"{archive_path}/landings")
    return _newest_per_name(landings if before is None else landings.where(F.col("landed_at") < F.lit(before)))


def apply_landings(spark: SparkSession, archive_path: str, landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply landings (file_id, file_name, landed_at, ...) to the archive; return it read back."""
    # An empty append creates both tables where there are none yet.
    for name, schema in (("landings", LANDING_SCHEMA), ("flows", ROW_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{archive_path}/{name}")
    archived = _current_landings(spark, archive_path).select(
        "file_name", F.struct("landed_at", "file_id").alias("_archived"))
    newer = F.col("_archived").isNull() | (F.struct("landed_at", "file_id") > F.col("_archived"))
    fresh = materialize(
        _newest_per_name(landings.select("file_name", "landed_at", "file_id"))
        .join(archived, "file_name", "left").where(newer)
        .select("file_name", "landed_at", "file_id", F.lit(uuid.uuid4().hex).alias("update_id")),
        "fresh-landings")
    rows = parse_flow_lines(landed_lines(lines, fresh.select("file_id", "update_id")), keep=("file_id", "update_id"))
    parse_timestamp(rows).select(*ROW_SCHEMA.fieldNames()).write.mode("append").parquet(f"{archive_path}/flows")
    fresh.write.mode("append").parquet(f"{archive_path}/landings")
    return read_archive(spark, archive_path)


def read_archive(spark: SparkSession, archive_path: str, before: datetime | None = None) -> DataFrame:
    """The rows of each file's newest landing, with the file's name, id and landing time.

    With ``before``, later landings are left out: the archive as it was when they had not been applied.
    """
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{archive_path}/flows")
    return rows.join(_current_landings(spark, archive_path, before), ["file_id", "update_id"]).select(
        "file_name", "file_id", "landed_at", *FLOW_COLUMNS)


def copy_archive(spark: SparkSession, archive_path: str, new_path: str) -> DataFrame:
    """Write the archive without the rows of replaced landings to ``new_path``; return it read back.

    The copy takes further landings as the original does.  ``new_path`` must not
    exist yet, and the original stays as it is: remove it once its readers have
    moved.  No update may run meanwhile.
    """
    current = materialize(_current_landings(spark, archive_path), "current-landings")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{archive_path}/flows")
    rows.join(current, ["file_id", "update_id"], "left_semi").select(*ROW_SCHEMA.fieldNames()).write.parquet(f"{new_path}/flows")
    current.select("file_name", "landed_at", "file_id", "update_id").write.parquet(f"{new_path}/landings")
    return read_archive(spark, new_path)
