"""Reports on the collection side: landed files, their lines and their quality.

The line table is the large input; the file table has one row per
landing.  Every report aggregates lines per ``file_id`` first (a
partial-aggregated shuffle), then joins the per-file results to the file
table, so the join carries one row per file and not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions.timestamps import parse_flow_time
from flowsentinel.schema import FLOW_COLUMNS
from flowsentinel.sources.csv_lines import (
    field_count, landed_lines, landing_order, split_flow_lines, without_line_end,
)

# A file that lands more than six hours after its newest flow is late.
LATE_AFTER_SECONDS = 6 * 3600


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, trailing carriage return removed."""
    return without_line_end(lines.where(F.col("line_no") > 1))


def malformed_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landing: data lines, wrong field counts, invalid numbers, unparseable times."""
    checked = split_flow_lines(_data_lines(lines).select("file_id", "line"))
    per_file = checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("bad_field_count")).alias("bad_field_count"),
        F.count_if(~F.col("bad_field_count") & F.col("bad_number")).alias("bad_number"),
        F.count_if(parse_flow_time(F.col("timestamp")).isNull()).alias("null_timestamp"),
    )
    zero = F.lit(0).cast("bigint")
    return files.select("file_id", "file_name").join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("data_lines", "bad_field_count", "bad_number", "null_timestamp")],
    )


def check_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landing: does its header name the schema's columns in their order, and its data lines.

    The loader binds fields by position, so a moved column would be misread.
    Case, a byte-order mark and a carriage return don't matter, blanks do.  A
    missing or empty header counts as twelve wrong columns.
    """
    header = F.regexp_replace("line", "^\ufeff|\r$", "")
    found = F.from_csv(header, ", ".join(f"{c} string" for c in FLOW_COLUMNS))
    wrong = sum(F.coalesce(F.lower(found.getField(c)) != c, F.lit(True)).cast("int") for c in FLOW_COLUMNS)
    headers = lines.where(F.col("line_no") == 1).dropDuplicates(["file_id"]).select(
        "file_id", wrong.alias("wrong_columns"),
        F.greatest(field_count(header) - len(FLOW_COLUMNS), F.lit(0)).alias("extra_fields"))
    counts = _data_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))
    checked = files.join(headers, "file_id", "left").join(counts, "file_id", "left").select(
        "file_id", "file_name", F.coalesce("wrong_columns", F.lit(len(FLOW_COLUMNS))).alias("wrong_columns"),
        F.coalesce("extra_fields", F.lit(0)).alias("extra_fields"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))
    valid = (F.col("wrong_columns") == 0) & (F.col("extra_fields") == 0)
    return checked.select("file_id", "file_name", valid.alias("valid"), "wrong_columns", "extra_fields", "data_lines")


def _reason() -> Column:
    return (
        F.when(F.col("bad_field_count"), F.lit("field_count"))
        .when(F.col("bad_number"), F.lit("bad_number"))
        .when(F.col("bad_timestamp"), F.lit("bad_timestamp"))
    )


def classify_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of the given landings with their parsed fields and a ``reason``.

    ``reason`` is NULL for a well-formed line, else the first failing test:
    field_count, bad_number or bad_timestamp.
    """
    return split_flow_lines(landed_lines(lines, files)).withColumn("reason", _reason())


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """file_id, its data-line count and the latest parsed flow time among them."""
    checked = split_flow_lines(_data_lines(lines).select("file_id", "line"))
    return checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.max(parse_flow_time(F.col("timestamp"))).alias("max_flow_time"),
    )


def _floor_seconds(later: Column, earlier: Column) -> Column:
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def _with_lateness(files: DataFrame, stats: DataFrame) -> DataFrame:
    return (
        landing_order(files)
        .join(stats, "file_id", "left")
        .withColumn(
            "lateness_seconds", _floor_seconds(F.col("landed_at"), F.col("max_flow_time"))
        )
    )


def file_landing_lateness(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landing: its newest flow time, whole seconds late, and its landing number."""
    return _with_lateness(files, line_stats_per_file(lines)).select(
        "file_id",
        "file_name",
        "sensor",
        "landed_at",
        "max_flow_time",
        "lateness_seconds",
        F.col("landing_number").cast("int"),
    )


def sensor_file_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sensor: landings, names, re-deliveries, header-only files, data lines, late files."""
    joined = _with_lateness(files, line_stats_per_file(lines)).withColumn(
        "data_lines", F.coalesce(F.col("data_lines"), F.lit(0).cast("bigint"))
    )
    return joined.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("file_name").alias("distinct_names"),
        (F.count(F.lit(1)) - F.count_distinct("file_name")).alias("redeliveries"),
        F.count_if(F.col("data_lines") == 0).alias("header_only"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.count_if(F.col("lateness_seconds") > LATE_AFTER_SECONDS).alias("late_files"),
    )
