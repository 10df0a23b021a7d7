"""Streaming traffic volumes: per sensor and hour, and watermarked hourly windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsentinel.functions.timestamps import parse_flow_time
from flowsentinel.streaming.ingest import start_landing_batches
from flowsentinel.streaming.sources import create_table, run_to_end, state_partitions, write_batch

HOUR = "1 hour"
# The state holds one row per open hour, so a few partitions serve any input.
WINDOW_STATE_PARTITIONS = 8
VOLUME_SCHEMA = ("sensor string, window_start timestamp, flows bigint, total_bytes_sent bigint, "
                 "batch_id bigint")


def sensor_hourly_volume(rows: DataFrame) -> DataFrame:
    """Flows and bytes per (sensor, traffic hour) of landed rows with a known time."""
    timed = rows.withColumn("ts", parse_flow_time(F.col("timestamp"))).where(F.col("ts").isNotNull())
    return timed.groupBy("sensor", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes_sent").alias("total_bytes_sent")
    )


def start_sensor_hourly_volume(landings: DataFrame, read_lines: Callable[[SparkSession], DataFrame],
                               table_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Add each batch's sums per sensor and hour to ``table_dir``.

    Nothing is kept in streaming state: a file that lands days late adds
    another row for its hours, and reading the table adds the rows up.
    """
    create_table(landings.sparkSession, VOLUME_SCHEMA, table_dir, "batch_id")

    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(sensor_hourly_volume(rows), table_dir, batch_id)

    return start_landing_batches(landings, read_lines, checkpoint_dir, write, available_now)


def read_sensor_hourly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per sensor and traffic hour over all files landed so far."""
    return spark.read.schema(VOLUME_SCHEMA).parquet(table_dir).groupBy("sensor", "window_start").agg(
        F.sum("flows").alias("flows"), F.sum("total_bytes_sent").alias("total_bytes_sent")
    )


def run_sensor_hourly_volume(landings: DataFrame, read_lines: Callable[[SparkSession], DataFrame],
                             table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Consume the landing stream; return the volumes read back."""
    run_to_end(start_sensor_hourly_volume(landings, read_lines, table_dir, checkpoint_dir))
    return read_sensor_hourly_volume(landings.sparkSession, table_dir)


def watermarked_traffic(flows: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly flows and bytes with a lateness bound: each window is emitted once,
    when the watermark passes its end, and flows arriving after that are dropped.
    The state holds only the windows still open, so it stays bounded."""
    rows = flows.withColumn("ts", parse_flow_time(F.col("timestamp"))).where(F.col("ts").isNotNull())
    return (
        rows.withWatermark("ts", lateness)
        .groupBy(F.window("ts", HOUR))
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes_sent").alias("total_bytes_sent"),
             F.sum("bytes_received").alias("total_bytes_received"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "flows", "total_bytes_sent", "total_bytes_received")
    )


def start_watermarked_traffic(flows: DataFrame, table_dir: str, checkpoint_dir: str,
                              lateness: str = "2 hours", available_now: bool = True):
    """Append closed hourly windows to a Parquet table through the file sink."""
    writer = (
        watermarked_traffic(flows, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_watermarked_traffic(flows: DataFrame, table_dir: str, checkpoint_dir: str,
                            lateness: str = "2 hours") -> DataFrame:
    with state_partitions(flows.sparkSession, WINDOW_STATE_PARTITIONS):
        run_to_end(start_watermarked_traffic(flows, table_dir, checkpoint_dir, lateness))
    return flows.sparkSession.read.parquet(table_dir)
