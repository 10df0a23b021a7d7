"""Continuous ingest: enriched flows and landed CSV files into Parquet tables.

Flows append through Spark's file sink, whose commit log makes every
micro-batch land exactly once.  Landed files are handled one micro-batch at
a time: a register under the checkpoint folder remembers which file names
each batch took, so a name is ingested once however often it lands, and
everything a batch writes is keyed by its id, so a batch that runs again
after a stop replaces its own output.

The line table is read anew for every batch, limited to the batch's range of
``file_id``.  A file's lines must be in that table before its landing is
announced in the file table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsentinel.operators.enrich import enrich_flows
from flowsentinel.schema import ENRICHED_COLUMNS, FLOW_SCHEMA
from flowsentinel.sources.csv_lines import landed_lines, parse_flow_lines
from flowsentinel.streaming.sources import create_table, run_to_end, write_batch

REGISTER_SCHEMA = "file_id bigint, file_name string, sensor string, batch_id bigint"


def start_enriched_flow_sink(flows: DataFrame, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True):
    """Append the enriched flow stream to a protocol-partitioned Parquet table."""
    writer = (
        enrich_flows(flows).select(*ENRICHED_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("protocol")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def first_landing_per_name(landings: DataFrame) -> DataFrame:
    """file_id, sensor and file_name of each name's earliest landing (ties: smaller file_id)."""
    first = F.min_by(F.struct("file_id", "sensor"), F.struct("landed_at", "file_id"))
    return landings.groupBy("file_name").agg(first.alias("_first")).select("_first.*", "file_name")


def start_landing_batches(landings: DataFrame, read_lines: Callable[[SparkSession], DataFrame],
                          checkpoint_dir: str, write: Callable[[DataFrame, int], None],
                          available_now: bool = True) -> StreamingQuery:
    """Hand the parsed rows of newly landed files to ``write(rows, batch_id)``, batch by batch.

    ``rows`` has the twelve flow columns, file_name and sensor.  ``write``
    must replace what an earlier run of the same batch wrote.
    """
    register = f"{checkpoint_dir}/ingested"
    create_table(landings.sparkSession, REGISTER_SCHEMA, register, "batch_id")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.schema(REGISTER_SCHEMA).parquet(register)
        earlier = known.where(F.col("batch_id") < batch_id).select("file_name")
        write_batch(first_landing_per_name(batch).join(earlier, "file_name", "left_anti"), register, batch_id)
        files = (batch.sparkSession.read.schema(REGISTER_SCHEMA).parquet(register)
                 .where(F.col("batch_id") == batch_id).drop("batch_id"))
        lowest, highest = files.agg(F.min("file_id"), F.max("file_id")).first()
        if lowest is None:
            return
        lines = read_lines(batch.sparkSession).where(F.col("file_id").between(lowest, highest))
        write(parse_flow_lines(landed_lines(lines, files), keep=("file_name", "sensor")), batch_id)

    writer = landings.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _ingested_rows(rows: DataFrame) -> DataFrame:
    return enrich_flows(rows).select(*ENRICHED_COLUMNS, "file_name")


def _ingested_schema(spark: SparkSession):
    rows = spark.createDataFrame([], FLOW_SCHEMA).withColumn("file_name", F.lit("").cast("string"))
    return _ingested_rows(rows).withColumn("batch_id", F.lit(0).cast("bigint")).schema


def start_landed_file_ingest(landings: DataFrame, read_lines: Callable[[SparkSession], DataFrame],
                             table_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Ingest landed files as they arrive: enriched rows plus file_name, by protocol and batch."""
    create_table(landings.sparkSession, _ingested_schema(landings.sparkSession), table_dir,
                 "protocol", "batch_id")

    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(_ingested_rows(rows), table_dir, batch_id, "protocol")

    return start_landing_batches(landings, read_lines, checkpoint_dir, write, available_now)


def read_ingested_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table that the landed-file ingest fills: the enriched columns and file_name."""
    return spark.read.schema(_ingested_schema(spark)).parquet(table_dir).select(*ENRICHED_COLUMNS, "file_name")


def run_enriched_flow_sink(flows: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Consume the flow stream into the enriched table; return the table read back."""
    run_to_end(start_enriched_flow_sink(flows, table_dir, checkpoint_dir))
    schema = enrich_flows(flows).select(*ENRICHED_COLUMNS).schema
    return flows.sparkSession.read.schema(schema).parquet(table_dir).select(*ENRICHED_COLUMNS)


def run_landed_file_ingest(landings: DataFrame, read_lines: Callable[[SparkSession], DataFrame],
                           table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Consume the landing stream into the flow table; return the table read back."""
    run_to_end(start_landed_file_ingest(landings, read_lines, table_dir, checkpoint_dir))
    return read_ingested_files(landings.sparkSession, table_dir)
