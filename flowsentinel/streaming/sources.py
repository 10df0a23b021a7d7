"""Streaming sources over Parquet tables, and helpers to run streams and store their batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsentinel.schema import FLOW_SCHEMA


def stream_table(spark: SparkSession, folder: str, name: str, schema=None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` read as a stream of its Parquet files.

    A table stored as a folder is streamed from there, whatever its part
    files are called; else the folder is watched for files with the table's
    name.  Files that appear later are picked up by the running query.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = FLOW_SCHEMA if name == "flow_log" else spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume all input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def create_table(spark: SparkSession, schema, path: str, *partitions: str) -> None:
    """Make the Parquet table at ``path`` readable before its first row; existing rows stay."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Store a micro-batch's rows under its id; the same batch run again replaces them."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Run a stateful stream with ``partitions`` state partitions.

    Stateful streaming operators take their partition count from
    ``spark.sql.shuffle.partitions`` when a query first starts and keep it
    in the checkpoint; adaptive execution does not resize them.  The
    setting is restored when the block ends, so use it around a stream
    that runs to its end.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
