"""Host-pair sessions kept up to date from the flow stream.

Each micro-batch stores the sessions of its own flows under its batch id, and
reading joins them.  No flow is dropped for being late and no state grows with
the stream; a batch that runs again after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowsentinel.operators.enrich import parse_timestamp
from flowsentinel.operators.sessions import join_sessions, pair_sessions
from flowsentinel.streaming.sources import create_table, run_to_end, write_batch

SESSION_SCHEMA = ("src_ip string, dst_ip string, session_start timestamp, session_end timestamp, flows bigint, "
                  "bytes_sent bigint, bytes_received bigint, batch_id bigint")


def start_pair_sessions(flows: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Store the sessions of each batch of the flow stream under ``table_dir``."""
    create_table(flows.sparkSession, SESSION_SCHEMA, table_dir, "batch_id")

    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(pair_sessions(parse_timestamp(rows)), table_dir, batch_id)

    writer = flows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_pair_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions of all flows consumed so far."""
    return join_sessions(spark.read.schema(SESSION_SCHEMA).parquet(table_dir).drop("batch_id"))


def run_pair_sessions(flows: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Consume the flow stream; return the sessions read back."""
    run_to_end(start_pair_sessions(flows, table_dir, checkpoint_dir))
    return read_pair_sessions(flows.sparkSession, table_dir)
