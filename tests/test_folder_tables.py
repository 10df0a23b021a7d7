"""Streams over tables stored as folders of part files, and two rules on exact values."""

from pyspark.sql import functions as F

from flowsentinel.operators.profiling import profile_labels
from flowsentinel.plans import streams
from flowsentinel.session import scratch_path
from flowsentinel.sources.csv_lines import field_count


def test_streams_read_folder_tables(spark, sf_small):
    folder = scratch_path(spark, "test-folder-tables")
    for name in ("flow_log", "flow_files", "flow_csv_lines"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for query in (streams.enriched_flow_stream, streams.landed_file_ingest):
        assert query(spark, folder).count() == query(spark, sf_small).count() > 0


def test_shares_that_end_in_five_round_up(spark):
    flows = spark.range(800).select(F.when(F.col("id") < 29, "port_scan").otherwise("normal").alias("label"))
    assert {r["label"]: r["pct"] for r in profile_labels(flows).collect()} == {"port_scan": 3.63, "normal": 96.38}


def test_only_a_quote_at_the_start_opens_a_field(spark):
    lines = {'a,TC"P,b,A"CK': 4, '"x,y",z': 2, '"p,q","r,s"': 2, "": 1}
    found = spark.createDataFrame([(k,) for k in lines], "line string").select("line", field_count(F.col("line")))
    assert dict(map(tuple, found.collect())) == lines
