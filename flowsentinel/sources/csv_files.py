"""Reading real headered CSV flow files with Spark's CSV data source.

The schema is applied by position (header names are ignored) and never
inferred.  An empty field is NULL.  ``mode`` is Spark's read mode:
PERMISSIVE (default) turns bad fields into NULL and keeps the row.

Spark prunes CSV columns, so DROPMALFORMED and FAILFAST judge a line only
by the columns a query reads: a short line passes a query that selects
one of its present fields.  ``parse_flow_lines`` checks every line in full
whatever is selected, and is the loader's strict mode for landed files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.functions.timestamps import TIMESTAMP_FORMAT
from flowsentinel.schema import FLOW_SCHEMA
from flowsentinel.sources.csv_lines import parse_flow_lines, without_line_end


def read_flow_csv(spark: SparkSession, path: str | list[str], mode: str = "PERMISSIVE") -> DataFrame:
    """Headered CSV flow files -> the twelve schema columns, timestamp as text."""
    return (
        spark.read.schema(FLOW_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", mode)
        .option("nullValue", "")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of (line, file) rows but for the first of each file; ``file`` is null past a file's first block."""
    last = None
    for batch in batches:
        if batch.num_rows:
            files = batch.column(1)
            before = pa.concat_arrays([pa.array([last], files.type), files[:-1]])
            same = pc.fill_null(pc.equal(files, before), False)
            last = files[-1].as_py()
            yield batch.select([0]).filter(pc.or_(pc.is_null(files), same))


def scan_flow_files(spark: SparkSession, path: str | list[str], mode: str = "PERMISSIVE") -> DataFrame:
    """The twelve schema columns of every CSV file at or below ``path``, parsed line by line.

    Each physical line stands alone, whatever quotes it holds, and follows the
    rules of ``parse_flow_lines``.  Line 1 of a file is its header, blank or not.
    Spark's own header option would skip blank lines to find one, so the first
    line of each file's first block is dropped here instead.
    """
    first_block = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path"))
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .option("lineSep", "\n")
        .text(path)
        .select(F.col("value").alias("line"), first_block.alias("file"))
        .mapInArrow(_without_first_lines, "line string")
    )
    return parse_flow_lines(without_line_end(lines), mode)
