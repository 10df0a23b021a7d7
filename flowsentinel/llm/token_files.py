"""Token ids on disk as directly addressable codes, with access to any single token.

Each id is cut into bytes.  Level 0 holds every id's lowest byte and a
bitmap that says which ids go on; level 1 holds the next byte of those
alone, and so on.  Beside each bitmap lies a rank directory (set bits
before each 64-bit word), which leads from a position in one level to its
place in the next without decoding anything between.

``write_token_ids`` sorts documents by ``doc_id`` over the cluster and
writes one row per segment of neighbouring documents as Parquet, so any
store that Spark reaches will do; ``read_token_ids`` gives them back.  Null
texts count as empty and null ids come first; documents of equal id are
ordered by text.  An empty table gives an empty file set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowsentinel.llm.library_tokens import library_encoder
from flowsentinel.llm.text_chunks import text_slices

LEVEL = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = ("part int, first_id long, n_ids long, doc_ids array<long>, ends array<long>, "
                  "levels array<struct<codes: binary, more: binary, ranks: binary>>")


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of unsigned 32-bit ``ids``; none for no ids."""
    levels = []
    while len(ids):
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little").tobytes()
        bits += bytes(-len(bits) % 8)
        words = np.frombuffer(bits, dtype="<u8")
        ranks = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        levels.append({"codes": ids.astype(np.uint8).tobytes(), "more": bits,
                       "ranks": ranks.astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def ids_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at ``places`` (any order, repeats allowed), read straight from the levels."""
    out, open_, places = np.zeros(len(places), dtype=np.uint32), np.arange(len(places)), np.asarray(places, np.int64)
    for depth, level in enumerate(levels):
        out[open_] |= np.frombuffer(level["codes"], np.uint8)[places].astype(np.uint32) << np.uint32(8 * depth)
        word, bit = np.frombuffer(level["more"], "<u8")[places >> 6], (places & 63).astype(np.uint64)
        on = (word >> bit) & np.uint64(1) == 1
        if not on.any():
            break
        below = np.bitwise_count(word[on] & ((np.uint64(1) << bit[on]) - np.uint64(1)))
        places = np.frombuffer(level["ranks"], "<u4")[places[on] >> 6].astype(np.int64) + below
        open_ = open_[on]
    return out


def write_token_ids(docs: DataFrame, json_text: str, path: str, end_id: int) -> None:
    """Write ``docs`` (doc_id, text) under ``path`` as segments, each document closed by ``end_id``.

    A segment holds whole documents, as many as one slice of text has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = library_encoder(json_text), 0
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                ends = bounds[1:] + np.arange(1, len(bounds))
                yield pa.RecordBatch.from_arrays([
                    batch.column("part").slice(row, 1), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.array([batch.column("doc_id").slice(row, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int64())), pa.array([to_levels(ids)], pa.list_(LEVEL)),
                ], names=["part", "first_id", "n_ids", "doc_ids", "ends", "levels"])
                first += len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(run, SEGMENT_SCHEMA).write.parquet(f"{path}/segments"))
    # One row per part file: small, whatever the number of documents.
    totals = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")) \
        .write.parquet(f"{path}/starts")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` is packed
    little-endian uint32.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, ends, levels = (batch.column(c)[row].as_py()
                                                for c in ("start", "doc_ids", "ends", "levels"))
                packed = ids_at(levels, np.arange(ends[-1])).astype("<u4").tobytes()
                bounds = [0, *ends]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array([start + b for b in bounds[:-1]], pa.int64()),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([packed[4 * a:4 * b] for a, b in zip(bounds, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    segments, starts = spark.read.parquet(f"{path}/segments"), spark.read.parquet(f"{path}/starts")
    return (segments.join(starts, "part")
            .select((F.col("part_start") + F.col("first_id")).alias("start"), "doc_ids", "ends", "levels")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
