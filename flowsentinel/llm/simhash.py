"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A text's fingerprint takes a majority vote, bit by bit, over the 64-bit
hashes of its word shingles.  To find fingerprints within ``max_bits`` of
each other, each is mapped to the counts of set bits in its 32 two-bit
segments.  The Manhattan distance between two such vectors never exceeds
the bit distance, so a range join on a grid of these vectors finds every
candidate: the vector is cut into ``max_bits // 2 + 1`` strips, and of any
two fingerprints near enough, at least one strip lies in the same grid cell
or in cells one step apart.  Candidates are then verified exactly.

Texts that share a fingerprint are one node from the start, so copies cost
nothing in the join.  Null and empty texts have fingerprint zero and are
linked like any other; repeated rows fall into one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.llm.text_chunks import text_slices
from flowsentinel.operators.graph import connected_components
from flowsentinel.session import materialize

HASH_SEED = 42
SEGMENTS = 32
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LOW_BITS = 0x5555555555555555


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """Hashes of all ``words``-word shingles of a lower-cased text, repeats included."""
    parts = text.split()  # of bytes: cuts at the six ASCII white-space characters
    if len(parts) < words:
        return [xxhash.xxh64_intdigest(b" ".join(parts), HASH_SEED)] if parts else []
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    starts = [0, *ends[:-1].tolist()]
    return [digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[words - 1:].tolist())]


def fingerprint(text: bytes, words: int) -> int:
    """The signed 64-bit fingerprint of a text: the bits set in more than half of its hashes."""
    hashes = np.array(shingle_hashes(text.translate(_LOWER), words), dtype="<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text); fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                found = [fingerprint(t, words) for t in texts.cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(found, pa.int64())],
                    names=["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def segment_counts(value: Column) -> Column:
    """Set bits of each two-bit segment in unary (00, 01, 11): differing bits add up to Manhattan distance."""
    high = F.shiftrightunsigned(value, 1)
    low_bits = F.lit(_LOW_BITS)
    both = value.bitwiseAND(high).bitwiseAND(low_bits)
    return value.bitwiseOR(high).bitwiseAND(low_bits).bitwiseOR(F.shiftleft(both, 1))


def near_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) with src < dst for all distinct ``fingerprint`` values within ``max_bits`` bits."""
    strips = max_bits // 2 + 1
    per_strip = -(-SEGMENTS // strips)
    counts = segment_counts(F.col("fingerprint"))
    masks = []
    for strip in range(strips):
        segments = range(strip * per_strip, min((strip + 1) * per_strip, SEGMENTS))
        mask = sum(3 << (2 * s) for s in segments)
        masks.append((strip, segments, mask - (1 << 64) if mask >> 63 else mask))

    def one_more(cell: Column, segment: int) -> Column:
        """The cell one step up along ``segment``; null if its count is already two."""
        field = F.shiftrightunsigned(cell, 2 * segment).bitwiseAND(F.lit(3))
        step = F.shiftleft(field + 1, 2 * segment)
        return F.when(field < 3, cell.bitwiseOR(step))

    own = nodes.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(s).alias("strip"), counts.bitwiseAND(F.lit(m)).alias("cell")) for s, _, m in masks
    ])).alias("at")).select(F.col("fingerprint").alias("a"), "at.*")
    near = nodes.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(s).alias("strip"), cell.alias("cell"), F.lit(step).alias("step"))
        for s, segments, m in masks
        for step, cell in [(False, counts.bitwiseAND(F.lit(m))),
                           *((True, one_more(counts.bitwiseAND(F.lit(m)), g)) for g in segments)]
    ])).alias("at")).select(F.col("fingerprint").alias("b"), "at.*").where(F.col("cell").isNotNull())
    a, b = F.col("a"), F.col("b")
    found = own.join(near, ["strip", "cell"]).where(
        (F.col("step") | (a < b))
        & (F.bit_count(segment_counts(a).bitwiseXOR(segment_counts(b))) <= max_bits)
        & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
    return found.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct()


def fewer_links(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes as ``links`` (src, dst), but few within groups where nearly all are linked.

    Each node keeps a link to its smallest neighbour, and these neighbours are
    linked where nodes of theirs are.
    """
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    lowest = materialize(lowest, "lowest-neighbours")
    between = links.join(lowest, "src").select("dst", F.col("low").alias("src_low")).join(
        lowest.withColumnRenamed("src", "dst"), "dst").select(F.col("src_low").alias("src"), F.col("low").alias("dst"))
    kept = lowest.select("src", F.col("low").alias("dst")).unionByName(between).where("src != dst")
    return kept.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def near_duplicates(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest doc_id reachable."""
    prints = materialize(fingerprints(docs, words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = materialize(near_pairs(nodes.select("fingerprint"), max_bits), "fingerprint-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = connected_components(linked, fewer_links(links)).select(F.col("node").alias("fingerprint"), "comp")
    classes = nodes.join(labels, "fingerprint", "left").withColumn("comp", F.coalesce("comp", "fingerprint"))
    firsts = classes.groupBy("comp").agg(F.min("first_id").alias("component_id"))
    found = classes.join(firsts, "comp").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest doc_id, null ids last.

    ``docs`` must be read from files without further steps: rows are told apart by their file and place in it, which
    stay the same however Spark splits the files.
    """
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct("*").alias("doc"), F.struct(
        F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("number")).alias("row"))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(key.alias("doc_id"), "doc.text"), words, max_bits)
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")
