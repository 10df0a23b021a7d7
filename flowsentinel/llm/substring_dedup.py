"""Takes passages out of documents that an earlier document already holds.

A run of ``window`` consecutive words is an edge of a de Bruijn graph over the
corpus; a document is a path along such edges.  A word goes if an edge that
covers it also occurs in a document of a smaller ``doc_id``.

Few edges need to be looked at one by one.  Each edge has a seed, the run of
half as many words in it whose hash is smallest; equal edges have equal seeds,
and neighbouring edges mostly share one.  So a document is first cut into
stretches of edges with one seed.  Stretches whose seed occurs in one document
only are unique.  Where a repeated seed always stands in the same stretch, the
path doesn't branch there, and the whole stretch has one first document.  Only
stretches that share a seed but differ are taken apart into edges, once for each
distinct stretch, read at the place of its first occurrence; edges that share a
first document are joined to runs again.  Seeds only propose: stretches and edges
are equal when 128-bit digests of all their words are.

Null texts have no words.  Rows that agree in ``doc_id`` never take words from
each other.  A row without a ``doc_id`` keeps all its words and is no source for
others.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.llm.text_chunks import text_slices, word_blocks
from flowsentinel.session import materialize

# Distinct words whose hashes a worker remembers.
REMEMBERED_WORDS = 1_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses among 64-bit numbers
_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
PLACE = ["doc_id", "text_hash"]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word hashes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)))
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(words) - length + 1)
    return (sums[length:] - sums[:-length]) * inverse


def digests(words: list[bytes], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """128-bit digests of the words from each start up to each end."""
    places = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
    joined, digest = b" ".join(words), xxhash.xxh3_128_digest
    return [digest(joined[a:b]) for a, b in zip(places[starts].tolist(), (places[ends] - 1).tolist())]


def text_stretches(text: bytes, window: int, hashes: dict[bytes, int], block: int = 1 << 20) -> Iterator[tuple]:
    """(first word, edges, seed, digest) of the stretches of a text, as columns, about ``block`` bytes at a time."""
    half, before = (window + 1) // 2, 0
    for repeated, words in word_blocks(text.translate(_SPACES), window - 1, block):
        if len(words) >= window:
            runs = run_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), half)
            choices = np.lib.stride_tricks.sliding_window_view(runs, window - half + 1)
            seeds = choices.argmin(axis=1) + np.arange(len(choices))
            starts = np.concatenate(([0], np.flatnonzero(np.diff(seeds)) + 1))
            edges = np.diff(np.append(starts, len(seeds)))
            yield (starts + before - repeated, edges, runs[seeds[starts]].view(np.int64),
                   digests(words, starts, starts + edges + window - 1))
        before += len(words) - repeated


def stretches(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_hash, start, edges, seed, digest) of all stretches of ``docs`` (doc_id, text_hash, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                rows, columns = [], [[], [], [], []]
                for number, text in enumerate(texts.cast(pa.large_binary()).to_pylist(), row):
                    for found in text_stretches(text, window, hashes):
                        rows += [number] * len(found[0])
                        for column, part in zip(columns, found):
                            column.extend(part)
                places = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(places) for c in PLACE),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary())))],
                    names=[*PLACE, "start", "edges", "seed", "digest"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, start long, edges int, seed long, digest binary")


def _single_edges(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(digest, first, last, offset, edge) of every edge of the ``wanted`` stretches, read at their places in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                words = batch.column("text")[number].as_py().encode().split()
                for stretch in batch.column("stretches")[number].as_py():
                    offsets = np.arange(stretch["edges"])
                    part = words[stretch["start"]:stretch["start"] + stretch["edges"] + window - 1]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([stretch[c]] * len(offsets), t) for c, t in
                           (("digest", pa.binary()), ("first", pa.int64()), ("last", pa.int64()))),
                         pa.array(offsets, pa.int32()), pa.array(digests(part, offsets, offsets + window), pa.binary())],
                        names=["digest", "first", "last", "offset", "edge"])

    per_text = wanted.groupBy(*PLACE).agg(F.collect_list(F.struct("digest", "start", "edges", "first", "last")).alias("stretches"))
    return docs.dropDuplicates(PLACE).join(per_text, PLACE).select("text", "stretches").mapInArrow(
        run, "digest binary, first long, last long, offset int, edge binary")


def _branching_runs(docs: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """(digest, offset, edges, first): runs of edges in stretches, and the first document that holds them."""
    # Each distinct stretch is read at one of its places.
    distinct = found.groupBy("digest").agg(
        *(F.first(c).alias(c) for c in (*PLACE, "start", "edges")), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    single = materialize(_single_edges(docs, distinct, window), "single-edges")
    firsts = single.groupBy("edge").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    placed = single.select("digest", "offset", "edge").join(firsts.select("edge", "first"), "edge")
    # Neighbouring edges with the same first document form a run; a stretch has no more edges than a window has words.
    island = F.col("offset") - F.row_number().over(Window.partitionBy("digest", "first").orderBy("offset"))
    return placed.withColumn("island", island).groupBy("digest", "first", "island").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("edges")).drop("island")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_hash, spans): per document with any, the (start, end) word ranges that an earlier one holds."""
    found = materialize(stretches(docs, window), "stretches")
    content = F.xxhash64("digest")
    seeds = materialize(
        found.groupBy("seed").agg((F.min(content) != F.max(content)).alias("branches"), F.min("doc_id").alias("first"),
                                  F.max("doc_id").alias("last")).where("first < last").drop("last"), "repeated-seeds")
    whole = found.join(seeds.where("not branches"), "seed").where("first < doc_id").select(*PLACE, "start", "edges")
    open_ = materialize(found.join(seeds.where("branches"), "seed", "left_semi").drop("seed"), "branching-stretches")
    runs = materialize(_branching_runs(docs, open_, window), "repeated-runs")
    parts = open_.select(*PLACE, "start", "digest").join(runs, "digest").where("first < doc_id").select(
        *PLACE, (F.col("start") + F.col("offset")).alias("start"), "edges")
    span = F.struct("start", (F.col("start") + F.col("edges") + window - 1).alias("end"))
    return whole.unionByName(parts).groupBy(*PLACE).agg(F.collect_set(span).alias("spans"))


def without_repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``docs`` (doc_id, text).

    Words are what white space separates; ``kept_text`` joins those that stay by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                counts, kept = [], []
                spans = batch.column("spans").slice(row, len(texts)).to_pylist()
                for text, ranges in zip(texts.cast(pa.large_binary()).to_pylist(), spans):
                    words = text.split()
                    stays = np.ones(len(words), bool)
                    for span in ranges or ():
                        stays[span["start"]:span["end"]] = False
                    counts.append((len(words), len(words) - int(stays.sum())))
                    kept.append(b" ".join(compress(words, stays.tolist()) if ranges else words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *(pa.array(c, pa.int64()) for c in zip(*counts)),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    spans = repeated_spans(rows.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()), window)
    return rows.join(spans, PLACE, "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_text string")
