"""Draws documents whose word use resembles a target text collection.

Every run of one to three words is a feature; its CRC-32 picks one of
``BUCKETS`` buckets.  A document's weight adds up how much more common its
buckets are in the target than in the corpus, and the draw takes the highest
weights after random noise that depends on the document's id alone, which
samples without replacement in proportion to the weights.

Most features are made of few words.  The frequent words and pairs of the
corpus, the head, are counted first and sent to every task with the CRC state
each leaves.  The features of the tail continue the state of the words before
them.  Both ways give the same buckets, so totals are exact whatever the head
holds.

Null texts have no words, and documents without words get weight 0.  Repeated
rows are scored each on their own.  A null ``doc_id`` has no noise and thus no
score, and is never drawn.  An empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentinel.llm.text_chunks import text_slices, word_blocks
from flowsentinel.session import materialize

BUCKETS = 10_000
LONGEST = 3  # words in a feature
# Frequent words, and as many frequent pairs, that every task holds: some 10 MB.
HEAD_SIZE = 50_000
# A task reports words and pairs that make up at least this share of a slice of text.
HEAD_SHARE = 1e-5

# ASCII letters in lower case, digits and all bytes of other characters belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

Head = tuple[dict[bytes, int], dict[tuple[bytes, bytes], int]]


def feature_buckets(text: bytes, head: Head) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of the features that end in them) for each stretch of a text."""
    word_states, pair_states = head
    for repeated, words in word_blocks(text.translate(_FOLD), LONGEST - 1):
        ones = [word_states.get(word) or crc32(word) for word in words]
        pairs = zip(zip(words, islice(words, 1, None)), map(crc32, repeat(b" "), ones))
        twos = [pair_states.get(pair) or crc32(pair[1], state) for pair, state in pairs]
        threes = list(map(crc32, islice(words, 2, None), map(crc32, repeat(b" "), twos)))
        fresh = ones[repeated:] + twos[max(repeated - 1, 0):] + threes[max(repeated - 2, 0):]
        yield len(words) - repeated, np.array(fresh, np.int64) % BUCKETS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            yield from texts.cast(pa.large_binary()).to_pylist()


def frequent_head(docs: DataFrame, size: int = HEAD_SIZE) -> Head:
    """CRC states of the ``size`` most frequent words and as many pairs of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                found = [Counter(), Counter()]
                for text in texts.cast(pa.large_binary()).to_pylist():
                    for repeated, words in word_blocks(text.translate(_FOLD), 1):
                        found[0].update(islice(words, repeated, None))
                        found[1].update(zip(words, islice(words, 1, None)))
                least = found[0].total() * HEAD_SHARE
                common = [(w if n == 0 else b" ".join(w), n + 1, c)
                          for n in (0, 1) for w, c in found[n].items() if c >= least and c > 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in common], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.int64()))],
                    names=["feature", "words", "n"])

    counted = docs.select("text").mapInArrow(run, "feature binary, words int, n long").groupBy("feature", "words").agg(
        F.sum("n").alias("n"))
    stored = materialize(counted, "frequent-features")

    def top(words: int) -> list[bytes]:
        ranked = stored.where(F.col("words") == words).orderBy(F.desc("n"), "feature").limit(size)
        return [bytes(row[0]) for row in ranked.select("feature").collect()]

    return ({word: crc32(word) for word in top(1)}, {tuple(pair.split(b" ")): crc32(pair) for pair in top(2)})


def bucket_totals(docs: DataFrame, head: Head) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for text in _texts(batches):
            for _, buckets in feature_buckets(text, head):
                np.add.at(totals, buckets, 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, head: Head) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                found = np.zeros((len(texts), 3), np.int64)
                for number, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
                    for words, buckets in feature_buckets(text, head):
                        found[number] += (words, len(buckets), gains[buckets].sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *map(pa.array, found.T.copy())],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(F.log(-F.log(uniform)) * -1000)


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` plus ``rank`` from 1 in the given order, numbered by all tasks at once."""
    sorted_rows = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
        "ranked")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg((F.max(row) + 1).alias("n")).orderBy("_part").collect()
    before, starts = 0, []
    for size in sizes:  # one row per task
        starts.append((size["_part"], before))
        before += size["n"]
    before_part = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    return sorted_rows.withColumn("_part", part).join(F.broadcast(before_part), "_part").select(
        *rows.columns, (F.col("_before") + row + 1).alias("rank"))


def draw(docs: DataFrame, target: DataFrame, percent: int, min_words: int, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    ``rank`` counts the drawn documents from the highest score on, ties to the
    smaller ``doc_id``, and is null for the others.  Drawn are ``percent`` in a
    hundred, rounded down, of the documents of at least ``min_words`` words.  ``target``
    needs a ``text`` column.
    """
    head = frequent_head(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    scored = materialize(
        weigh(docs, gains, head).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scored-documents")
    drawn = percent * scored.where(F.col("n_words") >= min_words).count() // 100
    long_enough = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    placed = ranked(scored, (~long_enough).asc(), F.desc("score"), F.asc("doc_id"))
    return placed.withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank")))
