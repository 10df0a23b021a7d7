"""Which tokens of two tokenizers cover the same bytes of a text.

A byte-level tokenizer (A) and a sentence-piece model (B) both encode each text
behind one space.  Where tokens of both end, the text is cut into groups; tokens
of a group whose bytes overlap are linked.

A text is used only if the tokens of either side spell it out byte by byte, so
their sizes say where each one ends.  Neither tokenizer has a token
that runs from a non-space character into a space, so a text is cut there first,
and chunks that were not met before are strung together and encoded at once, up
to one that ends in white space.

Null and empty texts, and texts that the tokens of either side don't spell out
byte by byte, have no tokens: zeros and an empty ``groups`` text.  Repeated rows
count as documents of their own.  An empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.llm.library_tokens import byte_characters
from flowsentinel.llm.text_chunks import text_slices
from flowsentinel.session import materialize

# New chunks after which a worker forgets those it has not met since as many before, and bytes of text it handles at a time.
REMEMBERED_CHUNKS = 200_000
SLICE_BYTES = 2 << 20
# Characters of new chunks that the tokenizers get in one call.
CALL_CHARS = 1 << 18
# A table of linked ids of up to this many rows (16 bytes each) is sent to every task; a longer one is joined.
BROADCAST_PAIRS = 4_000_000

_CUT = re.compile(r"(?<=\S)(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligned(NamedTuple):
    """The tokens of a chunk: how many, their groups as text, and the linked ids (A's in the upper 32 bits)."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def align(a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray,
          cuts: np.ndarray) -> list[Aligned]:
    """The stretches up to each of ``cuts``, offsets where tokens of both sequences end."""
    ends = np.union1d(a_ends, b_ends)  # between two neighbours of these lies one token of each side
    a, b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    links = (a_ids[a] << 32 | b_ids[b]).astype("<i8").tobytes()
    both = np.flatnonzero((a_ends[a] == ends) & (b_ends[b] == ends))
    a_stops, b_stops = (a[both] + 1).tolist(), (b[both] + 1).tolist()
    a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
    groups = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m])
              for i, j, k, m in zip([0, *a_stops], a_stops, [0, *b_stops], b_stops)]
    bounds = np.stack([np.searchsorted(found, cuts, side="right") for found in (a_ends, b_ends, ends[both], ends)], axis=1)
    sizes = np.diff(bounds, axis=0, prepend=0).tolist()
    return [Aligned(n_a, n_b, n, ";".join(groups[g - n:g]), links[8 * (e - m):8 * e])
            for (n_a, n_b, n, m), (_, _, g, e) in zip(sizes, bounds.tolist())]


class ChunkAligner:
    """Aligns chunks that start with a space, many new ones in one call, and remembers them."""

    def __init__(self, a_json: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        to_byte = byte_characters()
        self.a_bytes = [bytes(map(to_byte.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in map(self.b.id_to_piece, range(self.b.vocab_size()))]
        self.known: dict[str, Aligned | None] = {}
        self.earlier: dict[str, Aligned | None] = {}

    def _align(self, chunks: list[str]) -> list[Aligned | None]:
        """The tokens of each chunk; None where those of either side don't spell it out."""
        text = "".join(chunks)
        data, sides = text.encode(), []
        # B's library puts a space of its own in front.
        b_ids = self.b.encode(text[1:]) if text != " " else [self.b.piece_to_id("▁")]
        for ids, spelled in ((self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.a_bytes),
                             (b_ids, self.b_bytes)):
            tokens = [spelled[i] for i in ids]
            if b"".join(tokens) != data:
                return [None] if len(chunks) == 1 else [self._align([chunk])[0] for chunk in chunks]
            sides += [np.array(ids, np.int64), np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))]
        return align(*sides, np.cumsum([len(chunk.encode()) for chunk in chunks]))

    def __call__(self, chunks: list[str]) -> list[Aligned | None]:
        """The tokens of distinct ``chunks``.

        One that ends in white space is the last of its call, since tokens could run from there into the next chunk.
        """
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known, self.earlier = {}, self.known
        self.known.update((c, self.earlier[c]) for c in chunks if c in self.earlier and c not in self.known)
        fresh, size = [], 0
        for chunk in [*(c for c in chunks if c not in self.known), None]:
            if fresh and (chunk is None or size > CALL_CHARS or fresh[-1][-1].isspace()):
                self.known.update(zip(fresh, self._align(fresh)))
                fresh, size = [], 0
            if chunk is not None:
                fresh.append(chunk)
                size += len(chunk)
        return [self.known[chunk] for chunk in chunks]


@functools.lru_cache(maxsize=2)
def _aligner(a_json: str, b_model: str) -> ChunkAligner:
    """One aligner per worker process, which keeps what it has learned between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return ChunkAligner(a_json, base64.b64decode(b_model))


def _aligned_texts(aligner: ChunkAligner, texts: list[str]) -> Iterator[tuple]:
    """Token, group and link counts, groups, and distinct links with their numbers, of each text."""
    split = [_CUT.split(" " + text) if text else [] for text in texts]
    coded = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
    found = aligner(coded.dictionary.to_pylist())
    spelled = np.array([f is not None for f in found], bool)
    found = [f or Aligned(0, 0, 0, "", b"") for f in found]
    counts = np.array([f[:3] for f in found], np.int64).reshape(-1, 3)
    groups = np.array([f.groups for f in found], object)
    links, codes, at = [f.links for f in found], coded.indices.to_numpy(), 0
    for chunks in split:
        here = codes[at:at + len(chunks)]
        at += len(chunks)
        if not spelled[here].all():
            here = here[:0]
        linked = np.frombuffer(b"".join([links[c] for c in here.tolist()]), "<i8")
        yield *counts[here].sum(axis=0).tolist(), len(linked), ";".join(groups[here]), *np.unique(linked, return_counts=True)


def aligned_documents(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) of every row of ``docs`` (doc_id, text).

    ``pairs`` holds the document's distinct linked ids, A's in the upper 32
    bits, and ``times`` how often it links them.
    """
    packed_model = base64.b64encode(b_model).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_json, packed_model)
        for batch in batches:
            for row, texts in text_slices(batch.column("text"), SLICE_BYTES):
                columns = zip(*_aligned_texts(aligner, texts.to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *map(pa.array, columns, types)], names=names)

    types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pairs array<long>, times array<long>")


def linked_ids(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): in how many documents ids are linked, and whether that is the most for A's id."""
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # at most one row per id of B
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def _looked_up(aligned: DataFrame, known: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` from a table of linked ids that every task holds."""
    rows = known.orderBy("pair").toArrow()
    table = aligned.sparkSession.sparkContext.broadcast(
        [rows.column(name).to_numpy() for name in ("pair", "documents", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = table.value
        for batch in batches:
            links, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            place = np.searchsorted(pairs, links.flatten().to_numpy())
            bounds = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
            for name, values in (("n_best", times * best[place]), ("count_sum", times * documents[place])):
                sums = np.concatenate(([0], np.cumsum(values)))[bounds]
                batch = batch.append_column(name, pa.array(np.diff(sums), pa.int64()))
            yield batch.drop_columns(["pairs", "times"])

    kept = [field for field in aligned.schema if field.name not in ("pairs", "times")]
    sums = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    return aligned.mapInArrow(run, T.StructType(kept + sums))


def _joined(aligned: DataFrame, known: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` by a join with a table of linked ids of any size."""
    numbered = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-rows")
    links = numbered.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(known, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return numbered.join(sums, "_row", "left").drop("_row", "pairs", "times").fillna(0, ["n_best", "count_sum"])


def count_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned``, a stored table, with ``n_best`` and ``count_sum`` in place of its links.

    ``count_sum`` adds up, over a document's links, in how many documents their
    ids are linked; ``n_best`` counts links whose ids are linked in the most
    documents among all links of that id of A.
    """
    known = materialize(linked_ids(aligned), "linked-ids")
    return (_looked_up if known.count() <= broadcast_pairs else _joined)(aligned, known)
