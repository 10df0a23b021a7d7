"""Packs tokenized documents into training sequences by best-fit decreasing.

Only a document longer than a sequence is cut.  Pieces are dealt evenly
into groups of bounded size, whatever their ids or lengths, and each group
is packed on its own: longest piece first, each into the open sequence with
the least room that still holds it, found in logarithmic time in a segment
tree over remaining capacities.  A group leaves at most a few sequences
part-filled among thousands.

A null text counts as empty: its one piece is the end token alone.
Repeated rows are packed as often as they occur; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.llm.library_tokens import library_encoder
from flowsentinel.llm.text_chunks import text_slices

PIECES_PER_GROUP = 16_384


class OpenRooms:
    """Open sequences by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the smallest room of at least ``length``, now closed; None if there is none."""
        node = length + self.leaves
        if not self.count[node]:
            # Up until a right-hand neighbour has an open sequence, then down to its leftmost.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each length, given longest first."""
    rooms, sequences, offsets, used = OpenRooms(capacity), [], [], 0
    for length in lengths:
        room, sequence = rooms.take(length) or (capacity, used)
        used += sequence == used
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            rooms.put(room - length, sequence)
    return sequences, offsets


def cut_documents(docs: DataFrame, json_text: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids) from (doc_id, text), each document closed by ``end_id``.

    The pieces of a cut document are full but for the first, which holds the
    rest.  ``ids`` is packed little-endian uint32.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(json_text)
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(texts)
                packed = np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes()
                sizes = np.diff(bounds) + 1
                begins = np.cumsum(sizes) - sizes
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[doc] - (pieces[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                at = (4 * (begins[doc] + start)).tolist(), (4 * (begins[doc] + end)).tolist()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(texts)).take(pa.array(doc)), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(end - start, pa.int64()),
                    pa.array([packed[a:b] for a, b in zip(*at)], pa.binary()),
                ], names=["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType([docs.schema["doc_id"]]).simpleString()[len("struct<doc_id:"):-1]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {schema}, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, none longer than ``capacity``.

    ``pieces`` must be a stored table: it is counted first, and a piece's
    group follows from its place in the files.
    """
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequences, offsets = best_fit(table.column("length").to_pylist(), capacity)
        first = table.column("_group")[0].as_py() << 32
        return (table.drop_columns("_group")
                .append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first))
                .append_column("offset", pa.array(offsets, pa.int64())))

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("_group", dealt).groupBy("_group").applyInArrow(run, schema)
