"""Cuts batches of texts into white-space-led chunks and encodes each distinct chunk once.

A tokenizer's split pattern never lets a token reach from a non-space
character into the white space behind it, nor from a letter into a full stop
or comma, so a text may be cut there and its chunks encoded apart.  Natural text repeats its words, so a worker
that remembers chunks encodes a few percent of them and copies the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Characters of text handled at a time, whatever the size of the incoming batch.
SLICE_BYTES = 8 << 20
# Chunks a worker remembers before it starts afresh, about 100 MB.
REMEMBERED_CHUNKS = 400_000

_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?")] = True


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs that cover ``texts``, each of about ``limit`` bytes at most."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][: len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def word_blocks(text: bytes, overlap: int, size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """(repeated, words) for stretches of a text; the first ``repeated`` words are the last of the stretch before."""
    words, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        words = words[max(len(words) - overlap, 0):]
        repeated = len(words)
        words += text[at:end].split()
        yield repeated, words
        at = end


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions of ASCII white space behind other characters, and of marks behind ASCII letters.

    Behind the few multi-byte characters that may be white space no cut is
    made; a longer chunk encodes to the same ids.
    """
    space = _ASCII_SPACE[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, second, third = data[cuts - 1], data[cuts - 2], data[cuts - 3]
    unsure = (last >= 0x80) & (
        ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
        | ((third == 0xE1) & ((second == 0x9A) | (second == 0xA0)))
        | ((third == 0xE2) & ((second == 0x80) | (second == 0x81)))
        | ((third == 0xE3) & (second == 0x80))
    )
    marks = np.flatnonzero(_ASCII_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
    return np.concatenate((cuts[~unsure], marks))


def chunked(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct chunks, number of each chunk in text order, chunks before each text and in all)."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][: len(texts) + 1]
    bounds = ends - ends[0]
    if bounds[-1] == 0:
        return pa.array([], pa.large_string()), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[_cuts(data)] = True
    first[bounds] = True
    first[-1] = False
    starts = np.flatnonzero(first)
    offsets = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = chunks.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, bounds)


class ChunkEncoder:
    """Encodes texts through ``encode_chunks``, which gives each chunk's ids as packed uint32 bytes."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED_CHUNKS):
        self.encode_chunks, self.remembered, self.known = encode_chunks, remembered, {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, ids before each text and in all)."""
        distinct, codes, chunks_before = chunked(texts)
        names = distinct.to_pylist()
        if len(self.known) > self.remembered:
            self.known = {}
        fresh = [name for name in names if name not in self.known]
        self.known.update(zip(fresh, self.encode_chunks(fresh)))
        packed = [self.known[name] for name in names]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) >> 2
        flat = np.frombuffer(b"".join(packed), dtype="<u4")
        ids_before = np.concatenate(([0], np.cumsum(sizes[codes])))
        shift = (np.cumsum(sizes) - sizes)[codes] - ids_before[:-1]
        ids = flat[np.repeat(shift, sizes[codes]) + np.arange(ids_before[-1])]
        return ids, ids_before[chunks_before]
