"""Language identification by cross-parsing against labelled text.

Per language, a suffix automaton of some labelled text recognises every
substring of it.  A new text is parsed from left to right into the longest
phrases that the automaton knows; text in the same language needs fewer of
them.  The count is normalised to bits per character, phrases times the
logarithm of the labelled text's size over the text's length, and the
language with the smallest value wins.

Automata are held as dense tables, and many stretches of text are parsed in
step with one another.  A stretch is ``STRETCH`` bytes, the last one of a text
shorter; whole texts count.  Null texts and texts without a letter are ``und``
with score 0, and so is everything if no row is labelled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.llm.text_chunks import text_slices

# Bounds of what is learned from: documents per language, and bytes of text in all.
SAMPLE_DOCUMENTS = 60
SAMPLE_BYTES = 16_384
# Places of a text, evenly spread, that its share of the sample is taken from.
PLACES = 3
STRETCH = 512
UNKNOWN = "und"


def _letters_only() -> np.ndarray:
    """ASCII other than lower-case letters becomes a blank; bytes of other scripts stay."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    return table


_PLAIN = _letters_only()


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(lower-cased bytes of all texts without repeated blanks, bytes before each text and in all)."""
    lower = pc.utf8_lower(texts)
    ends = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:][: len(lower) + 1]
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = _PLAIN[np.frombuffer(lower.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[ends - ends[0]]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of each state; state 0 is the start, and every substring of ``data`` has a path."""
    moves, link, size, last = [{}], [-1], [0], 0
    for byte in data:
        new, at = len(moves), last
        moves.append({})
        size.append(size[last] + 1)
        link.append(0)
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            there = moves[at][byte]
            if size[there] == size[at] + 1:
                link[new] = there
            else:
                copy = len(moves)
                moves.append(dict(moves[there]))
                size.append(size[at] + 1)
                link.append(link[there])
                link[there] = link[new] = copy
                while at >= 0 and moves[at].get(byte) == there:
                    moves[at][byte] = copy
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Parses texts against one automaton per language."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [language for language, _ in samples]
        seen = sorted(set(b"".join(data for _, data in samples)))
        self.width = len(seen) + 1  # the last column stands for bytes never seen
        self.column = np.full(256, len(seen), np.int32)
        self.column[seen] = np.arange(len(seen))
        self.tables, self.bits = [], []
        for _, data in samples:
            moves = suffix_automaton(data)
            # Twice the next state, plus one where the phrase ends and the byte begins a new one.
            start = np.ones(self.width, np.int32)
            for byte, state in moves[0].items():
                start[self.column[byte]] = 2 * state + 1
            table = np.tile(start, (len(moves), 1))
            rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            table[rows, self.column[[b for m in moves for b in m]]] = 2 * np.array([s for m in moves for s in m.values()])
            self.tables.append(table.ravel())
            self.bits.append(np.log2(len(data) + 1))

    def bits_per_byte(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A row per text and a column per language."""
        sizes = np.diff(bounds)
        parts = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), parts)
        begins = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        lengths = np.minimum(bounds[text + 1] - begins, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        text, begins, lengths = text[order], begins[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(STRETCH), side="left")
        codes = self.column[data]
        out = np.zeros((len(sizes), len(self.tables)))
        for column, (table, bits) in enumerate(zip(self.tables, self.bits)):
            state, phrases = np.zeros(len(text), np.int32), np.ones(len(text), np.int64)
            for step, count in enumerate(running):
                if not count:
                    break
                move = table[state[:count] * self.width + codes[begins[:count] + step]]
                phrases[:count] += move & 1
                state[:count] = move >> 1
            out[:, column] = np.bincount(text, phrases, len(sizes)) * bits
        return out / np.maximum(sizes, 1)[:, None]


@functools.lru_cache(maxsize=2)
def cross_parser(samples: tuple[tuple[str, bytes], ...]) -> CrossParser:
    """One parser per worker process and set of samples."""
    return CrossParser(samples)


def learn_samples(docs: DataFrame, labelled: Column) -> tuple[tuple[str, bytes], ...]:
    """Per language, normalised text of some rows of ``docs`` (doc_id, text, lang) where ``labelled`` holds.

    Takes the ``SAMPLE_DOCUMENTS`` rows of each language whose ids hash
    lowest and that have text, one per id, and ``SAMPLE_BYTES`` of their text
    in all: equal shares, from places spread over each whole text.  Only the
    chosen ids, at most ``SAMPLE_DOCUMENTS`` a language, go to the texts.
    """
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(labelled & F.col("lang").isNotNull() & (F.length("text") > 0))
              .select("doc_id", "lang").distinct().withColumn("place", F.row_number().over(lowest))
              .where(F.col("place") <= SAMPLE_DOCUMENTS).drop("place"))
    most, part = 4 * SAMPLE_BYTES // SAMPLE_DOCUMENTS // PLACES, F.length("text") / PLACES
    width = F.least(F.ceil(part), F.lit(most)).cast("int")
    pieces = F.array(*[F.substring("text", F.greatest(F.floor(part * i + (part - width) / 2), F.lit(0)).cast("int") + 1, width)
                       for i in range(PLACES)])
    rows = (docs.where(F.length("text") > 0).join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
            .groupBy("doc_id", "lang").agg(F.min(pieces).alias("pieces")).collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"])):
        found.setdefault(row["lang"], []).extend(row["pieces"])
    samples = []
    for language, texts in found.items():
        data, bounds = normalise(pa.array([f"{text} " for text in texts], pa.large_string()))
        sizes, left, takes = np.diff(bounds), SAMPLE_BYTES, {}
        for done, at in enumerate(np.argsort(sizes, kind="stable")):  # what short pieces leave over goes to longer ones
            takes[at] = min(int(sizes[at]), left // (len(sizes) - done))
            left -= takes[at]
        sample = b"".join(data[bounds[i]:bounds[i] + takes[i]].tobytes() for i in range(len(sizes)))
        if sample:
            samples.append((language, sample))
    return tuple(samples)


def identify(docs: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """``docs`` without ``text``, plus ``lang_pred`` and ``score``.

    ``score`` is how much dearer the runner-up was, as a share of its cost;
    1 if only one language is known.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(len(kept))):
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if samples:
                    parser = cross_parser(samples)
                    cost = parser.bits_per_byte(*normalise(texts))
                    ranked = np.sort(cost, axis=1)
                    readable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                    names = [parser.languages[i] if ok else UNKNOWN for i, ok in zip(cost.argmin(axis=1), readable)]
                    ahead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(samples) > 1 else 1.0
                    scores = np.where(readable, ahead, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(texts)) for i in range(len(kept))]
                    + [pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=[*kept, "lang_pred", "score"])

    return docs.select(*kept, "text").mapInArrow(run, schema)
