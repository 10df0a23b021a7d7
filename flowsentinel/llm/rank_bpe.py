"""BPE encoding and decoding with a contiguous array of adjacent ranks.

A word is held as its parts and, beside them, the merge rank of each
neighbouring pair.  The lowest rank is sought by a plain scan, the boundary
inside that pair is deleted and the ranks on both sides are refreshed.  For
short words, which nearly all are, this beats any queue; a long unbroken
run of letters would make the scans quadratic, so there a heap holds the
ranks instead.  Ids and decoded text equal those of the ``tokenizers``
library for the same file.

``tokenize`` gives ids and decoded text as columns of a DataFrame.  A null
text counts as empty: no ids, empty text.  All other columns are kept;
repeated rows give repeated results.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from flowsentinel.llm.library_tokens import BYTE_LEVEL_PATTERN, byte_characters
from flowsentinel.llm.text_chunks import ChunkEncoder, text_slices

# Words of more parts than this keep their ranks in a heap.
LONG_WORD = 200
REMEMBERED_WORDS = 200_000
NO_RANK = 1 << 60
# Every version of Unicode agrees on the characters before this one, the Latin letters.
FIRST_UNSURE = "\u0250"


class RankTokenizer:
    """Encodes and decodes by a tokenizer file's vocabulary, merges and text rules."""

    def __init__(self, json_text: str):
        settings = json.loads(json_text)
        model = settings["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.size = max([*vocab.values(), *(t["id"] for t in settings["added_tokens"])]) + 1
        character = {byte: shown for shown, byte in byte_characters().items()}
        self.inner = [vocab.get(character[b]) for b in range(256)]
        self.final = [vocab.get(character[b] + self.suffix) for b in range(256)]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank.setdefault(vocab[left] * self.size + vocab[right], len(self.merged))
            self.merged.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._read_text_rules(settings)
        self.library = Tokenizer.from_str(json_text)
        self.to_byte = byte_characters()
        names = dict.fromkeys(range(self.size), "")
        names |= {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.names = pa.array([names[i] for i in range(self.size)], pa.string())
        self.words: dict[str, bytes] = {}

    def _read_text_rules(self, settings: dict) -> None:
        steps = settings["normalizer"] or {"type": "Sequence", "normalizers": []}
        steps = steps["normalizers"] if steps["type"] == "Sequence" else [steps]
        self.normal = []
        for step in steps:
            if step["type"] == "NFC":
                self.normal.append(lambda text: unicodedata.normalize("NFC", text))
            elif step["type"] == "Lowercase":
                # Letter by letter: a sigma that ends a word gets no form of its own.
                self.normal.append(lambda text: text.replace("Σ", "σ").lower())
            elif step["type"] == "Replace" and "Regex" in step["pattern"]:
                self.normal.append(functools.partial(regex.compile(step["pattern"]["Regex"]).sub, step["content"]))
            else:
                raise ValueError(f"unsupported normalizer {step['type']}")
        split = settings["pre_tokenizer"]
        parts = split["pretokenizers"] if split["type"] == "Sequence" else [split]
        patterns = [p["pattern"]["Regex"] for p in parts if p["type"] == "Split"]
        patterns += [BYTE_LEVEL_PATTERN for p in parts if p["type"] == "ByteLevel" and p["use_regex"]]
        if len(patterns) != 1 or parts[-1]["type"] != "ByteLevel" or parts[-1]["add_prefix_space"]:
            raise ValueError("unsupported pre-tokenizer")
        self.split = regex.compile(patterns[0]).findall
        self.byte_level_output = bool(settings["decoder"])
        if self.byte_level_output and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder {settings['decoder']['type']}")

    def _words(self, text: str) -> list[str]:
        """The words of a text under the file's rules.

        What counts as a letter depends on the version of Unicode, so beyond Latin
        letters the library itself applies the rules.
        """
        if text.isascii() or max(text) < FIRST_UNSURE:
            for step in self.normal:
                text = step(text)
            return self.split(text)
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [bytes(map(self.to_byte.__getitem__, shown)).decode()
                for shown, _ in self.library.pre_tokenizer.pre_tokenize_str(text) if shown]

    def _parts(self, word: str) -> list[int]:
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        return [p for p in parts if p is not None]

    def merge_word(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        parts, rank, merged, size = self._parts(word), self.rank, self.merged, self.size
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        ranks = [rank.get(a * size + b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_RANK:
            at = ranks.index(least)
            parts[at] = merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank.get(parts[at - 1] * size + parts[at], NO_RANK)
            if at < len(ranks):
                ranks[at] = rank.get(parts[at] * size + parts[at + 1], NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap of (rank, place) and linked neighbours."""
        count, rank, size = len(parts), self.rank, self.size
        before, behind = list(range(-1, count - 1)), list(range(1, count + 1))
        heap = [(r, i) for i in range(count - 1)
                if (r := rank.get(parts[i] * size + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            least, at = heapq.heappop(heap)
            other = behind[at]
            if parts[at] is None or other >= count or rank.get(parts[at] * size + parts[other]) != least:
                continue  # one of the two was merged meanwhile
            parts[at], parts[other] = self.merged[least], None
            behind[at] = after = behind[other]
            if after < count:
                before[after] = at
                if (r := rank.get(parts[at] * size + parts[after])) is not None:
                    heapq.heappush(heap, (r, at))
            if before[at] >= 0 and (r := rank.get(parts[before[at]] * size + parts[at])) is not None:
                heapq.heappush(heap, (r, before[at]))
        return [p for p in parts if p is not None]

    def encode_chunk(self, text: str) -> bytes:
        """Ids of a text, or of a part cut at white space, as packed uint32."""
        out = []
        for piece in self.specials.split(text) if self.specials and "<" in text else (text,):
            if piece in self.special:
                out.append(self.special[piece].to_bytes(4, "little"))
                continue
            for word in self._words(piece):
                ids = self.words.get(word)
                if ids is None:
                    ids = np.array(self.merge_word(word), dtype="<u4").tobytes()
                    if len(self.words) >= REMEMBERED_WORDS:
                        self.words.clear()
                    self.words[word] = ids
                out.append(ids)
        return b"".join(out)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return list(map(self.encode_chunk, chunks))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Text of each run of ``ids`` between neighbouring ``bounds``."""
        names = self.names.take(pa.array(ids, pa.int64()))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names)
        joined = pc.binary_join(lists, "" if self.byte_level_output else " ")
        if not self.byte_level_output:
            return joined
        to_byte = byte_characters()
        return pa.array([
            b"".join(bytes([to_byte[c]]) if c in to_byte else c.encode() for c in text).decode(errors="replace")
            for text in joined.to_pylist()], pa.string())


@functools.lru_cache(maxsize=2)
def rank_tokenizer(json_text: str) -> tuple[RankTokenizer, ChunkEncoder]:
    """One tokenizer per worker process and file; it keeps what it has learned between tasks."""
    tokenizer = RankTokenizer(json_text)
    return tokenizer, ChunkEncoder(tokenizer.encode_chunks)


def tokenize(docs: DataFrame, json_text: str, text: str = "text",
             ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` without ``text``, plus ``ids`` (packed little-endian uint32) and ``decoded``.

    Columns of ``docs`` already named ``ids`` or ``decoded`` are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]
    schema = T.StructType([docs.schema[c] for c in kept]
                          + [T.StructField(ids, T.BinaryType()), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, encoder = rank_tokenizer(json_text)
        for batch in batches:
            for row, texts in text_slices(batch.column(len(kept))):
                flat, bounds = encoder.encode(texts)
                packed, at = flat.astype("<u4").tobytes(), (4 * bounds).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(texts)) for i in range(len(kept))]
                    + [pa.array([packed[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                       tokenizer.decode(flat, bounds)],
                    names=[*kept, ids, decoded])

    return docs.select(*kept, text).mapInArrow(run, schema)
