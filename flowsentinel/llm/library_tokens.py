"""Token ids of whole texts, as the ``tokenizers`` library gives them.

The tokenizer's JSON is read where the job is defined and travels with the
tasks, so executors need no copy of the file.  Many chunks are encoded in
one call, with a special token between them.  A plain byte-level tokenizer
whose ids follow its merge order is run by ``tiktoken``, which gives the
same ids several times faster.  For a tokenizer that marks word ends, chunks
that are a single plain word skip the text rules, which cannot change them.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

import numpy as np

from flowsentinel.llm.text_chunks import ChunkEncoder

CHUNKS_PER_CALL = 500
# The split pattern of the library's byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Text rules under which a run of Latin letters is one lower-cased word.
WORD_RULES = {"NFC", "Replace", "Lowercase"}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """The content of sentence-piece model ``name`` in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_order_ranks(settings: dict) -> dict[bytes, int] | None:
    """Bytes of each token with its id, if the file is plain byte-level and ids follow merge order."""
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    plain = (
        settings["normalizer"] is None and settings["post_processor"] is None
        and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        and not model["end_of_word_suffix"] and not model["continuing_subword_prefix"]
        and not model["ignore_merges"]
        and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
    )
    ids = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    if not plain or ids != list(range(256, 256 + len(ids))):
        return None
    to_byte, special = byte_characters(), {t["content"] for t in settings["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}


def _one_text_encoder(json_text: str, settings: dict) -> Callable[[str], np.ndarray]:
    ranks = _merge_order_ranks(settings)
    if ranks:
        import tiktoken

        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                     special_tokens=special)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")


def _word_encoder(settings: dict) -> Callable[[list[str]], list[bytes]] | None:
    """Encodes lower-case words many at a time, if the tokenizer splits texts into such words."""
    suffix, parts = settings["model"]["end_of_word_suffix"], (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    rules = {step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])}
    if not suffix or rules != WORD_RULES or not parts or parts[0].get("pattern") != {"Regex": WORD_PATTERN}:
        return None
    from tokenizers import Tokenizer

    split = {**parts[0], "pattern": {"Regex": r"\S+"}}
    tokenizer = Tokenizer.from_str(json.dumps(
        settings | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, *parts[1:]]}}))
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in settings["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends, packed = (4 * np.flatnonzero(closes[ids]) + 4).tolist(), ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    return encode_words


def plain_word(chunk: str) -> str | None:
    """The lower-cased word that ``chunk`` is, white space aside, if all its letters are ASCII or Latin-1."""
    word = chunk.strip(" \t\n\r\v\f")
    return word.lower() if word.isalpha() and (word.isascii() or max(word) < "\u0100") else None


@functools.lru_cache(maxsize=2)
def library_encoder(json_text: str) -> ChunkEncoder:
    """One encoder per worker process and tokenizer; it keeps what it has learned between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    settings = json.loads(json_text)
    encode = _one_text_encoder(json_text, settings)
    between, between_id = next(
        ((t["content"], t["id"]) for t in settings["added_tokens"]
         if t["special"] and not (t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"])),
        (None, None))

    encode_words = _word_encoder(settings)

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        if not encode_words:
            return encode_texts(chunks)
        words = list(map(plain_word, chunks))
        distinct, known = list({word for word in words if word}), {}
        for at in range(0, len(distinct), CHUNKS_PER_CALL):
            some = distinct[at:at + CHUNKS_PER_CALL]
            known.update(zip(some, encode_words(some)))
        rest = iter(encode_texts([chunk for chunk, word in zip(chunks, words) if not word]))
        return [known[word] if word else next(rest) for word in words]

    def encode_texts(chunks: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(chunks), CHUNKS_PER_CALL):
            some = chunks[at:at + CHUNKS_PER_CALL]
            if between is None or any(between in chunk for chunk in some):
                out += [encode(chunk).astype("<u4").tobytes() for chunk in some]
                continue
            ids = encode(between.join(some)).astype("<u4")
            marks = (4 * np.flatnonzero(ids == between_id)).tolist()
            packed = ids.tobytes()
            out += [packed[a:b] for a, b in zip([0, *(m + 4 for m in marks)], [*marks, len(packed)])]
        return out

    return ChunkEncoder(encode_chunks)
