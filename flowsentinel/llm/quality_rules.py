"""Line-first quality rules: drop bad lines, then documents that lose too much.

Each line is judged on its own: is it a fragment without closing
punctuation, a navigation bar, boilerplate, or mostly symbols?  Failing
lines are removed.  A document goes if at least half of its characters were
in such lines, or if it fails the base rules on length and repetition.

Null and empty texts have no words, so they fail the base rules.  Repeated
rows are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flowsentinel.llm.text_chunks import text_slices

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# A line without closing punctuation is a fragment if it is shorter than this.
FRAGMENT_WORDS = 8
# Share of a document's characters in removed lines from which on it goes.
MAX_LOST = 0.5

# Marks that close a sentence, then any quotes or brackets behind them.
_CLOSED = re.compile(r"""[.!?:;…。！？؟।][\s"'”’»)\]]*$""")
_BETWEEN_LINKS = re.compile(r"\s(?:\||>|»|·|•|/)\s")
# Wording that only page furniture has; a short line with it is boilerplate.
_FURNITURE = re.compile(
    r"\b(?:all rights reserved|(?:use|uses|using|accept|accept all|allow|enable) cookies|lorem ipsum|back to top"
    r"|cookie (?:policy|settings|preferences|notice|consent)|(?:enable|requires) javascript)\b|©\s*[0-9]{4}", re.IGNORECASE)
# Phrases that sentences have too; a short line needs a second sign beside one of them.
_SIGN = re.compile(
    r"\b(?:privacy policy|terms of (?:use|service)|javascript|click here|sign in|log in|subscribe|newsletter|share this"
    r"|powered by)\b|©", re.IGNORECASE)
BOILERPLATE_WORDS = 20

MEASURES = [("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
            ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()), ("base_failed", T.BooleanType()),
            ("kept", T.BooleanType()), ("clean_text", T.StringType())]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five which occurs at least twice, first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    often, covered, upto = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if often[window] > 1:
            covered += at + WINDOW - max(at, upto)
            upto = at + WINDOW
    return covered


def bad_line(line: str) -> bool:
    """Whether a line that has a word fails a rule."""
    words = len(line.split())
    if words < FRAGMENT_WORDS and not _CLOSED.search(line):
        return True
    if 2 * sum(map(line.count, "#*$%&|<>")) > words:
        return True
    if 3 * len(_BETWEEN_LINKS.findall(line)) > words:
        return True
    return words < BOILERPLATE_WORDS and _boilerplate(line, words)


def _boilerplate(line: str, words: int) -> bool:
    """Whether a short line has furniture wording, two signs, or begins with one and is no full sentence."""
    if _FURNITURE.search(line):
        return True
    signs = {sign.lower() for sign in _SIGN.findall(line)}
    if len(signs) != 1:
        return bool(signs)
    return bool(_SIGN.match(line.lstrip())) and (words < FRAGMENT_WORDS or not _CLOSED.search(line))


def judge(text: str) -> tuple:
    """One document's measures, verdict and remaining text, in the order of ``MEASURES``."""
    data = text.encode()
    words = data.split()  # of bytes: cuts at the six ASCII white-space characters
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    whole = text.split("\n")
    good = [line for line in whole if not line.strip() or not bad_line(line)]
    size = sum(map(len, whole))
    kept = not base_failed and size - sum(map(len, good)) < MAX_LOST * size
    return (len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, base_failed, kept, "\n".join(good))


def apply_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the columns of ``MEASURES``; columns of the same names are replaced."""
    names = [name for name, _ in MEASURES]
    kept = [c for c in docs.columns if c not in names and c != text] + [text]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(n, kind) for n, kind in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(len(kept) - 1)):
                found = zip(*map(judge, texts.to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(texts)) for i in range(len(kept))]
                    + [pa.array(list(column), kind) for column, kind in zip(found, (
                        *[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.string()))],
                    names=[*kept, *names])

    return docs.select(*kept).mapInArrow(run, schema)
