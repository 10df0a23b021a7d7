"""Removal of repeated passages against a plain version. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from flowsentinel.llm import queries, substring_dedup
from tests.llm.tables import WORDS, key, mixed_documents, save_tables


def plain_removal(rows, window):
    """Every row's (doc_id, n_words, n_removed, kept text), from a table of all windows."""
    split = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for at in range(len(words) - window + 1 if doc_id is not None else 0):
            run = tuple(words[at:at + window])
            first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        for at in range(len(words) - window + 1 if doc_id is not None else 0):
            if first[tuple(words[at:at + window])] < doc_id:
                gone.update(range(at, at + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=key)


@pytest.mark.parametrize("window,words", [(50, 16), (7, 16), (4, 2), (1, 16)])
def test_removal_equals_a_plain_version(spark, window, words):
    rng = random.Random(window)
    rows = mixed_documents(150, window)
    rows += [(1000 + n, " ".join(rng.choice(WORDS[:words]) for _ in range(rng.randint(1, 80)))) for n in range(60)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, start int")
    found = substring_dedup.without_repeated_passages(docs, window)
    assert sorted(map(tuple, found.collect()), key=key) == plain_removal(rows, window)
    assert substring_dedup.without_repeated_passages(docs.limit(0), window).count() == 0


def test_blocks_of_a_long_text_are_one_text():
    text, hashes = " ".join(f"w{n % 977}" for n in range(5000)).encode(), substring_dedup._WordHashes()
    for block, blocks in ((1 << 20, 1), (3000, 5)):
        found = list(substring_dedup.text_stretches(text, 50, hashes, block))
        assert len(found) >= blocks
        edges = [start + n for starts, sizes, *_ in found for start, size in zip(starts, sizes) for n in range(size)]
        assert edges == list(range(4951))


def test_query_over_the_whole_table(spark):
    rows = mixed_documents(200)
    folder = save_tables(spark, documents=(rows, "doc_id long, text string"))
    want = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in plain_removal(rows, 50)]
    assert sorted(map(tuple, queries.passages_removed(spark, folder).collect()), key=key) == sorted(want, key=key)
