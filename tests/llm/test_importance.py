"""The target-likeness draw against a plain statement of its rules. All texts are made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from flowsentinel.llm import importance, queries
from flowsentinel.llm.text_chunks import word_blocks
from tests.llm.tables import key, mixed_documents, save_tables


def plain_draw(docs, target, percent, min_words, seed):
    """Every row's (doc_id, n_features, weight, score, rank)."""
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s = Counter(bucket for row in found for bucket in row[2])
    t = Counter(bucket for text in target for bucket in features(text)[1])
    s_all, t_all = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in s}
    rows, open_ = [], []
    for place, (doc_id, words, buckets) in enumerate(found):
        weight, score = sum(gain[b] for b in buckets), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if words >= min_words:
                open_.append((-score, doc_id, place))
        rows.append([doc_id, len(buckets), weight, score, None])
    all_long = sum(words >= min_words for _, words, _ in found)
    for rank, (_, _, place) in enumerate(sorted(open_)[:percent * all_long // 100], 1):
        rows[place][4] = rank
    return sorted(map(tuple, rows), key=key)


def test_draw_equals_the_plain_rules(spark):
    rows = mixed_documents(400)
    target = [text for _, text in rows[::9]]
    docs = spark.createDataFrame([(*row, "kept out") for row in rows], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.draw(docs, wanted, 30, 20, 7).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, found.collect()), key=key) == plain_draw(rows, target, 30, 20, 7)
    assert importance.draw(docs.limit(0), wanted, 30, 20, 7).count() == 0


def test_buckets_do_not_depend_on_the_head():
    text = "One two, one TWO three\tété 4 one two".encode()
    head = ({b"one": crc32(b"one")}, {(b"one", b"two"): crc32(b"one two")})
    plain, known = (list(importance.feature_buckets(text, h)) for h in (({}, {}), head))
    assert [(n, b.tolist()) for n, b in plain] == [(n, b.tolist()) for n, b in known]


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_word_blocks_cover_a_text_once(size):
    words = [b"w%d" % n for n in range(50)]
    blocks = list(word_blocks(b"  ".join(words), 2, size))
    assert [word for repeated, block in blocks for word in block[repeated:]] == words


def test_query_over_whole_tables(spark):
    rows = mixed_documents(150)
    folder = save_tables(spark, documents=(rows, "doc_id long, text string"),
                         benchmark=([(1, rows[20][1]), (2, None)], "item_id long, text string"))
    found = queries.resampled_documents(spark, folder)
    assert sorted(map(tuple, found.collect()), key=key) == plain_draw(rows, [rows[20][1], None], 5, 20, 42)
