"""The corpus operators on small tables, odd rows included, against plain statements of their rules.

All texts are made up for the tests.
"""

import os
import random
import textwrap

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsentinel.llm import (
    graph_index, language_id, licenses, line_dedup, packing, quality_model, quality_rules, rank_bpe, simhash, token_files,
)
from flowsentinel.llm.library_tokens import tokenizer_json
from flowsentinel.session import materialize, scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = "river stone cloud amber field north quiet lamp ship iron paper glass moss wind salt echo".split()
random.seed(7)


def prose(words: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(words)) + "."


LONG = "\n".join(prose(40) for _ in range(60))
TEXTS = ["", None, "   ", "one", "ÉTÉ déjà vu: don't <|endoftext|> stop", "x" * 3000, LONG, LONG, LONG + " tail",
         *(prose(60) for _ in range(12))]
ROWS = [(i, t, "en", "a", "extra") for i, t in enumerate(TEXTS)] + [(3, "one", "en", "a", "extra"), (None, "one", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(spark.createDataFrame(ROWS, SCHEMA), "test-docs")


@pytest.fixture(scope="module")
def none(spark):
    return materialize(spark.createDataFrame([], SCHEMA), "test-none")


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bpe_equals_the_library(docs, none, name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = []
    for doc_id, text, *_ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    found = rank_bpe.tokenize(docs, tokenizer_json(name)).select("doc_id", "ids", "decoded").collect()
    assert sorted(((r[0], bytes(r[1]), r[2]) for r in found), key=key) == sorted(want, key=key)
    assert rank_bpe.tokenize(none, tokenizer_json(name)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bpe_splits_words_as_the_library_at_every_character(name):
    library, ours = Tokenizer.from_str(tokenizer_json(name)), rank_bpe.RankTokenizer(tokenizer_json(name))
    characters = [chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}" for c in characters[at:at + 40]) for at in range(0, len(characters), 40)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ours.encode_chunk(text), "<u4").tolist() == want.ids


def test_token_files_round_trip_and_random_access(spark, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path, start, want = scratch_path(spark, "test-ids"), 0, []
    token_files.write_token_ids(docs, tokenizer_json("word_bpe_49k.json"), path, 1)
    for doc_id, text in sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = [(r[0], r[1], r[2], bytes(r[3])) for r in token_files.read_token_ids(spark, path).collect()]
    assert sorted(found, key=key) == sorted(want, key=key)
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000).astype(np.uint32) >> np.arange(5000, dtype=np.uint32) % 20
    places = np.random.default_rng(2).integers(0, 5000, 900)
    assert (token_files.ids_at(token_files.to_levels(ids), places) == ids[places]).all()


def test_packing_places_every_token_once(docs, none):
    pieces = packing.cut_documents(docs, tokenizer_json("byte_bpe_50k.json"), 64, 2)
    rows = packing.pack_pieces(materialize(pieces, "test-pieces"), 64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        assert r["length"] == len(r["ids"]) // 4 and (r["length"] == 64 or r["piece"] == 0)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1 + sum(r["length"] for r in rows) / 64 * 1.05
    assert packing.pack_pieces(materialize(packing.cut_documents(none, tokenizer_json("byte_bpe_50k.json"), 64, 2), "test-none"), 64).count() == 0


def test_best_fit_equals_a_plain_search():
    lengths = sorted((random.randint(1, 50) for _ in range(400)), reverse=True)
    rooms: list[int] = []
    for length in lengths:
        fits = [r for r in rooms if r >= length]
        rooms.append(50) if not fits else None
        rooms[rooms.index(min(fits) if fits else 50)] -= length
    assert max(packing.best_fit(lengths, 50)[0]) + 1 == len(rooms)


def test_simhash_components(docs, none):
    def plain(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs, 3, 3).collect()
    assert sorted(((r[0], r[1] % (1 << 64)) for r in found), key=key) == sorted(((r[0], plain(r[1])) for r in ROWS), key=key)
    prints = [plain(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    want = {r[0]: min(ROWS[j][0] for j in range(len(ROWS)) if group[j] == g and ROWS[j][0] is not None) for r, g in zip(ROWS, group)}
    assert all(r["component_id"] == want[r["doc_id"]] for r in found)
    assert simhash.keep_first_of_each(docs, 3, 3).count() == len(set(group))
    assert simhash.near_duplicates(none, 3, 3).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 5])
def test_no_near_fingerprint_is_missed(spark, bits):
    base = [random.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in random.sample(range(64), random.randint(0, 6))) for b in base for _ in range(4)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in base + near})
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= bits}
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits)
    assert {tuple(r) for r in pairs.collect()} == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = _next_row(row, i, x, b)
    return row[-1]


def _next_row(row, i, x, b):
    out = [i]
    for j, y in enumerate(b, 1):
        out.append(min(row[j] + 1, out[-1] + 1, row[j - 1] + (x != y)))
    return out


@pytest.mark.parametrize("most", [1, 2, 3])
def test_banded_edit_distance(spark, most):
    pairs = []
    while len(pairs) < 300:
        a = "".join(random.choice("abc") for _ in range(random.randint(10, 24)))
        b = list(a)
        for _ in range(random.randint(0, most + 2)):
            b[random.randrange(len(b))] = random.choice(["", "a", "b", "ab"])
        if abs(len("".join(b)) - len(a)) <= most:
            pairs.append((a, "".join(b)))
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", line_dedup.within_edits(F.col("a"), F.col("b"), most).alias("near"),
        line_dedup.may_be_within(F.col("a"), F.col("b"), most).alias("maybe")).collect()
    for r in found:
        assert r["near"] == (edits(r["a"], r["b"]) <= most)
        assert r["maybe"] or not r["near"]


def test_line_dedup(spark, none):
    line = "a fairly long line about nothing much"
    rows = [(1, f"{line}\nshort\n\nown one"), (2, f"{line}!\nshort\nown two\n"), (3, None), (4, ""), (5, line), (5, line)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=key) == sorted(
        [(1, f"{line}\nshort\n\nown one"), (2, "own two\n"), (3, None), (4, ""), (5, ""), (5, "")], key=key)
    assert line_dedup.removed_lines(none).count() == 0


def test_near_lines_equal_a_plain_search(spark):
    def allowed(size):
        return max((edits for least, edits, _ in line_dedup.CLASSES if size >= least), default=0)

    lines, want = [], []
    for size in (20, 30, 63, 66, 100, 129, 200, 257, 400, 513, 1026):
        # Unrelated lines are never near, so each family is searched on its own.
        line = "".join(random.choice("abcdefgh ") for _ in range(size - 1)) + "."
        family, stay = [line, "  " + line], []
        for _ in range(12 if size < 300 else 3):  # also copies of copies, so that chains arise
            letters = list(random.choice(family))
            for _ in range(random.randint(1, allowed(size) + 2)):
                letters[random.randrange(len(letters))] = random.choice(["", "x", "yz"])
            family.append("".join(letters))
        for number, line in enumerate(family, len(lines)):
            if line in stay or any(edits(line, o) <= allowed(min(len(line), len(o))) for o in stay):
                want.append(number)
            else:
                stay.append(line)
        lines += family
    found = line_dedup.removed_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in found.where("n_removed > 0").collect()) == want


def test_quality_rules(docs, none):
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    assert found[0]["base_failed"] and found[1]["n_words"] == 0 and not found[1]["kept"]
    assert found[9]["kept"] and found[9]["n_words"] == 60 and found[9]["clean_text"] == TEXTS[9]
    menu = "Home | News | Sport | Shop | Help | Jobs | About | Press | Legal | Blog | Map"
    assert quality_rules.bad_line(menu) and not quality_rules.bad_line(prose(12))
    assert not quality_rules.judge("\n".join([menu, menu.lower(), prose(12)]))[6]
    words = [random.choice("ab").encode() for _ in range(60)]
    windows = [tuple(words[i:i + 5]) for i in range(56)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality_rules.repeated_words(words) == len(covered)
    assert quality_rules.apply_rules(none).count() == 0


def test_boilerplate_is_told_from_sentences():
    clean = ["The new design in this old house was praised by all.", "You will find the catalog in the hall by the door.",
             "The dialog in the second act is the best part.", "She baked a cookie for each child in the class.",
             "He had to log in twice before the old machine let him work.", "The club prints a newsletter for its members every spring."]
    furniture = ["This site uses cookies to give you the best experience.", "Please read our cookie policy before you go on.",
                 "Subscribe to our newsletter to get the latest offers.", "Sign in to read more.",
                 "Copyright © 2020 Somebody and partners. All rights reserved."]
    assert [line for line in clean if quality_rules.bad_line(line)] == []
    assert [line for line in furniture if not quality_rules.bad_line(line)] == []
    assert quality_rules.judge("\n".join(clean))[6:] == (True, "\n".join(clean))


def test_language_id_on_held_out_text(spark, docs):
    alphabets = {"aa": "tion and the ing of re".split(), "bb": "keit und der ung ein sch".split()}
    rows = [(i, " ".join("".join(random.choices(alphabets[c], k=2)) for _ in range(30)), c)
            for i, c in enumerate(["aa", "bb"] * 40)] + [(90, None, "aa"), (91, "12 ?", "bb")]
    table = materialize(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "test-languages")
    samples = language_id.learn_samples(table, F.col("doc_id") < 40)
    found = {r["doc_id"]: r for r in language_id.identify(table, samples).collect()}
    assert all(found[i]["lang_pred"] == c for i, _, c in rows[40:80])
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und" and found[91]["score"] == 0
    assert {r["lang_pred"] for r in language_id.identify(docs, ()).collect()} == {"und"}


def test_language_sample_takes_all_documents_past_their_openings(spark):
    names = ["".join(random.choices("abcdefghij", k=8)) for _ in range(language_id.SAMPLE_DOCUMENTS)]
    rows = [(i, "the same header " * 100 + f"{name} " * 900, "aa") for i, name in enumerate(names)]
    table = spark.createDataFrame(rows + rows[:5] * 3, "doc_id long, text string, lang string")
    (_, sample), = language_id.learn_samples(table, F.lit(True))
    assert language_id.SAMPLE_BYTES * 0.9 < len(sample) <= language_id.SAMPLE_BYTES
    assert all(name.encode() in sample for name in names) and sample.count(b"header") < 400


def test_automaton_knows_exactly_the_substrings():
    data = bytes(random.choice(b"abc") for _ in range(60))
    moves = language_id.suffix_automaton(data)
    for _ in range(500):
        word, state = bytes(random.choice(b"abc") for _ in range(random.randint(1, 7))), 0
        for byte in word:
            state = moves[state].get(byte) if state is not None else None
        assert (state is not None) == (word in data)


def test_quality_model_on_held_out_labels(spark):
    rows = [(i, prose(50) if i % 3 else " ### ".join(prose(50).split()), "en", f"s{i % 5}") for i in range(300)]
    rows += [(300, None, None, None), (301, "", "en", None)]
    table = materialize(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "test-quality")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality_model.score(table, quality_model.learn(table, labels)).collect()}
    assert len(found) == 302 and all((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))


def test_quality_model_learns_from_one_row_per_id(spark, monkeypatch):
    rows = [(i % 40, prose(20), "en", "a") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    monkeypatch.setattr(quality_model, "co_train", lambda views, labels: (len(views[0]), len(labels)))
    assert quality_model.learn(table, labels) == (40, 40)


def test_license_scan(spark, none):
    mit = "Copyright (c) 2020 Somebody\n\n" + licenses.MIT.upper().replace(", ", " ,  ")
    rows = [(1, mit), (2, "Prose.\nReleased under the  MIT licence\nMore."), (3, None), (4, "MIT"), (2, "Prose.")]
    found = [(r[0], r[1], tuple(r[2])) for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=key) == sorted(
        [(1, "MIT", ()), (2, None, ("MIT",)), (3, None, ()), (4, None, ()), (2, None, ())], key=key)
    assert licenses.scan(none).count() == 0


def test_license_texts_match_in_any_wrapping(spark):
    head = "{} License\n\nCopyright (c) 2020, 2021 Somebody Made Up and others\n\n"
    texts = [(name, head.format(name.replace("-", " ", 1)) + text if name in licenses.TITLES else text)
             for name, text in licenses.full_texts() if not any(text.startswith(t) for t in licenses.TITLES.get(name, []))]
    assert {name for name, _ in texts} >= {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0",
                                           "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"}
    rows = []
    for name, text in texts:
        rows.append((name, text))
        for width in (50, 72, 79, 100, 10 ** 6):
            wrap = textwrap.TextWrapper(width, break_long_words=False, break_on_hyphens=False)
            paragraphs = [wrap.fill(" ".join(p.split())) for p in text.split("\n\n")]
            rows += [(name, "\n\n".join(paragraphs)), (name, wrap.fill(" ".join(text.split())))]
    rows = [(f"{i} {name}", text) for i, (name, text) in enumerate(rows)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows)
    assert [r["doc_id"] for r in found if r["text_licence"] != r["doc_id"].split()[1]] == []


def test_license_scan_keeps_words_about_copyright(spark):
    rows = [(1, licenses.MIT.replace("COPYRIGHT HOLDERS BE", "NOBODY BE")), (2, "Licensed under the MIT License.\nCopyright law applies."),
            (3, "Licensed under the MIT License.\n© 2020 Somebody")]
    found = {r[0]: r[1] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: None, 2: None, 3: "MIT"}


def test_nearest_vectors(spark):
    points = np.random.default_rng(3).normal(size=(600, 8))
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = materialize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "test-vectors")
    found: dict[int, list] = {}
    for r in graph_index.search(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 600, 50):
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), away)) if i != query][:5]
        hits += len(set(want) & {i for i, _ in found[query]})
        assert all(abs(away[i] - d) < 1e-9 for i, d in found[query])
    assert set(found) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert [i for i, _ in found[50]] == [51, 52, 53, 54, 55]
    assert graph_index.search(table.limit(0), table.limit(0), 5).count() == 0
