"""Small corpora that the tests of the corpus operators build, odd rows included. All texts are made up."""

from __future__ import annotations

import random

from flowsentinel.session import scratch_path

WORDS = "river stone cloud amber field north quiet lamp ship iron paper glass moss wind salt echo été straße".split()
ODD_TEXTS = [None, "", " ", "one", "\n\t\r\n", "ÉTÉ déjà vu: don't <|endoftext|> stop", "x" * 3000, "日本語のテキスト 😀😀 ok",
             "a▁b", "tail  spaces  ", "ctrl\x00\x1c x", "１２ ½ İstanbul", "word " * 30]


def key(row):
    """A sort key for rows that hold nulls."""
    return tuple((value is None, str(value)) for value in row)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", ".\n", "  "]) for _ in range(words))


def mixed_documents(count: int, seed: int = 5) -> list[tuple[int | None, str | None]]:
    """(doc_id, text) rows: prose, copies, shared passages, odd texts, a repeated row, a repeated id and a null one."""
    rng = random.Random(seed)
    passages = [prose(rng, 60) for _ in range(3)]
    texts = list(ODD_TEXTS)
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.2 and len(texts) > len(ODD_TEXTS):
            texts.append(rng.choice(texts[len(ODD_TEXTS):]))
        elif kind < 0.4:
            texts.append(f"{prose(rng, rng.randint(0, 40))} {rng.choice(passages)} {prose(rng, rng.randint(0, 40))}")
        else:
            texts.append(prose(rng, rng.randint(1, 120)))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, rows[-1], (rows[0][0], "another text under the same id " * 12), (None, passages[0])]


def save_tables(spark, **tables) -> str:
    """Write tables, each given as (rows, schema), to a fresh folder and return it."""
    folder = scratch_path(spark, "test-tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
