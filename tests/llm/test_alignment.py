"""Token alignment against a plain version that encodes whole texts. All texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowsentinel.llm import alignment, queries
from flowsentinel.llm.library_tokens import byte_characters, tokenizer_json, tokenizer_model
from flowsentinel.session import materialize
from tests.llm.tables import key, mixed_documents, save_tables


def plain_alignment(rows):
    """Every row's counts and groups, from whole texts and all pairs of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    to_byte = byte_characters()

    def ranges(tokens):
        ends = [sum(map(len, tokens[:n + 1])) for n in range(len(tokens))]
        return list(zip([0, *ends], ends))

    docs = []
    for doc_id, text in rows:
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_tokens = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(m[1], 16)]) if (m := re.fullmatch("<0x(..)>", p)) else p.replace("▁", " ").encode()
                    for p in map(b.id_to_piece, b_ids)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_tokens) != whole or b"".join(b_tokens) != whole:
            docs.append((doc_id, 0, 0, "", []))
            continue
        a_at, b_at = ranges(a_tokens), ranges(b_tokens)
        cuts = sorted({end for _, end in a_at} & {end for _, end in b_at})
        groups = ["|".join(",".join(str(i) for i, (_, end) in zip(ids, at) if low < end <= high)
                           for ids, at in ((a_ids, a_at), (b_ids, b_at))) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, (p, q) in zip(a_ids, a_at) for j, (r, s) in zip(b_ids, b_at) if p < s and r < q]
        docs.append((doc_id, len(a_ids), len(b_ids), ";".join(groups), links))
    documents = Counter(pair for *_, links in docs for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return sorted(((doc_id, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links),
                    sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                   for doc_id, n_a, n_b, groups, links in docs), key=key)


def test_query_equals_the_plain_version(spark):
    rows = mixed_documents(120)
    folder = save_tables(spark, documents=(rows, "doc_id long, text string"))
    assert sorted(map(tuple, queries.aligned_tokens(spark, folder).collect()), key=key) == plain_alignment(rows)


def test_white_space_at_the_end_of_a_text_stays_apart_from_the_next_text(spark):
    ends = ["\n", " ", "\t ", "\u2028"]
    rows = [(n, f"word{n}{ends[n // 2 % 4]}" if n % 2 == 0 else f"  next{n}") for n in range(64)]
    folder = save_tables(spark, documents=(rows, "doc_id long, text string"))
    assert sorted(map(tuple, queries.aligned_tokens(spark, folder).collect()), key=key) == plain_alignment(rows)


def test_join_and_broadcast_agree(spark):
    docs = spark.createDataFrame([(*row, "kept out") for row in mixed_documents(60)], "doc_id long, text string, pairs string")
    files = tokenizer_json("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model")
    aligned = materialize(alignment.aligned_documents(docs, *files), "test-aligned")
    held, joined = (alignment.count_links(aligned, pairs).select("doc_id", "n_links", "n_best", "count_sum", "groups")
                    for pairs in (1_000_000, 0))
    assert sorted(map(tuple, held.collect()), key=key) == sorted(map(tuple, joined.collect()), key=key)
    assert alignment.count_links(materialize(alignment.aligned_documents(docs.limit(0), *files), "test-none")).count() == 0
