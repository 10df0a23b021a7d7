"""Thin (spark, folder) queries that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.llm import (
    alignment, graph_index, importance, language_id, licenses, line_dedup, packing, quality_model, quality_rules,
    rank_bpe, simhash, substring_dedup, token_files,
)
from flowsentinel.llm.library_tokens import tokenizer_json, tokenizer_model
from flowsentinel.session import materialize, scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 1
SHINGLE_WORDS = 3
MAX_BITS = 3
NEIGHBOURS = 10
DRAWN_PERCENT = 5
MIN_DRAWN_WORDS = 20
DRAW_SEED = 42
PASSAGE_WORDS = 50


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = rank_bpe.tokenize(docs, tokenizer_json(WORD_TOKENIZER))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences, with a checksum of its ids."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.cut_documents(docs, tokenizer_json(BYTE_TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(materialize(narrow, "pieces"), SEQUENCE_TOKENS)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as read back from freshly written token files."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_ids(read_table(spark, sf_dir, "documents"), tokenizer_json(WORD_TOKENIZER), path, FILE_END_ID)
    return token_files.read_token_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.drop("text", "clean_text")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    samples = language_id.learn_samples(docs, ~held_out)
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance of good quality of every document, by content, by metadata and by both."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang")
    models = quality_model.learn(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.score(docs, models).select(
        "doc_id", "content_score", "metadata_score", "score",
        (F.col("score") >= quality_model.MIN_SCORE).alias("kept"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document's text or single lines declare."""
    return licenses.scan(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return graph_index.search(vectors, vectors.where(F.col("vec_id") % 100 == 0), NEIGHBOURS)


def repeated_line_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return line_dedup.removed_lines(read_table(spark, sf_dir, "documents"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the rank of those drawn for it."""
    found = importance.draw(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                            DRAWN_PERCENT, MIN_DRAWN_WORDS, DRAW_SEED)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = alignment.aligned_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_json(BYTE_TOKENIZER), tokenizer_model(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    stored = materialize(found.withColumn("groups_sha256", digest).drop("groups"), "aligned-documents")
    return alignment.count_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document in passages that an earlier document holds, and a digest of the rest."""
    found = substring_dedup.without_repeated_passages(read_table(spark, sf_dir, "documents"), PASSAGE_WORDS)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
