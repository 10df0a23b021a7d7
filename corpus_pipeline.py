"""Prepares a document corpus for training, from raw texts to packed token sequences.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame;
``run`` stores what a stage returns and hands it to the next.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.llm import line_dedup, packing, quality_model, quality_rules, simhash
from flowsentinel.llm.library_tokens import tokenizer_json
from flowsentinel.llm.queries import (
    BYTE_TOKENIZER, MAX_BITS, SEQUENCE_END_ID, SEQUENCE_TOKENS, SHINGLE_WORDS, read_table,
)
from flowsentinel.session import materialize


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``text`` and the ``used`` columns, the rest in one struct that no column a stage adds can clash with."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(others.alias("_document"), *used, "text")


def _unpacked(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` from what a stage made of packed ones."""
    return found.select(*[(F.col(text) if c == "text" else F.col("_document").getField(c)).alias(c) for c in docs.columns])


def _resized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with a changed ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the co-trained quality models think good."""
    models = quality_model.learn(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_model.score(_packed(docs, "source", "lang"), models)
    return _unpacked(scored.where(F.col("score") >= quality_model.MIN_SCORE), docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take bad lines out of texts, and drop documents that fail the rules."""
    return _resized(_unpacked(quality_rules.apply_rules(_packed(docs)).where("kept"), docs, "clean_text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts that repeat an earlier line of the corpus."""
    return _resized(line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first_of_each(docs, SHINGLE_WORDS, MAX_BITS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in training sequences."""
    pieces = packing.cut_documents(docs, tokenizer_json(BYTE_TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return packing.pack_pieces(materialize(pieces, "pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
