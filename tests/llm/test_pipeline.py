"""The pipeline's stages on a small made-up corpus whose extra columns share names with what the stages compute."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "kept", "clean_text", "n_words", "row", "doc", "removed", "lines", "text_hash", "fingerprint", "hash"]
WORDS = [a + b for a in "river stone cloud amber field north quiet lamp".split() for b in "ly ing ed er ness ful s".split()]


def _corpus():
    draw = random.Random(5)

    def text(between):
        return "\n".join(between.join(draw.choice(WORDS) for _ in range(15)) + "." for _ in range(6))

    good = [text(" ") for _ in range(120)]
    poor = [text(" ### ") for _ in range(60)]
    return good, poor


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    good, poor = _corpus()
    shared = "This very same sentence stands in two of the documents of this corpus."
    texts = [*good, *poor, good[0], good[1] + "\n" + shared, good[2] + "\n" + shared, None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 120)) for i in range(0, 180, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        found.write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        assert docs.where(F.concat(F.lit("score "), "doc_id") != F.col("score")).count() == 0, name
        assert docs.where(F.length("text") != F.col("n_chars")).count() == 0, name
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(3, 120)) <= set(left) and not set(range(120, 180)) & set(left)
    assert all(left[i] == good[i] for i in range(3, 120))
    assert sum(shared in text for text in left.values()) <= 1

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    per_sequence = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.select("doc_id").distinct().count() == len(left)
    assert per_sequence.where("used > 1024 OR used != end").count() == 0
