"""Near-duplicate removal and line removal in cases that once went wrong. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from flowsentinel.llm import line_dedup, simhash
from flowsentinel.operators.graph import connected_components
from flowsentinel.session import scratch_path
from tests.llm.tables import prose


def test_the_same_documents_stay_when_files_are_split_anew(spark, monkeypatch):
    rng, path = random.Random(3), scratch_path(spark, "test-split")
    texts = [prose(rng, 40) for _ in range(300)]
    rows = [(n, text, "kept") for n, text in enumerate(texts + texts[:100])]
    spark.createDataFrame(rows, "doc_id long, text string, _metadata string").repartition(3).write.parquet(path)
    setting, found = "spark.sql.files.minPartitionNum", simhash.near_duplicates

    def split_anew(*args):
        result = found(*args)
        spark.conf.set(setting, "40")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        return result

    monkeypatch.setattr(simhash, "near_duplicates", split_anew)
    try:
        kept = simhash.keep_first_of_each(spark.read.parquet(path), 3, 3)
        assert sorted(r.doc_id for r in kept.collect()) == list(range(300))
        assert kept.columns == ["doc_id", "text", "_metadata"]
    finally:
        spark.conf.unset(setting)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_fewer_links_connect_the_same_nodes(spark):
    rng = random.Random(4)
    groups = [range(0, 60), range(60, 90), range(90, 94)]
    links = [(a, b) for g in groups for a in g for b in g if a < b and (b == a + 1 or rng.random() < 0.7)]
    full = spark.createDataFrame(links, "src long, dst long")
    fewer = simhash.fewer_links(full)
    assert fewer.count() < len(links) / 3
    nodes = full.select(F.explode(F.array("src", "dst")).alias("node"))
    assert {(r.node, r.comp) for r in connected_components(nodes, fewer).collect()} == {(n, g[0]) for g in groups for n in g}


def test_blank_lines_stay_whatever_white_space_they_hold(spark):
    text = "first part\r\n\r\nsecond part\r\n\r\n\t\nthird part\r\n \r\n"
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept == {1: text, 2: "\r\n\r\n\t\n \r\n"}
