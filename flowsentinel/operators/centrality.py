"""How central hosts are in the graph of who contacts whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.session import materialize

DAMPING = 0.85
# Scores change by a factor of about DAMPING less each step, so what is still to come is below six times this.
MAX_CHANGE = 1e-4
STEPS_PER_ROUND = 4


def central_hosts(flows: DataFrame, max_change: float = MAX_CHANGE) -> DataFrame:
    """(address, score, in_peers, out_peers): a host is central when central hosts contact it.

    Scores are the stationary shares of a walk that follows a random contact with
    chance ``DAMPING`` and else, or where there is none, jumps to any host.
    Jumps reach all hosts alike and only scale the scores, so they are left out
    of the steps and made up for by dividing by the sum at the end.
    """
    edges = materialize(flows.select("src_ip", "dst_ip").where(F.col("src_ip") != F.col("dst_ip")).distinct(), "contacts")
    ends = F.array(F.struct(F.col("src_ip").alias("address"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                   F.struct(F.col("dst_ip").alias("address"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    nodes = materialize(edges.select(F.inline(ends)).groupBy("address").agg(
        F.sum("in").alias("in_peers"), F.sum("out").alias("out_peers")), "hosts")
    links = materialize(edges.join(nodes.select(F.col("address").alias("src_ip"), "out_peers"), "src_ip").select(
        "src_ip", F.col("dst_ip").alias("address"), (DAMPING / F.col("out_peers")).alias("weight")), "weighted-contacts")
    scores = nodes.select("address", F.lit(1.0).alias("score"))
    while True:
        step = scores
        for _ in range(STEPS_PER_ROUND):
            before = step.select("address", F.col("score").alias("before"))
            passed = links.join(step.select(F.col("address").alias("src_ip"), "score"), "src_ip").groupBy("address").agg(
                F.sum(F.col("score") * F.col("weight")).alias("passed"))
            step = before.join(passed, "address", "left").select(
                "address", (1 + F.coalesce("passed", F.lit(0.0))).alias("score"), "before")
        scores = materialize(step, "host-scores")
        changed = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        if (changed or 0) <= max_change:
            break
    total = scores.agg(F.sum("score")).first()[0]
    return nodes.join(scores, "address").select(
        "address", (F.col("score") / F.lit(total)).alias("score"), "in_peers", "out_peers")
