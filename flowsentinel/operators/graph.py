"""Graph analysis of who talks to whom, as iterative DataFrame joins.

Addresses are nodes and flows are edges.  Both algorithms run as a short
driver loop of distributed joins and aggregations; each round's result
is written as Parquet into a fresh folder under the shared checkpoint
folder and read back, which cuts the lineage (a lost executor recomputes
one round, not the whole history) and computes every round exactly once.
Rounds that are no longer needed are removed as the loop advances.

* ``connected_components`` - minimum-label propagation with pointer
  jumping (each node also adopts its label's label), which converges in a
  number of rounds close to the logarithm of the graph's diameter.
* ``reach_within_hops`` - breadth-first search from many seeds at once.  The
  seeds that reach a node are bits of 64-bit words, so their number is exact
  and a node takes one row per 64 seeds and hop, not one per seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.session import scratch_path

# Propagation steps per materialized round: enough to halve the rounds,
# few enough to keep each round's plan small.
STEPS_PER_ROUND = 2


class _Rounds:
    """Materializes round results under one fresh folder and drops stale ones."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.base = scratch_path(spark, name)
        self.count = 0
        self.paths: dict[int, str] = {}

    def cut(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.base}/round-{self.count:04d}"
        df.write.mode("overwrite").parquet(path)
        stored = self.spark.read.parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, df: DataFrame) -> None:
        """Remove the folder that ``cut`` wrote for ``df``."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct (u, v) pairs in both directions from (src, dst) edges, self-loops dropped."""
    forward = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    backward = edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    return forward.unionByName(backward).where(F.col("u") != F.col("v")).distinct()


def _propagate_and_jump(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """One step: take the smallest neighbour label, then the label's own label."""
    offered = pairs.join(labels, pairs["v"] == labels["node"]).select(
        pairs["u"].alias("node"), labels["comp"].alias("offer")
    )
    best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
    step = labels.join(best, "node", "left").select(
        "node", F.least("comp", F.coalesce("offer", "comp")).alias("comp")
    )
    parent = step.select(F.col("node").alias("p"), F.col("comp").alias("pcomp"))
    return step.join(parent, step["comp"] == parent["p"], "left").select(
        "node", F.least("comp", F.coalesce("pcomp", "comp")).alias("comp")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component = the smallest node id connected to the node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.
    """
    rounds = _Rounds(edges.sparkSession, "components")
    pairs = rounds.cut(undirected_edges(edges))
    labels = rounds.cut(nodes.select("node").distinct().withColumn("comp", F.col("node")))
    while True:
        step = labels
        for _ in range(STEPS_PER_ROUND):
            step = _propagate_and_jump(pairs, step)
        # Labels only decrease, so a round without any change is a fixed point.
        jumped = rounds.cut(
            step.join(labels.select("node", F.col("comp").alias("old")), "node").withColumn(
                "moved", F.col("comp") != F.col("old")
            ).select("node", "comp", "moved")
        )
        changed = jumped.where("moved").limit(1).count()
        rounds.drop(labels)
        labels = jumped
        if changed == 0:
            rounds.drop(pairs)
            return labels.drop("moved")


def component_sizes(labels: DataFrame) -> DataFrame:
    """(node, component, component_size) from (node, comp) labels."""
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "comp").select(
        "node", F.col("comp").alias("component"), "component_size"
    )


def reach_within_hops(seeds: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """(node, hops, seeds): fewest directed hops from any seed, and seeds reaching it.

    ``seeds`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.
    Nodes farther than ``max_hops`` from every seed are left out.
    """
    rounds = _Rounds(edges.sparkSession, "reach")
    arcs = rounds.cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    # Seeds get numbers that are dense within a partition; 64 of them share a word.
    numbered = seeds.select("node").distinct().withColumn("_id", F.monotonically_increasing_id())
    reached = rounds.cut(numbered.select(
        "node", F.shiftright("_id", 6).alias("word"),
        F.expr("shiftleft(1L, cast(_id & 63 AS int))").alias("bits"), F.lit(0).alias("hop"),
    ).groupBy("node", "word", "hop").agg(F.bit_or("bits").alias("bits")))
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = frontier.join(arcs, frontier["node"] == arcs["src"]).groupBy(
            arcs["dst"].alias("node"), "word").agg(F.bit_or("bits").alias("bits"))
        known = reached.groupBy("node", "word").agg(F.bit_or("bits").alias("known"))
        fresh = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("bigint"))))
        frontier = rounds.cut(
            step.join(known, ["node", "word"], "left")
            .select("node", "word", F.lit(hop).alias("hop"), fresh.alias("bits")).where("bits != 0"))
        reached = reached.unionByName(frontier)
    # A seed's bit is set for a node only at the hop that first reached it.
    return reached.groupBy("node").agg(
        F.min("hop").cast("int").alias("hops"),
        F.sum(F.bit_count("bits")).cast("bigint").alias("seeds"),
    )
