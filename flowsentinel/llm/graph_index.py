"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Distinct vectors are dealt evenly into shards of bounded size.  In each, a
greedy search for every vector proposes neighbours; pruning with a relaxed
distance keeps those that lie in different directions, so a few edges per
vector suffice to reach any other.  A query walks the graph of every shard with a beam and
the shards' best are merged.  Beams run for many queries in step.

Copies of a vector are one node that remembers its smallest ids, as many as a
result can show.  Vectors that are null, zero or hold null or non-finite
components take no part.  Ids that occur twice count at their nearest vector;
null ids are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.session import materialize

SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
# Edges that pruning leaves a point, and those it may gather until it is pruned again.
DEGREE = 20
MOST_EDGES = 40
BUILD_BEAM = 48
SEARCH_BEAM = 192
RELAXED = 1.2
STEP_QUERIES = 512


def _squared(points: np.ndarray, norms: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances less the targets' own norms, infinite where an id is -1."""
    near = norms[ids] - 2 * np.matmul(points[ids], targets[:, :, None])[:, :, 0]
    return np.where(ids < 0, np.float32(np.inf), near)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, targets: np.ndarray, beam: int) -> np.ndarray:
    """Ids of the nearest points found for each target, nearest first; -1 where fewer were reached."""
    count, norms, rows = len(targets), np.einsum("ij,ij->i", points, points), np.arange(len(targets))[:, None]
    ids = np.full((count, beam), -1)
    ids[:, 0] = start
    near, done = _squared(points, norms, ids, targets), ids < 0
    seen = np.zeros((count, len(points) + 1), bool)  # the last column is for -1
    seen[:, [start, -1]] = True
    while not done.all():
        at = np.argmin(done, axis=1)[:, None]
        running = ~done[rows, at]
        done[rows, at] = True
        fresh = np.where(running, edges[ids[rows, at][:, 0]], -1)
        fresh = np.where(seen[rows, fresh], -1, fresh)
        seen[rows, fresh] = True
        ids, near = np.hstack([ids, fresh]), np.hstack([near, _squared(points, norms, fresh, targets)])
        done = np.hstack([done, fresh < 0])
        best = np.argsort(near, axis=1, kind="stable")[:, :beam]
        ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
    return ids


def robust_prune(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to ``DEGREE`` neighbours for each point in ``of`` from its row of ``proposed`` ids (-1: none).

    From the nearest on, a neighbour is kept and all are dropped that are
    closer to it, relaxed, than to the point itself.
    """
    proposed = np.sort(np.where(proposed == of[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    rows, vectors = np.arange(len(of)), points[proposed] - points[of][:, None]
    norms = np.einsum("ijk,ijk->ij", vectors, vectors)
    away = np.where(proposed < 0, np.inf, norms)
    between = norms[:, :, None] + norms[:, None] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    out, alive = np.full((len(of), MOST_EDGES), -1), proposed >= 0
    for slot in range(DEGREE):
        first = np.argmin(np.where(alive, away, np.inf), axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        out[:, slot] = np.where(some, proposed[rows, first], -1)
        alive &= ~(some[:, None] & (relaxed**2 * between[rows, first] <= away))
        alive[rows, first] = False
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """(neighbour ids of each point, start point); equal points give equal graphs."""
    random, count = np.random.default_rng(len(points)), len(points)
    start = int(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    edges = np.full((count, MOST_EDGES), -1)
    edges[:, :DEGREE // 2] = random.integers(0, count, (count, DEGREE // 2))
    for relaxed in (1.0, RELAXED):
        order = random.permutation(count)
        for at in range(0, count, STEP_QUERIES):
            some = order[at:at + STEP_QUERIES]
            found = beam_search(points, edges, start, points[some], BUILD_BEAM)
            edges[some] = robust_prune(points, some, np.hstack([found, edges[some]]), relaxed)
            _link_back(points, edges, some, relaxed)
    return edges, start


def _link_back(points: np.ndarray, edges: np.ndarray, some: np.ndarray, relaxed: float) -> None:
    """Offer each new edge to its target too; a target without room for all its offers is pruned."""
    targets, offers = edges[some].ravel(), np.repeat(some, MOST_EDGES)
    new = (targets >= 0) & (edges[targets] != offers[:, None]).all(axis=1)
    order = np.argsort(targets[new], kind="stable")
    targets, offers = targets[new][order], offers[new][order]
    distinct, first, row, asked = np.unique(targets, return_index=True, return_inverse=True, return_counts=True)
    place, degree = np.arange(len(targets)) - first[row], (edges[distinct] >= 0).sum(axis=1)
    room = (degree + asked <= MOST_EDGES)[row]
    edges[targets[room], (degree[row] + place)[room]] = offers[room]
    for turn in range(0, int(place[~room].max(initial=-1)) + 1, MOST_EDGES):
        now = ~room & (place >= turn) & (place < turn + MOST_EDGES)
        full, line = np.unique(targets[now], return_inverse=True)
        proposed = np.full((len(full), MOST_EDGES), -1)
        proposed[line, place[now] - turn] = offers[now]
        edges[full] = robust_prune(points, full, np.hstack([edges[full], proposed]), relaxed)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) as doubles, without the rows that take no part."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd
                   & F.exists("embedding", lambda x: x != 0)))


def build_index(vectors: DataFrame, neighbours: int, width: int) -> DataFrame:
    """A stored table with one row per shard of ``vectors`` (vec_id, embedding of ``width`` doubles)."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = (vectors.distinct().withColumn("place", F.row_number().over(copies))
           .where(F.col("place") <= neighbours + 1))  # all that a result can show, and the query's own
    nodes = materialize(few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def run(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort([i[0] for i in table.column("ids").to_pylist()], kind="stable")))
        points = _matrix(table.column("embedding"), width)
        edges, start = build_graph(points.astype(np.float32))
        return pa.table({"shard": [table.column("shard")[0].as_py()], "start": [start],
                         "points": pa.array([points.astype("<f8").tobytes()], pa.binary()),
                         "edges": pa.array([edges.astype("<i4").tobytes()], pa.binary()),
                         "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    return materialize(dealt.groupBy("shard").applyInArrow(
        run, "shard long, start long, points binary, edges binary, ids array<array<long>>"), "graph")


def search(vectors: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest ``vectors`` to each of ``queries``, itself left out.

    Both have vec_id and embedding, all of one length.  ``score`` is the
    Euclidean distance in double precision; ties go to the smaller vec_id.
    """
    vectors, result = usable(vectors), "query_id long, vec_id long, score double"
    some = vectors.select(F.size("embedding")).first()
    if some is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = some[0]
    index = build_index(vectors, neighbours, width)
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = index.select("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, packed, links, ids, query_ids, wanted = (batch.column(i)[row].as_py() for i in range(6))
                yield _search_shard(start, np.frombuffer(packed, "<f8").reshape(-1, width),
                                    np.frombuffer(links, "<i4").reshape(-1, MOST_EDGES), ids,
                                    np.array(query_ids), np.array(wanted), neighbours)

    grouped = (asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked")))
    # Every query goes to every shard, a block of queries at a time.
    visits = grouped.join(shards.groupBy().agg(F.collect_list("shard").alias("shards"))).select(
        F.explode("shards").alias("shard"), "asked")
    found = (index.join(visits, "shard")
             .select("start", "points", "edges", "ids", "asked.vec_id", "asked.embedding").mapInArrow(run, result))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(start: int, points: np.ndarray, edges: np.ndarray, ids: list[list[int]],
                  query_ids: np.ndarray, targets: np.ndarray, neighbours: int) -> pa.RecordBatch:
    """The best of one shard for a block of queries, measured on the original vectors."""
    single, rows = points.astype(np.float32), []
    for at in range(0, len(targets), STEP_QUERIES):
        some = targets[at:at + STEP_QUERIES]
        found = beam_search(single, edges, start, some.astype(np.float32), max(SEARCH_BEAM, 2 * neighbours))
        away = np.where(found < 0, np.inf, np.sqrt(((points[found] - some[:, None]) ** 2).sum(axis=2)))
        for query, line, near in zip(query_ids[at:at + STEP_QUERIES].tolist(), found.tolist(), away.tolist()):
            best = sorted((d, i) for d, node in zip(near, line) if node >= 0 for i in ids[node] if i != query)
            rows += [(query, i, d) for d, i in best[:neighbours]]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
        names=["query_id", "vec_id", "score"])
