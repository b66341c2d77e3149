"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

The graph links every vector to its best known neighbours. It starts from
groups of vectors on the same side of random planes and improves by comparing
the neighbours of each vector with one another, since neighbours of
neighbours are likely neighbours. A query walks the graph from its own place,
always on from the best vectors found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root

DEGREE = 20
ROUNDS = 3
BEAM = 320
GROUP = 256
PLANTINGS = 3
EVERY = 20


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that are not null or zero and hold only finite numbers."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )


def _best(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best edges of each source."""
    order = Window.partitionBy("src").orderBy(F.desc("score"), "dst")
    return (
        edges.groupBy("src", "dst").agg(F.max("score").alias("score"))
        .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep).drop("_n")
    )


def _compare(groups: DataFrame, keep: int) -> DataFrame:
    """Within each group (nodes, vectors), the ``keep`` best others of each node as (src, dst, score)."""

    def offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for nodes, vectors in zip(batch.column("nodes"), batch.column("vectors")):
                ids = nodes.values.to_numpy()
                matrix = vectors.values.flatten().to_numpy().reshape(len(ids), -1)
                scores = matrix @ matrix.T
                scores[ids[:, None] == ids] = -np.inf
                most = min(keep, len(ids) - 1)
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                found = np.take_along_axis(scores, best, 1).ravel()
                real = found > -np.inf
                out.append((np.repeat(ids, most)[real], ids[best].ravel()[real], found[real]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.float32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["src", "dst", "score"])

    return groups.where(F.size("nodes") > 1).mapInArrow(offers, "src long, dst long, score float")


def _grouped(members: DataFrame, *keys: str) -> DataFrame:
    gathered = F.collect_list(F.struct("node", "vector")).alias("_all")
    return members.groupBy(*keys).agg(gathered).select(F.col("_all.node").alias("nodes"), F.col("_all.vector").alias("vectors"))


def _planted(vectors: DataFrame, count: int, width: int) -> DataFrame:
    """First edges: the best within groups of about ``GROUP`` vectors on the same side of random planes."""
    planes = max(0, math.ceil(math.log2(max(1, count / GROUP))))
    random, edges = np.random.default_rng(11), []
    for n in range(PLANTINGS):
        side = lambda: F.aggregate(
            F.zip_with("vector", F.lit(random.normal(size=width).tolist()), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
        )
        bits = F.concat(F.lit(""), *[F.when(side() > 0, "1").otherwise("0") for _ in range(planes)])
        cells = vectors.withColumn("_cell", bits)
        sizes = cells.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / (2 * GROUP)).alias("_parts"))
        parts = cells.join(sizes, "_cell").withColumn("_part", F.pmod(F.xxhash64("node", F.lit(n)), "_parts"))
        edges.append(_compare(_grouped(parts, "_cell", "_part"), DEGREE))
    return edges[0].unionByName(edges[1]).unionByName(edges[2])


def neighbour_graph(vectors: DataFrame, count: int, width: int) -> DataFrame:
    """(src, dst, score): ``DEGREE`` good neighbours of every node of ``vectors`` (node, vector)."""
    graph = _best(_planted(vectors, count, width), DEGREE).checkpoint()
    for _ in range(ROUNDS):
        # Meet at each node: its neighbours and as many of those that name it.
        some = Window.partitionBy("dst").orderBy(F.xxhash64("src"))
        back = graph.withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= DEGREE)
        met = graph.select("src", "dst").unionByName(back.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
        members = met.join(vectors, met["dst"] == vectors["node"]).select("src", "node", "vector")
        graph = _best(graph.unionByName(_compare(_grouped(members, "src"), DEGREE // 3)), DEGREE).checkpoint()
    return graph


def inner_product(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def search(queries: DataFrame, links: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query, node, score): up to ``BEAM`` best nodes that greedy search finds for ``queries`` (query, node, wanted).

    Each round opens all of a query's best nodes not opened yet; it ends when
    every query has opened all of its best.
    """
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    targets = queries.select("query", "wanted")
    found = queries.select("query", "node", inner_product(F.col("wanted"), F.col("wanted")).alias("score"), F.lit(False).alias("opened"))
    while True:
        fresh = (
            found.where("NOT opened").join(links, F.col("node") == F.col("src")).select("query", F.col("dst").alias("node")).distinct()
            .join(found.select("query", "node"), ["query", "node"], "left_anti")
            .join(vectors, "node").join(targets, "query")
            .select("query", "node", inner_product(F.col("wanted"), F.col("vector")).alias("score"), F.lit(False).alias("opened"))
        )
        found = (
            found.withColumn("opened", F.lit(True)).unionByName(fresh)
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= BEAM).drop("_n").checkpoint()
        )
        if found.where("NOT opened").isEmpty():
            return found.select("query", "node", "score")


def nearest(embeddings: DataFrame, every: int = EVERY, keep: int = 20) -> DataFrame:
    """For each vec_id divisible by ``every``, its ``keep`` nearest other vectors found.

    Returns query_id, rank, vec_id and score (the inner product in double
    precision), ties by vec_id. Null, zero and non-finite vectors take no
    part. Equal vectors are one node of the graph, so a group of copies of
    any size costs no more than one. Of rows with a repeated vec_id one
    counts. An empty table gives an empty result.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = usable(embeddings).dropDuplicates(["vec_id"]).withColumn("_key", F.xxhash64("embedding"))
    nodes = rows.groupBy("_key").agg(F.min("vec_id").alias("node"))
    members = rows.join(nodes, "_key").select("node", "vec_id", "embedding").checkpoint()
    vectors = members.where("node = vec_id").select("node", F.col("embedding").cast("array<float>").alias("vector")).checkpoint()
    shape = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    graph = neighbour_graph(vectors, shape["n"], shape["width"] or 1)
    # A few links into random groups keep the graph in one piece.
    chance = vectors.withColumn("_group", F.pmod(F.xxhash64("node", F.lit("chance")), F.lit(max(1, shape["n"] // GROUP))))
    links = graph.unionByName(_compare(_grouped(chance, "_group"), keep if shape["n"] <= GROUP else 1)).select("src", "dst")
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    queries = members.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query"), "node", F.col("embedding").alias("wanted"))
    found = search(queries, links, vectors)
    # The least ids of each node, gathered in parts so that no group is unbounded.
    least = lambda ids: F.slice(F.array_sort(ids), 1, keep + 1)
    ids = (
        members.groupBy("node", F.pmod(F.xxhash64("vec_id"), F.lit(1024)).alias("_part")).agg(least(F.collect_list("vec_id")).alias("ids"))
        .groupBy("node").agg(least(F.flatten(F.collect_list("ids"))).alias("ids"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(ids, "node").select("query", "score", F.explode("ids").alias("vec_id")).where("vec_id != query")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
        .select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
    )
