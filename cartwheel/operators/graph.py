"""Iterative graph operators as DataFrame loops.

Each iteration is a few joins and decomposable aggregations. The driver only
sees one or two numbers per iteration (a fingerprint of the edges, a mass);
vertex values stay distributed. Every iteration is written with
``DataFrame.checkpoint()`` (reliable, in the session's checkpoint folder), so
the plan stays the same size and a lost executor costs one iteration at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    digest = F.xxhash64("src", "dst").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _link_larger_to_least(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the least node it sees (itself included)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.least("_least", "src").alias("dst"))
    )


def _link_smaller_to_least(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the least of them. ``src > dst`` throughout."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("_least")).select(
        F.col("dst").alias("src"), F.col("_least").alias("dst")
    )
    return moved.unionByName(least.select("src", F.col("_least").alias("dst"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its least node.

    ``edges`` has ``src`` and ``dst``; direction, repeats, self loops and
    nulls do not matter. The two star steps alternate until the edges no
    longer change: each then leads from a node straight to the least node of
    its component. The number of rounds grows with the logarithm of the
    longest path, and edges never become more.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(links)
    while True:
        links = _link_smaller_to_least(_link_larger_to_least(links)).checkpoint()
        after = _fingerprint(links)
        if after == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        before = after


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``node``; edges to anything else are left out.
    Returns (node, component), one row per distinct node.
    """
    known = nodes.select(F.col(node).alias("node")).distinct()
    inside = edges.select("src", "dst").join(known.withColumnRenamed("node", "src"), "src", "left_semi").join(
        known.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )
    return known.join(component_labels(inside), "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
) -> DataFrame:
    """Weighted PageRank fixed point over ``edges`` (src, dst, weight).

    rank(p) = (1 - d)/N + d * (sum over q -> p of rank(q) * w(q,p)/out(q)
    + dangling mass / N); iterates until the L1 change is below
    ``tolerance``. Returns (node, rank), ranks summing to 1.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = e.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = e.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")).checkpoint()
    nodes = e.select(F.col("src").alias("v")).unionByName(e.select(F.col("dst").alias("v"))).distinct()
    sources = out.select(F.col("src").alias("v"), F.lit(True).alias("_has_out"))
    nodes = nodes.join(sources, "v", "left").select("v", F.coalesce("_has_out", F.lit(False)).alias("_has_out"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("v").alias("node"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("v", "_has_out", F.lit(1.0 / n).alias("rank"))
    dangling = 1.0 - ranks.where("_has_out").count() / n
    for _ in range(max_iterations):
        flow = ranks.where("_has_out").join(share.withColumnRenamed("src", "v"), "v").groupBy(
            F.col("dst").alias("v")
        ).agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(flow, "v", "left").select(
            "v", "_has_out", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )
        new = new.checkpoint()
        stats = new.join(ranks.select("v", F.col("rank").alias("_old")), "v").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("_has_out"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            break
    return ranks.select(F.col("v").alias("node"), "rank")
