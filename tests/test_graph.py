import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators.graph import component_labels, connected_components, pagerank
from cartwheel.operators.web import consecutive_view_edges, event_type_is
from cartwheel.plans import analytics, web
from cartwheel.plans.staging import staged_customers
from cartwheel.plans.web import deduped_events


def test_coview_edges_equal_per_session_pairs(spark, odd):
    events = deduped_events(spark, odd)
    views = events.where(event_type_is("view") & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
    order = Window.partitionBy("session_id").orderBy("timestamp", "event_id")
    brute = (
        views.select(F.col("product_id").alias("src"), F.lead("product_id").over(order).alias("dst"))
        .where("dst IS NOT NULL AND dst != src")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    got = consecutive_view_edges(events)
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_pagerank_is_the_fixed_point(spark, sf001):
    ranks = {r.product_id: r.rank for r in web.product_coview_rank(spark, sf001).collect()}
    edges = consecutive_view_edges(deduped_events(spark, sf001)).collect()
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[index[e.dst], index[e.src]] += e.weight
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    assert sorted(ranks) == nodes
    got = np.array([ranks[p] for p in nodes])
    assert abs(got.sum() - 1.0) < 1e-9
    assert np.max(np.abs(got - r)) < 1e-9


def test_pagerank_small_graph(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "d", 1.0)], "src string, dst string, weight double")
    ranks = {r.node: r.rank for r in pagerank(edges).collect()}
    assert set(ranks) == {"a", "b", "c", "d"} and abs(sum(ranks.values()) - 1) < 1e-9


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_clusters_equal_union_find(spark, odd):
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in analytics.customer_identity_clusters(spark, odd).collect()}
    customers = staged_customers(spark, odd).collect()
    nodes = {c.customer_id for c in customers}
    pairs = []
    by_email = {}
    for c in customers:
        if c.email is not None:
            by_email.setdefault(c.email, set()).add(c.customer_id)
    for ids in by_email.values():
        ids = sorted(ids)
        pairs += [(ids[0], i) for i in ids[1:]]
    by_session = {}
    for e in deduped_events(spark, odd).select("session_id", "user_id").collect():
        if e.session_id is not None and e.user_id in nodes:
            by_session.setdefault(e.session_id, set()).add(e.user_id)
    for ids in by_session.values():
        ids = sorted(ids)
        pairs += [(ids[0], i) for i in ids[1:]]
    roots = _union_find(nodes, pairs)
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}


def test_components_of_a_chain(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdef"], "id string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "c"), ("f", "e")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e"}


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    hub = spark.range(2000, 102_000).select(F.lit(102_000).cast("long").alias("src"), F.col("id").alias("dst"))
    labels = component_labels(chain.unionByName(hub)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in labels} == {(0, 1001), (2000, 100_001)}
