import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwheel.operators import baskets as B
from cartwheel.plans import analytics, web
from cartwheel.plans.staging import staged_items, staged_orders
from cartwheel.plans.web import deduped_events


def test_daily_visitors_within_five_percent(spark, sf001):
    events = deduped_events(spark, sf001).where(F.col("user_id").isNotNull())
    exact = {r.day: r.n for r in events.groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.day: r.visitors for r in web.approx_daily_visitors(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_basket_quantiles_rank_bounds(spark, odd):
    amounts = sorted(r.total_amount for r in staged_orders(spark, odd).where("total_amount IS NOT NULL").collect())
    n = len(amounts)
    for r in analytics.approx_basket_quantiles(spark, odd).collect():
        target = math.ceil(r.quantile * n)
        lo = sum(1 for a in amounts if a < r.amount) + 1
        hi = sum(1 for a in amounts if a <= r.amount)
        assert r.amount in amounts
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_viewed_products_are_exact(spark, sf001):
    views = deduped_events(spark, sf001).where("lower(event_type) = 'view' AND product_id IS NOT NULL")
    exact = views.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(20).collect()
    got = web.approx_top_viewed_products(spark, sf001).collect()
    assert [(r.product_id, r.views) for r in got] == [(r.product_id, r["count"]) for r in exact]


def _baskets(spark, root):
    rows = B.basket_sets(staged_orders(spark, root), staged_items(spark, root)).collect()
    return [frozenset(r["items"]) for r in rows]


def test_frequent_itemsets_and_rules_equal_brute_force(spark, tiny):
    baskets = _baskets(spark, tiny)
    b = len(baskets)
    support = Counter()
    for basket in baskets:
        for k in range(1, len(basket) + 1):
            for s in itertools.combinations(sorted(basket), k):
                support[s] += 1
    want = {s: c for s, c in support.items() if c >= 0.001 * b}
    orders, items = staged_orders(spark, tiny), staged_items(spark, tiny)
    got = {tuple(r["items"]): r.support for r in B.frequent_itemsets(orders, items).collect()}
    assert got == want
    rules = {}
    for s, c in want.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = tuple(x for x in s if x != y)
            conf = c / want[ante]
            if conf >= 0.05:
                rules[(ante, y)] = (conf, conf / (want[(y,)] / b), c / b)
    got_rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support) for r in B.association_rules(orders, items).collect()}
    assert set(got_rules) == set(rules)
    for k, v in rules.items():
        assert np.allclose(got_rules[k], v)


def test_recommendations_skip_bought_products(spark, tiny):
    recs = analytics.product_recommendations(spark, tiny)
    bought = (
        staged_orders(spark, tiny).select("order_id", "customer_id")
        .join(staged_items(spark, tiny).where("quantity IS NOT NULL").select("order_id", "product_id"), "order_id")
        .select("customer_id", "product_id")
    )
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top")).collect()
    assert all(r.n <= 10 and r.top == r.n for r in per)


def test_segments_cover_every_customer(spark, sf001):
    seg = analytics.customer_segments(spark, sf001)
    assert seg.count() == analytics.customer_rfm(spark, sf001).count()
    assert seg.where(F.col("segment").isNull()).count() == 0
