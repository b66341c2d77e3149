"""Market-basket analysis over staged orders and items.

A basket is the set of distinct products of one staged order; orders without
items are empty baskets (they count in the number of baskets B). Frequent
itemsets and association rules use Spark MLlib's distributed FP-growth.
The pair ranking counts co-occurrences only among products that can still
reach the ranking (A-Priori pruning), lowering the bar until the top pairs
are provably complete.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of items that belong to a staged order."""
    return items.select("order_id", "product_id").join(orders.select("order_id"), "order_id", "left_semi").distinct()


def basket_sets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct staged order_id with its array of distinct products."""
    ids = orders.select("order_id").distinct()
    lines = basket_lines(orders, items)
    sets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    return ids.join(sets, "order_id", "left").select(
        "order_id", F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items")
    )


def _pairs(lines: DataFrame) -> DataFrame:
    a = lines.select("order_id", F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def basket_pairs(orders: DataFrame, items: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` product pairs found together in the most baskets.

    A pair occurring in c baskets involves two products each in at least c
    baskets. So with a bar s, counting pairs among products of support >= s
    finds every pair of count >= s; once at least ``n`` pairs reach s the top
    ``n`` are exact. The bar starts at the support of the 2n-th product and
    halves down to 1 (no pruning) if needed.
    """
    lines = basket_lines(orders, items).cache()
    support = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_support"))
    ranked = support.orderBy(F.desc("_support")).limit(2 * n).agg(F.min("_support")).first()[0]
    bar = int(ranked or 1)
    while True:
        frequent = support.where(F.col("_support") >= bar).select("product_id")
        pruned = lines.join(frequent, "product_id", "left_semi") if bar > 1 else lines
        pairs = _pairs(pruned).where(F.col("orders") >= bar).cache()
        if bar <= 1 or pairs.count() >= n:
            break
        pairs.unpersist()
        bar //= 2
    top = pairs.orderBy(F.desc("orders"), F.asc("product_a"), F.asc("product_b")).limit(n)
    return top


def _fp_model(orders: DataFrame, items: DataFrame, min_support: float, min_confidence: float):
    sets = basket_sets(orders, items)
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(sets)


def frequent_itemsets(orders: DataFrame, items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product sets in at least ``min_support`` * B baskets, with their support."""
    model = _fp_model(orders, items, min_support, 0.0)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("support"))


def association_rules(
    orders: DataFrame, items: DataFrame, min_support: float = 0.001, min_confidence: float = 0.05
) -> DataFrame:
    """Rules S minus y => y from frequent sets, with confidence, lift and support."""
    model = _fp_model(orders, items, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"),
    )


# --- reference SQL (DuckDB) over STAGING views -------------------------------

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM stg_order_items
           WHERE order_id IN (SELECT order_id FROM stg_orders))
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 100
"""
