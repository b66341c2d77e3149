"""Marts and dashboard queries over STAGING DataFrames.

Inputs are the STAGING shapes: orders (order_id, customer_id, order_date,
status, total_amount), items (order_id, product_id, quantity, unit_price),
products (product_id, name, category, brand, price) and customers.

Where a query pairs orders with items and then aggregates, items are summed
per order first (partial aggregation runs map-side), so the join meets one row
per order instead of every line, and a hot product never concentrates the
join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The date the product ranking counts back from.
DEFAULT_ANCHOR = dt.date(2026, 9, 15)


def line_revenue() -> Column:
    """quantity * unit_price, NULL when either is NULL (exact decimal)."""
    return F.col("quantity") * F.col("unit_price")


def item_totals(items: DataFrame) -> DataFrame:
    """Per order_id: the exact sum of line revenue (NULL if no priced line)."""
    return items.groupBy("order_id").agg(F.sum(line_revenue()).alias("_items_revenue"))


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order day: revenue of the day's order/item pairs and distinct orders.

    Every order row pairs with every item row of its order_id; an order without
    items counts with no revenue. A day with no priced pair has NULL revenue.
    """
    per_order = orders.select("order_id", "order_date").join(item_totals(items), "order_id", "left")
    return per_order.groupBy(F.to_date("order_date").alias("day")).agg(
        F.sum("_items_revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )


def top_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    anchor: dt.date = DEFAULT_ANCHOR,
    days: int = 30,
    n: int = 20,
    drop_unmatched: bool = False,
) -> DataFrame:
    """The ``n`` (product_id, product_name) groups with the highest revenue over
    orders dated on or after ``anchor - days``, with no upper bound.

    Orders without items form the (NULL, NULL) group (left out with
    ``drop_unmatched``); items of unknown products keep their id with a NULL
    name; repeated product rows each count. Revenue is summed per product id
    before meeting the product table, and the repeats of a (product_id, name)
    multiply that sum exactly.
    """
    cutoff = F.date_sub(F.lit(anchor), days).cast("timestamp_ntz")
    recent = orders.where(F.col("order_date") >= cutoff).select("order_id")
    how = "inner" if drop_unmatched else "left"
    pairs = recent.join(items.select("order_id", "product_id", "quantity", "unit_price"), "order_id", how)
    per_product = pairs.groupBy("product_id").agg(F.sum(line_revenue()).alias("_revenue"))
    names = products.groupBy("product_id", F.col("name").alias("product_name")).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = per_product.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        (F.col("_revenue") * F.coalesce(F.col("_copies"), F.lit(1))).cast("decimal(38,2)").alias("revenue"),
    )
    return ranked.orderBy(
        F.desc_nulls_first("revenue"),
        F.asc_nulls_first("product_id"),
        F.asc_nulls_first("product_name"),
    ).limit(n)


def signup_month() -> Column:
    return F.date_format("signup_date", "yyyy-MM")


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Distinct customers per signup month; NULL signup dates are skipped."""
    return (
        customers.where(F.col("signup_date").isNotNull())
        .groupBy(signup_month().alias("signup_month"))
        .agg(F.count_distinct("customer_id").alias("cohort_size"))
    )


def retention_pct(active: Column, size: Column) -> Column:
    """100 * active / size to one decimal, half away from zero, exactly.

    Integer arithmetic: tenths = floor((2000 * active + size) / (2 * size)).
    """
    tenths = F.floor((F.lit(2000) * active + size) / (F.lit(2) * size))
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast("decimal(4,1)")


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month: cohort size, customers with any dated order, and share.

    Buyers are found with a semi join on the distinct ordering customer ids,
    so no customer row is multiplied by its orders. Months without a buyer
    are absent.
    """
    dated = customers.where(F.col("signup_date").isNotNull()).select("customer_id", signup_month().alias("signup_month"))
    buyers = orders.where(F.col("order_date").isNotNull()).select("customer_id")
    active = dated.join(buyers, "customer_id", "left_semi").groupBy("signup_month").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    sizes = dated.groupBy("signup_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    return sizes.join(active, "signup_month").select(
        "signup_month",
        "cohort_size",
        "active_customers",
        retention_pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def latest_day_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders on the latest calendar day that has orders (no row if none)."""
    per_day = orders.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("_day")).agg(
        F.count_distinct("order_id").alias("order_count")
    )
    return per_day.orderBy(F.desc("_day")).limit(1).select("order_count")


def average_basket(orders: DataFrame) -> DataFrame:
    """Mean of non-NULL total_amount over all order rows; one row, NULL if none."""
    return orders.agg(F.round(F.avg("total_amount"), 6).cast("decimal(14,6)").alias("avg_basket"))


def dashboard_kpis(orders: DataFrame) -> DataFrame:
    """Orders on the latest day that has orders, and the mean basket, in one row.

    One aggregation per day (distinct orders, amount sum and count), then one
    global aggregation over the days: the latest day's count, and the mean as
    total over count, rounded once, half up, to six decimals.
    """
    per_day = orders.groupBy(F.to_date("order_date").alias("_day")).agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
    )
    dated = F.col("_day").isNotNull()
    total = F.sum("_sum").cast("decimal(38,2)")
    count = F.sum("_n").cast("decimal(38,0)")
    return per_day.agg(
        F.max_by(F.when(dated, F.col("_orders")), F.when(dated, F.col("_day"))).alias("order_count"),
        F.when(count > 0, total / count).cast("decimal(14,6)").alias("avg_basket"),
    )


def recent_daily_revenue(daily: DataFrame, n: int = 14) -> DataFrame:
    """The ``n`` latest rows of the daily revenue mart."""
    return daily.orderBy(F.desc("day")).limit(n)


def leading_products(top: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the top products mart, in its order."""
    return top.orderBy(
        F.desc_nulls_first("revenue"),
        F.asc_nulls_first("product_id"),
        F.asc_nulls_first("product_name"),
    ).limit(n)


def latest_orders(orders: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest orders that have a known customer, with the full name."""
    named = customers.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer"),
    )
    pairs = orders.join(named, "customer_id")
    return pairs.orderBy(
        F.desc_nulls_last("order_date"),
        F.asc_nulls_first("order_id"),
        F.asc_nulls_first("customer"),
    ).limit(n).select(
        "order_date",
        F.col("status").alias("order_status"),
        F.col("total_amount").alias("order_total_amount"),
        "customer",
    )
