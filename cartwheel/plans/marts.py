"""Mart and dashboard jobs over a data folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import marts as M
from cartwheel.operators.clean import DEFAULT_AS_OF, clean_customers, clean_order_items, clean_orders, clean_products
from cartwheel.plans.staging import staged_customers, staged_items, staged_orders, staged_products
from cartwheel.sources.tables import raw_customers, raw_order_items, raw_orders, raw_products


# --- cleaners over the landed tables --------------------------------------


def clean_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_orders(raw_orders(spark, root), DEFAULT_AS_OF).select(
        "order_id", "customer_id", "order_date", "status", "total_amount"
    )


def clean_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_items(raw_order_items(spark, root)).select("order_id", "product_id", "quantity", "unit_price")


def clean_products_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_products(raw_products(spark, root))


def clean_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_customers(raw_customers(spark, root), DEFAULT_AS_OF)


# --- marts -------------------------------------------------------------------


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_revenue(staged_orders(spark, root), staged_items(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return M.top_products(staged_orders(spark, root), staged_items(spark, root), staged_products(spark, root))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return M.cohort_sizes(staged_customers(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_cohorts(staged_customers(spark, root), staged_orders(spark, root))


# --- dashboard ---------------------------------------------------------------


def latest_day_orders(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_day_orders(staged_orders(spark, root))


def average_basket(spark: SparkSession, root: str) -> DataFrame:
    return M.average_basket(staged_orders(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.dashboard_kpis(staged_orders(spark, root))


def recent_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return M.recent_daily_revenue(daily_revenue(spark, root))


def leading_products(spark: SparkSession, root: str) -> DataFrame:
    return M.leading_products(top_products(spark, root))


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_orders(staged_orders(spark, root), staged_customers(spark, root))


# --- reference SQL (DuckDB, over the landed tables registered as views) ----


def _nullify_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ('NULL', 'null', '') THEN NULL ELSE {col} END"


CLEAN_ORDERS_SQL = f"""
WITH t AS (
  SELECT {_nullify_sql('order_id')} AS order_id,
         {_nullify_sql('customer_id')} AS customer_id,
         CAST(order_date AS TIMESTAMP) AS order_date,
         upper(trim({_nullify_sql('status')}, ' ')) AS status,
         CAST(total_amount AS DECIMAL(38, 2)) AS total_amount
  FROM shop_orders)
SELECT * FROM t
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  AND order_date <= TIMESTAMP '2026-10-01 00:00:00'
  AND (total_amount IS NULL OR total_amount >= 0)
"""

CLEAN_ORDER_ITEMS_SQL = f"""
WITH t AS (
  SELECT {_nullify_sql('order_id')} AS order_id,
         {_nullify_sql('product_id')} AS product_id,
         CAST(quantity AS BIGINT) AS quantity,
         CAST(unit_price AS DECIMAL(38, 2)) AS unit_price
  FROM order_lines)
SELECT * FROM t
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  AND (quantity IS NULL OR quantity > 0) AND (unit_price IS NULL OR unit_price >= 0)
"""

CLEAN_PRODUCTS_SQL = f"""
WITH t AS (
  SELECT {_nullify_sql('product_id')} AS product_id,
         trim({_nullify_sql('name')}, ' ') AS name,
         trim({_nullify_sql('category')}, ' ') AS category,
         trim({_nullify_sql('brand')}, ' ') AS brand,
         price
  FROM catalog)
SELECT product_id, name, category, brand, CAST(price AS DECIMAL(10, 2)) AS price FROM t
WHERE product_id IS NOT NULL AND (price IS NULL OR price >= 0)
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH t AS (
  SELECT {_nullify_sql('customer_id')} AS customer_id,
         trim({_nullify_sql('city')}, ' ') AS city,
         lower(trim({_nullify_sql('email')}, ' ')) AS email,
         trim({_nullify_sql('first_name')}, ' ') AS first_name,
         trim({_nullify_sql('last_name')}, ' ') AS last_name,
         signup_date
  FROM shoppers)
SELECT * FROM t
WHERE customer_id IS NOT NULL AND (signup_date IS NULL OR signup_date <= DATE '2026-10-01')
"""

COHORT_SIZES_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(DISTINCT customer_id) AS cohort_size
FROM c WHERE signup_date IS NOT NULL GROUP BY 1
"""
