"""Reading the landed tables of a data folder by name.

A data folder holds one Parquet file (or folder) per table, ``<name>.parquet``.
Readers are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.text import nullify_tokens

# Names of the shop's landed tables in a data folder.
CUSTOMER_EXPORT = "shoppers"
PRODUCT_LIST = "catalog"
ORDER_FILES = "shop_orders"
ORDER_ITEM_FILES = "order_lines"
WEB_EVENT_FILES = "web_events"
ORDER_LOG = "order_changes"
ORDER_ITEM_LOG = "line_changes"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """RAW orders: the landed order rows with null tokens read as NULL."""
    return nullify_tokens(read_table(spark, root, ORDER_FILES))


def raw_order_items(spark: SparkSession, root: str) -> DataFrame:
    return nullify_tokens(read_table(spark, root, ORDER_ITEM_FILES))


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return nullify_tokens(read_table(spark, root, CUSTOMER_EXPORT))


def raw_products(spark: SparkSession, root: str) -> DataFrame:
    return nullify_tokens(read_table(spark, root, PRODUCT_LIST), ["product_id", "name", "category", "brand"])
