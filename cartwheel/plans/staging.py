"""STAGING tables derived from a data folder.

``staged_orders`` and ``staged_items`` are the tables that the batch-wise sync
jobs (``cartwheel.plans.sync``) leave after applying every version of the
change logs; here they are computed in one pass with
``replay_changes``, which is how the marts and analytics read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.changes import replay_changes
from cartwheel.operators.clean import (
    DEFAULT_AS_OF,
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_products,
    flatten_web_events,
)
from cartwheel.sources.contracts import STAGING_ORDER_ITEMS, STAGING_ORDERS, enforce_contract
from cartwheel.sources.tables import (
    CUSTOMER_EXPORT,
    ORDER_ITEM_LOG,
    ORDER_LOG,
    PRODUCT_LIST,
    WEB_EVENT_FILES,
    read_table,
)

ORDER_KEYS = ["order_id"]
ORDER_VALUES = ["customer_id", "order_date", "status", "total_amount"]
ITEM_KEYS = ["order_id", "product_id"]
ITEM_VALUES = ["quantity", "unit_price"]


def staged_orders(spark: SparkSession, root: str, upto_version: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """STAGING orders after applying the order log up to ``upto_version``."""
    changes = clean_orders(read_table(spark, root, ORDER_LOG), as_of)
    return enforce_contract(replay_changes(changes, ORDER_KEYS, ORDER_VALUES, upto_version), STAGING_ORDERS)


def staged_items(spark: SparkSession, root: str, upto_version: int | None = None) -> DataFrame:
    """STAGING order items after applying the item log up to ``upto_version``."""
    changes = clean_order_items(read_table(spark, root, ORDER_ITEM_LOG))
    # An order may hold a product twice, and both lines may change in one version.
    return enforce_contract(replay_changes(changes, ITEM_KEYS, ITEM_VALUES, upto_version, clashes_fail=False), STAGING_ORDER_ITEMS)


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    return clean_products(read_table(spark, root, PRODUCT_LIST))


def staged_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return clean_customers(read_table(spark, root, CUSTOMER_EXPORT), as_of)


def staged_web_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    return flatten_web_events(read_table(spark, root, WEB_EVENT_FILES), as_of, keep=keep)
