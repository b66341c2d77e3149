"""Batch-wise STAGING sync jobs: apply each change version in order and store
the table after every batch.

Storage layout under a job folder: ``<table>/v=<version>`` holds the table as
it stood after that version. A batch writes a new folder and never touches the
one it reads, so a replayed batch simply rewrites its own folder with the same
rows, and a reader only ever opens folders that carry Spark's ``_SUCCESS``
marker, so it never sees a half-written table. The per-batch write also cuts
the lineage, so the plan of batch N does not grow with N.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.changes import VERSION, apply_changes
from cartwheel.operators.clean import DEFAULT_AS_OF, clean_order_items, clean_orders
from cartwheel.operators import marts as M
from cartwheel.plans.staging import ITEM_KEYS, ITEM_VALUES, ORDER_KEYS, ORDER_VALUES
from cartwheel.sources.contracts import (
    STAGING_ORDER_ITEMS,
    STAGING_ORDERS,
    Contract,
    enforce_contract,
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a fully written table (Spark's _SUCCESS marker)."""
    return _exists(spark, f"{path}/_SUCCESS")


def versions_of(log: DataFrame) -> list[int]:
    """The distinct versions of a change log, ascending (one small aggregate)."""
    return [r[0] for r in log.select(VERSION).distinct().orderBy(VERSION).collect()]


def empty_table(spark: SparkSession, contract: Contract) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.type}" for f in contract.fields)
    return spark.createDataFrame([], schema)


def batch_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:09d}"


class BatchTable:
    """A STAGING table stored as one complete folder per applied version."""

    def __init__(self, spark: SparkSession, table_dir: str, contract: Contract):
        self.spark = spark
        self.table_dir = table_dir
        self.contract = contract
        self.version: int | None = None

    def read(self) -> DataFrame:
        if self.version is None:
            return empty_table(self.spark, self.contract)
        return self.spark.read.parquet(batch_path(self.table_dir, self.version))

    def commit(self, df: DataFrame, version: int) -> None:
        path = batch_path(self.table_dir, version)
        if not is_complete(self.spark, path):
            enforce_contract(df, self.contract).write.mode("overwrite").parquet(path)
        self.version = version

    def resume(self, versions: Iterable[int]) -> list[int]:
        """Skip versions already committed by an earlier run; return the rest."""
        todo = []
        for v in versions:
            if not todo and is_complete(self.spark, batch_path(self.table_dir, v)):
                self.version = v
            else:
                todo.append(v)
        return todo


def apply_batch(
    table: BatchTable, changes: DataFrame, keys: list[str], values: list[str], version: int, clashes_fail: bool = True
) -> None:
    """Merge one version's cleaned changes into ``table`` and commit it."""
    table.commit(apply_changes(table.read(), changes, keys, values, clashes_fail), version)


def sync_log(
    spark: SparkSession,
    log: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    keys: list[str],
    values: list[str],
    table_dir: str,
    contract: Contract,
    before_batch: Callable[[int], None] | None = None,
    clashes_fail: bool = True,
) -> DataFrame:
    """Apply every version of ``log`` in ascending order, one batch each,
    after ``before_batch`` has done what must precede that version."""
    table = BatchTable(spark, table_dir, contract)
    cleaned = clean(log)
    for v in table.resume(versions_of(log)):
        if before_batch is not None:
            before_batch(v)
        apply_batch(table, cleaned.where(F.col(VERSION) == v), keys, values, v, clashes_fail)
    return table.read()


def staging_orders_sync(spark: SparkSession, order_log: DataFrame, table_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """STAGING orders from the order change log, merged batch by batch on order_id."""
    return sync_log(
        spark, order_log, lambda d: clean_orders(d, as_of), ORDER_KEYS, ORDER_VALUES, table_dir, STAGING_ORDERS
    )


def staging_order_items_sync(
    spark: SparkSession, order_log: DataFrame, item_log: DataFrame, job_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """STAGING order items from the item log, merged on (order_id, product_id).

    Before each batch STAGING orders are brought to the same version, so no
    stored item table is ahead of its orders.
    """

    def orders_first(version: int) -> None:
        staging_orders_sync(spark, order_log.where(F.col(VERSION) <= version), f"{job_dir}/orders", as_of)

    table_dir = f"{job_dir}/order_items"
    return sync_log(
        spark, item_log, clean_order_items, ITEM_KEYS, ITEM_VALUES, table_dir, STAGING_ORDER_ITEMS, orders_first, clashes_fail=False
    )


# --- marts kept current after every batch ---------------------------------

MART_NAMES = ("daily_revenue", "top_products", "customer_cohorts")


def compute_marts(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_revenue": M.daily_revenue(orders, items),
        "top_products": M.top_products(orders, items, products),
        "customer_cohorts": M.customer_cohorts(customers, orders),
    }


def write_concurrently(spark: SparkSession, outputs: list[tuple[DataFrame, str]]) -> None:
    """Write independent tables as concurrent Spark jobs (one driver thread
    each), skipping folders already complete."""
    todo = [(df, path) for df, path in outputs if not is_complete(spark, path)]
    if not todo:
        return
    with ThreadPoolExecutor(max_workers=len(todo)) as pool:
        for future in [pool.submit(lambda d, p: d.write.mode("overwrite").parquet(p), df, path) for df, path in todo]:
            future.result()


def refresh_marts(marts: dict[str, DataFrame], mart_dir: str, version: int, spark: SparkSession) -> None:
    """Store each mart for ``version`` in its own folder; readers pick the
    latest complete folder, so a half-written mart is never visible."""
    write_concurrently(spark, [(df, batch_path(f"{mart_dir}/{name}", version)) for name, df in marts.items()])


def latest_complete(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the highest version of ``table_dir`` that is fully written."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(base) if s.getPath().getName().startswith("v="))
    for name in reversed(names):
        path = f"{table_dir}/{name}"
        if is_complete(spark, path):
            return path
    return None


def sync_with_marts(
    spark: SparkSession,
    order_log: DataFrame,
    item_log: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    job_dir: str,
    as_of=DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """Apply both logs version by version (orders first, then items) and
    rewrite the three marts after every version. Returns the stored tables."""
    orders = BatchTable(spark, f"{job_dir}/orders", STAGING_ORDERS)
    items = BatchTable(spark, f"{job_dir}/order_items", STAGING_ORDER_ITEMS)
    clean_o = clean_orders(order_log, as_of)
    clean_i = clean_order_items(item_log)
    all_versions = sorted(set(versions_of(order_log)) | set(versions_of(item_log)))
    products = products.cache()
    customers = customers.cache()
    for v in all_versions:
        o_changes = clean_o.where(F.col(VERSION) == v)
        if not o_changes.isEmpty():
            apply_batch(orders, o_changes, ORDER_KEYS, ORDER_VALUES, v)
        i_changes = clean_i.where(F.col(VERSION) == v)
        if not i_changes.isEmpty():
            apply_batch(items, i_changes, ITEM_KEYS, ITEM_VALUES, v, clashes_fail=False)
        refresh_marts(compute_marts(orders.read(), items.read(), products, customers), f"{job_dir}/marts", v, spark)
    out = {"orders": orders.read(), "order_items": items.read()}
    for name in MART_NAMES:
        path = latest_complete(spark, f"{job_dir}/marts/{name}")
        out[name] = spark.read.parquet(path)
    return out
