"""Analytics and data-quality jobs over a data folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import baskets as B
from cartwheel.operators import customers as C
from cartwheel.operators import products as P
from cartwheel.operators.clean import (
    DEFAULT_AS_OF,
    clean_customers,
    customer_rules,
    first_failure,
    normalise_customers,
    normalise_order_items,
    normalise_orders,
    normalise_products,
    order_item_rules,
    order_rules,
    product_rules,
    shred_web_events,
    web_event_rules,
)
from cartwheel.plans.staging import staged_customers, staged_items, staged_orders, staged_products
from cartwheel.plans.web import SHREDDED_WEB_EVENTS_SQL, deduped_events
from cartwheel.session import work_dir
from cartwheel.sources.tables import (
    CUSTOMER_EXPORT,
    ORDER_LOG,
    PRODUCT_LIST,
    WEB_EVENT_FILES,
    raw_customers,
    raw_order_items,
    raw_orders,
    raw_products,
    read_table,
)

RAW_SOURCES = {
    "shop_orders": (raw_orders, normalise_orders, lambda: order_rules(DEFAULT_AS_OF)),
    "order_lines": (raw_order_items, normalise_order_items, order_item_rules),
    "catalog": (raw_products, normalise_products, product_rules),
    "shoppers": (raw_customers, normalise_customers, lambda: customer_rules(DEFAULT_AS_OF)),
}


# --- data quality ---------------------------------------------------------


def cleaning_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected by each cleaning rule, named by the first failing column."""
    parts = []
    for table, (read, normalise, rules) in RAW_SOURCES.items():
        tagged = normalise(read(spark, root)).select(first_failure(rules(), "column").alias("rule"))
        parts.append(tagged.select(F.lit(table).alias("table_name"), "rule"))
    events = shred_web_events(read_table(spark, root, WEB_EVENT_FILES)).select(
        F.lit("web_events").alias("table_name"), first_failure(web_event_rules(DEFAULT_AS_OF), "column").alias("rule")
    )
    parts.append(events)
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.where(F.col("rule").isNotNull()).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("rejected")
    )


def rejected_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order change rows the cleaning rules reject, with the first rule broken."""
    log = normalise_orders(read_table(spark, root, ORDER_LOG))
    return log.select(
        "_row_id", "_version", "_action", "order_id", first_failure(order_rules(DEFAULT_AS_OF)).alias("reason")
    ).where(F.col("reason").isNotNull())


def audit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the RAW tables."""
    customers = raw_customers(spark, root)
    orders = raw_orders(spark, root)
    products = raw_products(spark, root)
    items = raw_order_items(spark, root)

    def duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        known = F.lit(True)
        for k in keys:
            known = known & F.col(k).isNotNull()
        keyed = df.where(known)
        dup = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return dup.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"
        )

    def orphans(df: DataFrame, table: str, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
        known = ref.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull())
        # Counted per key before the join, so a very common key is one row in it.
        held = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        missing = held.join(known, key, "left_anti")
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(f"orphan_{key}").alias("rule"), "violations"
        )

    parts = [
        duplicates(customers, "customers", ["customer_id"]),
        duplicates(orders, "orders", ["order_id"]),
        duplicates(products, "products", ["product_id"]),
        duplicates(items, "order_items", ["order_id", "product_id"]),
        orphans(orders, "orders", "customer_id", customers, "customer_id"),
        orphans(items, "order_items", "order_id", orders, "order_id"),
        orphans(items, "order_items", "product_id", products, "product_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- customers ------------------------------------------------------------


def latest_customer_records(spark: SparkSession, root: str) -> DataFrame:
    rows = clean_customers(read_table(spark, root, CUSTOMER_EXPORT), DEFAULT_AS_OF, keep=("updated_at",))
    return C.latest_records(rows.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz")))


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The stored history of customers after the latest day's versions have arrived.

    The history up to the day before is written first; the versions of the
    latest day then close the intervals that they follow.
    """
    rows = clean_customers(read_table(spark, root, CUSTOMER_EXPORT), DEFAULT_AS_OF, keep=("updated_at",))
    rows = rows.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    latest = F.lit(rows.agg(F.max(F.to_date("updated_at"))).first()[0]).cast("date")
    arrived = F.coalesce(F.to_date("updated_at") >= latest, F.lit(False))
    folder = work_dir(spark, "customer-history")
    C.scd2_history(rows.where(~arrived)).write.parquet(f"{folder}/before")
    before = spark.read.parquet(f"{folder}/before")
    arrivals = rows.where(arrived).withColumnRenamed("updated_at", "valid_from")
    C.close_intervals(before, arrivals).select(before.columns).write.parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


def cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return C.cohort_retention_matrix(staged_customers(spark, root), staged_orders(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_rfm(staged_orders(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return C.customer_segments(C.customer_rfm(staged_orders(spark, root)))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return C.identity_clusters(staged_customers(spark, root), deduped_events(spark, root))


# --- baskets and products ---------------------------------------------------


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return B.basket_pairs(staged_orders(spark, root), staged_items(spark, root))


def basket_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return B.frequent_itemsets(staged_orders(spark, root), staged_items(spark, root))


def basket_association_rules(spark: SparkSession, root: str) -> DataFrame:
    return B.association_rules(staged_orders(spark, root), staged_items(spark, root))


def product_tag_revenue(spark: SparkSession, root: str) -> DataFrame:
    return P.tag_revenue(read_table(spark, root, PRODUCT_LIST), staged_orders(spark, root), staged_items(spark, root))


def product_attribute_keys(spark: SparkSession, root: str) -> DataFrame:
    return P.attribute_keys(read_table(spark, root, PRODUCT_LIST))


def price_deviation(spark: SparkSession, root: str) -> DataFrame:
    return P.price_deviation(staged_products(spark, root), staged_orders(spark, root), staged_items(spark, root))


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return P.revenue_by_category_month(staged_orders(spark, root), staged_items(spark, root), staged_products(spark, root))


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return P.order_reconciliation(staged_orders(spark, root), staged_items(spark, root))


def approx_basket_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of staged order amounts (rank error
    at most n / ``accuracy``); no rows when there is no amount."""
    probs = [0.5, 0.9, 0.99]
    amounts = staged_orders(spark, root).where(F.col("total_amount").isNotNull())
    q = amounts.agg(F.percentile_approx("total_amount", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n"))
    return q.where(F.col("_n") > 0).select(
        F.posexplode("_q").alias("_i", "amount")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("quantile"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return P.demand_forecast(staged_orders(spark, root), staged_items(spark, root))


# --- RAW order files -------------------------------------------------------


def merge_landed_orders(current: DataFrame, landed: DataFrame) -> DataFrame:
    """``current`` with the rows of ``landed`` files that are later than those it has; a replayed file changes nothing."""
    return C.latest_records(current.unionByName(landed), key="order_id", order="landed_at").select(*current.columns)


def upsert_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current RAW orders: per order_id, the row from the latest landed file.

    The stored table of all earlier landings takes in the latest one.
    """
    raw = raw_orders(spark, root).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"),
        "source_file",
        "landed_at",
    )
    latest = F.lit(raw.agg(F.max("landed_at").cast("string")).first()[0]).cast(raw.schema["landed_at"].dataType)
    arrived = F.coalesce(F.col("landed_at") >= latest, F.lit(False))
    folder = work_dir(spark, "current-orders")
    merge_landed_orders(raw.limit(0), raw.where(~arrived)).write.parquet(f"{folder}/before")
    merge_landed_orders(spark.read.parquet(f"{folder}/before"), raw.where(arrived)).write.parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


def order_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its first and last landed status and how many landings it had."""
    rows = normalise_orders(raw_orders(spark, root)).select("order_id", "landed_at", "status").distinct()
    per = rows.groupBy("order_id").agg(
        F.min(F.struct("landed_at", "status")).alias("_first"),
        F.max(F.struct("landed_at", "status")).alias("_last"),
        F.count_distinct("landed_at").alias("versions"),
    )
    return per.select(
        "order_id",
        F.col("_first.landed_at").cast("timestamp_ntz").alias("first_landed_at"),
        F.col("_last.landed_at").cast("timestamp_ntz").alias("last_landed_at"),
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("last_status"),
        "versions",
    )


# --- reference SQL (DuckDB, over the landed tables registered as views) ----


def _n(col: str) -> str:
    return f"CASE WHEN {col} IN ('NULL', 'null', '') THEN NULL ELSE {col} END"


QUARANTINE_REJECTED_ORDERS_SQL = f"""
WITH c AS (
  SELECT _row_id, _version, _action, {_n('order_id')} AS order_id, {_n('customer_id')} AS customer_id,
         order_date, total_amount FROM order_changes)
SELECT _row_id, _version, _action, order_id,
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN order_date IS NULL THEN 'missing_order_date'
            WHEN order_date > TIMESTAMP '2026-10-01 00:00:00' THEN 'future_order_date'
            WHEN total_amount < 0 THEN 'negative_amount' END AS reason
FROM c WHERE reason IS NOT NULL
"""

CLEANING_REJECT_COUNTS_SQL = f"""
WITH r AS (
  SELECT 'shop_orders' AS table_name,
         CASE WHEN {_n('order_id')} IS NULL THEN 'order_id'
              WHEN {_n('customer_id')} IS NULL THEN 'customer_id'
              WHEN order_date IS NULL OR order_date > TIMESTAMP '2026-10-01 00:00:00' THEN 'order_date'
              WHEN total_amount < 0 THEN 'total_amount' END AS rule
  FROM shop_orders
  UNION ALL
  SELECT 'order_lines',
         CASE WHEN {_n('order_id')} IS NULL THEN 'order_id'
              WHEN {_n('product_id')} IS NULL THEN 'product_id'
              WHEN quantity <= 0 THEN 'quantity'
              WHEN unit_price < 0 THEN 'unit_price' END
  FROM order_lines
  UNION ALL
  SELECT 'catalog',
         CASE WHEN {_n('product_id')} IS NULL THEN 'product_id' WHEN price < 0 THEN 'price' END
  FROM catalog
  UNION ALL
  SELECT 'shoppers',
         CASE WHEN {_n('customer_id')} IS NULL THEN 'customer_id'
              WHEN signup_date > DATE '2026-10-01' THEN 'signup_date' END
  FROM shoppers
  UNION ALL
  SELECT 'web_events',
         CASE WHEN event_id IS NULL THEN 'event_id'
              WHEN timestamp IS NULL OR timestamp > TIMESTAMP '2026-10-01 00:00:00' THEN 'timestamp' END
  FROM (__SHREDDED__))
SELECT table_name, rule, count(*) AS rejected FROM r WHERE rule IS NOT NULL GROUP BY ALL
""".replace("__SHREDDED__", SHREDDED_WEB_EVENTS_SQL)

AUDIT_KEYS_SQL = f"""
WITH c AS (SELECT {_n('customer_id')} AS customer_id FROM shoppers),
o AS (SELECT {_n('order_id')} AS order_id, {_n('customer_id')} AS customer_id FROM shop_orders),
p AS (SELECT {_n('product_id')} AS product_id FROM catalog),
i AS (SELECT {_n('order_id')} AS order_id, {_n('product_id')} AS product_id FROM order_lines)
SELECT 'customers' AS table_name, 'duplicate_key' AS rule,
       (SELECT count(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'orders', 'duplicate_key',
       (SELECT count(*) FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'products', 'duplicate_key',
       (SELECT count(*) FROM (SELECT product_id FROM p WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'order_items', 'duplicate_key',
       (SELECT count(*) FROM (SELECT order_id, product_id FROM i WHERE order_id IS NOT NULL
                              AND product_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'orders', 'orphan_customer_id',
       (SELECT count(*) FROM o WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'order_items', 'orphan_order_id',
       (SELECT count(*) FROM i WHERE order_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_items', 'orphan_product_id',
       (SELECT count(*) FROM i WHERE product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = i.product_id))
"""

_CLEAN_CUSTOMERS_WITH_UPDATE_SQL = f"""
SELECT * FROM (
  SELECT {_n('customer_id')} AS customer_id, trim({_n('city')}, ' ') AS city,
         lower(trim({_n('email')}, ' ')) AS email, trim({_n('first_name')}, ' ') AS first_name,
         trim({_n('last_name')}, ' ') AS last_name, signup_date, CAST(updated_at AS TIMESTAMP) AS updated_at
  FROM shoppers)
WHERE customer_id IS NOT NULL AND (signup_date IS NULL OR signup_date <= DATE '2026-10-01')
"""

LATEST_CUSTOMER_RECORDS_SQL = f"""
SELECT * FROM ({_CLEAN_CUSTOMERS_WITH_UPDATE_SQL})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT customer_id, city, email, first_name, last_name, signup_date, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM ({_CLEAN_CUSTOMERS_WITH_UPDATE_SQL}))
"""

UPSERT_RAW_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT {_n('order_id')} AS order_id, {_n('customer_id')} AS customer_id, order_date,
         {_n('status')} AS status, CAST(total_amount AS DECIMAL(38, 2)) AS total_amount, source_file, landed_at
  FROM shop_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
"""

ORDER_STATUS_TIMELINE_SQL = f"""
WITH r AS (
  SELECT DISTINCT {_n('order_id')} AS order_id, landed_at, upper(trim({_n('status')}, ' ')) AS status
  FROM shop_orders)
SELECT order_id, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       first(status ORDER BY landed_at ASC, status ASC NULLS FIRST) AS first_status,
       first(status ORDER BY landed_at DESC, status DESC NULLS LAST) AS last_status,
       count(DISTINCT landed_at) AS versions
FROM r GROUP BY order_id
"""

PRODUCT_ATTRIBUTE_KEYS_SQL = f"""
SELECT k AS attribute_key, count(DISTINCT product_id) AS product_count
FROM (SELECT {_n('product_id')} AS product_id, unnest(json_keys(attributes)) AS k
      FROM catalog WHERE attributes IS NOT NULL)
WHERE product_id IS NOT NULL GROUP BY k
"""


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten not-yet-bought products per known customer (implicit-feedback ALS)."""
    from cartwheel.operators.recommend import recommend_products

    return recommend_products(deduped_events(spark, root), staged_orders(spark, root), staged_items(spark, root))


# --- change pipeline monitoring ----------------------------------------------


def change_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per change feed and version: plain inserts, plain deletes, update pairs
    and the rows the cleaning rules reject, with the commit time. It is the
    view an operator watches to see what each batch carried into STAGING."""
    from cartwheel.sources.tables import ORDER_ITEM_LOG

    def report(log: DataFrame, feed: str, rejected) -> DataFrame:
        is_insert = F.col("_action") == F.lit("INSERT")
        return log.groupBy("_version").agg(
            F.lit(feed).alias("feed"),
            F.max("_committed_at").cast("timestamp_ntz").alias("committed_at"),
            F.count_if(is_insert & ~F.col("_is_update")).alias("inserts"),
            F.count_if(~is_insert & ~F.col("_is_update")).alias("deletes"),
            F.count_if(is_insert & F.col("_is_update")).alias("updates"),
            F.count_if(rejected.isNotNull()).alias("rejected"),
        )

    orders = normalise_orders(read_table(spark, root, ORDER_LOG))
    items = normalise_order_items(read_table(spark, root, ORDER_ITEM_LOG))
    out = report(orders, "orders", first_failure(order_rules(DEFAULT_AS_OF))).unionByName(
        report(items, "order_items", first_failure(order_item_rules()))
    )
    return out.select(
        "feed", F.col("_version").alias("version"), "committed_at", "inserts", "deletes", "updates", "rejected"
    )


CHANGE_BATCH_REPORT_SQL = f"""
SELECT 'orders' AS feed, _version AS version, CAST(max(_committed_at) AS TIMESTAMP) AS committed_at,
       count_if(coalesce(_action = 'INSERT' AND NOT _is_update, false)) AS inserts,
       count_if(coalesce(_action = 'DELETE' AND NOT _is_update, false)) AS deletes,
       count_if(coalesce(_action = 'INSERT' AND _is_update, false)) AS updates,
       count_if(coalesce({_n('order_id')} IS NULL OR {_n('customer_id')} IS NULL OR order_date IS NULL
                OR order_date > TIMESTAMP '2026-10-01 00:00:00' OR total_amount < 0, false)) AS rejected
FROM order_changes GROUP BY _version
UNION ALL
SELECT 'order_items', _version, CAST(max(_committed_at) AS TIMESTAMP),
       count_if(coalesce(_action = 'INSERT' AND NOT _is_update, false)),
       count_if(coalesce(_action = 'DELETE' AND NOT _is_update, false)),
       count_if(coalesce(_action = 'INSERT' AND _is_update, false)),
       count_if(coalesce({_n('order_id')} IS NULL OR {_n('product_id')} IS NULL OR quantity <= 0 OR unit_price < 0, false))
FROM line_changes GROUP BY _version
"""


def refund_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of category revenue on returned or cancelled orders."""
    return P.refund_rate_by_category(staged_orders(spark, root), staged_items(spark, root), staged_products(spark, root))
