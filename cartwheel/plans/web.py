"""Web-event jobs over a data folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.events import FLAT_EVENT_COLUMNS
from cartwheel.operators import web as W
from cartwheel.operators.clean import DEFAULT_AS_OF, flatten_web_events, shred_web_events
from cartwheel.operators.graph import pagerank
from cartwheel.sources.tables import WEB_EVENT_FILES, read_table


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEB_EVENT_FILES)


def flatten_web_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed web events with an id and a known, non-future time."""
    return flatten_web_events(landed_events(spark, root), DEFAULT_AS_OF)


def deduped_events(spark: SparkSession, root: str, with_query: bool = False) -> DataFrame:
    """Flattened events, one row per event_id (the copy that landed first)."""
    flat = flatten_web_events(landed_events(spark, root), DEFAULT_AS_OF, keep=("landed_at",), with_query=with_query)
    return W.dedupe_events(flat)


def dedupe_web_events(spark: SparkSession, root: str) -> DataFrame:
    return deduped_events(spark, root).select(*FLAT_EVENT_COLUMNS, "landed_at")


def funnel_by_product(spark: SparkSession, root: str) -> DataFrame:
    return W.funnel_by_product(deduped_events(spark, root))


def sessionize_web_events(spark: SparkSession, root: str) -> DataFrame:
    return W.sessionize(deduped_events(spark, root)).select(
        "user_id", "session_index", "session_start", "session_end", "event_count"
    )


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return W.session_summary(deduped_events(spark, root))


def device_conversion(spark: SparkSession, root: str) -> DataFrame:
    return W.device_conversion(deduped_events(spark, root))


def referrer_attribution(spark: SparkSession, root: str) -> DataFrame:
    return W.referrer_attribution(deduped_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document with a parsable time counts, copies included."""
    return W.late_event_report(shred_web_events(landed_events(spark, root), keep=("landed_at",)))


def search_query_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.search_query_counts(deduped_events(spark, root, with_query=True))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return W.daily_visitors(deduped_events(spark, root))


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return W.top_viewed_products(deduped_events(spark, root))


def product_coview_rank(spark: SparkSession, root: str) -> DataFrame:
    ranks = pagerank(W.consecutive_view_edges(deduped_events(spark, root)))
    return ranks.select(F.col("node").alias("product_id"), "rank")


# --- reference SQL (DuckDB, over the landed tables registered as views) ----


def _json_text_sql(path: str) -> str:
    value = f"json_extract_string(event, '{path}')"
    return f"CASE WHEN {value} IN ('NULL', 'null', '') THEN NULL ELSE {value} END"


_EVENT_TIME_SQL = (
    "CASE WHEN regexp_matches(ts_text, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z?$') "
    "THEN TRY_CAST(regexp_replace(ts_text, 'Z$', '') AS TIMESTAMP) END"
)

# Every landed document shredded into typed columns, without any filter.
SHREDDED_WEB_EVENTS_SQL = f"""
SELECT event_id, ip, referrer, device, event_type, product_id, session_id, user_id,
       {_EVENT_TIME_SQL} AS timestamp, query, landed_at
FROM (
  SELECT {_json_text_sql('$.event_id')} AS event_id,
         {_json_text_sql('$.context.ip')} AS ip,
         {_json_text_sql('$.context.referrer')} AS referrer,
         {_json_text_sql('$.device')} AS device,
         {_json_text_sql('$.event_type')} AS event_type,
         {_json_text_sql('$.product_id')} AS product_id,
         {_json_text_sql('$.session_id')} AS session_id,
         {_json_text_sql('$.user_id')} AS user_id,
         {_json_text_sql('$.timestamp')} AS ts_text,
         json_extract_string(event, '$.query') AS query,
         CAST(landed_at AS TIMESTAMP) AS landed_at
  FROM web_events)
"""

FLATTEN_WEB_EVENTS_SQL = f"""
SELECT event_id, ip, referrer, device, event_type, product_id, session_id, user_id, timestamp
FROM ({SHREDDED_WEB_EVENTS_SQL})
WHERE event_id IS NOT NULL AND timestamp IS NOT NULL AND timestamp <= TIMESTAMP '2026-10-01 00:00:00'
"""

_DEDUPED_WITH_QUERY_SQL = f"""
SELECT * FROM ({SHREDDED_WEB_EVENTS_SQL})
WHERE event_id IS NOT NULL AND timestamp IS NOT NULL AND timestamp <= TIMESTAMP '2026-10-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at) = 1
"""

DEDUPE_WEB_EVENTS_SQL = f"""
SELECT event_id, ip, referrer, device, event_type, product_id, session_id, user_id, timestamp, landed_at
FROM ({_DEDUPED_WITH_QUERY_SQL})
"""

FUNNEL_BY_PRODUCT_SQL = f"""
SELECT product_id,
       count_if(coalesce(lower(event_type) = 'view', false)) AS views,
       count_if(coalesce(lower(event_type) = 'add_to_cart', false)) AS add_to_carts,
       count_if(coalesce(lower(event_type) = 'purchase', false)) AS purchases,
       CASE WHEN count_if(coalesce(lower(event_type) = 'view', false)) > 0
            THEN count_if(coalesce(lower(event_type) = 'purchase', false)) / count_if(coalesce(lower(event_type) = 'view', false)) END
         AS view_to_purchase
FROM ({DEDUPE_WEB_EVENTS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
"""

SESSIONIZE_WEB_EVENTS_SQL = f"""
WITH e AS (SELECT user_id, timestamp FROM ({DEDUPE_WEB_EVENTS_SQL}) WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, timestamp,
         CASE WHEN lag(timestamp) OVER w IS NULL
                OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS idx FROM g)
SELECT user_id, CAST(idx AS INTEGER) AS session_index, min(timestamp) AS session_start,
       max(timestamp) AS session_end, count(*) AS event_count
FROM n GROUP BY user_id, idx
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(timestamp) AS first_event, max(timestamp) AS last_event,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000000 AS duration_seconds,
       count(*) AS event_count, count(DISTINCT product_id) AS product_count,
       bool_or(lower(event_type) = 'purchase') AS has_purchase
FROM ({DEDUPE_WEB_EVENTS_SQL}) WHERE session_id IS NOT NULL GROUP BY session_id
"""

DEVICE_CONVERSION_SQL = f"""
SELECT device, count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN lower(event_type) = 'purchase' THEN session_id END) AS purchasing_sessions,
       count(DISTINCT CASE WHEN lower(event_type) = 'purchase' THEN session_id END)
         / count(DISTINCT session_id) AS conversion
FROM ({DEDUPE_WEB_EVENTS_SQL}) WHERE session_id IS NOT NULL GROUP BY device
"""

REFERRER_ATTRIBUTION_SQL = f"""
SELECT referrer, count(DISTINCT session_id) AS sessions,
       count_if(coalesce(lower(event_type) = 'purchase', false)) AS purchases, count(DISTINCT user_id) AS users
FROM ({DEDUPE_WEB_EVENTS_SQL}) GROUP BY referrer
"""

LATE_EVENT_REPORT_SQL = f"""
WITH d AS (
  SELECT CAST(landed_at AS DATE) AS landing_day, epoch_us(landed_at) - epoch_us(timestamp) AS delay
  FROM ({SHREDDED_WEB_EVENTS_SQL}) WHERE timestamp IS NOT NULL)
SELECT landing_day, count(*) AS events, count_if(coalesce(delay > 86400000000, false)) AS late_events,
       CASE WHEN max(delay) >= 0 THEN max(delay) // 1000000 ELSE -((-max(delay)) // 1000000) END
         AS max_delay_seconds
FROM d GROUP BY landing_day
"""

SEARCH_QUERY_COUNTS_SQL = f"""
WITH s AS (
  SELECT lower(trim(query, ' ')) AS query, user_id FROM ({_DEDUPED_WITH_QUERY_SQL})
  WHERE lower(event_type) = 'search')
SELECT query, count(*) AS searches, count(DISTINCT user_id) AS users
FROM s WHERE query IS NOT NULL AND query <> '' GROUP BY query
ORDER BY searches DESC, query LIMIT 50
"""
