"""Web-event analytics over flattened events.

Inputs are flattened events (``flatten_web_events``), usually deduplicated by
``dedupe_events``. Event types compare case-insensitively. Group-bys here are
decomposable (counts, sums, min/max), so Spark combines them map-side and a
hot product or session costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def event_type_is(kind: str) -> Column:
    return F.lower(F.col("event_type")) == F.lit(kind)


def dedupe_events(events: DataFrame, key: str = "event_id", order: str = "landed_at") -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order`` value.

    Copies landing at the same time are identical, so the remaining columns
    only break ties between equal rows. One aggregation on the key.
    """
    rest = [c for c in events.columns if c not in (key, order)]
    first = events.groupBy(key).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in events.columns])


def funnel_by_product(events: DataFrame) -> DataFrame:
    counted = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(event_type_is("view")).alias("views"),
        F.count_if(event_type_is("add_to_cart")).alias("add_to_carts"),
        F.count_if(event_type_is("purchase")).alias("purchases"),
    )
    return counted.withColumn(
        "view_to_purchase",
        F.when(F.col("views") > 0, F.col("purchases").cast("double") / F.col("views")),
    )


def merge_sessions(intervals: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge (user_id, session_start, session_end, event_count) intervals into
    maximal sessions: an interval joins the previous one when it starts at
    most ``gap_seconds`` after everything before it ended.

    Merging is associative, so sessions built on parts of a user's events
    (a day, a micro-batch) merge into the sessions of all of them.
    """
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn(
        "_new",
        (
            reach.isNull()
            | (F.timestamp_diff("MICROSECOND", reach, F.col("session_start")) > F.lit(gap_seconds * 1_000_000))
        ).cast("int"),
    )
    grouped = starts.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy("user_id", "_group").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    ).drop("_group")


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each known user's events into sessions.

    A session starts at a user's first event and at every event more than
    ``gap_seconds`` after the previous one; equal timestamps stay together.
    Returns one row per session with its index in time order.

    Events are first sessionized per (user, day), so the event-level sort of
    a very active user is spread over its days; the day-level sessions are
    then merged per user, which only handles session-sized data.
    """
    known = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "timestamp", F.to_date("timestamp").alias("_day")
    )
    by_time = Window.partitionBy("user_id", "_day").orderBy("timestamp")
    prev = F.lag("timestamp").over(by_time)
    starts = known.withColumn(
        "_start",
        (prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col("timestamp")) > F.lit(gap_seconds * 1_000_000))).cast(
            "int"
        ),
    )
    local = starts.withColumn(
        "_local", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    daily = local.groupBy("user_id", "_day", "_local").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    sessions = merge_sessions(daily.drop("_day", "_local"), gap_seconds)
    in_order = Window.partitionBy("user_id").orderBy("session_start")
    return sessions.withColumn("session_index", F.row_number().over(in_order).cast("int"))


def session_summary(events: DataFrame) -> DataFrame:
    per = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.max(event_type_is("purchase")).alias("has_purchase"),
    )
    return per.select(
        "session_id",
        "first_event",
        "last_event",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("first_event"), F.col("last_event")) / F.lit(1_000_000))
        .cast("bigint")
        .alias("duration_seconds"),
        "event_count",
        "product_count",
        F.coalesce(F.col("has_purchase"), F.lit(False)).alias("has_purchase"),
    )


def device_conversion(events: DataFrame) -> DataFrame:
    per = events.where(F.col("session_id").isNotNull()).groupBy("device").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(event_type_is("purchase"), F.col("session_id"))).alias("purchasing_sessions"),
    )
    return per.withColumn("conversion", F.col("purchasing_sessions").cast("double") / F.col("sessions"))


def referrer_attribution(events: DataFrame) -> DataFrame:
    return events.groupBy("referrer").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(event_type_is("purchase")).alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    )


def late_event_report(events: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per landing day: events, those landing more than a day after they
    happened, and the worst delay in whole seconds (truncated)."""
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("landed_at"))
    timed = events.where(F.col("timestamp").isNotNull()).select(
        F.to_date("landed_at").alias("landing_day"), delay.alias("_delay")
    )
    per = timed.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_delay") > F.lit(late_after_hours * 3600 * 1_000_000)).alias("late_events"),
        F.max("_delay").alias("_max_delay"),
    )
    seconds = F.when(
        F.col("_max_delay") >= 0, F.floor(F.col("_max_delay") / F.lit(1_000_000))
    ).otherwise(F.ceil(F.col("_max_delay") / F.lit(1_000_000)))
    return per.select("landing_day", "events", "late_events", seconds.cast("bigint").alias("max_delay_seconds"))


def search_query_counts(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent site-search queries (trimmed, lower-cased)."""
    q = F.lower(F.btrim(F.col("query"), F.lit(" ")))
    searches = events.where(event_type_is("search")).select(q.alias("query"), "user_id").where(
        F.col("query").isNotNull() & (F.col("query") != F.lit(""))
    )
    counted = searches.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )
    return counted.orderBy(F.desc("searches"), F.asc("query")).limit(n)


def daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known visitors per day (HyperLogLog++, ``rsd``)."""
    return events.where(F.col("user_id").isNotNull()).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("visitors")
    )


def top_viewed_products(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed products with their view counts.

    Counting is a map-side-combined aggregation, so exact counts cost no more
    than a sketch here; ties are broken by product id.
    """
    views = events.where(event_type_is("view") & F.col("product_id").isNotNull())
    return views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views")).orderBy(
        F.desc("views"), F.asc("product_id")
    ).limit(n)


def consecutive_view_edges(events: DataFrame) -> DataFrame:
    """Weighted edges a -> b for consecutive product views within a session
    (ordered by timestamp, then event id); a view followed by the same
    product adds nothing.

    Views are paired within (session, day), so a long session's sort is
    spread over its days; the last view of each day is then paired with the
    first view of the session's next day with views, from one row per
    (session, day).
    """
    views = events.where(
        event_type_is("view") & F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
    ).select("session_id", F.to_date("timestamp").alias("_day"), "timestamp", "event_id", "product_id")
    within = Window.partitionBy("session_id", "_day").orderBy("timestamp", "event_id")
    inner = views.select(
        F.col("product_id").alias("src"), F.lead("product_id").over(within).alias("dst")
    )
    point = F.struct("timestamp", "event_id", "product_id")
    ends = views.groupBy("session_id", "_day").agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    days = Window.partitionBy("session_id").orderBy("_day")
    across = ends.select(
        F.col("_last.product_id").alias("src"), F.lead("_first").over(days)["product_id"].alias("dst")
    )
    steps = inner.unionByName(across).where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
    return steps.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))
