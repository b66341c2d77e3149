"""Cleaning rules that carry RAW rows into STAGING.

Each feed has an ordered list of rules. A rule names the column it tests, the
reason reported when it fails, and the predicate a valid row satisfies. The
cleaner keeps the rows that pass every rule; the quarantine and reject-count
reports use the same lists, so the three always agree.

All cleaners work row by row (no shuffle) and pass unknown columns through,
which lets change-log columns ride along with the payload.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.events import FLAT_EVENT_COLUMNS, event_fields, parse_events
from cartwheel.functions.text import ascii_trim, null_if_token, timestamp_ntz_literal

# The cut-off time of jobs over the sample shop, whose data ends then. Cleaners
# themselves reject rows dated after the current time unless given another.
DEFAULT_AS_OF = dt.datetime(2026, 10, 1, 0, 0, 0)


@dataclass(frozen=True)
class Rule:
    column: str
    reason: str
    valid: Column


def _ts(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return timestamp_ntz_literal(as_of)


def _day(as_of: dt.datetime | str | None) -> Column:
    return F.to_date(_ts(as_of))


def order_rules(as_of=None) -> list[Rule]:
    return [
        Rule("order_id", "missing_order_id", F.col("order_id").isNotNull()),
        Rule("customer_id", "missing_customer_id", F.col("customer_id").isNotNull()),
        Rule("order_date", "missing_order_date", F.col("order_date").isNotNull()),
        Rule("order_date", "future_order_date", F.col("order_date") <= _ts(as_of)),
        Rule(
            "total_amount",
            "negative_amount",
            F.col("total_amount").isNull() | (F.col("total_amount") >= 0),
        ),
    ]


def order_item_rules() -> list[Rule]:
    return [
        Rule("order_id", "missing_order_id", F.col("order_id").isNotNull()),
        Rule("product_id", "missing_product_id", F.col("product_id").isNotNull()),
        Rule("quantity", "non_positive_quantity", F.col("quantity").isNull() | (F.col("quantity") > 0)),
        Rule(
            "unit_price",
            "negative_unit_price",
            F.col("unit_price").isNull() | (F.col("unit_price") >= 0),
        ),
    ]


def product_rules() -> list[Rule]:
    return [
        Rule("product_id", "missing_product_id", F.col("product_id").isNotNull()),
        Rule("price", "negative_price", F.col("price").isNull() | (F.col("price") >= 0)),
    ]


def customer_rules(as_of=None) -> list[Rule]:
    return [
        Rule("customer_id", "missing_customer_id", F.col("customer_id").isNotNull()),
        Rule(
            "signup_date",
            "future_signup_date",
            F.col("signup_date").isNull() | (F.col("signup_date") <= _day(as_of)),
        ),
    ]


def web_event_rules(as_of=None) -> list[Rule]:
    return [
        Rule("event_id", "missing_event_id", F.col("event_id").isNotNull()),
        Rule("timestamp", "missing_timestamp", F.col("timestamp").isNotNull()),
        Rule("timestamp", "future_timestamp", F.col("timestamp") <= _ts(as_of)),
    ]


def passes(rules: list[Rule]) -> Column:
    """True when a row satisfies every rule (NULL tests count as failures)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.coalesce(r.valid, F.lit(False))
    return cond


def first_failure(rules: list[Rule], attr: str = "reason") -> Column:
    """The ``reason`` (or ``column``) of the first rule a row breaks, else NULL."""
    out = None
    for r in rules:
        broken = ~F.coalesce(r.valid, F.lit(False))
        label = F.lit(getattr(r, attr))
        out = F.when(broken, label) if out is None else out.when(broken, label)
    return out


# --- normalisation of the payload columns ---------------------------------


def _passthrough(df: DataFrame, done: list[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns if c not in done]


def normalise_orders(df: DataFrame) -> DataFrame:
    """Null tokens to NULL and status trimmed and upper-cased; ids untouched."""
    cols = ["order_id", "customer_id", "order_date", "status", "total_amount"]
    return df.select(
        null_if_token(F.col("order_id")).alias("order_id"),
        null_if_token(F.col("customer_id")).alias("customer_id"),
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        F.upper(ascii_trim(null_if_token(F.col("status")))).alias("status"),
        F.col("total_amount").cast("decimal(38,2)").alias("total_amount"),
        *_passthrough(df, cols),
    )


def normalise_order_items(df: DataFrame) -> DataFrame:
    cols = ["order_id", "product_id", "quantity", "unit_price"]
    return df.select(
        null_if_token(F.col("order_id")).alias("order_id"),
        null_if_token(F.col("product_id")).alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price").cast("decimal(38,2)").alias("unit_price"),
        *_passthrough(df, cols),
    )


def normalise_products(df: DataFrame) -> DataFrame:
    cols = ["product_id", "name", "category", "brand", "price", "attributes", "tags"]
    return df.select(
        null_if_token(F.col("product_id")).alias("product_id"),
        ascii_trim(null_if_token(F.col("name"))).alias("name"),
        ascii_trim(null_if_token(F.col("category"))).alias("category"),
        ascii_trim(null_if_token(F.col("brand"))).alias("brand"),
        F.col("price").alias("price"),
        *_passthrough(df, cols),
    )


def normalise_customers(df: DataFrame) -> DataFrame:
    cols = ["customer_id", "city", "email", "first_name", "last_name", "signup_date"]
    return df.select(
        null_if_token(F.col("customer_id")).alias("customer_id"),
        ascii_trim(null_if_token(F.col("city"))).alias("city"),
        F.lower(ascii_trim(null_if_token(F.col("email")))).alias("email"),
        ascii_trim(null_if_token(F.col("first_name"))).alias("first_name"),
        ascii_trim(null_if_token(F.col("last_name"))).alias("last_name"),
        F.col("signup_date").cast("date").alias("signup_date"),
        *_passthrough(df, cols),
    )


def shred_web_events(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the ``event`` document into typed columns (no filtering).

    Also exposes the search ``query`` field; ``keep`` names source columns
    (such as ``landed_at``) to carry along.
    """
    fields = event_fields()
    return parse_events(df, "event", keep).select(
        *[fields[c].alias(c) for c in FLAT_EVENT_COLUMNS],
        fields["query"].alias("query"),
        *[F.col(k) for k in keep],
    )


# --- the cleaners ----------------------------------------------------------


def clean_orders(df: DataFrame, as_of=None) -> DataFrame:
    """Raw orders (or order changes) that pass the order rules, normalised."""
    return normalise_orders(df).where(passes(order_rules(as_of)))


def clean_order_items(df: DataFrame) -> DataFrame:
    """Raw order items (or item changes) that pass the item rules."""
    return normalise_order_items(df).where(passes(order_item_rules()))


def clean_products(df: DataFrame) -> DataFrame:
    """Trimmed products with an id and a non-negative or missing price.

    The semi-structured ``attributes`` and ``tags`` are not part of STAGING.
    """
    out = normalise_products(df).where(passes(product_rules()))
    return out.select(
        "product_id",
        "name",
        "category",
        "brand",
        F.col("price").cast("decimal(10,2)").alias("price"),
    )


def clean_customers(df: DataFrame, as_of=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed customers (email lower-cased) without a future signup date."""
    out = normalise_customers(df).where(passes(customer_rules(as_of)))
    return out.select(
        "customer_id", "city", "email", "first_name", "last_name", "signup_date", *keep
    )


def flatten_web_events(
    df: DataFrame, as_of=None, keep: tuple[str, ...] = (), with_query: bool = False
) -> DataFrame:
    """Shredded web events with an id and a known, non-future time.

    ``keep`` carries source columns along; ``with_query`` also keeps the
    site-search ``query`` field of the document.
    """
    out = shred_web_events(df, keep=keep).where(passes(web_event_rules(as_of)))
    return out.select(*FLAT_EVENT_COLUMNS, *(["query"] if with_query else []), *keep)


def with_rejection(df: DataFrame, rules: list[Rule], attr: str = "reason") -> DataFrame:
    """Add ``_rejected_by``: the first rule broken, NULL for accepted rows."""
    return df.withColumn("_rejected_by", first_failure(rules, attr))
