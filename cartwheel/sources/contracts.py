"""Declared table contracts and the writer that enforces them.

A contract lists columns in order with a Spark type, whether the column is
required, and for text an optional maximum length in characters. Enforcing a
contract casts every column under ANSI rules (so a decimal that does not fit
fails) and raises on a NULL in a required column or an over-long text. All
checks are column expressions evaluated inside the write's own tasks: no
extra pass over the data and nothing collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Contract:
    table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _text(name: str, n: int | None, required: bool = False) -> Field:
    return Field(name, "string", required, n)


# RAW tables: the declared types of the first load. RAW keeps every landed
# record, so text lengths are not checked here; STAGING checks them.
RAW_CUSTOMERS = Contract(
    "customers",
    (
        _text("customer_id", None, True),
        _text("city", None),
        _text("email", None),
        _text("first_name", None),
        _text("last_name", None),
        Field("signup_date", "date"),
    ),
)
RAW_ORDERS = Contract(
    "orders",
    (
        _text("order_id", None, True),
        _text("customer_id", None),
        Field("order_date", "timestamp_ntz"),
        _text("status", None),
        Field("total_amount", "decimal(38,2)"),
    ),
)
RAW_PRODUCTS = Contract(
    "products",
    (
        _text("product_id", None, True),
        _text("name", None),
        _text("category", None),
        _text("brand", None),
        Field("price", "decimal(38,2)"),
        Field("attributes", "variant"),
        Field("tags", "array<variant>"),
    ),
)
RAW_ORDER_ITEMS = Contract(
    "order_items",
    (
        _text("order_id", None),
        _text("product_id", None),
        Field("quantity", "bigint"),
        Field("unit_price", "decimal(38,2)"),
    ),
)
RAW_WEB_EVENTS = Contract("web_events", (Field("event", "variant"),))

# STAGING tables.
# Customer emails in the export reach 50 characters, beyond the 40 first
# declared; STAGING allows the full length of an address.
STAGING_CUSTOMERS = Contract(
    "customers",
    (
        _text("customer_id", 20, True),
        _text("city", 40),
        _text("email", 254),
        _text("first_name", 40),
        _text("last_name", 40),
        Field("signup_date", "date"),
    ),
)
STAGING_PRODUCTS = Contract(
    "products",
    (
        _text("product_id", 20, True),
        _text("name", 50),
        _text("category", 30),
        _text("brand", 30),
        Field("price", "decimal(10,2)"),
    ),
)
STAGING_ORDERS = Contract(
    "orders",
    (
        _text("order_id", 20, True),
        _text("customer_id", 20, True),
        Field("order_date", "timestamp_ntz"),
        _text("status", 20),
        Field("total_amount", "decimal(10,2)"),
    ),
)
STAGING_ORDER_ITEMS = Contract(
    "order_items",
    (
        _text("order_id", 20, True),
        _text("product_id", 20, True),
        Field("quantity", "bigint"),
        Field("unit_price", "decimal(10,2)"),
    ),
)
# Referrers longer than the 20 characters first declared occur in practice,
# so STAGING keeps 50; an IP stays at 20.
STAGING_WEB_EVENTS = Contract(
    "web_events",
    (
        _text("event_id", 20, True),
        _text("ip", 20),
        _text("referrer", 50),
        _text("device", 20),
        _text("event_type", 20),
        _text("product_id", 20),
        _text("session_id", 50),
        _text("user_id", 20),
        Field("timestamp", "timestamp_ntz"),
    ),
)


def enforce_contract(df: DataFrame, contract: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast ``df`` to ``contract``; rows that break it make the job fail.

    ``keep`` names further columns carried along unchecked after the
    contract's own."""
    cols = []
    for f in contract.fields:
        value = F.col(f"`{f.name}`")
        if f.type != "variant" and not f.type.startswith("array<variant"):
            value = value.cast(f.type)
        checks = []
        if f.required:
            checks.append((value.isNull(), f"{contract.table}.{f.name} is required"))
        if f.max_length is not None:
            checks.append((F.length(value) > f.max_length, f"{contract.table}.{f.name} exceeds {f.max_length} characters"))
        out = None
        for bad, message in checks:
            out = F.when(bad, F.raise_error(F.lit(message))) if out is None else out.when(bad, F.raise_error(F.lit(message)))
        cols.append((value if out is None else out.otherwise(value)).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def write_table(df: DataFrame, path: str, contract: Contract | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet under ``contract``.

    ``overwrite`` replaces the whole table; ``append`` adds rows, matching
    columns by name (the contract fixes the column order before writing).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    out = enforce_contract(df, contract) if contract is not None else df
    out.write.mode(mode).parquet(path)
