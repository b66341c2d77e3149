import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.clean import (
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_products,
    flatten_web_events,
    shred_web_events,
)
from cartwheel.sources.contracts import STAGING_ORDERS, enforce_contract

AS_OF = dt.datetime(2026, 10, 1)
ORDER_SCHEMA = "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount decimal(18,2)"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_clean_orders_rules(spark):
    d = dt.datetime(2026, 9, 1)
    rows = [
        ("O1", "C1", d, " paid ", None),
        ("O2", "C1", d, "Shipped", Decimal("0")),
        ("O3", "C1", d, "x", Decimal("-0.01")),
        ("O4", "C1", None, "x", Decimal("1")),
        ("O5", "C1", AS_OF, "x", Decimal("1")),
        ("O6", "C1", AS_OF + dt.timedelta(seconds=1), "x", Decimal("1")),
        ("NULL", "C1", d, "x", Decimal("1")),
        ("O8", "", d, "x", Decimal("1")),
        ("O9", "null", d, "NULL", Decimal("1")),
        ("O10", "C1", d, "\tpaid ", Decimal("1")),
        (" O11", "C1", d, "", Decimal("1")),
    ]
    out = {r.order_id: r for r in clean_orders(_orders(spark, rows), AS_OF).collect()}
    assert sorted(out) == [" O11", "O1", "O10", "O2", "O5"]
    assert out["O1"].status == "PAID" and out["O2"].status == "SHIPPED"
    assert out["O10"].status == "\tPAID"
    assert out[" O11"].status is None


def test_clean_order_items_rules(spark):
    rows = [
        ("O1", "P1", None, Decimal("1")),
        ("O1", "P2", 0, Decimal("1")),
        ("O1", "P3", 1, Decimal("0")),
        ("O1", "P4", 1, Decimal("-1")),
        (None, "P5", 1, Decimal("1")),
        ("O1", "", 1, Decimal("1")),
        ("O1", "P1", None, Decimal("1")),
    ]
    df = spark.createDataFrame(rows, "order_id string, product_id string, quantity bigint, unit_price decimal(18,2)")
    kept = sorted(r.product_id for r in clean_order_items(df).collect())
    assert kept == ["P1", "P1", "P3"]


def test_clean_products_and_customers(spark):
    products = spark.createDataFrame(
        [
            ("P1", " Casque ", " Audio", "Acme ", None, None, None),
            ("P2", "x", "y", "z", Decimal("0"), None, None),
            ("P3", "x", "y", "z", Decimal("-1"), None, None),
            ("null", "x", "y", "z", Decimal("1"), None, None),
        ],
        "product_id string, name string, category string, brand string, price decimal(18,2), attributes string, tags array<string>",
    )
    out = clean_products(products).collect()
    assert [(r.product_id, r.name, r.category, r.brand) for r in out] == [("P1", "Casque", "Audio", "Acme"), ("P2", "x", "y", "z")]
    assert clean_products(products).columns == ["product_id", "name", "category", "brand", "price"]

    customers = spark.createDataFrame(
        [
            ("C1", " Lyon ", " A@B.FR ", " Zoé ", "Ñu ", None),
            ("C2", "x", "ÉLODIE@EXAMPLE.COM", "x", "x", dt.date(2026, 10, 1)),
            ("C3", "x", "x", "x", "x", dt.date(2026, 10, 2)),
            ("", "x", "x", "x", "x", None),
        ],
        "customer_id string, city string, email string, first_name string, last_name string, signup_date date",
    )
    got = {r.customer_id: r for r in clean_customers(customers, AS_OF).collect()}
    assert sorted(got) == ["C1", "C2"]
    assert (got["C1"].city, got["C1"].email, got["C1"].first_name, got["C1"].last_name) == ("Lyon", "a@b.fr", "Zoé", "Ñu")
    assert got["C2"].email == "élodie@example.com"


# Invented event documents for the test.
EVENTS = [
    '{"event_id": "E1", "timestamp": "2026-09-01T10:15:00", "event_type": "view", "context": {"ip": "192.0.2.1", "referrer": null}}',
    '{"event_id": "E2", "timestamp": "2026-09-01 10:15:00.123456", "device": "mobile"}',
    '{"event_id": "E3", "timestamp": "2026-09-01T10:15:00Z", "user_id": "NULL", "session_id": ""}',
    '{"event_id": null, "timestamp": "2026-09-01T10:15:00"}',
    '{"timestamp": "2026-09-01T10:15:00"}',
    '{"event_id": "E6"}',
    '{"event_id": "E7", "timestamp": "2026-10-01T00:00:01"}',
    '{"event_id": "E8", "timestamp": "2026-10-01T00:00:00"}',
    '{"Event_ID": "E9", "timestamp": "2026-09-01T10:15:00"}',
    '{"event_id": 10, "timestamp": "2026-09-01T10:15:00", "product_id": 42}',
    '{"event_id": "E11", "timestamp": "01/09/2026"}',
    'not a json document',
]


def test_flatten_web_events(spark):
    df = spark.createDataFrame([(e,) for e in EVENTS], "event string")
    out = {r.event_id: r for r in flatten_web_events(df, AS_OF).collect()}
    assert sorted(out) == ["10", "E1", "E2", "E3", "E8"]
    assert out["E1"].ip == "192.0.2.1" and out["E1"].referrer is None
    assert out["E2"].ip is None and out["E2"].timestamp == dt.datetime(2026, 9, 1, 10, 15, 0, 123456)
    assert out["E3"].timestamp == dt.datetime(2026, 9, 1, 10, 15) and out["E3"].user_id is None
    assert out["E3"].session_id is None
    assert out["10"].product_id == "42"
    shredded = shred_web_events(df).collect()
    assert len(shredded) == len(EVENTS)


def test_staging_orders_contract_fails_on_violations(spark):
    ok = _orders(spark, [("O1", "C1", dt.datetime(2026, 1, 1), "PAID", Decimal("99999999.99"))])
    assert enforce_contract(ok, STAGING_ORDERS).count() == 1
    for bad in (
        [("O" * 21, "C1", dt.datetime(2026, 1, 1), "PAID", Decimal("1"))],
        [("O1", None, dt.datetime(2026, 1, 1), "PAID", Decimal("1"))],
        [("O1", "C1", dt.datetime(2026, 1, 1), "PAID", Decimal("100000000.00"))],
    ):
        with pytest.raises(Exception):
            enforce_contract(_orders(spark, bad), STAGING_ORDERS).collect()


def test_without_a_cut_off_rows_up_to_now_stay(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(f"O{n}", "C1", now + dt.timedelta(days=n), "PAID", 5.0) for n in (-1, 1)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount double")
    kept = clean_orders(orders.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)")))
    assert [r.order_id for r in kept.collect()] == ["O-1"]
