import datetime as dt
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from cartwheel.operators import marts as M
from cartwheel.plans.staging import staged_customers, staged_items, staged_orders, staged_products
from oracle import duckdb_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def staged(request, spark):
    root = request.getfixturevalue(request.param)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "stg_orders": staged_orders(spark, root),
        "stg_order_items": staged_items(spark, root),
        "stg_products": staged_products(spark, root),
        "stg_customers": staged_customers(spark, root),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    stored = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in tables}
    return root, folder, stored


def test_average_basket_is_exact_half_up(spark, staged):
    root, folder, tables = staged
    _, rows = duckdb_rows(root, "SELECT SUM(total_amount), COUNT(total_amount) FROM stg_orders", folder)
    total, n = rows[0]
    want = (Decimal(total) / n).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if n else None
    got = M.average_basket(tables["stg_orders"]).first()["avg_basket"]
    assert got == want
    kpis = M.dashboard_kpis(tables["stg_orders"]).first()
    assert kpis["avg_basket"] == want
    assert kpis["order_count"] == M.latest_day_orders(tables["stg_orders"]).first()["order_count"]


def test_average_basket_of_nothing_is_one_null_row(spark):
    empty = spark.createDataFrame([], "order_id string, order_date timestamp_ntz, total_amount decimal(10,2)")
    rows = M.average_basket(empty).collect()
    assert len(rows) == 1 and rows[0]["avg_basket"] is None
    assert M.latest_day_orders(empty).count() == 0
    kpis = M.dashboard_kpis(empty).collect()
    assert len(kpis) == 1 and kpis[0]["order_count"] is None and kpis[0]["avg_basket"] is None


def test_retention_rounds_half_up(spark):
    customers = spark.createDataFrame(
        [(f"C{i}", "2026-01-15") for i in range(80)] + [("X1", "2026-02-01")], "customer_id string, signup_date string"
    ).selectExpr("customer_id", "cast(signup_date as date) signup_date")
    orders = spark.createDataFrame(
        [(f"C{i}", "2026-03-01 10:00:00") for i in range(23)], "customer_id string, order_date string"
    ).selectExpr("customer_id", "cast(order_date as timestamp_ntz) order_date")
    rows = M.customer_cohorts(customers, orders).collect()
    assert [(r.signup_month, r.cohort_size, r.active_customers, str(r.retention_pct)) for r in rows] == [
        ("2026-01", 80, 23, "28.8")
    ]


@pytest.fixture(scope="module")
def shop(spark):
    """Three days of a made-up shop: an order without lines, a line without price, an unknown product."""
    day = lambda n, hour=8: dt.datetime(2026, 9, n, hour)
    orders = [
        ("O1", "C1", day(1), "PAID", Decimal("30.00")),
        ("O2", "C2", day(1, 20), "PAID", Decimal("5.00")),
        ("O3", "C1", day(2), "SHIPPED", None),
        ("O4", "C3", day(3), "PAID", Decimal("7.00")),
    ]
    items = [("O1", "P1", 2, Decimal("10.00")), ("O1", "P2", 1, Decimal("10.00")), ("O2", "P9", 1, Decimal("5.00")), ("O4", "P1", 3, None)]
    customers = [("C1", dt.date(2026, 8, 5)), ("C2", dt.date(2026, 8, 9)), ("C3", dt.date(2026, 9, 1)), ("C4", dt.date(2026, 8, 30))]
    return {
        "orders": spark.createDataFrame(orders, "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount decimal(10,2)"),
        "items": spark.createDataFrame(items, "order_id string, product_id string, quantity int, unit_price decimal(10,2)"),
        "products": spark.createDataFrame([("P1", "Lamp"), ("P2", "Desk")], "product_id string, name string"),
        "customers": spark.createDataFrame(
            [(c, "Ada", c, d) for c, d in customers], "customer_id string, first_name string, last_name string, signup_date date"
        ),
    }


def test_daily_revenue_by_hand(shop):
    got = {r.day.day: (r.revenue, r.order_count) for r in M.daily_revenue(shop["orders"], shop["items"]).collect()}
    assert got == {1: (Decimal("35.00"), 2), 2: (None, 1), 3: (None, 1)}


def test_top_products_by_hand(shop):
    rows = M.top_products(shop["orders"], shop["items"], shop["products"], anchor=dt.date(2026, 9, 15)).collect()
    assert {(r.product_id, r.product_name, r.revenue) for r in rows} == {
        ("P1", "Lamp", Decimal("20.00")), ("P2", "Desk", Decimal("10.00")), ("P9", None, Decimal("5.00")), (None, None, None),
    }


def test_customer_cohorts_by_hand(shop):
    rows = M.customer_cohorts(shop["customers"], shop["orders"]).collect()
    assert {(r.signup_month, r.cohort_size, r.active_customers, float(r.retention_pct)) for r in rows} == {
        ("2026-08", 3, 2, 66.7), ("2026-09", 1, 1, 100.0),
    }


def test_latest_orders_by_hand(shop):
    assert M.latest_day_orders(shop["orders"]).first()["order_count"] == 1
    rows = M.latest_orders(shop["orders"], shop["customers"]).collect()
    assert [(r.order_date.day, r.customer) for r in rows] == [(3, "Ada C3"), (2, "Ada C1"), (1, "Ada C2"), (1, "Ada C1")]
