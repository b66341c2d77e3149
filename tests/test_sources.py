import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from cartwheel.sources.contracts import  STAGING_ORDERS, write_table


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_write_table_replace_and_append(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "orders")
    df = spark.createDataFrame(
        [("O1", "C1", None, "PAID", Decimal("1.00"))],
        "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount decimal(38,2)",
    )
    write_table(df, path, STAGING_ORDERS, "overwrite")
    write_table(df, path, STAGING_ORDERS, "overwrite")
    write_table(df.select(*reversed(df.columns)), path, STAGING_ORDERS, "append")
    back = spark.read.parquet(path)
    assert back.count() == 2 and back.schema["total_amount"].dataType.simpleString() == "decimal(10,2)"
