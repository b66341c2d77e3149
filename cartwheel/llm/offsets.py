"""Running totals and row numbers within keys of any size.

A plain window over a key puts all rows of that key into one task. Here every
key is first split into ``PARTS`` parts by a hash of the order columns; a
window runs within each part, and the totals of the earlier parts (at most
``PARTS`` rows for a key) are added. The order is that of (part, order
columns): a fixed shuffle of the rows, the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its key.

    ``keys`` must hold no nulls. Rows that agree in all ``order`` columns
    follow each other in any order. ``rows`` is evaluated twice, so it should
    be cheap or stored.
    """
    split = rows.withColumns({"_part": F.pmod(F.xxhash64(*order), F.lit(PARTS)), "_value": value})
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = split.groupBy(*keys, "_part").agg(F.sum("_value").alias("_total"))
    base = totals.select(*keys, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    return (
        split.join(base, [*keys, "_part"])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .select(*rows.columns, name)
    )


def number_rows(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add column ``name``: the rows of each key numbered from 0 without gaps."""
    return running_total(rows, keys, order, F.lit(1).cast("long"), name)
