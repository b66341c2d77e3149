"""Run reference SQL in DuckDB over a data folder and compare with Spark."""

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(root, sql, *more):
    """Run ``sql`` with every ``<name>.parquet`` of ``root`` (and of the extra
    folders) registered as a view named ``<name>``."""
    con = duckdb.connect()
    for folder in (root, *more):
        for path in glob.glob(f"{folder}/*.parquet"):
            name = os.path.basename(path)[: -len(".parquet")]
            target = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        return ("n", "nan") if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, root, sql, *more):
    cols, expected = duckdb_rows(root, sql, *more)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    assert len(got) == len(want)
    assert got == want
