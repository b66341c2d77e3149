"""Intermediate results kept as tables, so that a lost executor costs no earlier step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.session import work_dir


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written below the shared checkpoint folder and read again.

    Unlike the files of ``checkpoint()`` these are compressed, hold columns
    that later steps can leave out, and tell the planner their size.
    """
    path = work_dir(frame.sparkSession, "step")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
