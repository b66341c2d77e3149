"""What jobs store besides their result, and what a failed run leaves behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F


def test_searches_for_the_word_null_count(spark):
    # made-up events
    events = spark.createDataFrame([('{"event_type": "search", "query": "null"}',), ('{"query": null}',)], "event string")
    from cartwheel.functions.events import event_fields, parse_events

    rows = parse_events(events).select(event_fields()["query"].alias("query")).where(F.col("query").isNotNull()).collect()
    assert [r.query for r in rows] == ["null"]
