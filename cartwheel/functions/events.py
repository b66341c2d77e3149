"""Shredding of web-event JSON documents into typed columns.

A document is parsed once with ``from_json`` against a schema of text fields;
Spark renders any JSON scalar given for a string field as its text, a missing
field or JSON null as NULL, and matches keys case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel.functions.text import null_if_token

# Top-level fields of an event document that the jobs read, in output order
# (ip and referrer live under "context").
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("event_type", StringType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("product_id", StringType()),
        StructField("device", StringType()),
        StructField("query", StringType()),
        StructField(
            "context",
            StructType(
                [
                    StructField("ip", StringType()),
                    StructField("referrer", StringType()),
                ]
            ),
        ),
    ]
)

# Flattened column order of a STAGING web event.
FLAT_EVENT_COLUMNS = [
    "event_id",
    "ip",
    "referrer",
    "device",
    "event_type",
    "product_id",
    "session_id",
    "user_id",
    "timestamp",
]

# Accepted event-time text: date, 'T' or a space, time, up to six fractional
# digits, and an optional trailing 'Z' that is dropped without shifting.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"


def parse_event_time(text: Column) -> Column:
    """Event-time text to timestamp_ntz; NULL for text outside EVENT_TIME_PATTERN."""
    bare = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(EVENT_TIME_PATTERN), bare.try_cast("timestamp_ntz"))


def parse_events(df: DataFrame, column: str = "event", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each document once into the top-level fields of EVENT_SCHEMA.

    The parse runs inside a generator (``inline`` of a one-element array),
    so filters on the parsed fields stay above it and the document is parsed
    exactly once per row; a document that does not parse gives a row of
    NULLs. ``keep`` carries source columns along.
    """
    return df.select(F.inline(F.array(F.from_json(F.col(column), EVENT_SCHEMA))), *[F.col(k) for k in keep])


def event_fields() -> dict[str, Column]:
    """Output columns over ``parse_events`` rows, null tokens turned into NULL;
    ``timestamp`` is parsed to timestamp_ntz."""
    out = {
        "event_id": null_if_token(F.col("event_id")),
        "ip": null_if_token(F.col("context.ip")),
        "referrer": null_if_token(F.col("context.referrer")),
        "device": null_if_token(F.col("device")),
        "event_type": null_if_token(F.col("event_type")),
        "product_id": null_if_token(F.col("product_id")),
        "session_id": null_if_token(F.col("session_id")),
        "user_id": null_if_token(F.col("user_id")),
        "query": F.col("query"),  # people do search for "null"
    }
    out["timestamp"] = parse_event_time(null_if_token(F.col("timestamp")))
    return out
