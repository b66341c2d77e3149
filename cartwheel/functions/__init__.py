"""Column-level helpers shared by the loaders, cleaners and analytics."""

from cartwheel.functions.text import (
    NULL_TOKENS,
    ascii_trim,
    null_if_token,
    nullify_tokens,
)
from cartwheel.functions.events import (
    EVENT_SCHEMA,
    event_fields,
    parse_event_time,
    parse_events,
)

__all__ = [
    "NULL_TOKENS",
    "ascii_trim",
    "null_if_token",
    "nullify_tokens",
    "EVENT_SCHEMA",
    "event_fields",
    "parse_event_time",
    "parse_events",
]
