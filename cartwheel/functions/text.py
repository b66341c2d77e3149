"""Text rules of the landed files: null tokens and space trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Field values that the landing formats treat as SQL NULL.
NULL_TOKENS = ("NULL", "null", "")


def null_if_token(c: Column) -> Column:
    """NULL when the text is exactly one of NULL_TOKENS, else the text unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def ascii_trim(c: Column) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and NBSP stay."""
    return F.btrim(c, F.lit(" "))


def nullify_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply null_if_token to the given string columns (default: all of them)."""
    names = columns
    if names is None:
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    wanted = set(names)
    return df.select(
        *[
            null_if_token(F.col(f"`{n}`")).alias(n) if n in wanted else F.col(f"`{n}`")
            for n in df.columns
        ]
    )


def timestamp_ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a datetime or ISO text, independent of the
    session and machine time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
