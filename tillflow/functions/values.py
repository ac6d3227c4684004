"""Typing of raw CSV text as Spark column expressions.

Every rule returns null for text that does not fit, never an error, so one bad value never
fails a batch. Each `fits_*` predicate matches exactly the text its `parse_*` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.config import TIMESTAMP_FORMATS

ALL_DIGITS = r"^[0-9]+$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_id(text: Column) -> Column:
    """Identifiers: all-digit text after trimming spaces, as bigint."""
    t = F.trim(text)
    return F.when(t.rlike(ALL_DIGITS), t.try_cast("bigint"))


def parse_decimal(text: Column, dtype: str = "decimal(18,2)") -> Column:
    """Signed decimal text, rounded half-up to the type's scale."""
    return F.when(text.rlike(SIGNED_DECIMAL), text.try_cast(dtype))


def parse_int(text: Column) -> Column:
    """Signed integer text as int; '2.0' is not an integer."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Signed decimal text as double (used for inferred columns)."""
    return F.when(text.rlike(SIGNED_DECIMAL), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Feed timestamps in the session time zone (UTC), trying each accepted layout."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in TIMESTAMP_FORMATS])


def parse_as(text: Column, dtype: str) -> Column:
    """Parse raw text as one of the raw-table types."""
    if dtype == "bigint":
        return parse_id(text)
    if dtype.startswith("decimal"):
        return parse_decimal(text, dtype)
    if dtype == "int":
        return parse_int(text)
    if dtype == "double":
        return parse_double(text)
    if dtype == "timestamp":
        return parse_timestamp(text)
    return text


def fits(text: Column, dtype: Column) -> Column:
    """True when non-empty text parses as the type named in `dtype` (a string column)."""
    return (
        F.when(dtype == "bigint", parse_id(text).isNotNull())
        .when(dtype == "decimal(18,2)", parse_decimal(text).isNotNull())
        .when(dtype == "int", parse_int(text).isNotNull())
        .when(dtype == "double", parse_double(text).isNotNull())
        .when(dtype == "timestamp", parse_timestamp(text).isNotNull())
        .otherwise(F.lit(True))
    )
