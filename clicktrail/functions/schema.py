"""The event schema every operator takes, and its validation.

Validation only inspects ``df.schema``, so a wrong table is rejected while the
plan is being built, before any job reads a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The five event columns, in their canonical order, with their types.
EVENT_FIELDS = (
    ("category", T.StringType()),
    ("product", T.StringType()),
    ("userId", T.StringType()),
    ("eventTime", T.TimestampType()),
    ("eventType", T.StringType()),
)

EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)

EVENT_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in EVENT_FIELDS])

# Columns that the enrichers add; an input that already has them is ambiguous.
SESSION_COLUMNS = ("sessionId", "sessionStartTime", "sessionEndTime")


class SchemaMismatchError(ValueError):
    """Raised when a table does not carry the event schema."""


def validate_events(df: DataFrame, strict: bool = False, reserved: tuple[str, ...] = ()) -> DataFrame:
    """Return ``df`` unchanged if it carries the event schema, else raise.

    By default the five event columns must be present under their exact names
    and types; column order, nullability and extra columns are accepted.
    ``strict=True`` demands exactly the five columns in canonical order.
    ``reserved`` names output columns the caller will add; an input column
    with one of those names is rejected too.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in EVENT_FIELDS:
        if name not in fields:
            problems.append(f"{name}: missing")
        elif fields[name] != dtype:
            problems.append(f"{name}: {fields[name].simpleString()} instead of {dtype.simpleString()}")
    for name in reserved:
        if name in fields:
            problems.append(f"{name}: clashes with an output column")
    if strict and not problems:
        names = [f.name for f in df.schema.fields]
        if names != list(EVENT_COLUMNS):
            problems.append(f"columns {names} instead of exactly {list(EVENT_COLUMNS)}")
    if problems:
        raise SchemaMismatchError("not an event table: " + "; ".join(problems))
    return df
