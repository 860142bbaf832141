"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session-length segment labels and their bounds in seconds.
LESS_THAN_1M = "lessThan1m"
FROM_1M_TO_5M = "from1mTo5m"
MORE_THAN_5M = "moreThan5m"
SEGMENTS = (LESS_THAN_1M, FROM_1M_TO_5M, MORE_THAN_5M)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, floored."""
    return F.unix_seconds(col(ts))


def epoch_millis(ts: str | Column) -> Column:
    """Whole epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(col(ts))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def floor_to_seconds(ts: str | Column, width: int) -> Column:
    """Truncate a timestamp to a multiple of ``width`` seconds since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / width) * width)


def elapsed_seconds(first: str | Column, last: str | Column) -> Column:
    """Floored seconds of ``last`` minus floored seconds of ``first``."""
    return epoch_seconds(last) - epoch_seconds(first)


def segment_of(duration: str | Column) -> Column:
    """Segment label of a session length in seconds; NULL falls to the last one."""
    d = col(duration)
    return (
        F.when(d < 60, F.lit(LESS_THAN_1M))
        .when((d >= 60) & (d <= 300), F.lit(FROM_1M_TO_5M))
        .otherwise(F.lit(MORE_THAN_5M))
    )


# Duration histogram buckets: label, inclusive lower bound in seconds.
DURATION_BUCKETS = (("0", 0), ("1-59", 1), ("60-299", 60), ("300-899", 300), ("900-3599", 900), ("3600+", 3600))

# Idle-gap buckets between consecutive sessions: label, inclusive lower bound in seconds.
GAP_BUCKETS = (("300-899", 0), ("900-3599", 900), ("3600-86399", 3600), ("86400+", 86400))


def bucket_of(value: str | Column, buckets, null_label: str | None = None) -> Column:
    """Label of the last bucket whose lower bound is at most ``value``."""
    v = col(value)
    expr = None
    for label, low in reversed(buckets):
        cond = v >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label is not None:
        expr = expr.when(v.isNull(), F.lit(null_label))
    return expr


def session_id(ordinal: str | Column, user: str | Column = "userId", category: str | Column = "category") -> Column:
    """``<ordinal>-<userId>-<category>``; NULL when any part is NULL."""
    return F.concat(col(ordinal).cast("string"), F.lit("-"), col(user), F.lit("-"), col(category))


def lower_median(name: str) -> Column:
    """Exact lower median: the least value d with at least half the values at most d.

    Spark's discrete percentile keeps a count per distinct value and merges
    partial aggregates, so it runs map-side before the shuffle.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)").cast("double")


def approx_quantile(name: str, q, accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantile(s); rank error at most 1/accuracy of the group size."""
    return F.percentile_approx(F.col(name), q, accuracy)
