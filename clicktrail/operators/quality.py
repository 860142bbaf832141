"""Data-quality reports over the event table: repeats, NULLs, skew and spellings.

All of them are single grouped aggregations with map-side combine, except
where noted.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clicktrail.functions.schema import EVENT_COLUMNS, validate_events
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, summarize_sessions
from clicktrail.functions.columns import session_id

# Event types that get a column of their own in the event-type mix.
COMMON_EVENT_TYPES = ("view", "click", "scroll", "add_to_cart", "search", "purchase")


def _equal_rows_together(events: DataFrame) -> DataFrame:
    """The event columns, with equal rows in one partition.

    Few rows have copies, so combining them before the shuffle saves next to
    nothing, but keeps all events of an input file in the memory of one task.
    """
    return events.select(*EVENT_COLUMNS).repartition(*EVENT_COLUMNS)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per distinct full event row; NULL matches NULL, text compared exactly."""
    validate_events(events)
    return _equal_rows_together(events).distinct()


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event rows stored more than once, with their number of copies."""
    validate_events(events)
    return (
        _equal_rows_together(events)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def event_null_profile(events: DataFrame) -> DataFrame:
    """Per category: rows, and rows where each other column is NULL."""
    validate_events(events)
    return events.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count(F.when(F.col(c).isNull(), True)).alias("null" + c[0].upper() + c[1:])
            for c in ("product", "userId", "eventTime", "eventType")
        ],
    )


def event_type_mix(events: DataFrame, event_types=COMMON_EVENT_TYPES) -> DataFrame:
    """Events per category and common event type (exact text), plus other and total."""
    validate_events(events)
    known = F.col("eventType").isin(list(event_types))
    return events.groupBy("category").agg(
        *[F.count(F.when(F.col("eventType") == t, True)).alias(t) for t in event_types],
        F.count(F.when(known.isNull() | ~known, True)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def hot_keys(events: DataFrame, top: int = 20) -> DataFrame:
    """The heaviest (userId, category) pairs by rows, ties at the last place included.

    ``rank`` is 1 + the number of pairs with more rows. The rank filter lets
    Spark keep only each partition's leading pairs before the single global
    sort, so the final window sees at most ``top`` (plus ties) rows per task.
    """
    validate_events(events)
    pairs = events.groupBy("userId", "category").agg(F.count(F.lit(1)).alias("events"))
    ranked = pairs.withColumn("rank", F.rank().over(Window.orderBy(F.col("events").desc())))
    top_pairs = ranked.filter(F.col("rank") <= top).withColumn("__one", F.lit(1))
    # One row holding the table's row count, joined to every reported pair.
    all_rows = events.agg(F.count(F.lit(1)).alias("__all")).withColumn("__one", F.lit(1))
    return top_pairs.join(F.broadcast(all_rows), "__one").select(
        "userId",
        "category",
        "events",
        (F.col("events") / F.col("__all")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


@F.pandas_udf(StringType())
def _nfc_lower_strip(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


def canonical_text(c) -> F.Column:
    """Text with surrounding white space removed, Unicode NFC-normalized and lower-cased.

    Spark has no Unicode normalization function, so this is a vectorized
    pandas UDF; callers apply it to distinct values only.
    """
    return _nfc_lower_strip(F.col(c) if isinstance(c, str) else c)


def category_spelling_variants(events: DataFrame) -> DataFrame:
    """Group raw category spellings by trimmed, NFC-normalized, lower-cased form.

    Raw values are only read, never rewritten. ``variants`` is the number of
    distinct raw spellings that share a canonical form.
    """
    validate_events(events)
    raw = events.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    raw = raw.withColumn("canonical", canonical_text("category"))
    return raw.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("canonical"))).select(
        "category", "canonical", "rows", "variants"
    )


def session_id_collisions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Session ids built by two or more different (userId, category) pairs.

    Ids are ``<ordinal>-<userId>-<category>``, so a '-' inside a value can
    make two pairs print the same id.
    """
    validate_events(events)
    ids = (
        summarize_sessions(events, gap_seconds)
        .dropna(subset=["userId", "category"])
        .select(session_id("ordinal").alias("sessionId"), "category", "userId")
        .distinct()
    )
    w = Window.partitionBy("sessionId")
    return ids.withColumn("__pairs", F.count(F.lit(1)).over(w)).filter(F.col("__pairs") >= 2).drop("__pairs")


def unique_users_approx(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL users per category (HyperLogLog++ sketch)."""
    validate_events(events)
    return events.groupBy("category").agg(F.approx_count_distinct("userId", relative_sd).alias("users"))
