"""Small daily summaries of sessions that add up to any period without rereading events.

Three steps, each stored, so that a new or changed day only reads its own events:

1. :func:`day_sessions`: the sessions that each day's own events make;
2. :func:`daily_summaries`: sessions joined across midnight, and for each
   category and day their number, a sketch of their durations and a sketch of
   the users in each session-length segment. A sketch has a fixed greatest
   size, however many sessions it covers;
3. :func:`engagement_by`: summaries merged over weeks or other periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import SEGMENTS, segment_of, utc_day
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS, MERGE_COLUMNS, merge_sessions, session_table

SEGMENT_GAP_SECONDS = 12 * 60 * 60
#: Durations are off by less than 1 % of the sessions in rank.
DURATION_SKETCH_K = 400
#: Numbers of users are off by about 1.6 % on average; small ones are exact.
USER_SKETCH_LG_K = 12


def day_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions of each UTC day's events by themselves, with that ``day``. Rows lacking a key or a time are left out.

    Merged again, they give the sessions of all days, for this timeout and any longer one.
    """
    timed = events.dropna(subset=["userId", "category", "eventTime"]).select(
        "userId", "category", "eventTime", utc_day("eventTime").cast("string").alias("day")
    )
    found = session_table(timed, gap_seconds, "s", DEFAULT_SLICE_SECONDS, ("userId", "category", "day"))
    return found.select(*MERGE_COLUMNS, F.col("day").cast("date").alias("day"))


def daily_summaries(parts: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per category and day on which sessions start: sessions, durations and users of each segment.

    ``parts`` comes from :func:`day_sessions`. Users count for a segment by
    their sessions with the 12-hour timeout. The last columns hold sketches.
    """
    def by_day(gap: int) -> DataFrame:
        return merge_sessions(parts, gap_seconds=gap).withColumn("day", utc_day("sessionStartTime"))

    durations = by_day(gap_seconds).groupBy("category", "day").agg(
        F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("sessionDuration", DURATION_SKETCH_K).alias("durations")
    )
    users = by_day(SEGMENT_GAP_SECONDS).withColumn("segment", segment_of("sessionDuration")).groupBy("category", "day").agg(*[
        F.hll_sketch_agg(F.when(F.col("segment") == s, F.col("userId")), USER_SKETCH_LG_K).alias(s) for s in SEGMENTS
    ])
    # A session of the longer timeout starts with one of the shorter, but not the other way round.
    return durations.join(users, ["category", "day"], "left")


def engagement_by(summaries: DataFrame, period: Column, name: str) -> DataFrame:
    """Sessions, median and 90th percentile of their duration, and users of each segment, per category and period."""
    sketches = summaries.groupBy("category", period.alias(name)).agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("durations").alias("durations"),
        *[F.hll_union_agg(s).alias(s) for s in SEGMENTS],
    )

    def quantile(q: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).cast("double")

    names = ("usersUnder1m", "users1mTo5m", "usersOver5m")
    return sketches.select(
        "category", name, "sessions", quantile(0.5).alias("medianSeconds"), quantile(0.9).alias("p90Seconds"),
        *[F.coalesce(F.hll_sketch_estimate(s), F.lit(0)).cast("long").alias(n) for s, n in zip(SEGMENTS, names)],
    )
