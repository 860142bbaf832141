"""Category and user engagement reports built on the session table.

Every report starts from :func:`clicktrail.operators.sessions.summarize_sessions`
(one row per session), so the heavy per-event work happens once and the
reports aggregate a table that is far smaller than the events. Category-level
aggregates use partial (map-side) aggregation before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import (
    DURATION_BUCKETS,
    GAP_BUCKETS,
    SEGMENTS,
    approx_quantile,
    bucket_of,
    elapsed_seconds,
    epoch_seconds,
    lower_median,
    segment_of,
    utc_day,
)
from clicktrail.functions.schema import validate_events
from clicktrail.operators.products import rank_products
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, label_rows, null_safe_join, summarize_sessions

SEGMENT_GAP_SECONDS = 12 * 60 * 60


def median_session_duration(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, approximate: bool = False
) -> DataFrame:
    """Median session duration in seconds per category, each session counted once.

    Exact by default: the lower median (least d with at least half the
    durations at most d). ``approximate=True`` uses Spark's Greenwald-Khanna
    sketch, whose memory per category is bounded whatever the data size.
    Sessions without a time have no duration and are skipped.
    """
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    if approximate:
        value = approx_quantile("sessionDuration", 0.5).cast("double")
    else:
        value = lower_median("sessionDuration")
    return sessions.groupBy("category").agg(value.alias("categoryMedianSessionDurationSeconds"))


def user_segments(events: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    """The distinct session-length segments each user falls in, per category.

    Segments label sessions: under a minute, one to five minutes inclusive,
    or longer (a session without a time counts as longer).
    """
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    return sessions.select("category", "userId", segment_of("sessionDuration").alias("segment")).distinct()


def segment_sizes(events: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    """Distinct users per category and segment; NULL users are not counted.

    A segment that only NULL users reached shows a count of 0; a segment
    without sessions has no row.
    """
    segs = user_segments(events, gap_seconds)
    return segs.groupBy("category", "segment").agg(F.count("userId").alias("uniqueUsersCount"))


def category_session_stats(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per category: sessions, users, events and min / max / mean / median duration."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    return sessions.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("userId").alias("users"),
        F.sum("eventCount").alias("events"),
        F.min("sessionDuration").alias("minDuration"),
        F.max("sessionDuration").alias("maxDuration"),
        F.avg("sessionDuration").alias("meanDuration"),
        lower_median("sessionDuration").alias("medianDuration"),
    )


def daily_median_session_duration(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Lower median duration and session count per category and UTC start day."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds).filter(F.col("sessionStartTime").isNotNull())
    return sessions.groupBy("category", utc_day("sessionStartTime").alias("day")).agg(
        lower_median("sessionDuration").alias("medianSeconds"),
        F.count(F.lit(1)).alias("sessions"),
    )


def daily_segment_sizes(events: DataFrame, gap_seconds: int = SEGMENT_GAP_SECONDS) -> DataFrame:
    """Distinct users per category, UTC start day and segment."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds).filter(F.col("sessionStartTime").isNotNull())
    return (
        sessions.select(
            "category",
            utc_day("sessionStartTime").alias("day"),
            segment_of("sessionDuration").alias("segment"),
            "userId",
        )
        .distinct()
        .groupBy("category", "day", "segment")
        .agg(F.count("userId").alias("uniqueUsersCount"))
    )


def user_time_per_category(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per (category, userId): sessions, total seconds, events, first and last seen."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    return sessions.groupBy("category", "userId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("sessionDuration"), F.lit(0)).cast("long").alias("totalSeconds"),
        F.sum("eventCount").alias("events"),
        F.min("sessionStartTime").alias("firstSeen"),
        F.max("sessionEndTime").alias("lastSeen"),
    )


def bounce_rate(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Share of sessions per category whose times all fall in one second."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    return (
        sessions.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("sessionDuration") == 0, True)).alias("bounces"),
        )
        .withColumn("bounceRate", F.col("bounces") / F.col("sessions"))
    )


def duration_histogram(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions per category and duration bucket ('none' for sessions without time)."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    bucket = bucket_of("sessionDuration", DURATION_BUCKETS, null_label="none")
    return sessions.groupBy("category", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))


def duration_quantiles_approx(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, quantiles=(0.25, 0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate duration percentiles per category from one bounded sketch each."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds)
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = sessions.groupBy("category").agg(approx_quantile("sessionDuration", list(quantiles)).alias("__q"))
    return agg.select("category", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def timeout_sensitivity(events: DataFrame, timeouts=(60, 300, 1800, 43200)) -> DataFrame:
    """Session count and lower median duration per category for several timeouts.

    The per-tick aggregation of the events is the same plan for every
    timeout, so Spark reuses its shuffle rather than rereading the events.
    """
    validate_events(events)
    parts = []
    for g in timeouts:
        s = summarize_sessions(events, g)
        parts.append(
            s.groupBy("category").agg(
                F.count(F.lit(1)).alias("sessions"),
                lower_median("sessionDuration").alias("medianSeconds"),
            ).select("category", F.lit(int(g)).alias("timeoutSeconds"), "sessions", "medianSeconds")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inter_session_gaps(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Idle time between consecutive sessions of a pair, counted per category and bucket.

    Uses a window over the sessions of a pair, whose count is bounded by the
    pair's time span divided by the timeout, not by its number of events.
    """
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds).dropna(subset=["userId", "category"])
    w = Window.partitionBy("userId", "category").orderBy("ordinal")
    gaps = sessions.select(
        "category",
        (epoch_seconds(F.lead("sessionStartTime").over(w)) - epoch_seconds("sessionEndTime")).alias("gap"),
    ).filter(F.col("gap").isNotNull())
    return gaps.groupBy("category", bucket_of("gap", GAP_BUCKETS).alias("bucket")).agg(
        F.count(F.lit(1)).alias("gaps")
    )


def user_session_history(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per pair with non-NULL keys: its session starts and durations in ordinal order."""
    validate_events(events)
    sessions = summarize_sessions(events, gap_seconds).dropna(subset=["userId", "category"])
    hist = sessions.groupBy("category", "userId").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "sessionStartTime", "sessionDuration"))).alias("__h")
    )
    return hist.select(
        "category",
        "userId",
        F.col("__h.sessionStartTime").alias("starts"),
        F.col("__h.sessionDuration").alias("durations"),
    )


def user_span_segments(events: DataFrame) -> DataFrame:
    """Distinct users per category by first-to-last event span, with no timeout."""
    validate_events(events)
    spans = (
        events.filter(F.col("userId").isNotNull())
        .groupBy("category", "userId")
        .agg(elapsed_seconds(F.min("eventTime"), F.max("eventTime")).alias("span"))
    )
    return spans.groupBy("category", segment_of("span").alias("segment")).agg(
        F.count(F.lit(1)).alias("uniqueUsersCount")
    )


def engagement_report(
    events: DataFrame,
    median_gap_seconds: int = DEFAULT_GAP_SECONDS,
    segment_gap_seconds: int = SEGMENT_GAP_SECONDS,
) -> DataFrame:
    """One row per category: median duration, users per segment and top products.

    ``seg1``..``seg3`` count distinct users with a session under a minute,
    one to five minutes, or longer; ``topProducts`` lists, sorted (a NULL
    product first), the products tied for the longest single-user dwell.
    """
    validate_events(events)
    medians = median_session_duration(events, median_gap_seconds).withColumnRenamed(
        "categoryMedianSessionDurationSeconds", "medianSeconds"
    )
    sizes = segment_sizes(events, segment_gap_seconds)
    seg_cols = [
        F.coalesce(F.max(F.when(F.col("segment") == s, F.col("uniqueUsersCount"))), F.lit(0)).alias(f"seg{i + 1}")
        for i, s in enumerate(SEGMENTS)
    ]
    segs = sizes.groupBy("category").agg(*seg_cols)
    # Products tied for the top score, NULL product included, sorted with NULL first.
    tops = (
        rank_products(events, top_n=1)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list(F.struct("product"))).alias("__tops"))
        .select("category", F.col("__tops.product").alias("topProducts"))
    )
    cats = events.select("category").distinct()
    out = null_safe_join(cats, medians, ["category"], "left")
    out = null_safe_join(out, segs, ["category"], "left")
    out = null_safe_join(out, tops, ["category"], "left")
    return out.select(
        "category",
        "medianSeconds",
        *[F.coalesce(F.col(f"seg{i}"), F.lit(0)).cast("long").alias(f"seg{i}") for i in (1, 2, 3)],
        F.coalesce("topProducts", F.array().cast("array<string>")).alias("topProducts"),
    )


def session_funnel(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per category, how many sessions view something and later add to the cart or purchase.

    A step counts only if it happens after some view of the same session;
    equal times, and events without a time, are not after. A purchase counts
    with or without a cart step.
    """
    validate_events(events)
    rows = events.select("userId", "category", "eventTime", "eventType")
    kind, time = F.col("eventType"), F.col("eventTime")
    steps = (
        label_rows(events, rows, gap_seconds)
        .groupBy("category", "userId", "ordinal")
        .agg(
            F.count(F.when(kind == "view", True)).alias("views"),
            F.min(F.when(kind == "view", time)).alias("firstView"),
            F.max(F.when(kind == "add_to_cart", time)).alias("lastCart"),
            F.max(F.when(kind == "purchase", time)).alias("lastPurchase"),
        )
    )
    per_category = steps.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") > 0).alias("viewSessions"),
        F.count_if(F.col("lastCart") > F.col("firstView")).alias("cartSessions"),
        F.count_if(F.col("lastPurchase") > F.col("firstView")).alias("purchaseSessions"),
    )
    return per_category.select(
        "*",
        (F.col("cartSessions") / F.col("sessions")).alias("cartShare"),
        (F.col("purchaseSessions") / F.col("sessions")).alias("purchaseShare"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per category and week of a user's first event there, the share of users back in each later week.

    Weeks start on Monday, UTC. Events shrink to one row per user and active
    week before any window sees them.
    """
    validate_events(events)
    monday = F.next_day(F.date_sub(utc_day("eventTime"), 7), "Mon")
    active = (
        events.dropna(subset=["userId", "eventTime"]).select("category", "userId", monday.alias("week")).distinct()
    )
    cohort = F.min("week").over(Window.partitionBy("category", "userId"))
    weeks = (
        active.withColumn("cohortWeek", cohort)
        .groupBy("category", "cohortWeek", (F.date_diff("week", "cohortWeek") / 7).cast("int").alias("weeksLater"))
        .agg(F.count(F.lit(1)).alias("activeUsers"))
    )
    users = F.max(F.when(F.col("weeksLater") == 0, F.col("activeUsers"))).over(
        Window.partitionBy("category", "cohortWeek")
    )
    return weeks.withColumn("cohortUsers", users).select(
        "category",
        "cohortWeek",
        "weeksLater",
        "cohortUsers",
        "activeUsers",
        (F.col("activeUsers") / F.col("cohortUsers")).alias("retention"),
    )


def rolling_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Per category and UTC day, exact distinct users of that day and of the ``days`` days ending with it.

    Each user's active day counts for itself and the days after it, up to the
    table's last day, so a day without events of its own still has a row.
    """
    validate_events(events)
    active = (
        events.dropna(subset=["userId", "eventTime"])
        .select("category", "userId", utc_day("eventTime").alias("active"))
        .distinct()
    )
    last_day = events.filter(F.col("userId").isNotNull()).agg(utc_day(F.max("eventTime"))).scalar()
    counted = active.select(
        "category", "userId", "active", F.explode(F.sequence("active", F.date_add("active", days - 1))).alias("day")
    ).filter(F.col("day") <= last_day)
    per_user = counted.groupBy("category", "day", "userId").agg(F.max(F.col("active") == F.col("day")).alias("today"))
    return per_user.groupBy("category", "day").agg(
        F.count_if("today").alias("dailyUsers"), F.count(F.lit(1)).alias("weeklyUsers")
    )
