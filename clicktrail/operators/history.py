"""Event history from several sources, and reports as they stood before late events came."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import epoch_seconds, utc_day
from clicktrail.functions.schema import EVENT_COLUMNS
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, DEFAULT_SLICE_SECONDS, session_table


def consolidate_events(**sources: DataFrame) -> DataFrame:
    """Bring event tables together: one row per event, with its number of rows in each source.

    Events are the same if all five columns are, NULL matching NULL. The count
    columns bear the sources' names; each sums to the rows of its source.
    Copies are counted before the shuffle, so an event repeated many times
    reaches its task as one row for each task that read it.
    """
    counts = {name: F.lit(0).cast("long").alias(name) for name in sources}
    rows = reduce(lambda a, b: a.unionByName(b), [
        table.select(*EVENT_COLUMNS, *[F.lit(1).cast("long").alias(n) if n == name else c for n, c in counts.items()])
        for name, table in sources.items()
    ])
    return rows.groupBy(*EVENT_COLUMNS).agg(*[F.sum(name).alias(name) for name in sources])


def restated_daily_medians(arrivals: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions and median duration per category and day: as known at the day's end, and with all events.

    ``arrivals`` has arrivalTime and the event columns; an event counts from
    its earliest arrival, and those without user, category or time don't. A
    session belongs to the UTC day of its first event.

    A day's first report only depends on events up to one timeout before that
    day, which had arrived by its end. So each event is copied to the few
    reports that it can change, usually one, and all reports are made at once,
    with the report's day as a further key of the sessions.
    """
    events = arrivals.dropna(subset=["userId", "category", "eventTime"]).groupBy(*EVENT_COLUMNS).agg(
        F.min("arrivalTime").alias("arrived")
    )
    last = utc_day(F.timestamp_seconds(epoch_seconds("eventTime") + gap_seconds))
    known = F.when(utc_day("arrived") <= last, F.sequence(utc_day("arrived"), last)).otherwise(F.array().cast("array<date>"))
    # An event on its way past midnight still counts for the day before; the final report has no day.
    copies = events.select(
        "userId", "category", "eventTime", F.explode(F.concat(F.array(F.lit("")), F.transform(known, lambda d: d.cast("string")))).alias("report")
    )
    sessions = session_table(copies, gap_seconds, "s", DEFAULT_SLICE_SECONDS, ("userId", "category", "report")).withColumn(
        "day", utc_day("sessionStartTime")
    ).where("report = '' or report = cast(day as string)")

    def median(which: str) -> F.Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY if({which}, sessionDuration, NULL))").cast("double")

    return sessions.groupBy("category", "day").agg(
        F.count_if(F.col("report") != "").alias("firstSessions"), F.count_if(F.col("report") == "").alias("finalSessions"),
        median("report <> ''").alias("firstMedianSeconds"), median("report = ''").alias("finalMedianSeconds"),
    )
