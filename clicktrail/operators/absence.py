"""How long users pause: idle times, timeouts fitted to them, and the time until users return."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import epoch_seconds
from clicktrail.functions.schema import validate_events
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, KEYS, summarize_sessions

#: Idle times up to this many seconds are counted singly, longer ones in bins a thousandth wide.
SINGLE_SECONDS = 4096
FEWEST_IDLE_TIMES = 100


def idle_times(events: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Seconds between consecutive events of a user in a category: one row for each two that differ.

    Columns: userId, category and ``idle``, which is NULL on one row per pair,
    for its first event. Rows lacking a key or a time are left out. Times are
    compared within slices first, so a window never holds more than a slice of
    a busy pair, or one row for each of its slices.
    """
    validate_events(events)
    ticks = events.dropna(subset=[*KEYS, "eventTime"]).select(*KEYS, epoch_seconds("eventTime").alias("at")).distinct()
    ticks = ticks.withColumn("slice", F.floor(F.col("at") / slice_seconds))
    before = F.lag("at").over(Window.partitionBy(*KEYS, "slice").orderBy("at"))
    inside = ticks.withColumn("idle", F.col("at") - before).where("idle is not null").select(*KEYS, "idle")
    edges = ticks.groupBy(*KEYS, "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    across = F.col("first") - F.lag("last").over(Window.partitionBy(*KEYS).orderBy("slice"))
    return inside.union(edges.select(*KEYS, across.alias("idle")))


def fit_two_exponentials(times: np.ndarray, counts: np.ndarray) -> float | None:
    """Where pauses and absences are equally likely, if ``times`` are a mix of two exponential distributions.

    The mix of greatest likelihood is found by expectation maximization, from
    several starts, with squared steps. Returns the time at which both parts'
    weighted densities are equal; None if there is no such time above 0, or if
    one distribution alone is as likely.
    """
    total = counts.sum()
    mean = float(times @ counts / total)
    alone = -total * (math.log(mean) + 1)

    def step(x: np.ndarray) -> np.ndarray:
        share, short, long = 1 / (1 + math.exp(-x[0])), math.exp(x[1]), math.exp(x[2])
        odds = math.log((1 - share) / share * short / long) + times * (1 / short - 1 / long)
        near = counts / (1 + np.exp(np.clip(odds, -700, 700)))
        n = float(np.clip(near.sum(), 1e-9 * total, (1 - 1e-9) * total))
        both, far = float(near @ times), mean * total
        return np.array([math.log(n / (total - n)), math.log(max(both / n, 1e-9)), math.log(max((far - both) / (total - n), 1e-9))])

    def likelihood(x: np.ndarray) -> float:
        share = 1 / (1 + math.exp(-x[0]))
        a = math.log(share) - x[1] - times / math.exp(x[1])
        b = math.log(1 - share) - x[2] - times / math.exp(x[2])
        return float(counts @ np.logaddexp(a, b))

    best, found = alone, None
    for part in (0.02, 0.2, 0.6):
        x = np.array([0.0, math.log(mean * part), math.log(mean * (2 - part))])
        value = likelihood(x)
        for _ in range(2000):
            once = step(x)
            twice = step(once)
            r, v = once - x, twice - 2 * once + x
            length = -max(1.0, float(np.linalg.norm(r) / max(np.linalg.norm(v), 1e-12)))
            ahead = np.clip(x - 2 * length * r + length**2 * v, -40, 40)
            new = likelihood(ahead)
            if not new >= value:
                ahead, new = twice, likelihood(twice)
            moved, x, value = float(np.abs(ahead - x).max()), ahead, new
            if moved < 1e-9:
                break
        if value > best + 1e-6 * max(1.0, math.log(total)):
            best, found = value, x
    if found is None:
        return None
    share, a, b = 1 / (1 + math.exp(-found[0])), math.exp(found[1]), math.exp(found[2])
    if a == b or not 0 < share < 1:
        return None
    at = math.log(share / (1 - share) * b / a) / (1 / a - 1 / b)
    return at if at > 0 and math.isfinite(at) else None


def category_timeouts(events: DataFrame, default_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Each category's own inactivity timeout, and the sessions that it gives.

    Columns: category, idleTimes, timeoutSeconds and sessions. Idle times are
    taken as a mix of pauses within sessions and absences between them, see
    :func:`fit_two_exponentials`. ``timeoutSeconds`` is NULL if the two can't
    be told apart, or with fewer than 100 idle times; sessions are then cut at
    ``default_seconds``. Repeated events change nothing.

    Idle times are counted before they are fitted, so one category's fit takes
    about 20,000 counts however many events it has.
    """
    counted = idle_times(events).groupBy("category", "idle").agg(F.count("*").alias("n"))
    width = F.when(F.col("idle") <= SINGLE_SECONDS, F.col("idle")).otherwise(F.floor(F.log("idle") * 1000) + SINGLE_SECONDS)
    bins = counted.where("idle is not null").groupBy("category", width.alias("bin")).agg(
        F.sum("n").alias("n"), (F.sum(F.col("idle") * F.col("n")) / F.sum("n")).alias("mean")
    )

    def fit(table: pa.Table) -> pa.Table:
        counts, means = np.asarray(table["n"], np.float64), np.asarray(table["mean"], np.float64)
        total = int(counts.sum())
        timeout = fit_two_exponentials(means, counts) if total >= FEWEST_IDLE_TIMES else None
        return pa.table({
            "fitted": table["category"][:1], "idleTimes": pa.array([total], pa.int64()), "timeoutSeconds": pa.array([timeout], pa.float64())
        })

    fitted = bins.groupBy("category").applyInArrow(fit, "fitted string, idleTimes long, timeoutSeconds double")
    joined = counted.join(fitted, F.col("category") == F.col("fitted"), "left")
    starts = F.col("idle").isNull() | (F.col("idle") > F.coalesce("timeoutSeconds", F.lit(float(default_seconds))))
    return joined.groupBy("category").agg(
        F.coalesce(F.max("idleTimes"), F.lit(0)).alias("idleTimes"), F.max("timeoutSeconds").alias("timeoutSeconds"),
        F.coalesce(F.sum(F.when(starts, F.col("n"))), F.lit(0)).alias("sessions"),
    )


def return_time_curves(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per category, the share of users still away so many whole days after a session.

    The Kaplan-Meier estimate: an absence ends with the user's next session in
    the category or, after the last one, is still open at the latest event of
    all, and then counts only for as long as it was seen. Columns: category,
    daysAway, atRisk (absences of at least that many days), returned (those
    that ended then) and shareAway. Repeated events change nothing.
    """
    clean = events.dropna(subset=[*KEYS, "eventTime"])
    sessions = summarize_sessions(clean, gap_seconds)
    following = F.lead("sessionStartTime").over(Window.partitionBy(*KEYS).orderBy("sessionStartTime"))
    end = F.broadcast(clean.agg(F.max("eventTime").alias("latest")))  # one row
    absences = sessions.withColumn("next", following).crossJoin(end).select(
        "category", F.col("next").isNotNull().alias("back"),
        F.floor((epoch_seconds(F.coalesce("next", "latest")) - epoch_seconds("sessionEndTime")) / 86400).alias("daysAway"),
    )
    per_day = absences.groupBy("category", "daysAway").agg(F.count("*").alias("ended"), F.count_if("back").alias("returned"))
    # From here on, a category has one row for each number of days.
    later = Window.partitionBy("category").orderBy(F.desc("daysAway")).rowsBetween(Window.unboundedPreceding, 0)
    sofar = Window.partitionBy("category").orderBy("daysAway").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("atRisk", F.sum("ended").over(later)).select(
        "category", "daysAway", "atRisk", "returned",
        F.product(1 - F.col("returned") / F.col("atRisk")).over(sofar).alias("shareAway"),
    )
