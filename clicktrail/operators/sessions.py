"""Sessionization: split each user's activity in a category at idle gaps.

A session of a (userId, category) pair is a maximal run of its events, in time
order, in which no gap between consecutive events exceeds the timeout. Equal
times always share a session, so a session is fully decided by the set of
distinct time *ticks* (floored epoch seconds, or milliseconds) of the pair.

How the work is laid out, so that one hot pair cannot sink a single task:

1. Time is cut into *slices* no longer than the timeout (and at most an hour
   by default). Events of a pair in one slice can't be further apart than the
   timeout, so they share a session, and no event has to be compared with the
   one before it. Events are aggregated to one row per (pair, slice), with
   map-side partial aggregation.
2. A window per pair over these rows finds the gaps between slices. It holds
   at most (its time span / slice) rows, however many events the pair has.
   Session summaries come straight from them.
3. Events join the row of their (pair, slice), which bears its session's
   ordinal and bounds. Even the busiest pair is spread over all tasks by its
   slices, and its events are shuffled whole only here. Rows without a time
   are dealt over a fixed number of parts instead of slices.

Rules shared by all operators here (NULL handling follows SQL grouping, where
NULL keys form groups of their own):

* A row starts a new session when its tick exceeds the previous tick of the
  pair by more than the timeout; ordinals count from 0.
* Rows without a time sort first and so belong to session 0 of their pair.
* A pair whose userId or category is NULL is a single session with a NULL
  ordinal and a NULL session id.
* Start and end are the least and greatest non-NULL event time at full
  precision; the duration is end seconds minus start seconds, both floored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import elapsed_seconds, epoch_millis, epoch_seconds, session_id
from clicktrail.functions.schema import SESSION_COLUMNS, validate_events

KEYS = ("userId", "category")
DEFAULT_GAP_SECONDS = 300
DEFAULT_SLICE_SECONDS = 3600
_UNITS_PER_SECOND = {"s": 1, "ms": 1000}

SESSION_TABLE_COLUMNS = (
    "category",
    "userId",
    "ordinal",
    "sessionStartTime",
    "sessionEndTime",
    "sessionDuration",
    "eventCount",
)


def _tick_of(precision: str, ts: str = "eventTime"):
    if precision == "s":
        return epoch_seconds(ts)
    if precision == "ms":
        return epoch_millis(ts)
    raise ValueError(f"precision must be 's' or 'ms', not {precision!r}")


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_safe_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join on the ``on`` columns where NULL matches NULL.

    Spark plans ``<=>`` conditions as ordinary hash / sort-merge join keys.
    """
    r = right
    renamed = {}
    for c in on:
        renamed[c] = f"__right_{c}"
        r = r.withColumnRenamed(c, renamed[c])
    cond = [left[c].eqNullSafe(r[n]) for c, n in renamed.items()]
    return left.join(r, cond, how).drop(*renamed.values())


# The slice of rows without a time; no slice of time reaches its number.
_NO_TIME = -(2**63)

# Parts that a pair's rows without a time are dealt over; no slice reaches their numbers.
_UNTIMED_PARTS = 64
_FIRST_UNTIMED_PART = -(2**60)


def _surrogates(keys):
    """Non-NULL stand-ins for the keys: (value or '', value is NULL) per key.

    Windows and joins partition on these plain columns, so that NULL keys form
    groups of their own and still meet in an ordinary equi-join.
    """
    cols = []
    for k in keys:
        cols.append(F.coalesce(F.col(k), F.lit("")).alias(f"__k_{k}"))
        cols.append(F.col(k).isNull().alias(f"__n_{k}"))
    return cols


def _surrogate_names(keys):
    return [n for k in keys for n in (f"__k_{k}", f"__n_{k}")]


def _keys_back(keys):
    """The original key columns, rebuilt from their surrogates."""
    return [F.when(F.col(f"__n_{k}"), F.lit(None).cast("string")).otherwise(F.col(f"__k_{k}")).alias(k) for k in keys]


def time_slice(gap_seconds: int, precision: str = "s", slice_seconds: int = DEFAULT_SLICE_SECONDS) -> F.Column:
    """The number of the slice that holds ``eventTime``; events of a pair in one slice share a session."""
    units = _UNITS_PER_SECOND[precision]
    return F.floor(_tick_of(precision) / F.lit(min(int(gap_seconds * units) + 1, slice_seconds * units)))


def number_sessions(slices: DataFrame, gap_seconds: int, precision: str, keys, one_session=None) -> DataFrame:
    """Add the ordinal (``__ord``) of the session that each slice belongs to.

    ``slices`` has one row per pair and ``__slice``, with the times of its first
    and last event in ``__first`` and ``__last``. Pairs for which
    ``one_session`` holds are never split.
    """
    gap = gap_seconds * _UNITS_PER_SECOND[precision]
    pair = Window.partitionBy(*keys).orderBy("__slice")
    idle = F.col("__tk0") - F.lag("__tk1").over(pair)
    brk = F.coalesce((idle > gap).cast("long"), F.lit(0))
    return (
        slices.withColumns({"__tk0": _tick_of(precision, "__first"), "__tk1": _tick_of(precision, "__last")})
        .withColumn("__brk", brk if one_session is None else F.when(one_session, F.lit(0)).otherwise(brk))
        .withColumn("__ord", F.sum("__brk").over(pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .drop("__tk0", "__tk1", "__brk")
    )


class _Sessionized:
    """The slices of one sessionization; see the module docstring.

    ``slices``: one row per pair and slice that holds events, with its session
    ordinal, its bounds and its row count.
    """

    def __init__(self, events: DataFrame, gap_seconds: int, precision: str, slice_seconds: int, keys):
        self.keys = tuple(keys)
        self.precision = precision
        self.sur = _surrogate_names(keys)
        self.key_null = reduce(lambda a, b: a | b, [F.col(f"__n_{k}") for k in keys])
        self.slice = F.coalesce(time_slice(gap_seconds, precision, slice_seconds), F.lit(_NO_TIME))
        slices = (
            events.select(*_surrogates(keys), self.slice.alias("__slice"), "eventTime")
            .groupBy(*self.sur, "__slice")
            .agg(
                F.min("eventTime").alias("__first"),
                F.max("eventTime").alias("__last"),
                F.count(F.lit(1)).alias("__rows"),
            )
        )
        # A NULL-key pair never breaks: it is one session.
        self.slices = number_sessions(slices, gap_seconds, precision, self.sur, self.key_null)

    def sessions(self) -> DataFrame:
        """One row per session; ``ordinal`` is NULL for NULL-key pairs, ``untimedCount`` counts rows without a time."""
        keys = self.keys
        return (
            self.slices.groupBy(*self.sur, "__ord")
            .agg(
                F.min("__first").alias("sessionStartTime"),
                F.max("__last").alias("sessionEndTime"),
                F.sum("__rows").alias("eventCount"),
                F.sum(F.when(F.col("__slice") == F.lit(_NO_TIME), F.col("__rows")).otherwise(0)).alias("untimedCount"),
            )
            .select("*", *_keys_back(keys))
            .withColumn("ordinal", F.when(_any_null(keys), F.lit(None).cast("long")).otherwise(F.col("__ord")))
            .withColumn("sessionDuration", elapsed_seconds("sessionStartTime", "sessionEndTime"))
        )

    def label(self, rows: DataFrame, bounds: bool, distinct_on=None) -> DataFrame:
        """``rows``, which are among the events, with the ``ordinal`` [and bounds] of their session.

        ``distinct_on`` (columns besides the keys) keeps one row per distinct
        time and value, inside the join's partitions and without a shuffle.
        """
        sur, slices = self.sur, self.slices
        labels = {"ordinal": F.when(self.key_null, F.lit(None).cast("long")).otherwise(F.col("__ord"))}
        if bounds:
            # Slices of one session lie in one pair's partition already.
            session = Window.partitionBy(*sur, "__ord")
            labels["sessionStartTime"] = F.min("__first").over(session)
            labels["sessionEndTime"] = F.max("__last").over(session)
        first_part = F.lit(_FIRST_UNTIMED_PART).cast("long")
        untimed = F.col("__slice") == F.lit(_NO_TIME)
        parts = F.when(untimed, F.sequence(first_part, first_part + F.lit(_UNTIMED_PARTS - 1))).otherwise(F.array("__slice"))
        slices = slices.select(*sur, "__slice", *[c.alias(name) for name, c in labels.items()]).select(
            *sur, *labels, F.explode(parts).alias("__at")
        )

        others = distinct_on or [c for c, kind in rows.dtypes if kind == "string" and c not in self.keys]
        part = F.pmod(F.xxhash64(*others), F.lit(_UNTIMED_PARTS)) if others else F.lit(0)
        at = F.when(F.col("eventTime").isNull(), first_part + part).otherwise(self.slice)
        # The keys travel once, as their surrogates.
        out = rows.select("*", *_surrogates(self.keys), at.alias("__at")).drop(*self.keys).join(slices, [*sur, "__at"])
        if distinct_on:
            out = out.withColumn("__tk", _tick_of(self.precision)).dropDuplicates([*sur, "__at", "__tk", *distinct_on])
        keys = dict(zip(self.keys, _keys_back(self.keys)))
        return out.select(*[keys[c] if c in keys else out[c] for c in rows.columns], *labels)


def session_table(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    precision: str = "s",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    keys=KEYS,
) -> DataFrame:
    """One row per session of ``events``, keyed by ``keys`` (no validation)."""
    s = _Sessionized(events, gap_seconds, precision, slice_seconds, keys).sessions()
    return s.select(
        *keys, "ordinal", "sessionStartTime", "sessionEndTime", "sessionDuration", "eventCount", "untimedCount"
    )


def _label_rows(events: DataFrame, gap_seconds, precision, slice_seconds, keys, bounds: bool) -> DataFrame:
    return _Sessionized(events, gap_seconds, precision, slice_seconds, keys).label(events, bounds)


def label_rows(
    events: DataFrame,
    rows: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    precision: str = "s",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    keys=KEYS,
    distinct_on=None,
    bounds: bool = False,
) -> DataFrame:
    """``rows`` (which carry the keys and ``eventTime``) with the session
    ``ordinal`` [and bounds] that the sessions of ``events`` give their time.

    Lets a job session all events but label only the rows it needs.
    ``distinct_on`` (columns besides the keys) keeps one row per distinct
    value; the duplicates are dropped inside the join's partitions, which
    are already keyed by pair and time, so no extra shuffle is needed.
    """
    return _Sessionized(events, gap_seconds, precision, slice_seconds, keys).label(rows, bounds, distinct_on)


def assign_session_ordinals(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    precision: str = "s",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    keys=KEYS,
) -> DataFrame:
    """Every event with its session ``ordinal`` (row count unchanged)."""
    return _label_rows(events, gap_seconds, precision, slice_seconds, keys, bounds=False)


def assign_session_ids(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every event with ``sessionId`` = ``<ordinal>-<userId>-<category>``."""
    validate_events(events, reserved=("sessionId",))
    out = assign_session_ordinals(events, gap_seconds)
    return out.withColumn("sessionId", session_id("ordinal")).drop("ordinal")


def summarize_sessions(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """One row per session: bounds, duration in seconds and event count.

    Columns: category, userId, ordinal, sessionStartTime, sessionEndTime,
    sessionDuration, eventCount and untimedCount. Repeated rows count in
    eventCount each time. ``untimedCount`` is how many of a session's events
    have no time: they belong to the first session of their pair, and
    :func:`merge_sessions` needs to know them to move them to an earlier one.
    Only the tick aggregation and one window shuffle touch data of event
    size; everything after works on runs of ticks.
    """
    validate_events(events)
    return session_table(events, gap_seconds, "s", slice_seconds).select(
        *SESSION_TABLE_COLUMNS, "untimedCount"
    )


def enrich_with_sessions(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Every event with its sessionId, sessionStartTime and sessionEndTime.

    Gaps are compared in whole seconds. The row count is unchanged and other
    input columns pass through. NULL-key pairs get a NULL id and the bounds of
    the whole pair.
    """
    validate_events(events, reserved=SESSION_COLUMNS)
    out = _label_rows(events, gap_seconds, "s", slice_seconds, KEYS, bounds=True)
    return out.select(
        *events.columns,
        session_id("ordinal").alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
    )


def enrich_with_sessions_ms(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Like :func:`enrich_with_sessions`, but gaps compared in milliseconds.

    Rows without userId, category or eventTime are dropped; all others,
    repeated rows included, are kept.
    """
    validate_events(events, reserved=SESSION_COLUMNS)
    clean = events.dropna(subset=["userId", "category", "eventTime"])
    out = _label_rows(clean, gap_seconds, "ms", slice_seconds, KEYS, bounds=True)
    return out.select(
        *events.columns,
        session_id("ordinal").alias("sessionId"),
        "sessionStartTime",
        "sessionEndTime",
    )


def session_index_entries(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """The session index as rows: (category, userId, eventTime, sessionId).

    One row per distinct non-NULL event time of each pair with non-NULL keys;
    ``sessionId`` is the ordinal as a decimal string, gaps in milliseconds.
    This flat form is what :func:`lookup_sessions` joins against.
    """
    validate_events(events)
    clean = events.dropna(subset=["userId", "category", "eventTime"]).select(*KEYS, "eventTime").distinct()
    labelled = assign_session_ordinals(clean, gap_seconds, "ms", slice_seconds)
    return labelled.select("category", "userId", "eventTime", F.col("ordinal").cast("string").alias("sessionId"))


def session_index(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per (category, userId): a map from each distinct event time to its ordinal.

    The map of a pair holds all its distinct times, so its size grows with
    that pair's history; use :func:`session_index_entries` for lookups.
    """
    entries = session_index_entries(events, gap_seconds)
    return entries.groupBy("category", "userId").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("eventTime", "sessionId")))).alias("sessions")
    )


def lookup_sessions(events: DataFrame, index: DataFrame) -> DataFrame:
    """Label events with their ordinal (``sessionId``) from a session index.

    ``index`` is either the map form of :func:`session_index` or the flat form
    of :func:`session_index_entries`. Events of pairs absent from the index
    are dropped; an event whose time is not in the index, or is NULL, gets a
    NULL ``sessionId``.

    Events are matched on (pair, time), which spreads even the busiest pair
    over all tasks. Those that find no entry are then checked for their pair;
    the others take part in that join too, but spread out and without a key,
    so that events are read once and the index twice. What spreads them is
    computed on both sides: a constant would be taken out of the join's keys,
    and all events without a key would meet in one task.
    """
    validate_events(events, reserved=("sessionId",))
    if "sessions" in index.columns:
        entries = index.select(*KEYS, F.explode("sessions").alias("eventTime", "sessionId"))
    else:
        entries = index.select(*KEYS, "eventTime", "sessionId")
    found = events.join(entries, [*KEYS, "eventTime"], "left")
    lost = F.col("sessionId").isNull()
    spread = F.when(lost, F.xxhash64(*KEYS)).otherwise(F.xxhash64("eventTime", "userId"))
    asking = found.select(*events.columns, "sessionId", spread.alias("__at"), *[F.when(lost, F.col(k)).alias(f"__{k}") for k in KEYS])
    pairs = entries.select(*[F.col(k).alias(f"__{k}") for k in KEYS]).distinct()
    pairs = pairs.withColumns({"__at": F.xxhash64(*[f"__{k}" for k in KEYS]), "__known": F.lit(True)})
    known = asking.join(pairs, ["__at", *[f"__{k}" for k in KEYS]], "left")
    return known.filter(F.col("sessionId").isNotNull() | F.col("__known")).select(*events.columns, "sessionId")


MERGE_COLUMNS = ("category", "userId", "sessionStartTime", "sessionEndTime", "sessionDuration", "eventCount")


def merge_groups(sessions: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, keys=KEYS) -> DataFrame:
    """Give every stored session the id (``mergeGroup``) of the merged session it belongs to.

    Per pair in start order, a session joins the current group when its
    floored start minus the greatest floored end seen so far is at most the
    timeout. A pair with a NULL key is one session, and sessions without times
    belong to their pair's first one. The window holds one row per stored
    session of the pair, never per event.
    """
    w = Window.partitionBy(*keys).orderBy(epoch_seconds("sessionStartTime"), "sessionStartTime", "sessionEndTime")
    reach = F.max(epoch_seconds("sessionEndTime")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    whole = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    brk = (
        F.when(F.row_number().over(w) == 1, 1)
        .when(whole | reach.isNull(), 0)
        .otherwise((epoch_seconds("sessionStartTime") - reach > gap_seconds).cast("long"))
    )
    return sessions.withColumn("__brk", brk).withColumn(
        "mergeGroup", F.sum("__brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("__brk")


def merge_sessions(*session_tables: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Merge session tables of separate event batches into the sessions of their union.

    Each table needs category, userId, sessionStartTime, sessionEndTime and
    eventCount. Sessions that overlap or lie within the timeout of each other
    are combined; the result does not depend on how events were batched.

    Events without a time belong to their pair's first session, which an
    earlier batch may bring. Tables from :func:`summarize_sessions` tell how
    many there are in ``untimedCount``, so they are moved there; if any table
    has this column, so has the result, which can then be merged again. In a
    table without it, every event is taken to have a time.
    """
    cols = ["category", "userId", "sessionStartTime", "sessionEndTime", "eventCount"]
    tracked = any("untimedCount" in t.columns for t in session_tables)
    untimed = [F.col("untimedCount") if "untimedCount" in t.columns else F.lit(0).cast("long") for t in session_tables]
    union = reduce(
        lambda a, b: a.unionByName(b),
        [t.select(*cols, *([u.alias("untimedCount")] if tracked else [])) for t, u in zip(session_tables, untimed)],
    )
    grouped = merge_groups(union, gap_seconds)
    sums = [F.sum("eventCount").alias("eventCount")]
    if tracked:
        # The groups of a pair share its window, so this needs no further shuffle.
        in_pair = F.sum("untimedCount").over(Window.partitionBy(*KEYS))
        grouped = grouped.withColumn("__untimed", F.when(F.col("mergeGroup") == 1, in_pair).otherwise(0))
        here = F.max("__untimed")
        sums = [(F.sum(F.col("eventCount") - F.col("untimedCount")) + here).alias("eventCount"), here.alias("untimedCount")]
    return (
        grouped.groupBy(*KEYS, "mergeGroup")
        .agg(F.min("sessionStartTime").alias("sessionStartTime"), F.max("sessionEndTime").alias("sessionEndTime"), *sums)
        .withColumn("sessionDuration", elapsed_seconds("sessionStartTime", "sessionEndTime"))
        .select(*MERGE_COLUMNS, *(["untimedCount"] if tracked else []))
    )


def cross_category_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions per user over all categories: activity anywhere keeps a session alive.

    Rows without userId or eventTime are dropped. Columns: userId, ordinal,
    sessionStartTime, sessionEndTime, sessionDuration, events and the sorted
    distinct non-NULL ``categories`` of the session.
    """
    validate_events(events)
    clean = events.dropna(subset=["userId", "eventTime"])
    keys = ("userId",)
    sz = _Sessionized(clean, gap_seconds, "s", DEFAULT_SLICE_SECONDS, keys)
    seen = clean.dropna(subset=["category"]).select("userId", "category", "eventTime")
    cats = (
        sz.label(seen, bounds=False, distinct_on=["category"])
        .groupBy("userId", "ordinal")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
    )
    sessions = sz.sessions().drop(*sz.sur).join(cats, ["userId", "ordinal"], "left")
    return (
        sessions.select(
            "userId",
            "ordinal",
            "sessionStartTime",
            "sessionEndTime",
            "sessionDuration",
            F.col("eventCount").alias("events"),
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        )
    )
