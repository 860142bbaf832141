"""Ready-to-run batch jobs: each reads its input tables from a folder of Parquet
tables and returns the result as a DataFrame.

Every job takes ``(spark, folder)``. Jobs whose purpose is to produce a
table (enriched events, sessions, quarantine) write it under the session's
shared output root (see :mod:`clicktrail.plans.storage`) and return the
table as written.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import elapsed_seconds, utc_day
from clicktrail.functions.schema import EVENT_COLUMNS, validate_events
from clicktrail.operators import absence, engagement, history, products, quality, sessions, summaries
from clicktrail.plans.session_store import SessionStore
from clicktrail.plans.storage import job_folder, try_read, write_table
from clicktrail.sources import landing
from clicktrail.sources.tables import read_events, read_table, table_path
from clicktrail.streaming.arrivals import lateness_by_batch, lateness_quantiles

EVENTS = "click_events"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_events(spark, folder, EVENTS)


def _out(spark: SparkSession, folder: str, job: str) -> str:
    return job_folder(spark, job, table_path(folder, EVENTS))


# --- sessions -------------------------------------------------------------


def enrich_events_with_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write every click event labelled with its session id, start and end (300 s)."""
    out = sessions.enrich_with_sessions(_events(spark, folder), 300)
    return write_table(out, _out(spark, folder, "enriched_events"))


def enrich_events_with_sessions_ms(spark: SparkSession, folder: str) -> DataFrame:
    """Write click events labelled by millisecond gaps, rows without keys or time dropped."""
    out = sessions.enrich_with_sessions_ms(_events(spark, folder), 300)
    return write_table(out, _out(spark, folder, "enriched_events_ms"))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sessions table: one row per session with bounds, duration and events."""
    out = sessions.summarize_sessions(_events(spark, folder), 300).select(*sessions.SESSION_TABLE_COLUMNS)
    return write_table(out, _out(spark, folder, "sessions"))


def event_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every click event with its session id only (300 s), the lighter labelling."""
    return sessions.assign_session_ids(_events(spark, folder), 300)


def session_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and category, the map from each distinct event time to its session ordinal."""
    return sessions.session_index(_events(spark, folder), 300)


def session_index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the session index as a flat table: one row per user, category and event time."""
    return write_table(sessions.session_index_entries(_events(spark, folder), 300), _out(spark, folder, "session_index"))


def lookup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Label click events with their ordinal looked up in the session index."""
    events = _events(spark, folder)
    index = write_table(sessions.session_index_entries(events, 300), _out(spark, folder, "lookup_index"))
    return sessions.lookup_sessions(events, index)


def cross_category_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per user across categories."""
    return sessions.cross_category_sessions(_events(spark, folder), 300)


def daily_session_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write sessions into one folder per category and UTC start day.

    Only the (category, day) folders present in this run are replaced, and
    only their sessions are returned, so rerunning on the same input rewrites
    the same folders.
    """
    s = sessions.summarize_sessions(_events(spark, folder), 300).filter(F.col("sessionStartTime").isNotNull())
    s = s.withColumn("day", utc_day("sessionStartTime")).select(
        "category",
        "userId",
        "day",
        "ordinal",
        "sessionStartTime",
        "sessionEndTime",
        "sessionDuration",
        "eventCount",
    )
    # Folder names cannot tell an empty category from a NULL one, so folders have a name of their own.
    named = s.withColumn("folder", F.concat(F.lit("category-"), "category"))
    # Few files for each folder, and several for one that is large.
    rows = named.hint("rebalance", "folder", "day")
    written = write_table(rows, _out(spark, folder, "daily_sessions"), partition_by=("folder", "day"), dynamic=True)
    here = named.select(F.col("folder").alias("__folder"), F.col("day").alias("__day")).distinct()
    ours = written["folder"].eqNullSafe(here["__folder"]) & (written["day"] == here["__day"])
    return written.join(here, ours, "left_semi").select(*s.columns)


SESSION_ROW_COLUMNS = ("category", "userId", "sessionStartTime", "sessionEndTime", "sessionDuration", "eventCount")


def incremental_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sessions table one UTC event day per run, carrying open sessions.

    Each run sessions one day's events, merges them with the sessions the
    previous run left open and splits the result: sessions ending within the
    timeout of midnight stay open for the next run, the rest are final. A run
    is named for its day's events and the run before it, and recorded once its
    rows are written. So a later call goes straight to the first day that is
    new or changed, and days gone from the input no longer count. The table is
    the union of all final sessions and the last open ones, and equals
    sessioning all days at once.
    """
    gap = 300
    events = _events(spark, folder).dropna(subset=["userId", "category", "eventTime"])
    days = (
        events.groupBy(utc_day("eventTime").alias("day"))
        .agg(F.count(F.lit(1)), F.sum(F.xxhash64(*EVENT_COLUMNS).cast("decimal(38,0)")))
        .orderBy("day")
        .collect()
    )
    if not days:
        return sessions.summarize_sessions(events, gap).select(*SESSION_ROW_COLUMNS)
    root = _out(spark, folder, "incremental_sessions")
    finished = try_read(spark, f"{root}/finished", _FINISHED_SCHEMA)
    done = set() if finished is None else {r.run for r in finished.select("run").collect()}
    runs, carry = [], None
    for day, *content in days:
        name = hashlib.sha1(f"{runs[-1:]}:{day}:{content}".encode("utf-8")).hexdigest()
        path = f"{root}/runs/run={name}"
        if name in done:
            carry = _open_sessions(spark, path, day)
        else:
            carry = run_sessions_day(spark, events_of_day(events, day), day, carry, path, gap)
            record = spark.createDataFrame([(day, name)], _FINISHED_SCHEMA)
            record.coalesce(1).write.mode("append").parquet(f"{root}/finished")
        runs.append(name)
    written = (
        spark.read.schema(_DAY_STATE_SCHEMA)
        .option("basePath", f"{root}/runs")
        .parquet(*[f"{root}/runs/run={name}" for name in runs])
    )
    keep = (F.col("state") == "final") | (F.col("day") == F.lit(days[-1].day))
    return written.filter(keep).select(*SESSION_ROW_COLUMNS)


def events_of_day(events: DataFrame, day) -> DataFrame:
    """Events of one UTC day, selected by a time range that Parquet can prune on."""
    start = datetime.combine(day, time.min, tzinfo=timezone.utc)
    end = start + timedelta(days=1)
    return events.filter((F.col("eventTime") >= F.lit(start)) & (F.col("eventTime") < F.lit(end)))


_FINISHED_SCHEMA = "day date, run string"
_DAY_STATE_SCHEMA = (
    "category string, userId string, sessionStartTime timestamp, sessionEndTime timestamp, "
    "sessionDuration long, eventCount long, day date, state string"
)


def run_sessions_day(spark, day_events, day, carry, root, gap=300):
    """One daily run: session ``day_events``, merge with the sessions left open
    by the previous run, and write ``<root>/day=<day>`` split into final
    sessions and open ones (ending within the timeout of the next midnight).
    Returns the open sessions, to pass to the next day's run.
    """
    todays = sessions.summarize_sessions(day_events, gap)
    merged = sessions.merge_sessions(todays, gap_seconds=gap) if carry is None else sessions.merge_sessions(
        carry, todays, gap_seconds=gap
    )
    next_midnight = (day.toordinal() - _EPOCH_ORDINAL + 1) * 86400
    state = F.when(F.unix_seconds("sessionEndTime") >= F.lit(next_midnight - gap), "open").otherwise("final")
    path = f"{root}/day={day.isoformat()}"
    merged.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(path)
    return _open_sessions(spark, root, day)


def _open_sessions(spark: SparkSession, root: str, day) -> DataFrame:
    """The sessions that the run of ``day`` left open."""
    written = spark.read.schema(_DAY_STATE_SCHEMA).parquet(f"{root}/day={day.isoformat()}")
    return written.filter(F.col("state") == "open").select(*SESSION_ROW_COLUMNS)


_EPOCH_ORDINAL = 719163  # date(1970, 1, 1).toordinal()


# --- arrivals merged into stored sessions ---------------------------------


def _arrival_sessions(arrivals: DataFrame, gap: int = 300) -> DataFrame:
    """Sessions of distinct arrived events with non-NULL keys and time."""
    ev = arrivals.select(*EVENT_COLUMNS).dropna(subset=["userId", "category", "eventTime"]).distinct()
    return sessions.summarize_sessions(ev, gap).select(
        "category", "userId", "sessionStartTime", "sessionEndTime", "eventCount"
    )


def _prior(prior: DataFrame) -> DataFrame:
    return (
        prior.select("category", "userId", "sessionStartTime", "sessionEndTime", "eventCount")
        .dropna(subset=["userId"])
        .distinct()
    )


def _union_distinct(prior: DataFrame, arrived: DataFrame) -> DataFrame:
    return prior.unionByName(arrived).distinct()


def merge_session_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored sessions with sessions of newly arrived events."""
    prior = _prior(read_table(spark, folder, "prior_sessions"))
    arrived = _arrival_sessions(read_table(spark, folder, "event_arrivals"))
    return sessions.merge_sessions(_union_distinct(prior, arrived), gap_seconds=300)


def session_store(spark: SparkSession, folder: str) -> SessionStore:
    """The stored sessions that go with the folder's ``prior_sessions``, which it starts from."""
    store = SessionStore(spark, job_folder(spark, "sessions_store", table_path(folder, "prior_sessions")), 300)
    store.add_sessions(read_table(spark, folder, "prior_sessions"))
    return store


def upsert_sessions_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert sessions of arrived events into the stored sessions table.

    Only events that the store has not counted yet are added, so the arrivals
    may grow, repeat or come in parts.
    """
    store = session_store(spark, folder)
    store.add_events(read_table(spark, folder, "event_arrivals"))
    return store.sessions()


def merge_source_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sessions of the event table and of the arrivals, and merge them into those of all events."""
    parts = [
        write_table(
            sessions.summarize_sessions(read_table(spark, folder, name).select(*EVENT_COLUMNS), 300),
            job_folder(spark, "source_sessions", table_path(folder, name)),
        )
        for name in (EVENTS, "event_arrivals")
    ]
    merged = sessions.merge_sessions(*parts, gap_seconds=300).select(*SESSION_ROW_COLUMNS)
    return write_table(merged, _out(spark, folder, "merged_sessions"))


def session_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored session: unchanged, or merged with arrivals, and its new bounds."""
    prior = _prior(read_table(spark, folder, "prior_sessions")).withColumn("__prior", F.lit(True))
    arrived = _arrival_sessions(read_table(spark, folder, "event_arrivals")).withColumn("__prior", F.lit(False))
    union = (
        prior.unionByName(arrived)
        .groupBy("category", "userId", "sessionStartTime", "sessionEndTime", "eventCount")
        .agg(F.max("__prior").alias("__prior"))
    )
    grouped = sessions.merge_groups(union, 300)
    w = Window.partitionBy("userId", "category", "mergeGroup")
    out = (
        grouped.withColumn("__members", F.count(F.lit(1)).over(w))
        .withColumn("newStartTime", F.min("sessionStartTime").over(w))
        .withColumn("newEndTime", F.max("sessionEndTime").over(w))
        .filter(F.col("__prior"))
    )
    return out.select(
        "category",
        "userId",
        "sessionStartTime",
        "sessionEndTime",
        "eventCount",
        F.when(F.col("__members") == 1, F.lit("unchanged")).otherwise(F.lit("merged")).alias("status"),
        "newStartTime",
        "newEndTime",
    )


# --- category and user reports --------------------------------------------


def category_median_session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Exact (lower) median session duration per category."""
    return engagement.median_session_duration(_events(spark, folder), 300)


def category_median_session_duration_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median session duration per category."""
    return engagement.median_session_duration(_events(spark, folder), 300, approximate=True)


def category_segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per category and session-length segment, 12-hour timeout."""
    return engagement.segment_sizes(_events(spark, folder), 43200)


def segment_sizes_300s(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per category and segment, five-minute timeout."""
    return engagement.segment_sizes(_events(spark, folder), 300)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct segments each user falls in, per category, 12-hour timeout."""
    return engagement.user_segments(_events(spark, folder), 43200)


def category_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: sessions, users, events and duration statistics."""
    return engagement.category_session_stats(_events(spark, folder), 300)


def daily_category_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median session duration per category and start day."""
    return engagement.daily_median_session_duration(_events(spark, folder), 300)


def daily_segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per category, start day and segment, 12-hour timeout."""
    return engagement.daily_segment_sizes(_events(spark, folder), 43200)


def user_time_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Session time, sessions and events per user and category."""
    return engagement.user_time_per_category(_events(spark, folder), 300)


def bounce_rate_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of single-second sessions per category."""
    return engagement.bounce_rate(_events(spark, folder), 300)


def session_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per category and duration bucket."""
    return engagement.duration_histogram(_events(spark, folder), 300)


def session_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 25th / 50th / 90th / 99th duration percentiles per category."""
    return engagement.duration_quantiles_approx(_events(spark, folder), 300)


def timeout_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and median duration per category for timeouts of 1 min to 12 h."""
    return engagement.timeout_sensitivity(_events(spark, folder), (60, 300, 1800, 43200))


def inter_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time between consecutive sessions, per category and bucket."""
    return engagement.inter_session_gaps(_events(spark, folder), 300)


def user_session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's session starts and durations per category, in order."""
    return engagement.user_session_history(_events(spark, folder), 300)


def user_span_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per category by first-to-last span, no timeout."""
    return engagement.user_span_segments(_events(spark, folder))


def category_engagement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Median duration, segment user counts and top products per category."""
    return engagement.engagement_report(_events(spark, folder))


def session_funnel_by_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sessions per category that reach the cart or a purchase after a view."""
    return engagement.session_funnel(_events(spark, folder), 300)


def weekly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's new users per category who are back in later weeks."""
    return engagement.weekly_retention(_events(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per category and day, for the day and the seven days up to it."""
    return engagement.rolling_active_users(_events(spark, folder), 7)


def return_time_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the share of users still away so many days after a session."""
    return absence.return_time_curves(_events(spark, folder), 300)


def category_timeouts_from_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's inactivity timeout, fitted to how long its users pause."""
    return absence.category_timeouts(_events(spark, folder))


def weekly_engagement_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store each day's sessions and sketches of them, and report weeks from the sketches alone."""
    stored = add_days_to_summaries(_events(spark, folder), _out(spark, folder, "daily_summaries"))
    return summaries.engagement_by(stored, F.trunc("day", "week"), "week")


def add_days_to_summaries(events: DataFrame, root: str) -> DataFrame:
    """Add the days of ``events`` to the summaries under ``root``, replacing those that are there, and return all.

    Other days' events are not needed: what a session past midnight shares
    with its neighbours is read from the days' stored sessions.
    """
    days = summaries.day_sessions(events).hint("rebalance", "day")
    parts = write_table(days, f"{root}/day_sessions", partition_by=("day",), dynamic=True)
    return write_table(summaries.daily_summaries(parts), f"{root}/summaries")


def restated_daily_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's sessions and median duration per category, as first reported and with late events."""
    return history.restated_daily_medians(read_table(spark, folder, "event_arrivals"), 300)


# --- products -------------------------------------------------------------


def product_dwell_per_session_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Longest single-user dwell per product and session-length segment, 12-hour timeout."""
    return products.product_dwell_by_segment(_events(spark, folder), 43200)


def purchase_last_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the buyer's last earlier view of the product."""
    return products.purchase_last_view(_events(spark, folder))


def user_product_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last seconds per user on each product."""
    return products.user_product_dwell(_events(spark, folder))


def product_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Longest single-user dwell per product."""
    return products.product_dwell(_events(spark, folder))


def category_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of each category's products by longest single-user dwell."""
    return products.rank_products(_events(spark, folder))


def category_product_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's top three ranked products, ties included."""
    return products.rank_products(_events(spark, folder), top_n=3)


def product_total_dwell_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by the summed dwell of all their users."""
    return products.rank_products_by_total_dwell(_events(spark, folder))


def session_product_dwell_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by the longest in-session dwell of one user."""
    return products.rank_products_by_session_dwell(_events(spark, folder), 300)


def product_rank_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, products ranked by that day's longest single-user dwell."""
    return products.rank_products_per_day(_events(spark, folder))


def product_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and events per product."""
    return products.product_unique_users(_events(spark, folder))


def top_products_by_events_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1 % of their category's events."""
    return products.top_products_by_events(_events(spark, folder), 0.01)


def product_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between different consecutive products within sessions."""
    return products.product_transitions(_events(spark, folder), 300)


def co_session_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs seen together in at least five sessions."""
    return products.co_session_product_pairs(_events(spark, folder), 300, min_sessions=5)


# --- data quality ---------------------------------------------------------


def validate_event_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The event table, passed on unchanged once its schema is accepted."""
    return validate_events(read_table(spark, folder, EVENTS))


def deduplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event table without exact repeated rows."""
    out = quality.deduplicate_events(_events(spark, folder))
    return write_table(out, _out(spark, folder, "deduplicated_events"))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored more than once, with their copies."""
    return quality.duplicate_event_report(_events(spark, folder))


def event_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs per column for each category."""
    return quality.event_null_profile(_events(spark, folder))


def event_type_mix_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Events per category and common event type."""
    return quality.event_type_mix(_events(spark, folder))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 heaviest (userId, category) pairs, ties included."""
    return quality.hot_keys(_events(spark, folder), 20)


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings grouped by their canonical form."""
    return quality.category_spelling_variants(_events(spark, folder))


def session_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids printed identically by different user / category pairs."""
    return quality.session_id_collisions(_events(spark, folder), 300)


def category_unique_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per category."""
    return quality.unique_users_approx(_events(spark, folder))


# --- landed CSV files -----------------------------------------------------

LINES = "event_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def _lines_out(spark: SparkSession, folder: str, job: str) -> str:
    return job_folder(spark, job, table_path(folder, LINES))


def _land_lines(spark: SparkSession, folder: str, job: str) -> str:
    """Classify every landed line once and write the result split by status.

    ``<path>/status=good`` holds the typed events, ``<path>/status=bad`` the
    quarantine with its reasons; one pass over the lines feeds both. Each job
    has its own path, so that none overwrites what another one returned.
    """
    path = _lines_out(spark, folder, f"landed_lines_{job}")
    classified = landing.classify_lines(_lines(spark, folder)).select(
        "status", "file_name", "line_no", *EVENT_COLUMNS, "line", "reason"
    )
    classified.filter(F.col("status").isin("good", "bad")).write.mode("overwrite").partitionBy("status").parquet(path)
    return path


_LANDED_SCHEMA = (
    "file_name string, line_no long, category string, product string, userId string, "
    "eventTime timestamp, eventType string, line string, reason string, status string"
)


def _landed(spark: SparkSession, path: str, status: str) -> DataFrame:
    return spark.read.schema(_LANDED_SCHEMA).parquet(path).filter(F.col("status") == status)


def load_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed events parsed from landed CSV lines, and the quarantine beside them."""
    return _loaded(spark, folder, "load")


def _loaded(spark: SparkSession, folder: str, job: str) -> DataFrame:
    path = _land_lines(spark, folder, job)
    return _landed(spark, path, "good").select("file_name", "line_no", *EVENT_COLUMNS)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed lines that cannot become events, with the reason."""
    path = _land_lines(spark, folder, "quarantine")
    return _landed(spark, path, "bad").select("file_name", "line_no", "line", "reason")


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: header, lines, good, skipped, bad and repeated lines."""
    return landing.audit_files(_lines(spark, folder))


def csv_ingest_and_sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Land CSV lines, validate them as events and write them session-labelled."""
    landed = _loaded(spark, folder, "sessionize")
    validate_events(landed)
    enriched = sessions.enrich_with_sessions(landed, 300)
    return write_table(enriched, _lines_out(spark, folder, "landed_enriched_events"))


def csv_category_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median session duration per category, from landed CSV lines."""
    landed = _loaded(spark, folder, "median")
    return engagement.median_session_duration(validate_events(landed), 300)


def consolidate_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write all events of the event table, the arrivals and the landed files once, with their rows in each.

    Beside the events lie the quarantined lines, and the files rejected for
    their header.
    """
    landed = _land_lines(spark, folder, "history")
    write_table(landing.rejected_files(_lines(spark, folder)), _lines_out(spark, folder, "rejected_files"))
    merged = history.consolidate_events(
        tableRows=_events(spark, folder), streamRows=read_table(spark, folder, "event_arrivals"),
        fileRows=_landed(spark, landed, "good"),
    )
    return write_table(merged, _out(spark, folder, "event_history"))


# --- arrival stream, read as a table --------------------------------------


def arrival_lateness_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: rows, rows without time, late rows, worst lateness, repeats."""
    return lateness_by_batch(read_table(spark, folder, "event_arrivals"))


def arrival_lateness_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th / 90th / 99th percentile of arrival delay per category."""
    return lateness_quantiles(read_table(spark, folder, "event_arrivals"))
