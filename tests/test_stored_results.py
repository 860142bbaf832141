"""Daily summaries that add up to weeks, erased users, and one history from several sources."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.schema import EVENT_SCHEMA
from clicktrail.operators.history import consolidate_events
from clicktrail.operators.sessions import summarize_sessions
from clicktrail.operators.summaries import daily_summaries, day_sessions, engagement_by
from clicktrail.plans.batch import add_days_to_summaries
from clicktrail.plans.erasure import current_tables, erase_users
from clicktrail.sources.landing import classify_lines, rejected_files

from .conftest import at, events_df

DAY = 86_400


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _report(summaries):
    return Counter(tuple(r) for r in engagement_by(summaries, F.trunc("day", "week"), "week").collect())


def _visits(spark, day, users=60):
    """Sessions of 0 to ``users`` seconds, and one from before midnight into the next day. Times count from noon."""
    rows = [("c", "p", f"u{i}", day * DAY + i * 10 + s, "view") for i in range(users) for s in (0, i)]
    return rows + [("c", "p", "late", day * DAY + 43_200 + s, "view") for s in (-250, 10, 200)]


def test_days_added_one_by_one_equal_all_at_once(spark):
    days = [_visits(spark, d) for d in range(4)]
    path = _folder()
    by_day = {}
    for row in (r for d in days for r in d):
        by_day.setdefault((row[3] + 43_200) // DAY, []).append(row)
    add_days_to_summaries(events_df(spark, by_day[0][:5]), path)  # replaced below
    for rows in by_day.values():
        stored = add_days_to_summaries(events_df(spark, rows), path)
    whole = events_df(spark, [r for d in days for r in d])
    assert _report(stored) == _report(daily_summaries(day_sessions(whole)))
    assert sum(r.sessions for r in stored.collect()) == summarize_sessions(whole).count() == 4 * 61


def test_weekly_figures_are_close(spark):
    rows = [("c", "p", f"u{i}", i % 1000 * 40 + s, "view") for i in range(3000) for s in (0, i % 290)]
    (row,) = engagement_by(daily_summaries(day_sessions(events_df(spark, rows))), F.trunc("day", "week"), "week").collect()
    assert row.sessions == 3000 and abs(row.medianSeconds - 145) < 9 and abs(row.p90Seconds - 261) < 9
    short = sum(i % 290 < 60 for i in range(3000))
    assert abs(row.usersUnder1m - short) < 0.05 * short and row.usersOver5m == 0


def test_erased_users_leave_all_tables_and_nothing_else_does(spark):
    events = events_df(spark, [("c", "p", u, 0, "view") for u in ("17", " 17\t", "17", "170", None, "x17")])
    # Made-up landed lines; the third is damaged.
    lines = spark.createDataFrame(
        [("f", 1, "userId,product"), ("f", 2, '"17 ",p'), ("f", 3, 'p,"a,17\r'), ("f", 4, "117,p"), ("f", 5, "")],
        "file_name string, line_no long, line string",
    )
    requests = spark.createDataFrame([("17",), ("17",), ("gone",)], "userId string")
    path = _folder()
    assert current_tables(spark, path) == {}
    report = erase_users({"events": events, "lines": lines}, requests, path)
    assert {tuple(r) for r in report.collect()} == {("events", 6, 3, 3, 1), ("lines", 5, 2, 3, 1)}
    left = current_tables(spark, path)
    assert Counter(r.userId for r in left["events"].collect()) == Counter(["170", None, "x17"])
    assert {r.line_no for r in left["lines"].collect()} == {1, 4, 5}
    again = erase_users(left, requests, path)
    assert {r.rowsErased for r in again.collect()} == {0}


def test_a_failed_erasure_keeps_the_tables_in_place(spark, monkeypatch):
    events, path = events_df(spark, [("c", "p", "17", 0, "view"), ("c", "p", "18", 0, "view")]), _folder()
    erase_users({"events": events}, spark.createDataFrame([("18",)], "userId string"), path)
    monkeypatch.setattr("clicktrail.plans.erasure._mentions", lambda table, requests: events.select(F.lit("17").alias("requested"), "userId"))
    with pytest.raises(RuntimeError):
        erase_users({"events": events}, spark.createDataFrame([("17",)], "userId string"), path)
    monkeypatch.undo()
    assert [r.userId for r in current_tables(spark, path)["events"].collect()] == ["17"]


def test_history_counts_each_event_once_per_source(spark):
    a = spark.createDataFrame([("c", "p", "u", at(0), "view")] * 3 + [(None, None, None, None, None)], EVENT_SCHEMA)
    b = spark.createDataFrame([("c", "p", "u", at(0), "view"), (None, None, None, None, None), ("c ", "p", "u", at(0), "view")], EVENT_SCHEMA)
    rows = {(r.category, r.table, r.stream) for r in consolidate_events(table=a, stream=b).collect()}
    assert rows == {("c", 3, 1), (None, 1, 1), ("c ", 0, 1)}


def test_files_without_a_clear_header_are_rejected(spark):
    header, line = "category,product,userId,eventTime,eventType", "c,p,u,2025-03-03 00:00:00,view"
    files = {"good": header, "twice": header + ",userId", "lacking": "category,product"}
    rows = [(f, 1, h) for f, h in files.items()] + [(f, 2, line) for f in (*files, "headless")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert {(r.file_name, r.lines) for r in rejected_files(lines).collect()} == {("twice", 2), ("lacking", 2), ("headless", 1)}
    assert [r.file_name for r in classify_lines(lines).where("status = 'good'").collect()] == ["good"]
