"""The writing steps of the table jobs: in-place upserts, partition overwrite,
day-by-day runs. Each test builds its own small input tables (made up for the
test) in a fresh folder."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.schema import EVENT_SCHEMA
from clicktrail.operators.sessions import summarize_sessions
from clicktrail.plans import batch
from clicktrail.plans.storage import VersionedTable

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def _at(s):
    return T0 + timedelta(seconds=s)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sessions(df):
    return Counter(
        tuple(r)
        for r in df.select(
            "category", "userId", F.unix_seconds("sessionStartTime"), F.unix_seconds("sessionEndTime"), "eventCount"
        ).collect()
    )


@pytest.fixture()
def own_output(spark):
    """A fresh output folder for one test, restoring the session's afterwards."""
    before = spark.conf.get("spark.clicktrail.output.dir", None)
    spark.conf.set("spark.clicktrail.output.dir", _folder())
    yield
    if before:
        spark.conf.set("spark.clicktrail.output.dir", before)
    else:
        spark.conf.unset("spark.clicktrail.output.dir")


def test_versioned_table_ignores_a_version_without_commit_record(spark):
    path = f"{_folder()}/store"
    table = VersionedTable(spark, path, "k string, n long")
    table.commit(spark.createDataFrame([("a", 1)], "k string, n long"), "first")
    # A later write that died before its commit record: data present, no record.
    spark.createDataFrame([("a", 99)], "k string, n long").write.parquet(f"{path}/data/version=1")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    table.commit(spark.createDataFrame([("a", 2)], "k string, n long"), "second")
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]
    assert table.has_change("first") and table.has_change("second")


def test_daily_partitions_replace_only_days_in_the_run(spark, own_output):
    day1 = [("c", "p", "u", _at(10), "view"), ("c", "p", "u", _at(20), "view")]
    day2 = [("c", "p", "u", _at(86400 + 10), "view")]
    src = _folder()
    spark.createDataFrame(day1 + day2, EVENT_SCHEMA).write.parquet(f"{src}/click_events.parquet")
    first = batch.daily_session_partitions(spark, src)
    assert first.count() == 2
    # Rerun on new input holding only day 2: only its sessions are returned.
    spark.createDataFrame([("c", "p", "u", _at(86400 + 50), "view")] + day2, EVENT_SCHEMA).write.mode(
        "overwrite"
    ).parquet(f"{src}/click_events.parquet")
    second = batch.daily_session_partitions(spark, src)
    days = Counter((str(r.day), r.eventCount) for r in second.collect())
    assert days == Counter({("2025-03-04", 2): 1})


def test_daily_partitions_tell_empty_from_missing_categories(spark, own_output):
    src = _folder()
    rows = [("", "p", "u", _at(10), "view"), (None, "p", "u", _at(10), "view"), ("c", "p", "u", _at(10), "view")]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{src}/click_events.parquet")
    assert {r.category for r in batch.daily_session_partitions(spark, src).collect()} == {"", None, "c"}


def test_incremental_days_equal_all_at_once_and_rerun(spark, own_output):
    src = _folder()
    midnight = 86400
    rows = [
        ("c", "p", "u", _at(midnight - 100), "view"),  # open at midnight ...
        ("c", "p", "u", _at(midnight + 150), "view"),  # ... and continued next day
        ("c", "p", "u", _at(5), "view"),
        ("c", "p", "v", _at(midnight + 5000), "view"),
        ("c", "p", None, _at(7), "view"),
        ("c", "p", "u", None, "view"),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    events.write.parquet(f"{src}/click_events.parquet")
    got = _sessions(batch.incremental_daily_sessions(spark, src))
    whole = summarize_sessions(events.dropna(subset=["userId", "category", "eventTime"]), 300)
    assert got == _sessions(whole)
    assert _sessions(batch.incremental_daily_sessions(spark, src)) == got


def test_daily_runs_start_at_the_first_changed_day(spark, own_output, monkeypatch):
    src = _folder()
    ran = []
    run_day = batch.run_sessions_day
    monkeypatch.setattr(batch, "run_sessions_day", lambda s, rows, day, *a: ran.append(day.day) or run_day(s, rows, day, *a))
    first, second, third = (_at(day * 86400 + 10) for day in range(3))
    for times, expected in (
        ([first, second, third], 3),
        ([third, second, first], 0),
        ([first, second, third, third + timedelta(seconds=5)], 1),
        ([first, second], 0),
        ([first, second, second], 1),
    ):
        ran.clear()
        events = spark.createDataFrame([("c", "p", "u", t, "view") for t in times], EVENT_SCHEMA)
        events.write.mode("overwrite").parquet(f"{src}/click_events.parquet")
        assert _sessions(batch.incremental_daily_sessions(spark, src)) == _sessions(summarize_sessions(events, 300))
        assert len(ran) == expected


def test_new_arrivals_at_the_same_path_are_merged(spark, own_output):
    src = _folder()
    prior = "category string, userId string, sessionStartTime timestamp, sessionEndTime timestamp, eventCount long"
    spark.createDataFrame([("c", "u", _at(0), _at(10), 2)], prior).write.parquet(f"{src}/prior_sessions.parquet")
    for seconds, total in ((100, 1), (5_000, 2), (5_000, 2)):
        spark.createDataFrame([("c", "p", "u", _at(seconds), "view")], EVENT_SCHEMA).write.mode("overwrite").parquet(
            f"{src}/event_arrivals.parquet"
        )
        assert batch.upsert_sessions_store(spark, src).count() == total


def test_csv_folder_with_different_headers(spark):
    from pathlib import Path

    from clicktrail.functions.schema import SchemaMismatchError
    from clicktrail.sources.tables import read_events_csv

    src = Path(_folder())
    (src / "a.csv").write_text('category,product,userId,eventTime,eventType\nc,"a ""big"", red one",007,2025-03-03 00:00:01,view\n')
    (src / "b.csv").write_text("userId,eventTime,category,product,eventType,referrer\n008,2025-03-03 00:00:02,d,q,click,mail\n")
    rows = sorted((r.category, r["product"], r.userId, r.eventType) for r in read_events_csv(spark, str(src)).collect())
    assert rows == [("c", 'a "big", red one', "007", "view"), ("d", "q", "008", "click")]
    (src / "c.csv").write_text("category,product\nc,p\n")
    with pytest.raises(SchemaMismatchError):
        read_events_csv(spark, str(src))
