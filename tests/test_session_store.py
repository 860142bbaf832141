"""Stored sessions that take arrivals in any split, and merging of partial summaries, against sessioning all at once."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter
from clicktrail.operators.sessions import MERGE_COLUMNS, merge_sessions, summarize_sessions

from .conftest import at, events_df


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return Counter(tuple(r) for r in df.select(*MERGE_COLUMNS).collect())


def _random_events(draw, n):
    users, times = ["u", "v", "w", None], [None, *range(0, 4000, 130)]
    return [(draw.choice(["c", "d", None]), draw.choice("pq"), draw.choice(users), draw.choice(times), "view") for _ in range(n)]


def test_merged_parts_equal_the_whole_with_untimed_events_in_each(spark):
    draw = random.Random(2)
    for _ in range(4):
        rows = _random_events(draw, 120)
        whole = _rows(summarize_sessions(events_df(spark, rows), 300))
        draw.shuffle(rows)
        a, b, c = (summarize_sessions(events_df(spark, rows[i::3]), 300) for i in range(3))
        assert _rows(merge_sessions(a, b, c)) == whole
        assert _rows(merge_sessions(merge_sessions(c, a), b)) == whole
        assert sum(r.eventCount for r in merge_sessions(a, b, c).collect()) == len(rows)


def test_an_untimed_event_moves_to_the_earlier_session_of_another_part(spark):
    late = summarize_sessions(events_df(spark, [("c", "p", "u", None, "view"), ("c", "p", "u", 5000, "view")]))
    early = summarize_sessions(events_df(spark, [("c", "p", "u", 0, "view")]))
    merged = merge_sessions(late, early).orderBy("sessionStartTime").collect()
    assert [(r.eventCount, r.untimedCount) for r in merged] == [(2, 1), (1, 0)]
