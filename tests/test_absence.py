"""Idle times, fitted timeouts and return times, against plain versions and known mixtures."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicktrail.operators.absence import category_timeouts, fit_two_exponentials, idle_times, return_time_curves

from .conftest import events_df


def test_idle_times_cross_slices(spark):
    draw = random.Random(3)
    rows = [(draw.choice("cd"), "p", draw.choice("uv"), draw.randrange(0, 40_000, 7), "view") for _ in range(400)]
    rows += rows[:50] + [("c", "p", None, 5, "view"), ("c", "p", "u", None, "view")]
    times = defaultdict(set)
    for c, _, u, t, _ in rows[:400]:
        times[u, c].add(t)
    expected = Counter()
    for (u, c), at in times.items():
        at = sorted(at)
        expected += Counter([(u, c, None), *((u, c, b - a) for a, b in zip(at, at[1:]))])
    assert Counter(tuple(r) for r in idle_times(events_df(spark, rows)).collect()) == expected


@pytest.mark.parametrize("share,short,long", [(0.8, 20, 4000), (0.5, 60, 900), (0.95, 5, 86400)])
def test_fit_recovers_a_known_mixture(share, short, long):
    draw = np.random.default_rng(7)
    times = np.concatenate([draw.exponential(short, int(share * 200_000)), draw.exponential(long, int((1 - share) * 200_000))])
    expected = math.log(share / (1 - share) * long / short) / (1 / short - 1 / long)
    assert fit_two_exponentials(times, np.ones(len(times))) == pytest.approx(expected, rel=0.03)


def test_one_distribution_gives_no_timeout():
    times = np.arange(0.5, 2000)
    assert fit_two_exponentials(times, 1e6 * np.exp(-times / 100)) is None
    assert fit_two_exponentials(np.array([5.0]), np.array([300.0])) is None


def test_category_timeouts_count_their_sessions(spark):
    draw = random.Random(5)
    rows, at, idle = [], 0, []
    for _ in range(900):
        idle.append(1 + int(draw.expovariate(1 / (15 if draw.random() < 0.85 else 9000))))
        at += idle[-1]
        rows.append(("c", "p", "u", at, "view"))
    rows += [("few", "p", "u", t, "view") for t in (0, 100, 1000)] + rows[:30]
    found = {r.category: r for r in category_timeouts(events_df(spark, rows)).collect()}
    assert found["c"].idleTimes == 899 and 30 < found["c"].timeoutSeconds < 300
    assert found["c"].sessions == 1 + sum(t > found["c"].timeoutSeconds for t in idle[1:])
    assert tuple(found["few"]) == ("few", 2, None, 2)


def test_return_times_by_hand(spark):
    day = 86_400
    rows = [
        ("c", "p", "u", 0, "view"), ("c", "p", "u", day + 5, "view"),  # back after a day
        ("c", "p", "v", 10, "view"), ("c", "p", "v", 100, "view"), ("c", "p", "v", 1000, "view"),  # back at once
        ("c", "p", "w", 3 * day, "view"), ("c", "p", "w", 3 * day, "view"),  # the last event of all
    ]
    curve = return_time_curves(events_df(spark, rows)).orderBy("daysAway").collect()
    assert [tuple(r)[:4] for r in curve] == [("c", 0, 5, 1), ("c", 1, 3, 1), ("c", 2, 1, 0)]
    assert [r.shareAway for r in curve] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3])
