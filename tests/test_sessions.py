from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.schema import SchemaMismatchError
from clicktrail.operators import sessions as S
from tests.conftest import events_df


def model_sessions(rows, gap, units=1):
    """Plain-Python sessions: returns {row index: (ordinal, start, end)} in seconds."""
    groups = defaultdict(list)
    for i, (c, _, u, t, _) in enumerate(rows):
        groups[(u, c)].append(i)
    out = {}
    for (u, c), idx in groups.items():
        times = [rows[i][3] for i in idx]
        if u is None or c is None:
            real = [t for t in times if t is not None]
            b = (min(real), max(real)) if real else (None, None)
            for i in idx:
                out[i] = (None, *b)
            continue
        tick = {i: (None if rows[i][3] is None else math.floor(rows[i][3] * units)) for i in idx}
        distinct = sorted({v for v in tick.values() if v is not None})
        ordinal_of, o, prev = {}, 0, None
        for v in distinct:
            if prev is not None and v - prev > gap * units:
                o += 1
            ordinal_of[v] = o
            prev = v
        ords = {i: (0 if tick[i] is None else ordinal_of[tick[i]]) for i in idx}
        bounds = {}
        for i in idx:
            t = rows[i][3]
            if t is not None:
                lo, hi = bounds.get(ords[i], (t, t))
                bounds[ords[i]] = (min(lo, t), max(hi, t))
        for i in idx:
            out[i] = (ords[i], *bounds.get(ords[i], (None, None)))
    return out


def summary_model(rows, gap):
    lab = model_sessions(rows, gap)
    sess = Counter()
    info = {}
    for i, (c, _, u, _, _) in enumerate(rows):
        o, lo, hi = lab[i]
        sess[(c, u, o)] += 1
        dur = None if lo is None else math.floor(hi) - math.floor(lo)
        info[(c, u, o)] = (lo, hi, dur)
    return {k: (*info[k], n) for k, n in sess.items()}


def random_rows(rng, n):
    users = ["u1", "u2", "a-b", "a", None]
    cats = ["c", "b-c", "Kitchen", None]
    rows = []
    for _ in range(n):
        t = rng.choice([None] + [rng.choice([0, 300, 600, 601, 1200.5]) + rng.randrange(0, 4000) for _ in range(9)])
        if t is not None and rng.random() < 0.3:
            t = t + rng.choice([0.001, 0.25, 0.999])
        rows.append((rng.choice(cats), rng.choice(["p1", "p2", None]), rng.choice(users), t, "view"))
    rows += rows[: n // 10]
    return rows


def _seconds(df, cols):
    return df.select(*[F.unix_micros(c).alias(c) if c in cols else c for c in df.columns])


def spark_summary(spark, rows, gap, slice_seconds):
    df = S.summarize_sessions(events_df(spark, rows), gap, slice_seconds=slice_seconds)
    got = {}
    for r in _seconds(df, ("sessionStartTime", "sessionEndTime")).collect():
        lo = None if r.sessionStartTime is None else r.sessionStartTime / 1e6
        hi = None if r.sessionEndTime is None else r.sessionEndTime / 1e6
        got[(r.category, r.userId, r.ordinal)] = (lo, hi, r.sessionDuration, r.eventCount)
    return got


def _shift(rows):
    # The model works in seconds after the fixture's T0.
    base = 1519905600  # 2018-03-01 12:00:00 UTC
    return {k: (None if v[0] is None else round(v[0] - base, 6), None if v[1] is None else round(v[1] - base, 6), *v[2:])
            for k, v in rows.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("slice_seconds", [3600, 200])
def test_summary_matches_plain_model(spark, seed, slice_seconds):
    rng = random.Random(seed)
    rows = random_rows(rng, 120)
    got = _shift(spark_summary(spark, rows, 300, slice_seconds))
    exp = {k: (None if v[0] is None else round(v[0], 6), None if v[1] is None else round(v[1], 6), *v[2:])
           for k, v in summary_model(rows, 300).items()}
    assert got == exp


def test_labels_carry_session_id_and_bounds(spark):
    # A visitor browses lamps twice with a lunch break, another one looks once; tables are a category of their own.
    lamps, tables = "lamps", "tables"
    rows = [(lamps, "desk", "ann", t, "view") for t in (10, 200, 210, 5_000)]
    rows += [(tables, "oak", "ann", 205, "view"), (lamps, "floor", "bob", 4_999, "click")]
    labelled = S.enrich_with_sessions(events_df(spark, rows), 300)
    seconds = [F.unix_seconds(c).alias(c) for c in ("eventTime", "sessionStartTime", "sessionEndTime")]
    start = min(r[0] for r in labelled.select(seconds[0]).collect()) - 10
    got = sorted((r[0], *[x - start for x in r[1:]]) for r in labelled.select("sessionId", *seconds).collect())
    assert got == [
        ("0-ann-lamps", 10, 10, 210), ("0-ann-lamps", 200, 10, 210), ("0-ann-lamps", 210, 10, 210),
        ("0-ann-tables", 205, 205, 205), ("0-bob-lamps", 4_999, 4_999, 4_999), ("1-ann-lamps", 5_000, 5_000, 5_000),
    ]
    ms = S.enrich_with_sessions_ms(events_df(spark, rows), 300)
    assert sorted(r.sessionId for r in ms.collect()) == [r[0] for r in got]


@pytest.mark.parametrize(
    "times,expected",
    [
        ([0, 300, 601], [0, 0, 1]),  # a gap of exactly the timeout continues the session
        ([0, 400, 400, 400], [0, 1, 1, 1]),  # ties share a session
        ([None, 1000, 2000], [0, 0, 1]),  # rows without time join the first session
    ],
)
def test_boundaries(spark, times, expected):
    rows = [("c", "p", "u", t, "view") for t in times]
    df = S.assign_session_ordinals(events_df(spark, rows), 300)
    got = [
        r.ordinal
        for r in df.select(F.unix_seconds("eventTime").alias("s"), "ordinal").orderBy(F.col("s").asc_nulls_first()).collect()
    ]
    assert got == expected


def test_precision_differs_between_seconds_and_millis(spark):
    rows = [("c", "p", "u", 0.1, "view"), ("c", "p", "u", 300.9, "view")]
    sec = {r.sessionId for r in S.enrich_with_sessions(events_df(spark, rows), 300).collect()}
    ms = {r.sessionId for r in S.enrich_with_sessions_ms(events_df(spark, rows), 300).collect()}
    assert sec == {"0-u-c"}
    assert ms == {"0-u-c", "1-u-c"}


def test_null_user_is_one_session(spark):
    rows = [("c", "p", None, 0, "view"), ("c", "p", None, 1000, "view")]
    out = S.enrich_with_sessions(events_df(spark, rows), 300).collect()
    assert {r.sessionId for r in out} == {None}
    bounds = {(r.sessionStartTime, r.sessionEndTime) for r in out}
    assert len(bounds) == 1
    start, end = bounds.pop()
    assert (end - start).total_seconds() == 1000
    assert S.enrich_with_sessions_ms(events_df(spark, rows), 300).count() == 0


def test_ids_can_collide_but_sessions_stay_apart(spark):
    rows = [("c", "p", "a-b", 0, "view"), ("b-c", "p", "a", 0, "view")]
    df = events_df(spark, rows)
    ids = [r.sessionId for r in S.enrich_with_sessions(df, 300).collect()]
    assert ids == ["0-a-b-c", "0-a-b-c"]
    assert S.summarize_sessions(df, 300).count() == 2


def test_wrong_schema_is_rejected_before_any_job(spark):
    bad = spark.createDataFrame([(1, 2), (3, 4)], "category int, product int")
    for op in (S.enrich_with_sessions, S.enrich_with_sessions_ms, S.summarize_sessions, S.session_index):
        with pytest.raises(SchemaMismatchError, match="category"):
            op(bad)


def test_empty_input_keeps_schema(spark):
    df = events_df(spark, [])
    out = S.enrich_with_sessions(df, 300)
    assert out.count() == 0
    assert out.columns[-3:] == ["sessionId", "sessionStartTime", "sessionEndTime"]


def test_merge_of_disjoint_batches_equals_whole(spark):
    rng = random.Random(11)
    rows = [r for r in random_rows(rng, 150) if r[3] is not None]
    rows += [("c", "p", None, 0, "e"), ("c", "p", None, 1_000, "e"), ("c", "p", None, 9_000, "e")]
    parts = [rows[i::3] for i in range(3)]
    timeless = [("c", "p", "only", None, "e"), (rows[0][0], "p", rows[0][2], None, "e")]
    rows, parts = rows + timeless, [*parts, timeless]
    whole = S.summarize_sessions(events_df(spark, rows), 300)
    merged = S.merge_sessions(*[S.summarize_sessions(events_df(spark, p), 300) for p in parts], gap_seconds=300)
    cols = ["category", "userId", "sessionStartTime", "sessionEndTime", "sessionDuration", "eventCount"]
    assert Counter(tuple(r) for r in merged.select(*cols).collect()) == Counter(
        tuple(r) for r in whole.select(*cols).collect()
    )


def test_session_index_and_lookup(spark):
    rows = [("c", "p", "u", 0, "v"), ("c", "p", "u", 0, "w"), ("c", "p", "u", 400, "v"), ("c", "p", "u", None, "v"),
            ("d", "p", "x", None, "v")]
    df = events_df(spark, rows)
    index = S.session_index(df, 300).collect()
    assert len(index) == 1 and sorted(index[0].sessions.values()) == ["0", "1"]
    looked = S.lookup_sessions(df, S.session_index(df, 300)).collect()
    assert sorted((r.sessionId or "-") for r in looked) == ["-", "0", "0", "1"]


def test_longer_timeout_never_adds_sessions(spark):
    rng = random.Random(5)
    df = events_df(spark, random_rows(rng, 100))
    counts = [S.summarize_sessions(df, g).count() for g in (60, 300, 1800)]
    assert counts == sorted(counts, reverse=True)


def test_hot_pair_across_many_slices_matches_model(spark):
    # One made-up pair sends an event about every second for three hours, with a few
    # pauses just over and exactly at the timeout; small slices force many stitches.
    rng = random.Random(7)
    rows, t = [], 0.0
    while t < 3 * 3600:
        rows.append(("c", "p", "hot", round(t, 3), "view"))
        t += rng.choice([0.0, 0.4, 1.0, 1.7]) if rng.random() > 0.002 else rng.choice([300.0, 301.0, 299.5])
    rows += [("c", "p", "cold", 10.0, "view"), ("c", "p", "cold", 5000.0, "view")]
    got = _shift(spark_summary(spark, rows, 300, 600))
    exp = {k: (None if v[0] is None else round(v[0], 6), None if v[1] is None else round(v[1], 6), *v[2:])
           for k, v in summary_model(rows, 300).items()}
    assert got == exp
    labelled = S.enrich_with_sessions(events_df(spark, rows), 300, slice_seconds=600)
    assert labelled.count() == len(rows)
    assert labelled.select("sessionId").distinct().count() == len(exp)


def test_lookup_with_a_partial_index(spark):
    from datetime import datetime, timezone

    rows = [("c", "p", "u", 0, "v"), ("c", "p", "u", 400, "v"), ("c", "p", "w", 0, "v"), ("c", "p", "u", None, "v")]
    df = events_df(spark, rows)
    known = datetime(2018, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
    # An index that knows one time of pair (u, c) and nothing of pair (w, c).
    index = spark.createDataFrame(
        [("c", "u", {known: "0"})], "category string, userId string, sessions map<timestamp,string>"
    )
    got = sorted(((r.userId, r.eventTime is None, r.sessionId) for r in S.lookup_sessions(df, index).collect()),
                 key=lambda x: (x[0], x[1], x[2] or ""))
    assert got == [("u", False, None), ("u", False, "0"), ("u", True, None)]


def test_lookup_spreads_events_that_find_their_entry(spark):
    df = events_df(spark, [("c", "p", f"user {i}", i, "view") for i in range(200)])
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        looked = S.lookup_sessions(df, S.session_index_entries(df, 300))
        per_task = [r["count"] for r in looked.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 200 and max(per_task) < 100
