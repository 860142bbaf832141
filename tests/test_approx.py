"""Approximate and model-based jobs checked against exact values computed in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from clicktrail.plans import batch, batch_sql, extras


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("click_events", "event_arrivals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _rank_ok(sorted_values, value, q):
    """value is one of the values whose rank lies within ceil(0.001 n) of ceil(q n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = math.ceil(0.001 * n)
    lo, hi = max(1, target - slack), min(n, target + slack)
    return value in set(sorted_values[lo - 1 : hi])


def _durations(duck):
    rows = duck.execute(batch_sql.SESSION_SUMMARY_SQL).fetchall()
    by_cat = {}
    for cat, _, _, _, _, dur, _ in rows:
        if dur is not None:
            by_cat.setdefault(cat, []).append(dur)
    return {c: sorted(v) for c, v in by_cat.items()}


def test_approx_median_rank(spark, folder, duck):
    exact = _durations(duck)
    got = {r.category: r.categoryMedianSessionDurationSeconds for r in batch.category_median_session_duration_approx(spark, folder).collect()}
    for cat, values in exact.items():
        assert _rank_ok(values, got[cat], 0.5), cat


def test_approx_quantiles_rank(spark, folder, duck):
    exact = _durations(duck)
    for r in batch.session_duration_quantiles_approx(spark, folder).collect():
        values = exact.get(r.category)
        if values is None:
            assert r.p50 is None
            continue
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r.category, q)


def test_unique_users_error(spark, folder, duck):
    exact = dict(duck.execute("SELECT category, count(DISTINCT userId) FROM click_events GROUP BY category").fetchall())
    got = {r.category: r.users for r in batch.category_unique_users_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = []
    for cat, n in exact.items():
        if n == 0:
            assert got[cat] == 0
        else:
            errors.append(abs(got[cat] - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_products_thresholds(spark, folder, duck):
    counts = duck.execute(
        "SELECT category, product, n, sum(n) OVER (PARTITION BY category) AS total "
        "FROM (SELECT category, product, count(*) AS n FROM click_events GROUP BY ALL)"
    ).fetchall()
    rows = duck.execute("SELECT count(*) FROM click_events").fetchall()[0][0]
    got = {(r.category, r.product): r.estimate for r in batch.top_products_by_events_approx(spark, folder).collect()}
    for cat, prod, n, total in counts:
        if n > 0.01 * total:
            assert (cat, prod) in got
        if n < 0.005 * total:
            assert (cat, prod) not in got
        if (cat, prod) in got:
            assert abs(got[(cat, prod)] - n) <= 0.001 * rows


def test_lateness_quantiles_rank(spark, folder, duck):
    rows = duck.execute(
        "SELECT category, (epoch_us(arrivalTime) - epoch_us(eventTime)) / 1e6 FROM event_arrivals "
        "WHERE eventTime IS NOT NULL"
    ).fetchall()
    exact = {}
    for c, d in rows:
        exact.setdefault(c, []).append(d)
    for r in batch.arrival_lateness_quantiles_approx(spark, folder).collect():
        values = sorted(exact[r.category])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok([round(x, 6) for x in values], round(v, 6), q)


def test_automated_users_rank_the_busiest_account_first(spark, folder, duck):
    busiest = duck.execute(
        "SELECT userId FROM click_events WHERE userId IS NOT NULL GROUP BY userId ORDER BY count(*) DESC LIMIT 1"
    ).fetchall()[0][0]
    scores = sorted(((r.score, r.userId) for r in extras.automated_user_detection(spark, folder).collect()), reverse=True)
    assert scores[0][1] == busiest
    assert all(0.0 <= s <= 1.0 for s, _ in scores)


def test_engagement_clusters_cover_every_user_once(spark, folder, duck):
    users = duck.execute("SELECT count(DISTINCT userId) FROM click_events").fetchall()[0][0]
    rows = extras.user_engagement_clusters(spark, folder).collect()
    assert len(rows) == users == len({r.userId for r in rows})
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
