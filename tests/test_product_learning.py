"""Purchase credit and product recommendations, against the same worked out in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicktrail.operators import recommendations as R
from clicktrail.operators.credit import purchase_credit
from tests.conftest import events_df


def _solved_by_hand(rows):
    sessions, last = defaultdict(list), {}
    for c, p, u, t, e in sorted(set(rows), key=lambda r: (r[3] is None, r[3] or 0)):
        if None in (c, u, t):
            continue
        number, before = last.get((c, u), (0, t))
        last[c, u] = number, _ = (number + (t - before > 300), t)
        sessions[c, u, number].append((t, p, e))
    steps, paths = defaultdict(Counter), Counter()
    for (c, _, _), events in sessions.items():
        path = [p for _, p in sorted((t, p) for t, p, _ in events if p is not None)]
        bought = any(e == "purchase" for _, _, e in events)
        paths[c] += bool(path) and bought
        for a, b in zip(path, [*path[1:], bought]):
            steps[c, a][b] += 1
    result = {}
    for c in {c for c, _ in steps}:
        products = sorted(p for k, p in steps if k == c)
        visits = np.array([sum(steps[c, p].values()) for p in products])
        moves = np.array([[steps[c, p][q] for q in products] for p in products]) / visits[:, None]
        chance = np.linalg.solve(np.eye(len(products)) - moves, [steps[c, p][True] for p in products] / visits)
        credit = visits * chance
        credit = credit * paths[c] / credit.sum() if paths[c] else credit * 0
        result |= {(c, p): x for p, *x in zip(products, visits, chance, credit)}
    return result


def test_credit_of_one_purchase_and_one_visit(spark):
    rows = [("c", "A", "u1", 0, "view"), ("c", "B", "u1", 5, "purchase"), ("c", "A", "u2", 0, "view")]
    got = {r["product"]: tuple(r)[2:] for r in purchase_credit(events_df(spark, rows)).collect()}
    assert got["A"] == pytest.approx((2, 0.5, 0.5)) and got["B"] == pytest.approx((1, 1.0, 0.5))


def test_credit_equals_the_solved_chain(spark):
    draw = random.Random(4)
    kinds = ["view"] * 12 + ["purchase", None]
    rows = [
        (draw.choice(["c", "c", "d", None]), draw.choice([*"ABCDEFGHIJ", None]), draw.choice(["u1", "u2", "u3", "u4", None]),
         draw.randrange(40_000), draw.choice(kinds))
        for _ in range(700)
    ]
    rows += rows[:50] + [("c", "A", "u1", None, "purchase")]
    # Long sessions of one product, one that never leads to a purchase, and a purchase without a product.
    rows += [("long", "AB"[i % 7 == 0], "bot", i, "view") for i in range(900)] + [("long", None, "bot", 950, "purchase")]
    rows += [("idle", "A", "u1", 0, "view"), ("bare", None, "u1", 0, "purchase")]
    exact = _solved_by_hand(rows)
    got = {(r.category, r["product"]): tuple(r)[2:] for r in purchase_credit(events_df(spark, rows)).collect()}
    assert got.keys() == exact.keys()
    for key, values in exact.items():
        assert got[key] == pytest.approx(values, rel=1e-7, abs=1e-9), key


def test_no_events_no_credit(spark):
    assert purchase_credit(events_df(spark, [])).count() == 0


def _recommended(spark, rows, n):
    finds = R.product_finds(events_df(spark, rows))
    offered = defaultdict(list)
    for r in R.recommend_products(finds, R.learn_next_products(finds), n).orderBy("userId", "rank").collect():
        offered[r.userId].append(r["product"])
        assert r["rank"] == len(offered[r.userId])
    return offered


def test_recommendations_equal_those_worked_out_in_python(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice(["c", "d", None]), draw.choice([*"ABCDEFGHIJKL", None]), f"u{draw.randrange(40)}", draw.randrange(300), "view")
        for _ in range(260)
    ] + [("c", "A", None, 3, "view"), ("c", "B", "u1", None, "view"), ("c", "Z", "single", 1, "view")]
    first = {}
    for c, p, u, t, _ in rows:
        if None not in (p, u, t):
            first[u, p] = min(first.get((u, p), (t, c or "")), (t, c or ""))
    finds = defaultdict(list)
    for (u, p), (t, c) in sorted(first.items(), key=lambda x: (x[1][0], x[0][1])):
        finds[u].append((p, c))
    after, overall = defaultdict(Counter), Counter()
    for found in finds.values():
        history = found[:-1] or found
        overall.update(p for p, _ in history)
        for (_, c), (p, _) in zip(history, history[1:]):
            after[c][p] += 1
    expected = {}
    for u, found in finds.items():
        if len(found) > 1:
            own = {p for p, _ in found[:-1]}
            near = after[found[-2][1]] if found[-2][1] else {}
            ranked = [sorted(x, key=lambda p: (-x[p], p)) for x in (near, overall)]
            expected[u] = [p for p in dict.fromkeys(ranked[0] + ranked[1]) if p not in own][:5]
    assert _recommended(spark, rows, 5) == expected


def test_held_back_products_are_found_more_often_than_by_popularity(spark):
    # Two groups of users with their own products; the larger group's are the popular ones.
    rows = [
        (shop, f"{shop}{(u + i) % 6}", f"{shop}-{u}", i, "view")
        for shop, users in (("big", 60), ("small", 30)) for u in range(users) for i in range(4)
    ]
    finds = R.product_finds(events_df(spark, rows))
    model = R.learn_next_products(finds)
    quality = R.held_back_found(
        finds, learned=R.recommend_products(finds, model, 3), popular=R.recommend_products(finds, model.filter("after is null"), 3)
    )
    share = {r.recommendations: (r.users, r.share) for r in quality.collect()}
    assert share["learned"] == (90, 1.0) and share["popular"][1] < 0.7
