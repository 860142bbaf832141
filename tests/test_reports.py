from __future__ import annotations

from collections import Counter

import pytest

from clicktrail.functions.schema import SchemaMismatchError, validate_events
from clicktrail.operators import engagement as E
from clicktrail.operators import graph as G
from clicktrail.operators import products as P
from clicktrail.operators import quality as Q
from tests.conftest import events_df


def test_segment_sizes_count_each_user_once_per_segment(spark):
    day = 86_400
    visits = [  # user, start, length in seconds
        ("ann", 0, 30), ("ann", 2 * day, 45), ("ann", 4 * day, 90), ("bob", 0, 59), ("cid", day, 4_000), ("dee", day, 300),
    ]
    rows = [("lamps", "p", u, t, "e") for u, at, n in visits for t in (at, at + n)] + [("tables", "p", "ann", 7, "e")]
    got = {tuple(r) for r in E.segment_sizes(events_df(spark, rows), 43200).collect()}
    assert got == {
        ("lamps", "lessThan1m", 2), ("lamps", "from1mTo5m", 2), ("lamps", "moreThan5m", 1), ("tables", "lessThan1m", 1),
    }


@pytest.mark.parametrize("durations,median", [([0, 10, 20, 90], 10.0), ([1, 2, 3], 2.0), ([7], 7.0)])
def test_lower_median(spark, durations, median):
    rows = []
    for i, d in enumerate(durations):
        start = i * 10000
        rows += [("c", "p", f"u{i}", start, "e"), ("c", "p", f"u{i}", start + d, "e")]
    got = E.median_session_duration(events_df(spark, rows), 300).collect()
    assert [(r.category, r.categoryMedianSessionDurationSeconds) for r in got] == [("c", median)]


def test_segment_edges(spark):
    rows = []
    for i, d in enumerate([59, 60, 300, 301]):
        rows += [("c", "p", f"u{i}", i * 100000, "e"), ("c", "p", f"u{i}", i * 100000 + d, "e")]
    segs = {(r.userId, r.segment) for r in E.user_segments(events_df(spark, rows), 43200).collect()}
    assert segs == {("u0", "lessThan1m"), ("u1", "from1mTo5m"), ("u2", "from1mTo5m"), ("u3", "moreThan5m")}


def test_ranking_uses_max_not_sum_and_dense_ties(spark):
    rows = [
        ("c", "A", "u1", 0, "e"), ("c", "A", "u1", 60, "e"), ("c", "A", "u2", 0, "e"), ("c", "A", "u2", 60, "e"),
        ("c", "B", "u3", 0, "e"), ("c", "B", "u3", 100, "e"),
        ("c", "C", "u4", 0, "e"), ("c", "C", "u4", 100, "e"), ("c", "D", "u5", 0, "e"), ("c", "D", "u5", 50, "e"),
    ]
    df = events_df(spark, rows)
    ranks = {r.product: r.rank for r in P.rank_products(df).collect()}
    assert ranks == {"B": 1, "C": 1, "A": 2, "D": 3}
    assert {r.product for r in P.rank_products(df, top_n=1).collect()} == {"B", "C"}
    totals = {r.product: (r.totalSeconds, r.rank) for r in P.rank_products_by_total_dwell(df).collect()}
    assert totals["A"] == (120, 1)


def test_wrong_schema_raises_in_every_report(spark):
    bad = spark.createDataFrame([(1, 2), (3, 4)], "category int, product int")
    for op in (E.median_session_duration, E.segment_sizes, P.rank_products, Q.deduplicate_events):
        with pytest.raises(SchemaMismatchError):
            op(bad)


def test_validation_modes(spark):
    df = events_df(spark, [("c", "p", "u", 0, "e")])
    reordered = df.select("userId", "eventTime", "category", "product", "eventType")
    assert validate_events(reordered) is reordered
    with pytest.raises(SchemaMismatchError):
        validate_events(reordered, strict=True)
    with pytest.raises(SchemaMismatchError, match="sessionId"):
        validate_events(df.withColumn("sessionId", df.category), reserved=("sessionId",))


def test_transitions_across_slices_match_plain_order(spark):
    # One long session crossing many one-minute slices; ties broken by product.
    times = [0, 30, 59, 61, 61, 150, 200, 290, 500, 560]
    prods = ["a", "b", "b", "c", "a", "a", "d", "a", "b", "b"]
    rows = [("c", p, "u", t, "e") for p, t in zip(prods, times)]
    got = Counter((r.fromProduct, r.toProduct, r.transitions) for r in P.product_transitions(events_df(spark, rows), 300, 60).collect())
    ordered = [p for _, p in sorted(zip(times, prods))]
    exp = Counter()
    for a, b in zip(ordered, ordered[1:]):
        if a != b:
            exp[(a, b)] += 1
    assert got == Counter((a, b, n) for (a, b), n in exp.items())


def test_co_session_pairs_with_block_split(spark):
    rows = []
    for s in range(6):
        base = s * 10000
        for i, p in enumerate(["p1", "p2", "p3", "p4", "p5"]):
            rows.append(("c", p, "u", base + i, "e"))
    df = events_df(spark, rows)
    small = {(r.productA, r.productB): r.sessions for r in P.co_session_product_pairs(df, 300, 5, block_size=2).collect()}
    big = {(r.productA, r.productB): r.sessions for r in P.co_session_product_pairs(df, 300, 5, block_size=64).collect()}
    assert small == big
    assert len(big) == 10 and set(big.values()) == {6}


def test_pagerank_sums_to_one(spark):
    rows = [("c", p, "u", t, "e") for t, p in enumerate(["a", "b", "c", "a", "b", "d"])]
    ranks = {r.product: r.score for r in G.product_transition_rank(events_df(spark, rows), 300).collect()}
    assert set(ranks) == {"a", "b", "c", "d"}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_pagerank_equals_scores_worked_out_by_hand(spark):
    # One move, a to b; b leads nowhere and spreads its score evenly, so with damping 0.85
    # a = 0.075 + 0.425 b and a + b = 1.
    rows = [("c", "a", "u", 0, "e"), ("c", "b", "u", 1, "e")]
    ranks = {r.product: r.score for r in G.product_transition_rank(events_df(spark, rows), 300).collect()}
    assert abs(ranks["a"] - 0.5 / 1.425) < 1e-4 and abs(ranks["b"] - 0.925 / 1.425) < 1e-4
    with pytest.raises(RuntimeError):
        G.product_transition_rank(events_df(spark, rows), 300, max_iterations=1)


def test_spelling_variants(spark):
    # Made-up spellings of one category: case, trailing space, tab and decomposed accent.
    rows = [(c, "p", "u", 0, "e") for c in ["Kitchen", "kitchen ", "kitchen", "d\u00e9cor", "de\u0301cor", "garden\t"]]
    got = {r.category: (r.canonical, r.variants) for r in Q.category_spelling_variants(events_df(spark, rows)).collect()}
    assert got["Kitchen"] == ("kitchen", 3)
    assert got["d\u00e9cor"] == ("d\u00e9cor", 2)
    assert got["de\u0301cor"] == ("d\u00e9cor", 2)
    assert got["garden\t"] == ("garden", 1)


def test_frequent_product_sets_match_enumeration(spark):
    from itertools import combinations

    # Twelve sessions of one user, an hour apart, with small baskets.
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"], ["a"]] * 2
    rows = []
    for s, items in enumerate(baskets):
        for i, p in enumerate(items):
            rows.append(("c", p, "u", s * 3600 + i, "e"))
    rows.append(("c", None, "u", 99 * 3600, "e"))  # a session whose basket is empty
    got = {tuple(r["items"]): r["freq"] for r in G.frequent_product_sets(events_df(spark, rows), 300, 0.001, 4).collect()}
    support = Counter()
    for items in baskets:
        for k in range(1, len(items) + 1):
            for combo in combinations(sorted(items), k):
                support[combo] += 1
    assert got == {k: v for k, v in support.items() if v >= 4}
