"""Plan checks: the session core stays in the JVM, keeps hot pairs split by
time slice, and does not shuffle event-sized data more than it must."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import engagement as E
from clicktrail.operators import graph as G
from clicktrail.operators import products as P
from clicktrail.operators import quality as Q
from clicktrail.operators import recommendations as R
from clicktrail.operators import sessions as S
from clicktrail.operators import users as U
from tests.conftest import events_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _rows():
    return [("c", "p", "u", t, "e") for t in (0, 10, 400, 4000)] + [(None, "p", "u", 5, "e"), ("c", "p", "v", None, "e")]


def test_core_runs_without_python(no_aqe):
    df = events_df(no_aqe, _rows())
    for out in (S.enrich_with_sessions(df), S.summarize_sessions(df), E.median_session_duration(df), P.rank_products(df)):
        plan = _plan(out)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_shuffles_events_once_then_only_runs(no_aqe):
    plan = _plan(S.summarize_sessions(events_df(no_aqe, _rows())))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # events by (pair, slice); slices by pair.
    assert len(exchanges) == 2
    assert any("__slice" in e for e in exchanges)


def test_windows_over_ticks_are_split_by_time_slice(no_aqe):
    plan = _plan(S.enrich_with_sessions(events_df(no_aqe, _rows())))
    tick_windows = [line for line in plan.split("\n") if "Window [" in line and "__tk" in line]
    assert tick_windows
    assert all("__slice" in line for line in tick_windows)


def test_labelling_reads_events_twice_and_aggregates_ticks_once(no_aqe, tmp_path):
    path = str(tmp_path / "events")
    events_df(no_aqe, _rows()).write.parquet(path)
    plan = _plan(S.enrich_with_sessions(no_aqe.read.parquet(path)))
    assert plan.count("FileScan parquet") == 2
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len([e for e in exchanges if "__slice" in e]) == 1
    assert len(exchanges) == 2


def test_labelling_in_milliseconds_shuffles_events_twice(no_aqe):
    plan = _plan(S.enrich_with_sessions_ms(events_df(no_aqe, _rows())))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Events by (pair, slice), slices by pair, then both sides of the join that labels the events.
    assert len(exchanges) == 4


def test_top_n_limits_each_window_partition(no_aqe):
    plan = _plan(P.rank_products(events_df(no_aqe, _rows()), top_n=3))
    assert "WindowGroupLimit" in plan


def test_product_moves_shuffle_events_once(no_aqe):
    plan = _plan(P.product_transitions(events_df(no_aqe, _rows())))
    # Events by (pair, slice), used twice; slices by pair; moves by their products.
    assert len(set(re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan))) == 3
    assert plan.count("ReusedExchange") == 1


def test_user_profiles_group_events_by_user_without_folding_them_first(no_aqe):
    plan = _plan(U.user_profiles(events_df(no_aqe, _rows())))
    # Only products and minutes are counted from events; categories and events come from the sessions.
    expands = [line for line in plan.split("\n") if "Expand [" in line]
    assert len(expands) == 1 and "category" not in expands[0]
    assert not re.search(r"Exchange hashpartitioning\(userId[^)]*product[^)]*category[^)]*minute", plan)


def test_equal_events_are_combined_only_after_the_shuffle(no_aqe):
    df = events_df(no_aqe, _rows() + _rows()[:1])
    for out in (Q.duplicate_event_report(df), Q.deduplicate_events(df)):
        above, _, below = _plan(out).partition("Exchange")
        assert "Aggregate" in above and "Aggregate" not in below and "Exchange" not in below
    assert [r["copies"] for r in Q.duplicate_event_report(df).collect()] == [2]


def test_following_links_does_not_shuffle_them(spark):
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 0.5), ("b", "b", 0.5)], "product string, target string, share double")
    for products in (2, 10**9):
        kept, handed = G.keep_links(links, ["product"], ["target"], products)
        values = handed(spark.createDataFrame([("a", 1.0), ("b", 3.0)], "product string, value double"))
        # The plan of the large case is wanted, so its small table must not be sent whole.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            followed = kept.join(values, "product").groupBy("target").agg(F.sum(F.col("share") * F.col("value")).alias("sum"))
            plan = _plan(followed).split("InMemoryRelation")[0]
            assert {tuple(r) for r in followed.collect()} == {("a", 1.5), ("b", 2.5)}
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
            kept.unpersist()
        above_links = plan[: plan.index("InMemoryTableScan")].split("Join")[1]
        assert "Exchange" not in above_links


def test_purchase_paths_shuffle_events_once(no_aqe):
    events = events_df(no_aqe, _rows())
    plan = _plan(P.session_steps(events.dropna(subset=["userId", "category", "eventTime"]), distinct=True))
    # The events by pair and slice, which a second reader reuses, and the slices by pair.
    assert len(re.findall(r"[+:]- Exchange hashpartitioning", plan)) == 2


def test_recommendations_gather_users_in_one_shuffle(no_aqe, tmp_path):
    finds = R.product_finds(events_df(no_aqe, _rows()))
    finds.write.parquet(str(tmp_path / "finds"))
    R.learn_next_products(finds).write.parquet(str(tmp_path / "model"))
    tables = [no_aqe.read.parquet(str(tmp_path / name)) for name in ("finds", "model")]
    plan = _plan(R.recommend_products(*tables))
    assert len(re.findall(r"Exchange hashpartitioning\(userId", plan)) == 1
    assert "Window" not in plan and "SortMergeJoin" not in plan
