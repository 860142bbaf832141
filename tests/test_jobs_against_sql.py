"""Each batch job, run on the stored test tables, equals its DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest

from clicktrail.plans import batch, batch_sql
from clicktrail.sources import landing_sql
from clicktrail.streaming import arrivals_sql

CASES = [
    (batch.enrich_events_with_sessions, batch_sql.ENRICHED_EVENTS_SQL),
    (batch.enrich_events_with_sessions_ms, batch_sql.ENRICHED_EVENTS_MS_SQL),
    (batch.session_summary, batch_sql.SESSION_SUMMARY_SQL),
    (batch.category_median_session_duration, batch_sql.CATEGORY_MEDIAN_SQL),
    (batch.category_segment_sizes, batch_sql.SEGMENT_SIZES_12H_SQL),
    (batch.category_product_ranking, batch_sql.PRODUCT_RANKING_SQL),
    (batch.category_session_stats, batch_sql.CATEGORY_SESSION_STATS_SQL),
    (batch.daily_category_median, batch_sql.DAILY_CATEGORY_MEDIAN_SQL),
    (batch.user_time_per_category, batch_sql.USER_TIME_PER_CATEGORY_SQL),
    (batch.session_duration_histogram, batch_sql.DURATION_HISTOGRAM_SQL),
    (batch.session_product_dwell_ranking, batch_sql.SESSION_PRODUCT_DWELL_RANKING_SQL),
    (batch.timeout_sensitivity, batch_sql.TIMEOUT_SENSITIVITY_SQL),
    (batch.cross_category_sessions, batch_sql.CROSS_CATEGORY_SESSIONS_SQL),
    (batch.inter_session_gaps, batch_sql.INTER_SESSION_GAPS_SQL),
    (batch.hot_key_report, batch_sql.HOT_KEYS_SQL),
    (batch.lookup_sessions, batch_sql.LOOKUP_SESSIONS_SQL),
    (batch.merge_session_batches, batch_sql.MERGED_SESSIONS_SQL),
    (batch.upsert_sessions_store, batch_sql.MERGED_SESSIONS_SQL),
    (batch.merge_source_sessions, batch_sql.MERGED_SOURCE_SESSIONS_SQL),
    (batch.restated_daily_medians, batch_sql.RESTATED_DAILY_MEDIANS_SQL),
    (batch.return_time_curves, batch_sql.RETURN_TIME_CURVES_SQL),
    (batch.consolidate_event_history, landing_sql.EVENT_HISTORY_SQL),
    (batch.csv_ingest_and_sessionize, landing_sql.LANDED_ENRICHED_EVENTS_SQL),
    (batch.session_change_log, batch_sql.SESSION_CHANGE_LOG_SQL),
    (batch.product_transition_counts, batch_sql.PRODUCT_TRANSITIONS_SQL),
    (batch.co_session_product_pairs, batch_sql.CO_SESSION_PAIRS_SQL),
    (batch.user_session_history, batch_sql.USER_SESSION_HISTORY_SQL),
    (batch.session_funnel_by_event_type, batch_sql.SESSION_FUNNEL_SQL),
    (batch.product_dwell_per_session_segment, batch_sql.PRODUCT_DWELL_PER_SEGMENT_SQL),
    (batch.purchase_last_view, batch_sql.PURCHASE_LAST_VIEW_SQL),
    (batch.weekly_user_retention, batch_sql.WEEKLY_RETENTION_SQL),
    (batch.rolling_active_users, batch_sql.ROLLING_ACTIVE_USERS_SQL),
    (batch.event_session_ids, batch_sql.EVENT_SESSION_IDS_SQL),
    (batch.daily_segment_sizes, batch_sql.DAILY_SEGMENT_SIZES_SQL),
    (batch.bounce_rate_per_category, batch_sql.BOUNCE_RATE_SQL),
    (batch.product_unique_users, batch_sql.PRODUCT_UNIQUE_USERS_SQL),
    (batch.user_span_segments, batch_sql.USER_SPAN_SEGMENTS_SQL),
    (batch.deduplicate_events, batch_sql.DEDUPLICATED_EVENTS_SQL),
    (batch.category_engagement_report, batch_sql.ENGAGEMENT_REPORT_SQL),
    (batch.event_null_profile, batch_sql.EVENT_NULL_PROFILE_SQL),
    (batch.duplicate_event_report, batch_sql.DUPLICATE_EVENTS_SQL),
    (batch.session_id_collisions, batch_sql.SESSION_ID_COLLISIONS_SQL),
    (batch.product_rank_per_day, batch_sql.PRODUCT_RANK_PER_DAY_SQL),
    (batch.event_type_mix_per_category, batch_sql.EVENT_TYPE_MIX_SQL),
    (batch.arrival_lateness_by_batch, arrivals_sql.LATENESS_BY_BATCH_SQL),
    (batch.load_event_csv, landing_sql.LANDED_EVENTS_SQL),
    (batch.csv_quarantine, landing_sql.QUARANTINE_SQL),
    (batch.csv_file_audit, landing_sql.FILE_AUDIT_SQL),
    (batch.csv_category_median, landing_sql.LANDED_CATEGORY_MEDIAN_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return (v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("click_events", "event_arrivals", "prior_sessions", "event_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/odd/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_statement(spark, duck, data_dir, job, sql):
    df = job(spark, f"{data_dir}/odd")
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = duck.execute(sql)
    assert [d[0] for d in res.description] == df.columns
    exp = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == exp
