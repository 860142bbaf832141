"""DuckDB SQL stating the final tables of the stream jobs in
:mod:`clicktrail.streaming.arrivals`, computed over the whole ``event_arrivals``
table at once. A stream job is correct when, after all deliveries, its table
equals the statement's result, whatever the micro-batch boundaries.
"""

from __future__ import annotations

# Distinct events with user, category and time; sessions at {gap} seconds.
_SESSIONS = """
WITH ev AS (SELECT DISTINCT category, product, userId, eventTime, eventType FROM event_arrivals
            WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL),
t AS (SELECT *, epoch_us(eventTime) // 1000000 AS s FROM ev),
f AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY userId, category ORDER BY s) > {gap}
                     THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS ordinal FROM f),
sess AS (SELECT category, userId, ordinal, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
                epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS sessionDuration,
                count(*) AS eventCount
         FROM o GROUP BY category, userId, ordinal)
"""

STREAM_SESSIONS_SQL = _SESSIONS.format(gap=300) + """
SELECT category, userId, sessionStartTime, sessionEndTime, sessionDuration, eventCount FROM sess"""

STREAM_MEDIAN_SQL = _SESSIONS.format(gap=300) + """
SELECT category, quantile_disc(sessionDuration, 0.5)::DOUBLE AS categoryMedianSessionDurationSeconds
FROM sess GROUP BY category"""

STREAM_SEGMENT_SIZES_SQL = _SESSIONS.format(gap=43200) + """
SELECT category, segment, count(DISTINCT userId) AS uniqueUsersCount FROM (
  SELECT category, userId, CASE WHEN sessionDuration < 60 THEN 'lessThan1m'
                                WHEN sessionDuration <= 300 THEN 'from1mTo5m' ELSE 'moreThan5m' END AS segment
  FROM sess) GROUP BY category, segment"""

STREAM_ENRICHED_EVENTS_SQL = _SESSIONS.format(gap=300) + """
SELECT o.category, o.product, o.userId, o.eventTime, o.eventType,
       o.ordinal::VARCHAR || '-' || o.userId || '-' || o.category AS sessionId,
       sess.sessionStartTime, sess.sessionEndTime
FROM o JOIN sess USING (category, userId, ordinal)"""

STREAM_DEDUP_SQL = """
SELECT batch_id, arrivalTime, category, product, userId, eventTime, eventType FROM (
  SELECT *, row_number() OVER (PARTITION BY category, product, userId, eventTime, eventType
                               ORDER BY batch_id, arrivalTime) AS rn
  FROM event_arrivals) WHERE rn = 1"""

STREAM_PRODUCT_DWELL_SQL = """
SELECT category, product, max(dwell) AS productSpentTimeSeconds FROM (
  SELECT category, product, userId,
         epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS dwell
  FROM event_arrivals GROUP BY category, product, userId) GROUP BY category, product"""

MINUTE_EVENT_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT category, product, userId, eventTime, eventType FROM event_arrivals
            WHERE eventTime IS NOT NULL),
w AS (SELECT *, make_timestamp((epoch_us(eventTime) // 60000000) * 60000000)::TIMESTAMPTZ AS windowStart FROM ev)
SELECT category, windowStart, windowStart + INTERVAL 1 MINUTE AS windowEnd, count(*) AS events,
       count(DISTINCT userId) AS users
FROM w GROUP BY category, windowStart"""

LATENESS_BY_BATCH_SQL = """
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE eventTime IS NULL) AS nullTimes,
       count(*) FILTER (WHERE epoch_us(arrivalTime) // 1000 - epoch_us(eventTime) // 1000 > 3600000) AS lateOver1h,
       max(epoch_us(arrivalTime) // 1000 - epoch_us(eventTime) // 1000) AS maxLatenessMs,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_arrivals x WHERE x.batch_id = a.batch_id))
         AS duplicateRows
FROM event_arrivals a GROUP BY batch_id"""

STREAM_SESSIONS_WITH_WATERMARK_SQL = """
WITH bm AS (SELECT batch_id, max(eventTime) AS m FROM event_arrivals GROUP BY batch_id),
wm AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 1 HOUR AS w FROM bm),
firsts AS (SELECT category, product, userId, eventTime, eventType, min(batch_id) AS fb
           FROM event_arrivals GROUP BY ALL),
ev AS (SELECT firsts.* FROM firsts JOIN wm ON firsts.fb = wm.batch_id
       WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL
         AND (w IS NULL OR eventTime >= w)),
t AS (SELECT *, epoch_us(eventTime) // 1000000 AS s FROM ev),
f AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY userId, category ORDER BY s) > 300
                     THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ordinal FROM f)
SELECT category, userId, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
       epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS sessionDuration,
       count(*) AS eventCount
FROM o GROUP BY category, userId, ordinal"""
