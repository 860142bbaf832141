"""DuckDB SQL stating what the batch jobs of :mod:`clicktrail.plans.batch` return.

Each constant is a complete query over the input tables registered as views
under their table names (``click_events``, ``prior_sessions``,
``event_arrivals``). They are plain window-and-group-by statements, written
independently of the Spark plans, and serve as executable specifications in
the test suite. Times compare in whole floored seconds (``epoch_us // 1e6``).
"""

from __future__ import annotations

# Per-row session ordinal over click_events with timeout {gap} seconds:
# NULL-key pairs get a NULL ordinal, rows without time sort first.
# CTE names carry the suffix {n}, so one statement can hold two timeouts.
_ORDINALS_N = """
t{n} AS (
  SELECT *, epoch_us(eventTime) // 1000000 AS s FROM {source}
), f{n} AS (
  SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY userId, category ORDER BY s NULLS FIRST) > {gap}
                 THEN 1 ELSE 0 END AS brk
  FROM t{n}
), o{n} AS (
  SELECT *, CASE WHEN userId IS NULL OR category IS NULL THEN NULL
                 ELSE sum(brk) OVER (PARTITION BY userId, category ORDER BY s NULLS FIRST
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS ordinal
  FROM f{n}
)"""

# One row per session on top of the ordinals.
_SESSIONS_N = _ORDINALS_N + """, sess{n} AS (
  SELECT category, userId, ordinal, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
         epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS sessionDuration,
         count(*) AS eventCount
  FROM o{n} GROUP BY category, userId, ordinal
)"""

_ORDINALS = _ORDINALS_N.replace("{n}", "")
_SESSIONS = _SESSIONS_N.replace("{n}", "")


def _sessions(gap: int, source: str = "click_events") -> str:
    return "WITH " + _SESSIONS.format(gap=gap, source=source)


_SEGMENT = """CASE WHEN sessionDuration < 60 THEN 'lessThan1m'
     WHEN sessionDuration >= 60 AND sessionDuration <= 300 THEN 'from1mTo5m' ELSE 'moreThan5m' END"""

SESSION_SUMMARY_SQL = _sessions(300) + """
SELECT category, userId, ordinal, sessionStartTime, sessionEndTime, sessionDuration, eventCount FROM sess"""

ENRICHED_EVENTS_SQL = _sessions(300) + """
SELECT o.category, o.product, o.userId, o.eventTime, o.eventType,
       o.ordinal::VARCHAR || '-' || o.userId || '-' || o.category AS sessionId,
       sess.sessionStartTime, sess.sessionEndTime
FROM o JOIN sess ON o.category IS NOT DISTINCT FROM sess.category
  AND o.userId IS NOT DISTINCT FROM sess.userId AND o.ordinal IS NOT DISTINCT FROM sess.ordinal"""

ENRICHED_EVENTS_MS_SQL = """
WITH c AS (SELECT * FROM click_events WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL),
t AS (SELECT *, epoch_us(eventTime) // 1000 AS ms FROM c),
f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY userId, category ORDER BY ms) > 300000
                     THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY ms
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ordinal FROM f),
b AS (SELECT userId, category, ordinal, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime
      FROM o GROUP BY ALL)
SELECT o.category, o.product, o.userId, o.eventTime, o.eventType,
       o.ordinal::BIGINT::VARCHAR || '-' || o.userId || '-' || o.category AS sessionId,
       b.sessionStartTime, b.sessionEndTime
FROM o JOIN b USING (userId, category, ordinal)"""

CATEGORY_MEDIAN_SQL = _sessions(300) + """
SELECT category, quantile_disc(sessionDuration, 0.5)::DOUBLE AS categoryMedianSessionDurationSeconds
FROM sess GROUP BY category"""

SEGMENT_SIZES_12H_SQL = _sessions(43200) + f"""
SELECT category, segment, count(DISTINCT userId) AS uniqueUsersCount
FROM (SELECT category, userId, {_SEGMENT} AS segment FROM sess) GROUP BY category, segment"""

SEGMENT_SIZES_300S_SQL = _sessions(300) + f"""
SELECT category, segment, count(DISTINCT userId) AS uniqueUsersCount
FROM (SELECT category, userId, {_SEGMENT} AS segment FROM sess) GROUP BY category, segment"""

USER_SEGMENTS_SQL = _sessions(43200) + f"""
SELECT DISTINCT category, userId, {_SEGMENT} AS segment FROM sess"""

USER_PRODUCT_DWELL_SQL = """
SELECT category, product, userId,
       epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS productSpentTimeSeconds
FROM click_events GROUP BY category, product, userId"""

PRODUCT_DWELL_SQL = f"""
SELECT category, product, max(productSpentTimeSeconds) AS productSpentTimeSeconds
FROM ({USER_PRODUCT_DWELL_SQL}) GROUP BY category, product"""

PRODUCT_RANKING_SQL = f"""
SELECT category, product,
       (dense_rank() OVER (PARTITION BY category ORDER BY productSpentTimeSeconds DESC NULLS LAST))::INTEGER AS rank
FROM ({PRODUCT_DWELL_SQL})"""

PRODUCT_TOP3_SQL = f"SELECT * FROM ({PRODUCT_RANKING_SQL}) WHERE rank <= 3"

PRODUCT_TOTAL_DWELL_RANKING_SQL = f"""
SELECT category, product, totalSeconds,
       (dense_rank() OVER (PARTITION BY category ORDER BY totalSeconds DESC))::INTEGER AS rank
FROM (SELECT category, product, coalesce(sum(productSpentTimeSeconds), 0)::BIGINT AS totalSeconds
      FROM ({USER_PRODUCT_DWELL_SQL}) GROUP BY category, product)"""

SESSION_PRODUCT_DWELL_RANKING_SQL = "WITH " + _ORDINALS.format(gap=300, source="click_events") + """
, d AS (SELECT category, product, max(dwell) AS score FROM (
    SELECT category, userId, ordinal, product,
           epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS dwell
    FROM o GROUP BY ALL) GROUP BY category, product)
SELECT category, product, score,
       (dense_rank() OVER (PARTITION BY category ORDER BY score DESC NULLS LAST))::INTEGER AS rank FROM d"""

PRODUCT_RANK_PER_DAY_SQL = """
WITH d AS (
  SELECT day, category, product, max(dwell) AS score FROM (
    SELECT (eventTime AT TIME ZONE 'UTC')::DATE AS day, category, product, userId,
           epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS dwell
    FROM click_events WHERE eventTime IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT day, category, product, score,
       (dense_rank() OVER (PARTITION BY day, category ORDER BY score DESC))::INTEGER AS rank FROM d"""

PRODUCT_UNIQUE_USERS_SQL = """
SELECT category, product, count(DISTINCT userId) AS users, count(*) AS events,
       min(eventTime) AS firstSeen, max(eventTime) AS lastSeen
FROM click_events GROUP BY category, product"""

VALIDATED_EVENTS_SQL = "SELECT category, product, userId, eventTime, eventType FROM click_events"

DEDUPLICATED_EVENTS_SQL = "SELECT DISTINCT category, product, userId, eventTime, eventType FROM click_events"

DUPLICATE_EVENTS_SQL = """
SELECT category, product, userId, eventTime, eventType, count(*) AS copies
FROM click_events GROUP BY ALL HAVING count(*) > 1"""

EVENT_NULL_PROFILE_SQL = """
SELECT category, count(*) AS rows, count(*) FILTER (WHERE product IS NULL) AS nullProduct,
       count(*) FILTER (WHERE userId IS NULL) AS nullUserId,
       count(*) FILTER (WHERE eventTime IS NULL) AS nullEventTime,
       count(*) FILTER (WHERE eventType IS NULL) AS nullEventType
FROM click_events GROUP BY category"""

EVENT_TYPE_MIX_SQL = """
SELECT category,
  count(*) FILTER (WHERE eventType = 'view') AS "view",
  count(*) FILTER (WHERE eventType = 'click') AS click,
  count(*) FILTER (WHERE eventType = 'scroll') AS scroll,
  count(*) FILTER (WHERE eventType = 'add_to_cart') AS add_to_cart,
  count(*) FILTER (WHERE eventType = 'search') AS search,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchase,
  count(*) FILTER (WHERE eventType IS NULL OR eventType NOT IN
                   ('view', 'click', 'scroll', 'add_to_cart', 'search', 'purchase')) AS other,
  count(*) AS total
FROM click_events GROUP BY category"""

USER_SPAN_SEGMENTS_SQL = """
SELECT category, segment, count(*) AS uniqueUsersCount FROM (
  SELECT category, userId,
         CASE WHEN span < 60 THEN 'lessThan1m' WHEN span >= 60 AND span <= 300 THEN 'from1mTo5m'
              ELSE 'moreThan5m' END AS segment
  FROM (SELECT category, userId,
               epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS span
        FROM click_events WHERE userId IS NOT NULL GROUP BY category, userId))
GROUP BY category, segment"""

CATEGORY_SESSION_STATS_SQL = _sessions(300) + """
SELECT category, count(*) AS sessions, count(DISTINCT userId) AS users, sum(eventCount)::BIGINT AS events,
       min(sessionDuration) AS minDuration, max(sessionDuration) AS maxDuration,
       avg(sessionDuration)::DOUBLE AS meanDuration,
       quantile_disc(sessionDuration, 0.5)::DOUBLE AS medianDuration
FROM sess GROUP BY category"""

DAILY_CATEGORY_MEDIAN_SQL = _sessions(300) + """
SELECT category, (sessionStartTime AT TIME ZONE 'UTC')::DATE AS day,
       quantile_disc(sessionDuration, 0.5)::DOUBLE AS medianSeconds, count(*) AS sessions
FROM sess WHERE sessionStartTime IS NOT NULL GROUP BY ALL"""

DAILY_SEGMENT_SIZES_SQL = _sessions(43200) + f"""
SELECT category, day, segment, count(DISTINCT userId) AS uniqueUsersCount FROM (
  SELECT category, (sessionStartTime AT TIME ZONE 'UTC')::DATE AS day, {_SEGMENT} AS segment, userId
  FROM sess WHERE sessionStartTime IS NOT NULL) GROUP BY ALL"""

USER_TIME_PER_CATEGORY_SQL = _sessions(300) + """
SELECT category, userId, count(*) AS sessions, coalesce(sum(sessionDuration), 0)::BIGINT AS totalSeconds,
       sum(eventCount)::BIGINT AS events, min(sessionStartTime) AS firstSeen, max(sessionEndTime) AS lastSeen
FROM sess GROUP BY category, userId"""

BOUNCE_RATE_SQL = _sessions(300) + """
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE sessionDuration = 0) AS bounces,
       (count(*) FILTER (WHERE sessionDuration = 0))::DOUBLE / count(*) AS bounceRate
FROM sess GROUP BY category"""

DURATION_HISTOGRAM_SQL = _sessions(300) + """
SELECT category, CASE WHEN sessionDuration IS NULL THEN 'none' WHEN sessionDuration = 0 THEN '0'
                      WHEN sessionDuration < 60 THEN '1-59' WHEN sessionDuration < 300 THEN '60-299'
                      WHEN sessionDuration < 900 THEN '300-899' WHEN sessionDuration < 3600 THEN '900-3599'
                      ELSE '3600+' END AS bucket, count(*) AS sessions
FROM sess GROUP BY ALL"""

TIMEOUT_SENSITIVITY_SQL = " UNION ALL ".join(
    "(" + _sessions(g) + f"""
SELECT category, {g}::INTEGER AS timeoutSeconds, count(*) AS sessions,
       quantile_disc(sessionDuration, 0.5)::DOUBLE AS medianSeconds FROM sess GROUP BY category)"""
    for g in (60, 300, 1800, 43200)
)

INTER_SESSION_GAPS_SQL = _sessions(300) + """
, g AS (
  SELECT category, epoch_us(lead(sessionStartTime) OVER (PARTITION BY userId, category ORDER BY ordinal)) // 1000000
                   - epoch_us(sessionEndTime) // 1000000 AS gap
  FROM sess WHERE userId IS NOT NULL AND category IS NOT NULL)
SELECT category, CASE WHEN gap < 900 THEN '300-899' WHEN gap < 3600 THEN '900-3599'
                      WHEN gap < 86400 THEN '3600-86399' ELSE '86400+' END AS bucket, count(*) AS gaps
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""

SESSION_ID_COLLISIONS_SQL = _sessions(300) + """
, ids AS (SELECT DISTINCT ordinal::VARCHAR || '-' || userId || '-' || category AS sessionId, category, userId
          FROM sess WHERE userId IS NOT NULL AND category IS NOT NULL)
SELECT sessionId, category, userId FROM ids
WHERE sessionId IN (SELECT sessionId FROM ids GROUP BY sessionId HAVING count(*) >= 2)"""

HOT_KEYS_SQL = """
WITH p AS (SELECT userId, category, count(*) AS events FROM click_events GROUP BY ALL),
r AS (SELECT *, rank() OVER (ORDER BY events DESC) AS rank FROM p)
SELECT userId, category, events, events / (SELECT count(*) FROM click_events)::DOUBLE AS share,
       rank::INTEGER AS rank FROM r WHERE rank <= 20"""

CROSS_CATEGORY_SESSIONS_SQL = """
WITH c AS (SELECT * FROM click_events WHERE userId IS NOT NULL AND eventTime IS NOT NULL),
t AS (SELECT *, epoch_us(eventTime) // 1000000 AS s FROM c),
f AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY userId ORDER BY s) > 300 THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId ORDER BY s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS ordinal FROM f)
SELECT userId, ordinal, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
       epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS sessionDuration,
       count(*) AS events,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS categories
FROM o GROUP BY userId, ordinal"""

USER_SESSION_HISTORY_SQL = _sessions(300) + """
SELECT category, userId, list(sessionStartTime ORDER BY ordinal) AS starts,
       list(sessionDuration ORDER BY ordinal) AS durations
FROM sess WHERE userId IS NOT NULL AND category IS NOT NULL GROUP BY category, userId"""

LOOKUP_SESSIONS_SQL = """
WITH c AS (SELECT * FROM click_events WHERE userId IS NOT NULL AND category IS NOT NULL),
d AS (SELECT DISTINCT userId, category, eventTime, epoch_us(eventTime) // 1000 AS ms FROM c
      WHERE eventTime IS NOT NULL),
f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY userId, category ORDER BY ms) > 300000
                     THEN 1 ELSE 0 END AS brk FROM d),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY ms
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS ordinal FROM f)
SELECT c.category, c.product, c.userId, c.eventTime, c.eventType, o.ordinal::VARCHAR AS sessionId
FROM c LEFT JOIN o ON c.userId = o.userId AND c.category = o.category AND c.eventTime = o.eventTime
WHERE (c.userId, c.category) IN (SELECT (userId, category) FROM d)"""

# Sessions of distinct arrived events, unioned with distinct stored sessions.
_MERGE_INPUT = """
WITH ev AS (SELECT DISTINCT category, product, userId, eventTime, eventType FROM event_arrivals
            WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL),
t AS (SELECT *, epoch_us(eventTime) // 1000000 AS s FROM ev),
f AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY userId, category ORDER BY s) > 300
                     THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ordinal FROM f),
a AS (SELECT category, userId, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
             count(*) AS eventCount, false AS prior FROM o GROUP BY category, userId, ordinal),
p AS (SELECT DISTINCT category, userId, sessionStartTime, sessionEndTime, eventCount, true AS prior
      FROM prior_sessions WHERE userId IS NOT NULL),
u AS (SELECT category, userId, sessionStartTime, sessionEndTime, eventCount, bool_or(prior) AS prior
      FROM (SELECT * FROM a UNION ALL SELECT * FROM p) GROUP BY ALL),
r AS (SELECT *, max(epoch_us(sessionEndTime) // 1000000) OVER (
                  PARTITION BY userId, category ORDER BY epoch_us(sessionStartTime) // 1000000, sessionStartTime,
                  sessionEndTime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM u),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR epoch_us(sessionStartTime) // 1000000 - reach > 300 THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId, category ORDER BY epoch_us(sessionStartTime) // 1000000, sessionStartTime,
                      sessionEndTime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM r)"""

MERGED_SESSIONS_SQL = _MERGE_INPUT + """
SELECT category, userId, min(sessionStartTime) AS sessionStartTime, max(sessionEndTime) AS sessionEndTime,
       epoch_us(max(sessionEndTime)) // 1000000 - epoch_us(min(sessionStartTime)) // 1000000 AS sessionDuration,
       sum(eventCount)::BIGINT AS eventCount
FROM g GROUP BY category, userId, grp"""

SESSION_CHANGE_LOG_SQL = _MERGE_INPUT + """
, w AS (SELECT *, count(*) OVER (PARTITION BY userId, category, grp) AS members,
               min(sessionStartTime) OVER (PARTITION BY userId, category, grp) AS newStartTime,
               max(sessionEndTime) OVER (PARTITION BY userId, category, grp) AS newEndTime FROM g)
SELECT category, userId, sessionStartTime, sessionEndTime, eventCount,
       CASE WHEN members = 1 THEN 'unchanged' ELSE 'merged' END AS status, newStartTime, newEndTime
FROM w WHERE prior"""

INCREMENTAL_DAILY_SESSIONS_SQL = """
WITH c AS (SELECT * FROM click_events WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL),
t AS (SELECT *, epoch_us(eventTime) // 1000000 AS s FROM c),
f AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY userId, category ORDER BY s) > 300 THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ordinal FROM f)
SELECT category, userId, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
       epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS sessionDuration,
       count(*) AS eventCount
FROM o GROUP BY category, userId, ordinal"""

DAILY_SESSION_PARTITIONS_SQL = _sessions(300) + """
SELECT category, userId, (sessionStartTime AT TIME ZONE 'UTC')::DATE AS day, ordinal, sessionStartTime,
       sessionEndTime, sessionDuration, eventCount
FROM sess WHERE sessionStartTime IS NOT NULL"""

PRODUCT_TRANSITIONS_SQL = "WITH " + _ORDINALS.format(gap=300, source="click_events") + """
, r AS (SELECT category, userId, ordinal, product,
               lag(product) OVER (PARTITION BY userId, category, ordinal ORDER BY eventTime, product) AS prev
        FROM o WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL AND product IS NOT NULL)
SELECT category, prev AS fromProduct, product AS toProduct, count(*) AS transitions
FROM r WHERE prev IS NOT NULL AND prev <> product GROUP BY ALL"""

CO_SESSION_PAIRS_SQL = "WITH " + _ORDINALS.format(gap=300, source="click_events") + """
, b AS (SELECT DISTINCT userId, category, ordinal, product FROM o
        WHERE userId IS NOT NULL AND category IS NOT NULL AND product IS NOT NULL)
SELECT x.product AS productA, y.product AS productB, count(*) AS sessions
FROM b x JOIN b y ON x.userId = y.userId AND x.category = y.category AND x.ordinal = y.ordinal
  AND x.product < y.product
GROUP BY ALL HAVING count(*) >= 5"""

# Category engagement: sessions at 300 s for the median, at 12 h for segments.
_SESSIONS_TWICE = (
    "WITH "
    + _SESSIONS_N.format(gap=300, source="click_events", n="")
    + ", "
    + _SESSIONS_N.format(gap=43200, source="click_events", n="2").lstrip()
)

ENGAGEMENT_REPORT_SQL = _SESSIONS_TWICE + f"""
, med AS (SELECT category, quantile_disc(sessionDuration, 0.5)::DOUBLE AS medianSeconds FROM sess GROUP BY category)
, seg AS (SELECT category,
                 count(DISTINCT userId) FILTER (WHERE sessionDuration < 60) AS seg1,
                 count(DISTINCT userId) FILTER (WHERE sessionDuration >= 60 AND sessionDuration <= 300) AS seg2,
                 count(DISTINCT userId) FILTER (WHERE sessionDuration > 300 OR sessionDuration IS NULL) AS seg3
          FROM sess2 GROUP BY category)
, top AS (SELECT category, list_sort(list(product), 'ASC', 'NULLS FIRST') AS topProducts
          FROM ({PRODUCT_RANKING_SQL}) WHERE rank = 1 GROUP BY category)
SELECT c.category, med.medianSeconds, coalesce(seg.seg1, 0) AS seg1, coalesce(seg.seg2, 0) AS seg2,
       coalesce(seg.seg3, 0) AS seg3, coalesce(top.topProducts, []) AS topProducts
FROM (SELECT DISTINCT category FROM click_events) c
LEFT JOIN med ON c.category IS NOT DISTINCT FROM med.category
LEFT JOIN seg ON c.category IS NOT DISTINCT FROM seg.category
LEFT JOIN top ON c.category IS NOT DISTINCT FROM top.category"""

SPELLING_VARIANTS_SQL = """
WITH r AS (SELECT category, count(*) AS rows FROM click_events WHERE category IS NOT NULL GROUP BY category),
k AS (SELECT category, rows,
             lower(nfc_normalize(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))) AS canonical FROM r)
SELECT category, canonical, rows, count(*) OVER (PARTITION BY canonical) AS variants FROM k"""

SESSION_INDEX_SQL = """
WITH c AS (SELECT DISTINCT userId, category, eventTime FROM click_events
           WHERE userId IS NOT NULL AND category IS NOT NULL AND eventTime IS NOT NULL),
t AS (SELECT *, epoch_us(eventTime) // 1000 AS ms FROM c),
f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY userId, category ORDER BY ms) > 300000
                     THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, sum(brk) OVER (PARTITION BY userId, category ORDER BY ms
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS ordinal FROM f)
SELECT category, userId, map_from_entries(list((eventTime, ordinal::VARCHAR))) AS sessions
FROM o GROUP BY category, userId"""

EVENT_SESSION_IDS_SQL = _sessions(300) + """
SELECT category, product, userId, eventTime, eventType,
       ordinal::VARCHAR || '-' || userId || '-' || category AS sessionId
FROM o"""

SESSION_FUNNEL_SQL = "WITH " + _ORDINALS.format(gap=300, source="click_events") + """, steps AS (
  SELECT category, userId, ordinal,
         coalesce(bool_or(eventType = 'view'), false) AS viewed,
         min(eventTime) FILTER (eventType = 'view') AS firstView,
         max(eventTime) FILTER (eventType = 'add_to_cart') AS lastCart,
         max(eventTime) FILTER (eventType = 'purchase') AS lastPurchase
  FROM o GROUP BY ALL
), n AS (
  SELECT category, count(*) AS sessions, count(*) FILTER (viewed) AS viewSessions,
         count(*) FILTER (lastCart > firstView) AS cartSessions,
         count(*) FILTER (lastPurchase > firstView) AS purchaseSessions
  FROM steps GROUP BY category
)
SELECT *, cartSessions / sessions AS cartShare, purchaseSessions / sessions AS purchaseShare FROM n"""

PRODUCT_DWELL_PER_SEGMENT_SQL = _sessions(43200) + """, d AS (
  SELECT category, userId, ordinal, product,
         epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS dwell
  FROM o GROUP BY ALL
)
SELECT d.category, d.product, """ + _SEGMENT + """ AS segment, max(dwell) AS productSpentTimeSeconds
FROM d JOIN sess ON d.category IS NOT DISTINCT FROM sess.category
  AND d.userId IS NOT DISTINCT FROM sess.userId AND d.ordinal IS NOT DISTINCT FROM sess.ordinal
GROUP BY ALL"""

PURCHASE_LAST_VIEW_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS id, category, product, userId, eventTime FROM click_events
  WHERE eventType = 'purchase' AND category IS NOT NULL AND product IS NOT NULL AND userId IS NOT NULL
    AND eventTime IS NOT NULL
), m AS (
  SELECT p.*, (SELECT max(v.eventTime) FROM click_events v
               WHERE v.eventType = 'view' AND v.category = p.category AND v.product = p.product
                 AND v.userId = p.userId AND v.eventTime < p.eventTime) AS lastViewTime
  FROM p
)
SELECT category, product, userId, eventTime, lastViewTime,
       epoch_us(eventTime) // 1000000 - epoch_us(lastViewTime) // 1000000 AS secondsToPurchase
FROM m"""

WEEKLY_RETENTION_SQL = """
WITH e AS (
  SELECT DISTINCT category, userId, date_trunc('week', eventTime)::DATE AS week FROM click_events
  WHERE userId IS NOT NULL AND eventTime IS NOT NULL
), c AS (
  SELECT category, userId, min(week) AS cohortWeek FROM e GROUP BY ALL
), size AS (
  SELECT category, cohortWeek, count(*) AS cohortUsers FROM c GROUP BY ALL
), a AS (
  SELECT c.category, c.cohortWeek, ((e.week - c.cohortWeek) // 7)::INT AS weeksLater, count(*) AS activeUsers
  FROM e JOIN c ON e.userId = c.userId AND e.category IS NOT DISTINCT FROM c.category GROUP BY ALL
)
SELECT a.category, a.cohortWeek, weeksLater, cohortUsers, activeUsers, activeUsers / cohortUsers AS retention
FROM a JOIN size ON a.cohortWeek = size.cohortWeek AND a.category IS NOT DISTINCT FROM size.category"""

ROLLING_ACTIVE_USERS_SQL = """
WITH e AS (
  SELECT DISTINCT category, userId, eventTime::DATE AS d FROM click_events
  WHERE userId IS NOT NULL AND eventTime IS NOT NULL
), days AS (
  SELECT unnest(generate_series((SELECT min(d) FROM e), (SELECT max(d) FROM e), INTERVAL 1 DAY))::DATE AS day
)
SELECT category, day, count(DISTINCT userId) FILTER (d = day) AS dailyUsers, count(DISTINCT userId) AS weeklyUsers
FROM days JOIN e ON e.d BETWEEN day - 6 AND day GROUP BY ALL"""

MERGED_SOURCE_SESSIONS_SQL = _sessions(300, """(
  SELECT category, product, userId, eventTime, eventType FROM click_events
  UNION ALL SELECT category, product, userId, eventTime, eventType FROM event_arrivals)""") + """
SELECT category, userId, sessionStartTime, sessionEndTime, sessionDuration, eventCount FROM sess"""

# Every day's report anew from the events that had arrived by then, and the final one from all of them.
RESTATED_DAILY_MEDIANS_SQL = """
WITH e AS (
  SELECT category, userId, eventTime, epoch_us(eventTime) // 1000000 AS s, min(arrivalTime) AS arrived
  FROM event_arrivals WHERE category IS NOT NULL AND userId IS NOT NULL AND eventTime IS NOT NULL
  GROUP BY category, userId, eventTime, product, eventType
), days AS (
  SELECT DISTINCT s // 86400 AS day FROM e
), r AS (
  SELECT category, userId, s, day AS report FROM e JOIN days ON epoch_us(arrived) // 1000000 < (day + 1) * 86400
  UNION ALL SELECT category, userId, s, NULL FROM e
), f AS (
  SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY report, userId, category ORDER BY s) > 300 THEN 1 ELSE 0 END AS brk FROM r
), o AS (
  SELECT *, sum(brk) OVER (PARTITION BY report, userId, category ORDER BY s
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ordinal FROM f
), sess AS (
  SELECT report, category, min(s) // 86400 AS day, max(s) - min(s) AS duration FROM o GROUP BY report, category, userId, ordinal
)
SELECT category, DATE '1970-01-01' + day::INTEGER AS day, count(report) AS firstSessions,
       count(*) - count(report) AS finalSessions,
       quantile_disc(duration, 0.5) FILTER (report IS NOT NULL)::DOUBLE AS firstMedianSeconds,
       quantile_disc(duration, 0.5) FILTER (report IS NULL)::DOUBLE AS finalMedianSeconds
FROM sess WHERE report IS NULL OR report = day GROUP BY category, day"""

RETURN_TIME_CURVES_SQL = """
WITH e AS (
  SELECT DISTINCT category, userId, epoch_us(eventTime) // 1000000 AS s FROM click_events
  WHERE category IS NOT NULL AND userId IS NOT NULL AND eventTime IS NOT NULL
), n AS (
  SELECT *, lead(s) OVER (PARTITION BY userId, category ORDER BY s) AS next FROM e
), a AS (
  SELECT category, next IS NOT NULL AS back, (coalesce(next, (SELECT max(s) FROM e)) - s) // 86400 AS daysAway
  FROM n WHERE next IS NULL OR next - s > 300
), d AS (
  SELECT category, daysAway, count(*) AS ended, count(*) FILTER (back) AS returned FROM a GROUP BY category, daysAway
), r AS (
  SELECT *, sum(ended) OVER (PARTITION BY category ORDER BY daysAway DESC)::BIGINT AS atRisk FROM d
)
SELECT category, daysAway, atRisk, returned,
       list_aggregate(list(1 - returned / atRisk) OVER (PARTITION BY category ORDER BY daysAway), 'product') AS shareAway
FROM r"""
