"""DuckDB SQL stating what the landed-CSV jobs return, over the ``event_lines`` view.

Written independently of :mod:`clicktrail.sources.landing` (RE2 patterns and
DuckDB string functions instead of Spark's), so agreement between the two is
a real check of the parsing rules.
"""

from __future__ import annotations

# Every line cleaned, joined to its file's header, split and classified.
_CLASSIFIED = r"""
WITH c AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '') AS text
  FROM event_lines
), h AS (
  SELECT file_name, text AS header, string_split(text, ',') AS names FROM c WHERE line_no = 1
), j AS (
  SELECT c.*, h.header, h.names,
         regexp_full_match(c.text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS quoted_ok,
         regexp_extract_all(',' || c.text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fields
  FROM c LEFT JOIN h USING (file_name)
), v AS (
  SELECT *,
    list_position(names, 'category') AS pc, list_position(names, 'product') AS pp,
    list_position(names, 'userId') AS pu, list_position(names, 'eventTime') AS pt,
    list_position(names, 'eventType') AS pe
  FROM j
), f AS (
  SELECT *,
    len(fields) = len(names) AS count_ok,
    coalesce(pc > 0 AND pp > 0 AND pu > 0 AND pt > 0 AND pe > 0 AND len(
      [n FOR n IN names IF n IN ('category', 'product', 'userId', 'eventTime', 'eventType')]) = 5, false) AS header_ok
  FROM v
), u AS (
  SELECT *,
    [nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END, '')
     FOR x IN fields] AS vals
  FROM f
), p AS (
  SELECT *, vals[pc] AS category, vals[pp] AS product, vals[pu] AS userId, vals[pe] AS eventType,
         vals[pt] AS time_text
  FROM u
), s AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS eventTime,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN text = '' OR text = header THEN 'skipped'
         WHEN NOT header_ok THEN 'bad'
         WHEN NOT quoted_ok THEN 'bad'
         WHEN NOT count_ok THEN 'bad'
         WHEN time_text IS NOT NULL AND (NOT regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                         OR try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'bad'
         ELSE 'good' END AS status,
    CASE WHEN line_no = 1 OR text = '' OR text = header THEN NULL
         WHEN NOT header_ok THEN 'header'
         WHEN NOT quoted_ok THEN 'quoting'
         WHEN NOT count_ok THEN 'field_count'
         WHEN time_text IS NOT NULL AND (NOT regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                         OR try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'bad_time'
         END AS reason
  FROM p
)
"""

LANDED_EVENTS_SQL = _CLASSIFIED + """
SELECT file_name, line_no, category, product, userId, eventTime, eventType FROM s WHERE status = 'good'"""

QUARANTINE_SQL = _CLASSIFIED + """
SELECT file_name, line_no, line, reason FROM s WHERE status = 'bad'"""

FILE_AUDIT_SQL = _CLASSIFIED + """
, r AS (SELECT s.*, lag(text) OVER (PARTITION BY file_name ORDER BY line_no) AS prev,
               lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_no FROM s)
SELECT file_name, max(CASE WHEN line_no = 1 THEN text END) AS header, count(*) AS lines,
       count(*) FILTER (WHERE status = 'good') AS good, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'bad') AS bad,
       count(*) FILTER (WHERE line_no > 1 AND prev_no = line_no - 1 AND text = prev) AS repeatedLines
FROM r GROUP BY file_name"""

_LANDED_SESSIONS = _CLASSIFIED + r"""
, ev AS (SELECT file_name, line_no, category, product, userId, eventTime, eventType FROM s WHERE status = 'good'),
t AS (SELECT *, epoch_us(eventTime) // 1000000 AS sec FROM ev),
g AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY userId, category ORDER BY sec NULLS FIRST) > 300
                     THEN 1 ELSE 0 END AS brk FROM t),
o AS (SELECT *, CASE WHEN userId IS NULL OR category IS NULL THEN NULL
                     ELSE sum(brk) OVER (PARTITION BY userId, category ORDER BY sec NULLS FIRST
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END::BIGINT AS ordinal
      FROM g),
sess AS (SELECT category, userId, ordinal, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
                epoch_us(max(eventTime)) // 1000000 - epoch_us(min(eventTime)) // 1000000 AS sessionDuration
         FROM o GROUP BY category, userId, ordinal)
"""

LANDED_ENRICHED_EVENTS_SQL = _LANDED_SESSIONS + """
SELECT o.file_name, o.line_no, o.category, o.product, o.userId, o.eventTime, o.eventType,
       o.ordinal::VARCHAR || '-' || o.userId || '-' || o.category AS sessionId,
       sess.sessionStartTime, sess.sessionEndTime
FROM o JOIN sess ON o.category IS NOT DISTINCT FROM sess.category AND o.userId IS NOT DISTINCT FROM sess.userId
  AND o.ordinal IS NOT DISTINCT FROM sess.ordinal"""

LANDED_CATEGORY_MEDIAN_SQL = _LANDED_SESSIONS + """
SELECT category, quantile_disc(sessionDuration, 0.5)::DOUBLE AS categoryMedianSessionDurationSeconds
FROM sess GROUP BY category"""

EVENT_HISTORY_SQL = _CLASSIFIED + """
, rows AS (
  SELECT category, product, userId, eventTime, eventType, 1 AS a, 0 AS b, 0 AS c FROM click_events
  UNION ALL SELECT category, product, userId, eventTime, eventType, 0, 1, 0 FROM event_arrivals
  UNION ALL SELECT category, product, userId, eventTime, eventType, 0, 0, 1 FROM s WHERE status = 'good'
)
SELECT category, product, userId, eventTime, eventType,
       sum(a)::BIGINT AS tableRows, sum(b)::BIGINT AS streamRows, sum(c)::BIGINT AS fileRows
FROM rows GROUP BY ALL"""
