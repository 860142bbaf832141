from __future__ import annotations

import tempfile

from clicktrail.sources import landing
from clicktrail.sources.tables import read_events_csv

HEADER = "category,product,userId,eventTime,eventType"

# Made-up landed lines covering the dirty cases the parser must handle.
LINES = [
    ("f1", 1, "\ufeff" + HEADER + "\r"),
    ("f1", 2, 'kitchen,"SKU-1, blue ""x""",007,2025-03-03 10:00:00,view\r'),
    ("f1", 3, 'kitchen,"SKU-1, blue ""x""",007,2025-03-03 10:00:00,view\r'),
    ("f1", 4, "\r"),
    ("f1", 5, HEADER + "\r"),
    ("f1", 6, 'kitchen,"SKU-2,007,2025-03-03 10:00:00,view'),
    ("f1", 7, "kitchen,SKU-3,007,2025-03-03 10:00:00"),
    ("f1", 8, "kitchen,SKU-3,007,2025-03-03 24:00:00,view"),
    ("f1", 9, "kitchen,SKU-3,007,2025-03-03T10:00:00Z,view"),
    ("f1", 10, "KITCHEN,, 007,,click"),
    ("f2", 1, "userId,category,product,eventTime,eventType,referrer"),
    ("f2", 2, "u9,toys,SKU-4,2025-03-04 01:02:03,view,http://example.invalid/x"),
    ("f2", 3, ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_classification(spark):
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in landing.classify_lines(_lines(spark)).collect()}
    assert got[("f1", 1)] == ("header", None)
    assert got[("f1", 2)] == ("good", None)
    assert got[("f1", 3)] == ("good", None)
    assert got[("f1", 4)] == ("skipped", None)
    assert got[("f1", 5)] == ("skipped", None)
    assert got[("f1", 6)] == ("bad", "quoting")
    assert got[("f1", 7)] == ("bad", "field_count")
    assert got[("f1", 8)] == ("bad", "bad_time")
    assert got[("f1", 9)] == ("bad", "bad_time")
    assert got[("f1", 10)] == ("good", None)
    assert got[("f2", 2)] == ("good", None)
    assert got[("f2", 3)] == ("skipped", None)


def test_parsed_values_are_verbatim(spark):
    rows = {(r.file_name, r.line_no): r for r in landing.parse_event_lines(_lines(spark)).collect()}
    r = rows[("f1", 2)]
    assert (r.category, r.product, r.userId, r.eventType) == ("kitchen", 'SKU-1, blue "x"', "007", "view")
    assert r.eventTime.isoformat().startswith("2025-03-03")
    r = rows[("f1", 10)]
    assert (r.category, r.product, r.userId, r.eventTime, r.eventType) == ("KITCHEN", None, " 007", None, "click")
    r = rows[("f2", 2)]
    assert (r.category, r.product, r.userId) == ("toys", "SKU-4", "u9")


def test_audit(spark):
    got = {r.file_name: r for r in landing.audit_files(_lines(spark)).collect()}
    f1 = got["f1"]
    assert (f1.header, f1.lines, f1.good, f1.skipped, f1.bad, f1.repeatedLines) == (HEADER, 10, 3, 2, 4, 1)
    assert (got["f2"].good, got["f2"].skipped) == (1, 1)


def test_quarantine_lists_only_bad_lines(spark):
    reasons = sorted(r.reason for r in landing.quarantine_lines(_lines(spark)).collect())
    assert reasons == ["bad_time", "bad_time", "field_count", "quoting"]


def test_csv_reader_keeps_ids_as_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/events.csv", "w") as f:
        f.write("userId,category,product,eventTime,eventType\n007,c,p,2018-03-01 12:00:02,e1\n")
    rows = read_events_csv(spark, folder).collect()
    assert [(r.userId, r.category, r.product, r.eventType) for r in rows] == [("007", "c", "p", "e1")]


def test_quoted_empty_fields_are_null_and_headers_need_every_event_column(spark):
    # Made-up lines: quoted empty fields in a good file, and a file without eventType.
    lines = [
        ("g1", 1, HEADER),
        ("g1", 2, 'kitchen,"",007,"",view'),
        ("g2", 1, "category,product,userId,eventTime"),
        ("g2", 2, "kitchen,SKU-1,007,2025-03-03 10:00:00"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {(r.file_name, r.line_no): r for r in landing.classify_lines(df).collect()}
    good, bad = got[("g1", 2)], got[("g2", 2)]
    assert (good.status, good.category, good.product, good.userId, good.eventTime) == ("good", "kitchen", None, "007", None)
    assert (bad.status, bad.reason, bad.category) == ("bad", "header", None)
