"""Parse landed CSV files, stored one row per physical line, into typed events.

Input: a table of (file_name, line_no, line). Line 1 of each file is its
header and names the fields, so files may order columns differently or carry
extra ones. Every line is classified:

* ``header`` - line 1 of its file;
* ``skipped`` - blank, or a repeat of the header;
* ``bad`` - quarantined, with a reason: ``quoting`` (a double-quoted field
  is not closed), ``field_count`` (more or fewer fields than the header) or
  ``bad_time`` (a non-empty eventTime that is not ``yyyy-MM-dd HH:mm:ss``
  UTC); lines of a file whose header lacks an event column, or names one twice,
  get ``header``;
* ``good`` - becomes one event row; fields are mapped by header name,
  empty fields, quoted or not, become NULL and everything else is kept verbatim.

A leading byte-order mark and trailing carriage returns are ignored. The
parsing is Spark's own regular-expression and string functions, so it runs
in the JVM with code generation; the header reaches each line through an
equi-join on the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.schema import EVENT_COLUMNS

# One CSV field preceded by a comma: a double-quoted field with "" as an
# escaped quote, or an unquoted field without commas or quotes. Possessive
# quantifiers keep the Java matcher from backtracking on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_IS_WELL_QUOTED = "^" + _FIELD + "(?:," + _FIELD + ")*+$"
_ONE_FIELD = ",(" + _FIELD + ")"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

LINE_COLUMNS = ("file_name", "line_no")


def _clean(line):
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), "\r+$", "")


def _split_fields(text):
    """Split a well-quoted line into its raw fields (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_ONE_FIELD), 1)


def _unquote(field):
    quoted = field.startswith('"')
    return F.when(field.isin("", '""'), F.lit(None).cast("string")).when(
        quoted, F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    ).otherwise(field)


def parse_utc_time(text):
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, whatever the session time zone; NULL if invalid."""
    return F.when(
        text.rlike(_TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss xx")),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its ``status``, ``reason`` and parsed event columns.

    Columns: file_name, line_no, line (as stored), text (without byte-order
    mark and carriage return), header, status, reason, header_ok (whether the
    file's header names each event column once), and the five event columns
    (filled for good lines only).
    """
    base = lines.select("file_name", "line_no", "line").withColumn("text", _clean(F.col("line")))
    headers = base.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("text").alias("header"),
        F.split(F.col("text"), ",").alias("__names"),
    )
    j = base.join(headers, "file_name", "left")
    fields = _split_fields(F.col("text"))
    j = j.withColumn("__fields", fields)
    positions = {c: F.array_position(F.col("__names"), c) for c in EVENT_COLUMNS}
    # Each event column once: a second one of the same name would make the field's meaning unclear.
    header_ok = F.size(F.filter("__names", lambda n: n.isin(*EVENT_COLUMNS))) == len(EVENT_COLUMNS)
    for c in EVENT_COLUMNS:
        header_ok = header_ok & (positions[c] > 0)
    raw = {
        c: _unquote(F.try_element_at(F.col("__fields"), F.greatest(positions[c], F.lit(1)).cast("int")))
        for c in EVENT_COLUMNS
    }
    j = j.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "header",
        F.coalesce(header_ok, F.lit(False)).alias("__header_ok"),
        F.col("text").rlike(_LINE_IS_WELL_QUOTED).alias("__quoted_ok"),
        (F.size("__fields") == F.size("__names")).alias("__count_ok"),
        *[raw[c].alias(c) for c in EVENT_COLUMNS],
    )
    # One step each, so that no line is parsed again for every column that depends on its time or state.
    j = j.withColumn("__time", parse_utc_time(F.col("eventTime")))
    ignored = (F.col("line_no") == 1) | (F.col("text") == "") | (F.col("text") == F.col("header"))
    j = j.withColumn(
        "reason",
        F.when(ignored, F.lit(None).cast("string"))
        .when(~F.col("__header_ok"), F.lit("header"))
        .when(~F.col("__quoted_ok"), F.lit("quoting"))
        .when(~F.col("__count_ok"), F.lit("field_count"))
        .when(F.col("eventTime").isNotNull() & F.col("__time").isNull(), F.lit("bad_time")),
    )
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(ignored, F.lit("skipped"))
        .when(F.col("reason").isNotNull(), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    j = j.withColumn("status", status)
    good = F.col("status") == "good"
    return j.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "header",
        "status",
        "reason",
        F.col("__header_ok").alias("header_ok"),
        *[F.when(good, F.col(c)).alias(c) for c in ("category", "product", "userId")],
        F.when(good, F.col("__time")).alias("eventTime"),
        F.when(good, F.col("eventType")).alias("eventType"),
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed events of the good lines: file_name, line_no and the five event columns."""
    return classify_lines(lines).filter(F.col("status") == "good").select(*LINE_COLUMNS, *EVENT_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events: file_name, line_no, line, reason."""
    return classify_lines(lines).filter(F.col("status") == "bad").select(*LINE_COLUMNS, "line", "reason")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files none of whose lines become events, as their first line is missing or no event header.

    Columns: file_name, header and lines.
    """
    found = classify_lines(lines).groupBy("file_name").agg(
        F.max("header").alias("header"), F.count(F.lit(1)).alias("lines"), F.bool_or("header_ok").alias("accepted")
    )
    return found.where(~F.coalesce("accepted", F.lit(False))).drop("accepted")


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: header text, line count, good / skipped / bad lines and repeated lines.

    A repeated line is a data line whose text equals the text of the line
    just before it; the previous line is found by an equi-join on
    (file_name, line_no - 1), so no window has to hold a whole file.
    """
    c = classify_lines(lines)
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), _clean(F.col("line")).alias("__prev"))
    c = c.join(prev, ["file_name", "line_no"], "left")
    data = F.col("line_no") > 1
    return c.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "good", True)).alias("good"),
        F.count(F.when(F.col("status") == "skipped", True)).alias("skipped"),
        F.count(F.when(F.col("status") == "bad", True)).alias("bad"),
        F.count(F.when(data & (F.col("text") == F.col("__prev")), True)).alias("repeatedLines"),
    )
