"""Erase users from stored tables, raw landed lines included.

All tables are written anew without the erased rows and checked. Only then
does a small record name the new set, so that readers never see some tables
erased and others not, and a run that fails changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.plans.storage import try_read

REPORT_SCHEMA = "tableName string, rowsBefore long, rowsErased long, rowsKept long, usersErased long"


def bare_user(name: str) -> Column:
    """A user id without surrounding spaces and tabs."""
    return F.regexp_replace(name, r"^[ \t]+|[ \t]+$", "")


def _users_of(column: str) -> Column:
    """The users that a value of ``userId``, or a raw ``line``, may stand for.

    Any piece of a line between commas counts, so lines that don't parse are covered.
    """
    if column != "line":
        return F.array(bare_user(column))
    return F.transform(F.split(column, ","), lambda piece: F.regexp_replace(piece, r'^[ \t\r"]+|[ \t\r"]+$', ""))


def _mentions(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The distinct values of the table's user column that stand for a requested user, with that user."""
    column = "line" if "line" in table.columns else "userId"
    found = table.select(column).distinct().select(column, F.explode(_users_of(column)).alias("requested"))
    return found.join(requests.select(F.col("userId").alias("requested")).distinct(), "requested")


def erase_users(tables: dict[str, DataFrame], requests: DataFrame, path: str) -> DataFrame:
    """Write ``tables`` under ``path`` without the users of ``requests``, and report what was removed.

    A table names its users in ``userId`` or, raw, in ``line``. ``requests``
    has ``userId`` without surrounding blanks; case and Unicode form matter.
    All other rows stay as they are, repeated ones and those without a user
    included. Read the result with :func:`current_tables`.
    """
    spark, run, report = requests.sparkSession, f"{path.rstrip('/')}/sets/{uuid.uuid4().hex}", []
    for name, table in tables.items():
        found = _mentions(table, requests)
        column = found.columns[1]
        table.join(found.select(column).distinct(), column, "left_anti").select(*table.columns).write.parquet(f"{run}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{run}/{name}")
        if not _mentions(written, requests).isEmpty():
            raise RuntimeError(f"{name} still holds users that were to be erased; nothing was put in place")
        before, kept = table.count(), written.count()
        report.append((name, before, before - kept, kept, found.select("requested").distinct().count()))
    record = spark.createDataFrame([(run, list(tables))], "run string, tables array<string>").withColumn("at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/current")
    return spark.createDataFrame(report, REPORT_SCHEMA)


def current_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that the last complete erasure under ``path`` wrote; none before the first."""
    record = try_read(spark, f"{path.rstrip('/')}/current", "run string, tables array<string>, at timestamp")
    last = None if record is None else record.orderBy(F.desc("at")).first()
    return {} if last is None else {name: spark.read.parquet(f"{last['run']}/{name}") for name in last["tables"]}
