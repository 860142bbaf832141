"""Reading event tables from Parquet folders and CSV files."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA, SchemaMismatchError, validate_events


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str, name: str = "click_events", strict: bool = False) -> DataFrame:
    """Read and validate an event table (schema checked before any row is read)."""
    return validate_events(read_table(spark, folder, name), strict=strict)


def read_events_csv(
    spark: SparkSession,
    path: str,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Load comma-separated event files that have a header line.

    Every field is read as text (no type inference, so ids such as ``007``
    stay strings; a quote inside a quoted field is doubled) and columns are
    taken by each file's own header, so a folder may mix files that order the
    columns differently or add some. A file without an event column raises
    ``SchemaMismatchError``. Only first lines are read to group the files.
    ``eventTime`` is parsed with ``timestamp_format`` in the session time
    zone; a value that does not parse becomes NULL.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.where("file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
    headers = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()
    if not groups:
        return spark.createDataFrame([], EVENT_SCHEMA)
    tables = []
    for _, found in groups:
        files = [unquote(f) for f in found]  # the metadata column holds them as URLs
        raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(files)
        missing = [c for c in EVENT_COLUMNS if c not in raw.columns]
        if missing:
            raise SchemaMismatchError(f"CSV header of {files[0]} lacks event columns: {missing}")
        time = F.try_to_timestamp("eventTime", F.lit(timestamp_format)).alias("eventTime")
        tables.append(raw.select(*[time if c == "eventTime" else F.col(c) for c in EVENT_COLUMNS]))
    return reduce(DataFrame.union, tables)
