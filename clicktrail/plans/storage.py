"""Where jobs write their tables, and small helpers for versioned tables.

Output goes under ``spark.clicktrail.output.dir`` if the session sets it, else
under ``<spark.checkpoint.dir>/clicktrail``: a folder every executor shares
on a cluster. Nothing here deletes data: tables are overwritten in place, or
grow by versions whose commit record is written only after their data, so a
reader never sees a half-written version.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """Root folder for tables and stream state, taken from the session settings."""
    root = spark.conf.get("spark.clicktrail.output.dir", None)
    if root:
        return root.rstrip("/")
    ck = spark.conf.get("spark.checkpoint.dir", None)
    if not ck:
        ck = spark.sparkContext.getCheckpointDir()
    if not ck:
        raise RuntimeError("set spark.checkpoint.dir (or spark.clicktrail.output.dir) to a folder all executors share")
    return ck.rstrip("/") + "/clicktrail"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` run on input ``source``.

    Separate inputs never share state, and neither do library versions, whose
    stored state may differ in layout.
    """
    from clicktrail import __version__

    tag = hashlib.sha1(f"{__version__}:{source}".encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{tag}"


def content_id(df: DataFrame) -> str:
    """A name for the rows of ``df``, whatever their order: the same rows give the same name."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1] or 0}"


def write_table(df: DataFrame, path: str, partition_by=(), dynamic: bool = False) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return it read back.

    ``dynamic=True`` replaces only the partitions present in ``df``.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def try_read(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None if nothing was written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


class VersionedTable:
    """A table kept as numbered versions plus a commit log.

    ``<path>/data/version=<n>`` holds the rows of version n and
    ``<path>/log/v<n>`` a one-row commit record with the key of the
    change that produced it. A version counts once its record exists, so a
    write that fails half-way leaves the previous version current and a
    retry simply rewrites the same version.
    """

    LOG_SCHEMA = T.StructType([T.StructField("change", T.StringType()), T.StructField("version", T.LongType())])

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema

    def _log(self) -> DataFrame | None:
        try:
            df = (
                self.spark.read.schema(self.LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.path}/log")
            )
            df.schema
            return df
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def has_change(self, change: str) -> bool:
        log = self._log()
        return log is not None and log.filter(F.col("change") == change).limit(1).count() > 0

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/version={v}")

    def commit(self, df: DataFrame, change: str) -> DataFrame:
        """Write ``df`` as the next version, then its commit record; return it read back."""
        current = self.current_version()
        v = 0 if current is None else current + 1
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/data/version={v}"
        )
        record = self.spark.createDataFrame([(change, v)], self.LOG_SCHEMA)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log/v{v}")
        return self.read(v)
