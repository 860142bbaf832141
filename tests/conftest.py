from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

from clicktrail.functions.schema import EVENT_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("clicktrail-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.clicktrail.output.dir", f"{scratch}/tables")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


T0 = datetime(2018, 3, 1, 12, 0, 0, tzinfo=timezone.utc)


def at(seconds: float | None) -> datetime | None:
    """A UTC time ``seconds`` after 2018-03-01 12:00:00."""
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def events_df(spark, rows):
    """Rows of (category, product, userId, seconds-or-datetime, eventType)."""
    fixed = [(c, p, u, at(t) if isinstance(t, (int, float)) else t, e) for c, p, u, t, e in rows]
    return spark.createDataFrame(fixed, EVENT_SCHEMA)


def as_set(df, cols=None):
    from collections import Counter

    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())
