"""Column expressions and the event schema."""

from clicktrail.functions.columns import (
    DURATION_BUCKETS,
    FROM_1M_TO_5M,
    GAP_BUCKETS,
    LESS_THAN_1M,
    MORE_THAN_5M,
    SEGMENTS,
    approx_quantile,
    bucket_of,
    elapsed_seconds,
    epoch_millis,
    epoch_seconds,
    floor_to_seconds,
    lower_median,
    segment_of,
    session_id,
    utc_day,
)
from clicktrail.functions.schema import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    SchemaMismatchError,
    validate_events,
)

__all__ = [
    "DURATION_BUCKETS",
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "FROM_1M_TO_5M",
    "GAP_BUCKETS",
    "LESS_THAN_1M",
    "MORE_THAN_5M",
    "SEGMENTS",
    "SchemaMismatchError",
    "approx_quantile",
    "bucket_of",
    "elapsed_seconds",
    "epoch_millis",
    "epoch_seconds",
    "floor_to_seconds",
    "lower_median",
    "segment_of",
    "session_id",
    "utc_day",
    "validate_events",
]
