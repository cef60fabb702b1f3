"""Column expressions shared by the jobs: text normalisation, keys, dates, buckets."""

from wardflow.functions.buckets import AGING_EDGES, aging_bucket, bucket_labels
from wardflow.functions.dates import (
    day_key,
    day_start,
    day_text,
    hours_between,
    is_midnight,
    lookback_start,
    month_start,
    pay_date,
    to_day,
)
from wardflow.functions.keys import bed_key, composite_key, source_key
from wardflow.functions.text import (
    contains,
    ends_with,
    label_exact,
    label_like,
    matches,
    norm,
    norm_eq,
    norm_in,
)

__all__ = [
    "AGING_EDGES",
    "aging_bucket",
    "bed_key",
    "bucket_labels",
    "composite_key",
    "contains",
    "day_key",
    "day_start",
    "day_text",
    "ends_with",
    "hours_between",
    "is_midnight",
    "label_exact",
    "label_like",
    "lookback_start",
    "matches",
    "month_start",
    "norm",
    "norm_eq",
    "norm_in",
    "pay_date",
    "source_key",
    "to_day",
]
