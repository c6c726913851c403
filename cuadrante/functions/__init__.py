"""Column expressions built from Spark's own functions."""

from cuadrante.functions.calendar import (
    DAY_NAMES, MONTH_NAMES, calendar_parts, cyclical, day_name, day_part,
    is_weekend, month_name, month_start, parse_hour, weekday_monday0,
)
from cuadrante.functions.numeric import (
    argmax, hash_bucket, label_text, pct, pct_diff, present, ratio_label,
    row_mse, split_hash, split_label,
)

__all__ = [
    "DAY_NAMES", "MONTH_NAMES", "calendar_parts", "cyclical", "day_name",
    "day_part", "is_weekend", "month_name", "month_start", "parse_hour",
    "weekday_monday0", "argmax", "hash_bucket", "label_text", "pct",
    "pct_diff", "present", "ratio_label", "row_mse", "split_hash", "split_label",
]
