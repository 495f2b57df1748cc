"""Column expressions: time conversion, calendar parts, keys and SQL functions.

Every function here returns a native Spark expression, so plans stay inside
whole-stage code generation with no Python evaluation.
"""

from tesserae.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    event_date,
    parse_yyyymmdd,
    weekday_monday0,
    weekday_sunday0,
)
from tesserae.functions.keys import round_to_whole, surrogate_key, whole_number

__all__ = [
    "calendar_parts", "epoch_ms_to_second", "epoch_ms_to_timestamp", "event_date",
    "parse_yyyymmdd", "weekday_monday0", "weekday_sunday0", "round_to_whole",
    "surrogate_key", "whole_number",
]
