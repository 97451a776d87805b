"""Column-level helpers: time parsing, calendar parts and ratios."""

from sessionlens.functions.ratios import log_target, restore_target, smoothed_ratio
from sessionlens.functions.time import (
    VALID_TIME_PATTERN,
    calendar_parts,
    cyclical_encode,
    parse_event_time,
    with_event_time,
)

__all__ = [
    "VALID_TIME_PATTERN",
    "calendar_parts",
    "cyclical_encode",
    "log_target",
    "parse_event_time",
    "restore_target",
    "smoothed_ratio",
    "with_event_time",
]
