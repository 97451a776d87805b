"""Event time validation, parsing and calendar columns.

A valid event time is a real UTC instant written either as
``YYYY-MM-DD HH:MM:SS+00:00`` or as ``YYYY-MM-DDTHH:MM:SSZ``.  Anything else
(other layouts, padded or empty text, impossible dates such as June 31) is
malformed.  Parsing is timezone-free: the result is a ``timestamp_ntz`` that
holds the UTC wall clock, so the session time zone never shifts an hour.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two accepted layouts of event_time, anchored at both ends.
VALID_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"
)


def parse_event_time(col: Column) -> Column:
    """Text to ``timestamp_ntz`` (UTC wall clock); null when malformed.

    The layout is checked with a regular expression, then the date and time
    fields are cast with ``try_cast`` so impossible calendar values give null
    instead of an error under ANSI mode.
    """
    canonical = F.concat(F.substring(col, 1, 10), F.lit(" "), F.substring(col, 12, 8))
    return F.when(
        col.rlike(VALID_TIME_PATTERN), canonical.try_cast("timestamp_ntz")
    )


def with_event_time(df: DataFrame, col: str = "event_time") -> DataFrame:
    """Replace the text time column by its parsed value and keep valid rows."""
    return df.withColumn(col, parse_event_time(F.col(col))).filter(F.col(col).isNotNull())


def weekday(ts: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts)


def cyclical_encode(col: Column, period: float = 24.0) -> tuple[Column, Column]:
    """Sine and cosine of ``2π·col/period``: the position on a cycle."""
    angle = F.lit(2.0 * math.pi) * col.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_parts(df: DataFrame, col: str = "event_time") -> DataFrame:
    """Add year, month, day, hour, Monday-based weekday, hour_sin and hour_cos."""
    ts = F.col(col)
    hour_sin, hour_cos = cyclical_encode(F.hour(ts))
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
            "hour": F.hour(ts),
            "weekday": weekday(ts),
            "hour_sin": hour_sin,
            "hour_cos": hour_cos,
        }
    )
