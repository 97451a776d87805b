"""Event timing: gaps within sessions, durations and late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.operators.ordered import BLOCK, apart, in_blocks, with_earlier


def seconds_between(start: Column, end: Column) -> Column:
    """``end − start`` in seconds (double) for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def event_gaps(ev: DataFrame) -> DataFrame:
    """Seconds since the previous event of the session, in time order.

    Rows are ordered by event_time, ties by event_seq; the first row of a
    session has a null gap.  The scan takes sessions of any length in blocks.
    """
    order = ["user_session", "event_time", "event_seq"]
    rows = ev.filter(F.col("user_session").isNotNull()).select(*order)
    blocked = in_blocks(rows, order, "session-rows", rows.count())
    row = F.struct(*order)
    blocked = apart(with_earlier(blocked, _last=(F.max(row), F.last)))
    inside = F.lag(row).over(Window.partitionBy(BLOCK).orderBy(*order))
    previous = blocked.withColumn("_row", F.coalesce(inside, F.col("_last")))
    gap = seconds_between(F.col("_row.event_time"), F.col("event_time"))
    return previous.select(
        "event_seq", "user_session", "event_time",
        F.when(F.col("_row.user_session") == F.col("user_session"), gap).alias("gap_seconds"),
    )


def session_gap_stats(ev: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of a session's gaps; undefined is 0."""
    return event_gaps(ev).groupBy("user_session").agg(
        F.coalesce(F.avg("gap_seconds"), F.lit(0.0)).alias("gap_mean"),
        F.coalesce(F.stddev_samp("gap_seconds"), F.lit(0.0)).alias("gap_std"),
    )


def session_duration(ev: DataFrame) -> DataFrame:
    """First and last event time of each session and the seconds between."""
    return (
        ev.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"))
        .withColumn("duration_seconds", seconds_between(F.col("session_start"), F.col("session_end")))
    )


def session_timing(ev: DataFrame) -> DataFrame:
    """Gap mean, gap deviation and duration per session, from one pass over the gaps."""
    return event_gaps(ev).groupBy("user_session").agg(
        F.coalesce(F.avg("gap_seconds"), F.lit(0.0)).alias("gap_mean"),
        F.coalesce(F.stddev_samp("gap_seconds"), F.lit(0.0)).alias("gap_std"),
        seconds_between(F.min("event_time"), F.max("event_time")).alias("duration_seconds"),
    )


def late_events(ev: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Rows whose time is more than ``max_delay_seconds`` behind the prior maximum.

    The prior maximum is the latest event_time among rows delivered earlier
    (smaller event_seq).
    """
    blocked = in_blocks(ev.select("event_seq", "user_session", "event_time"), ["event_seq"], "deliveries", ev.count())
    blocked = apart(with_earlier(blocked, _before=(F.max("event_time"), F.max)))
    earlier = Window.partitionBy(BLOCK).orderBy("event_seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("event_time").over(earlier), "_before")
    return (
        blocked.withColumn("prior_max_time", prior)
        .withColumn("lateness_seconds", seconds_between(F.col("event_time"), F.col("prior_max_time")))
        .filter(F.col("lateness_seconds") > F.lit(float(max_delay_seconds)))
        .select("event_seq", "user_session", "event_time", "prior_max_time", "lateness_seconds")
    )


EVENT_GAPS_SQL = f"""
SELECT event_seq, user_session, ts AS event_time,
       epoch_us(ts) / 1e6 - epoch_us(lag(ts) OVER (PARTITION BY user_session ORDER BY ts, event_seq)) / 1e6
         AS gap_seconds
FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL
"""

SESSION_GAP_STATS_SQL = f"""
SELECT user_session, coalesce(avg(g), 0.0) AS gap_mean, coalesce(stddev_samp(g), 0.0) AS gap_std
FROM (SELECT user_session,
             (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_session ORDER BY ts, event_seq))) / 1e6 AS g
      FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL)
GROUP BY user_session
"""

SESSION_DURATION_SQL = f"""
SELECT user_session, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL GROUP BY user_session
"""

LATE_EVENT_AUDIT_SQL = f"""
SELECT event_seq, user_session, event_time, prior_max_time,
       (epoch_us(prior_max_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM (SELECT event_seq, user_session, ts AS event_time,
             max(ts) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max_time
      FROM ({sql.TRAIN}))
WHERE (epoch_us(prior_max_time) - epoch_us(event_time)) / 1e6 > 3600
"""
