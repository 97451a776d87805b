"""Conversion reports: the buy funnel per category and per session day.

Both reports shrink the log early.  Categories are few, so the category
roll-up is one partially aggregated pass.  The daily report first reduces
the log to one row per session (start day, bought or not) with map-side
combining, so even a session holding a large share of the rows arrives at
its reducer as one partial row per task.  The second grouping sees one row
per session and yields one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.functions.ratios import smoothed_ratio
from sessionlens.operators.aggregates import buys, carts, views


def category_conversion(ev: DataFrame) -> DataFrame:
    """Counted rows, views, carts, buys and ``buys / (views + ε)`` per non-null category."""
    return (
        ev.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("category_events"),
            views().alias("category_views"),
            carts().alias("category_add_carts"),
            buys().alias("category_buys"),
        )
        .withColumn("category_conv_rate", smoothed_ratio(F.col("category_buys"), F.col("category_views")))
    )


def session_starts(ev: DataFrame) -> DataFrame:
    """One row per session: the UTC day of its first counted row and whether it has a buy."""
    return (
        ev.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.min("event_time").alias("first_time"), buys().alias("buys"))
        .select(
            "user_session",
            F.to_date("first_time").alias("session_date"),
            (F.col("buys") > 0).alias("bought"),
        )
    )


def session_conversion_by_day(ev: DataFrame) -> DataFrame:
    """Per start day: sessions, sessions with a buy, and the share that bought."""
    return (
        session_starts(ev)
        .groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("bought").alias("buying_sessions"))
        .withColumn("buy_session_share", F.col("buying_sessions") / F.col("sessions"))
    )


CATEGORY_CONVERSION_SQL = f"""
SELECT category_id, category_events, category_views, category_add_carts, category_buys,
       category_buys / (category_views + 1e-6) AS category_conv_rate
FROM (SELECT category_id, count(*) AS category_events,
             count(*) FILTER (WHERE event_type = 'VIEW') AS category_views,
             count(*) FILTER (WHERE event_type = 'ADD_CART') AS category_add_carts,
             count(*) FILTER (WHERE event_type = 'BUY') AS category_buys
      FROM ({sql.TRAIN}) WHERE category_id IS NOT NULL GROUP BY category_id)
"""

SESSION_CONVERSION_BY_DAY_SQL = f"""
WITH s AS (SELECT user_session, CAST(min(ts) AS DATE) AS session_date,
                  count(*) FILTER (WHERE event_type = 'BUY') > 0 AS bought
           FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE bought) AS buying_sessions,
       count(*) FILTER (WHERE bought) / count(*) AS buy_session_share
FROM s GROUP BY session_date
"""
