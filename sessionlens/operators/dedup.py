"""Repeated deliveries: the same event delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_repeated_events(raw: DataFrame, seq: str = "event_seq") -> DataFrame:
    """One row per group of rows equal in every column but ``seq``.

    Keeps the group's smallest ``seq`` and counts its deliveries.  Grouping
    treats nulls as equal and compares text exactly; repeat groups are tiny,
    so hashing on all columns spreads them evenly even when one product or
    user is hot.
    """
    keys = [c for c in raw.columns if c != seq]
    return (
        raw.groupBy(*keys)
        .agg(F.min(seq).alias(seq), F.count(F.lit(1)).alias("deliveries"))
        .select(seq, *keys, "deliveries")
    )


DEDUP_REPEATED_EVENTS_SQL = """
SELECT min(event_seq) AS event_seq, event_time, event_type, product_id, category_id, user_id,
       user_session, session_value, count(*) AS deliveries
FROM (SELECT * EXCLUDE (session_value),
             CASE WHEN isnan(session_value) THEN NULL ELSE session_value END AS session_value
      FROM train_events)
GROUP BY ALL
"""
