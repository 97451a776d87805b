"""Products left in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql

CART_TYPES = ("ADD_CART", "REMOVE_CART", "BUY")


def open_carts(*logs: DataFrame) -> DataFrame:
    """Products that each user put in the basket and has since neither bought nor removed.

    ``logs`` are typed event tables, earlier ones first where times are equal;
    within a log the smaller ``event_seq`` comes first.  The last basket event of
    each user and product decides, in whatever session it happened.
    """
    rows = None
    for number, log in enumerate(logs):
        part = log.filter(F.col("event_type").isin(*CART_TYPES) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        part = part.select("user_id", "product_id", F.struct("event_time", F.lit(number).alias("log"), "event_seq", "event_type", "user_session").alias("event"))
        rows = part if rows is None else rows.unionAll(part)
    last = rows.groupBy("user_id", "product_id").agg(F.max("event").alias("last"))
    return last.filter(F.col("last.event_type") == "ADD_CART").select(
        "user_id", "product_id", F.col("last.event_time").alias("added_at"), "last.user_session"
    )


OPEN_CARTS_SQL = f"""
SELECT user_id, product_id, ts AS added_at, user_session
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, log DESC, event_seq DESC) AS nth
      FROM (SELECT user_id, product_id, ts, event_seq, event_type, user_session, 0 AS log FROM ({sql.TRAIN})
            UNION ALL
            SELECT user_id, product_id, ts, event_seq, event_type, user_session, 1 AS log FROM ({sql.TEST}))
      WHERE event_type IN ('ADD_CART', 'REMOVE_CART', 'BUY') AND user_id IS NOT NULL AND product_id IS NOT NULL)
WHERE nth = 1 AND event_type = 'ADD_CART'
"""
