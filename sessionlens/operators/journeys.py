"""Follow visitors through time: sessions cut at pauses, and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.operators.ordered import BLOCK, apart, in_blocks, with_earlier
from sessionlens.operators.timing import seconds_between
from sessionlens.schema import BUY, VIEW

#: Seconds without an event after which a visitor's next event opens a new session.
PAUSE = 1800


def sessions_from_inactivity(ev: DataFrame, pause: float = PAUSE) -> DataFrame:
    """Events of known users with a new ``user_session``: the user and the time of its first event.

    A session ends where a user's next event comes more than ``pause`` seconds
    later.  The scan takes users of any activity in blocks.
    """
    order = ["user_id", "event_time", "event_seq"]
    columns = ["event_seq", "event_time", "event_type", "product_id", "category_id", "user_id"]
    rows = ev.filter("user_id is not null").select(*columns)
    blocked = in_blocks(rows, order, "visitor-rows", rows.count())
    blocked = apart(with_earlier(blocked, _last=(F.max(F.struct(*order)), F.last)))
    inside = Window.partitionBy(BLOCK).orderBy(*order)
    blocked = blocked.withColumn("_row", F.coalesce(F.lag(F.struct(*order)).over(inside), "_last"))
    goes_on = (F.col("_row.user_id") == F.col("user_id")) & (seconds_between(F.col("_row.event_time"), F.col("event_time")) <= pause)
    # Every user's first row opens a session, so the last opening before a row is its own.
    opening = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("user_id", "event_time"))
    blocked = blocked.withColumn("_opening", opening).drop("_row", "_last")
    blocked = with_earlier(blocked, _before=(F.max("_opening"), lambda c: F.last(c, ignorenulls=True)))
    so_far = F.last("_opening", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    start = F.coalesce(so_far, "_before")["event_time"]
    key = F.concat("user_id", F.lit("_"), F.date_format(start, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return blocked.select(*columns, key.alias("user_session"))


def purchase_journeys(ev: DataFrame) -> DataFrame:
    """Per user, product and time of a purchase: its first view since the one before, and the visits with views.

    A view belongs to the user's next purchase of the product, at the same time or later.
    The scan goes back in time and takes any number of events of one user and product in blocks.
    """
    rows = ev.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_type").isin(VIEW, BUY))
    most = rows.count()
    rows = rows.select("user_id", "product_id", "event_time", "event_type", "user_session").distinct()
    viewed = F.col("event_type") == VIEW
    # Latest first; a purchase comes before the views of the same moment.
    back = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.lit("1970-01-01").cast("timestamp_ntz"))
    order = ["user_id", "product_id", "_back", "_viewed"]
    blocked = in_blocks(rows.withColumns({"_back": back, "_viewed": viewed}), order, "journey-rows", most)
    purchase = F.when(~viewed, F.struct("user_id", "product_id", "_back", "event_time"))
    blocked = apart(with_earlier(blocked, _before=(F.max(purchase), lambda c: F.last(c, ignorenulls=True))))
    so_far = Window.partitionBy(BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = blocked.withColumn("_next", F.coalesce(F.last(purchase, ignorenulls=True).over(so_far), "_before"))
    found = found.filter("_next.user_id = user_id and _next.product_id = product_id").withColumn("bought_at", F.col("_next.event_time"))
    journeys = found.groupBy("user_id", "product_id", "bought_at").agg(
        F.min(F.when(viewed, F.col("event_time"))).alias("first_viewed_at"),
        F.count_distinct(F.when(viewed, F.col("user_session"))).alias("visits"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("first_viewed_at"), F.col("bought_at")).alias("seconds_to_buy")
    return journeys.select("user_id", "product_id", "bought_at", "first_viewed_at", seconds, "visits")


SESSIONS_FROM_INACTIVITY_SQL = f"""
WITH r AS (SELECT *, lag(ts) OVER w AS before FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq)),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR epoch(ts) - epoch(before) > 1800)
                OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS visit FROM r)
SELECT event_seq, ts AS event_time, event_type, product_id, category_id, user_id,
       user_id || '_' || strftime(min(ts) OVER (PARTITION BY user_id, visit), '%Y-%m-%dT%H:%M:%SZ') AS user_session
FROM n
"""

PURCHASE_JOURNEYS_SQL = f"""
WITH ev AS (SELECT user_id, product_id, ts, event_type, user_session FROM ({sql.TRAIN})
            UNION ALL SELECT user_id, product_id, ts, event_type, user_session FROM ({sql.TEST})),
b AS (SELECT user_id, product_id, ts AS bought_at, lag(ts) OVER (PARTITION BY user_id, product_id ORDER BY ts) AS before
      FROM (SELECT DISTINCT user_id, product_id, ts FROM ev
            WHERE event_type = 'BUY' AND user_id IS NOT NULL AND product_id IS NOT NULL))
SELECT b.user_id, b.product_id, bought_at, min(v.ts) AS first_viewed_at,
       CAST(epoch(bought_at) - epoch(min(v.ts)) AS BIGINT) AS seconds_to_buy, count(DISTINCT v.user_session) AS visits
FROM b LEFT JOIN ev v ON v.user_id = b.user_id AND v.product_id = b.product_id AND v.event_type = 'VIEW'
                     AND v.ts <= bought_at AND (before IS NULL OR v.ts > before)
GROUP BY b.user_id, b.product_id, bought_at
"""
