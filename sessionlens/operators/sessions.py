"""Per-session roll-ups: calendar means, type counts, funnel, label, owner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.functions.ratios import smoothed_ratio
from sessionlens.operators.aggregates import buys, carts, first_user_by_delivery, type_count, views
from sessionlens.operators.products import product_lookup, product_popularity, with_products
from sessionlens.schema import FEATURE_EVENT_TYPES


def _with_session(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("user_session").isNotNull())


def session_summary(ev: DataFrame) -> DataFrame:
    """Distinct categories, first and last time, mean weekday and hour cycle."""
    return _with_session(ev).groupBy("user_session").agg(
        F.count_distinct("category_id").alias("unique_category"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.avg("weekday").alias("weekday"),
        F.avg("hour_sin").alias("hour_sin"),
        F.avg("hour_cos").alias("hour_cos"),
    )


def session_event_counts(ev: DataFrame, types: Sequence[str] = FEATURE_EVENT_TYPES) -> DataFrame:
    """Session × event type counts, zero-filled, for sessions with a typed row.

    One conditional count per listed type: no pivot-value discovery job and
    no null column from ``crosstab``.
    """
    return (
        _with_session(ev)
        .filter(F.col("event_type").isNotNull())
        .groupBy("user_session")
        .agg(*[type_count(t).alias(t) for t in types])
    )


def funnel_rates(views_col, carts_col, buys_col) -> dict:
    """View-to-cart and cart-to-buy rates from three count columns."""
    return {
        "view_to_add_cart_rate": smoothed_ratio(carts_col, views_col),
        "add_cart_to_buy_rate": smoothed_ratio(buys_col, carts_col),
    }


def session_funnel_rates(ev: DataFrame) -> DataFrame:
    """Views, carts, buys and the two funnel rates per session; order ignored."""
    return (
        _with_session(ev)
        .filter(F.col("event_type").isNotNull())
        .groupBy("user_session")
        .agg(views().alias("views"), carts().alias("carts"), buys().alias("buys"))
        .withColumns(funnel_rates(F.col("views"), F.col("carts"), F.col("buys")))
    )


def session_targets(ev: DataFrame, label: str = "session_value") -> DataFrame:
    """Mean label over a session's rows, each delivery weighing once."""
    return _with_session(ev).groupBy("user_session").agg(F.avg(label).alias(label))


def session_owner(ev: DataFrame) -> DataFrame:
    """First non-null user of each session in delivery (event_seq) order."""
    return _with_session(ev).groupBy("user_session").agg(first_user_by_delivery().alias("user_id"))


def session_product_popularity(ev: DataFrame) -> DataFrame:
    """Mean popularity of the products a session's rows touch (null product skipped)."""
    return (
        with_products(_with_session(ev), product_popularity(ev))
        .groupBy("user_session")
        .agg(F.avg("product_popularity").alias("avg_product_popularity"))
    )


def session_product_conversion(ev: DataFrame, conv: DataFrame | None = None) -> DataFrame:
    """Mean product conversion rate over a session's rows; null or unseen product is 0."""
    return (
        with_products(_with_session(ev), product_lookup(ev, conv))
        .groupBy("user_session")
        .agg(F.avg(F.coalesce("product_conv_rate", F.lit(0.0))).alias("session_avg_product_conv"))
    )


SESSION_SUMMARY_SQL = f"""
SELECT user_session, count(DISTINCT category_id) AS unique_category,
       min(ts) AS session_start, max(ts) AS session_end,
       avg(weekday) AS weekday, avg(hour_sin) AS hour_sin, avg(hour_cos) AS hour_cos
FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL GROUP BY user_session
"""

SESSION_EVENT_COUNTS_SQL = f"""
SELECT user_session,
       count(*) FILTER (WHERE event_type = 'ADD_CART') AS ADD_CART,
       count(*) FILTER (WHERE event_type = 'BUY') AS BUY,
       count(*) FILTER (WHERE event_type = 'REMOVE_CART') AS REMOVE_CART,
       count(*) FILTER (WHERE event_type = 'VIEW') AS VIEW
FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL AND event_type IS NOT NULL
GROUP BY user_session
"""

SESSION_FUNNEL_RATES_SQL = f"""
SELECT user_session, views, carts, buys,
       carts / (views + 1e-6) AS view_to_add_cart_rate,
       buys / (carts + 1e-6) AS add_cart_to_buy_rate
FROM (SELECT user_session,
             count(*) FILTER (WHERE event_type = 'VIEW') AS views,
             count(*) FILTER (WHERE event_type = 'ADD_CART') AS carts,
             count(*) FILTER (WHERE event_type = 'BUY') AS buys
      FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL AND event_type IS NOT NULL
      GROUP BY user_session)
"""

SESSION_TARGETS_SQL = f"""
SELECT user_session, avg(session_value) AS session_value
FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL GROUP BY user_session
"""

SESSION_OWNER_SQL = f"""
SELECT user_session, arg_min(user_id, event_seq) FILTER (WHERE user_id IS NOT NULL) AS user_id
FROM ({sql.TRAIN}) WHERE user_session IS NOT NULL GROUP BY user_session
"""

SESSION_PRODUCT_POPULARITY_SQL = f"""
WITH ev AS ({sql.TRAIN}),
pop AS (SELECT product_id, count(*) AS p FROM ev WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT ev.user_session, avg(pop.p) AS avg_product_popularity
FROM ev LEFT JOIN pop ON ev.product_id = pop.product_id
WHERE ev.user_session IS NOT NULL GROUP BY ev.user_session
"""

SESSION_PRODUCT_CONVERSION_SQL = f"""
WITH ev AS ({sql.TRAIN}),
conv AS (SELECT product_id,
                count(*) FILTER (WHERE event_type = 'BUY')
                / (count(*) FILTER (WHERE event_type = 'VIEW') + 1e-6) AS rate
         FROM ev WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT ev.user_session, avg(coalesce(conv.rate, 0.0)) AS session_avg_product_conv
FROM ev LEFT JOIN conv ON ev.product_id = conv.product_id
WHERE ev.user_session IS NOT NULL GROUP BY ev.user_session
"""
