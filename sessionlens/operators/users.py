"""User statistics over a whole log: activity profile, type counts, repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.functions.ratios import smoothed_ratio
from sessionlens.operators.aggregates import buys, carts, type_count, typed_events, views
from sessionlens.schema import FEATURE_EVENT_TYPES


def _with_user(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("user_id").isNotNull())


def user_profiles(ev: DataFrame) -> DataFrame:
    """Per non-null user: sessions, typed events, funnel counts, products, ratios.

    The statistics span the whole log, earlier and later sessions alike.  Sessions
    and products are told apart in roll-ups of their own, as distinct counts side
    by side would hold every user's sessions and products in one, with all counts.
    """
    known = _with_user(ev)
    visits = known.groupBy("user_id", "user_session").agg(
        typed_events().alias("_events"), views().alias("_views"), carts().alias("_carts"), buys().alias("_buys")
    )
    products = known.filter(F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    touched = products.groupBy("user_id").agg(F.count("product_id").alias("_products"))
    return (
        visits.groupBy("user_id")
        .agg(
            F.count("user_session").alias("user_total_sessions"),
            F.sum("_events").alias("user_total_events"),
            F.sum("_views").alias("user_total_views"),
            F.sum("_carts").alias("user_total_add_carts"),
            F.sum("_buys").alias("user_total_buys"),
        )
        .join(touched, "user_id", "left")
        .withColumn("user_unique_products_interacted", F.coalesce("_products", F.lit(0).cast("long")))
        .drop("_products")
        .withColumns(
            {
                "user_buy_to_view_ratio": smoothed_ratio(F.col("user_total_buys"), F.col("user_total_views")),
                "user_add_cart_to_view_ratio": smoothed_ratio(
                    F.col("user_total_add_carts"), F.col("user_total_views")
                ),
            }
        )
    )


def with_purchase_rate(profiles: DataFrame) -> DataFrame:
    """Add ``purchase_rate = buys / (typed events + ε)`` to user profiles."""
    return profiles.withColumn(
        "purchase_rate", smoothed_ratio(F.col("user_total_buys"), F.col("user_total_events"))
    )


def user_event_type_counts(ev: DataFrame, types: Sequence[str] = FEATURE_EVENT_TYPES) -> DataFrame:
    """User × event type counts (zero-filled), typed events and purchase rate.

    The type list is fixed up front, so no eager job discovers pivot values.
    """
    return (
        _with_user(ev)
        .filter(F.col("event_type").isNotNull())
        .groupBy("user_id")
        .agg(*[type_count(t).alias(t) for t in types], typed_events().alias("typed_events"))
        .withColumn("purchase_rate", smoothed_ratio(F.col("BUY") if "BUY" in types else buys(),
                                                    F.col("typed_events")))
    )


def user_session_lists(ev: DataFrame) -> DataFrame:
    """Per user, the session key of each of its rows in delivery order.

    The list grows with the user's activity, so this belongs in reports on
    bounded data; :func:`user_session_rows` is the scalable long form.
    """
    keyed = F.when(F.col("user_session").isNotNull(), F.struct("event_seq", "user_session"))
    return (
        _with_user(ev)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(keyed)).alias("pairs"))
        .select(
            "user_id",
            F.transform("pairs", lambda p: p["user_session"]).alias("sessions"),
            F.size("pairs").cast("bigint").alias("session_count"),
        )
    )


def user_session_rows(ev: DataFrame) -> DataFrame:
    """Long form of :func:`user_session_lists`: one row per keyed event."""
    return _with_user(ev).filter(F.col("user_session").isNotNull()).select(
        "user_id", "event_seq", "user_session"
    )


def repeat_users(ev: DataFrame, min_count: int = 2) -> DataFrame:
    """Users with at least ``min_count`` rows that carry a session key.

    Rows are counted, not sessions: two events of one session qualify.
    """
    return (
        _with_user(ev)
        .filter(F.col("user_session").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"))
        .filter(F.col("session_count") >= min_count)
    )


USER_PROFILES_SQL = f"""
SELECT user_id, user_total_sessions, user_total_events, user_total_views,
       user_total_add_carts, user_total_buys, user_unique_products_interacted,
       user_total_buys / (user_total_views + 1e-6) AS user_buy_to_view_ratio,
       user_total_add_carts / (user_total_views + 1e-6) AS user_add_cart_to_view_ratio
FROM (SELECT user_id,
             count(DISTINCT user_session) AS user_total_sessions,
             count(event_type) AS user_total_events,
             count(*) FILTER (WHERE event_type = 'VIEW') AS user_total_views,
             count(*) FILTER (WHERE event_type = 'ADD_CART') AS user_total_add_carts,
             count(*) FILTER (WHERE event_type = 'BUY') AS user_total_buys,
             count(DISTINCT product_id) AS user_unique_products_interacted
      FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL GROUP BY user_id)
"""

USER_EVENT_TYPE_COUNTS_SQL = f"""
SELECT user_id, ADD_CART, BUY, REMOVE_CART, VIEW, typed_events,
       BUY / (typed_events + 1e-6) AS purchase_rate
FROM (SELECT user_id,
             count(*) FILTER (WHERE event_type = 'ADD_CART') AS ADD_CART,
             count(*) FILTER (WHERE event_type = 'BUY') AS BUY,
             count(*) FILTER (WHERE event_type = 'REMOVE_CART') AS REMOVE_CART,
             count(*) FILTER (WHERE event_type = 'VIEW') AS VIEW,
             count(*) AS typed_events
      FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY user_id)
"""

USER_SESSION_LISTS_SQL = f"""
SELECT user_id,
       coalesce(list(user_session ORDER BY event_seq) FILTER (WHERE user_session IS NOT NULL),
                []::VARCHAR[]) AS sessions,
       count(user_session) AS session_count
FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

REPEAT_USERS_SQL = f"""
SELECT user_id, count(*) AS session_count
FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL AND user_session IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2
"""
