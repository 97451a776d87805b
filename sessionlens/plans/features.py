"""The session feature matrix: one row per session, ready for modelling.

Plan shape (three aggregations, two joins)::

    events ─ by product (popularity, conversion) ──┐
    events ───────────────────────────────── left join ─ by session ─┐
    events ─ by user (profile, purchase rate) ────────────────── left join ─ ratios

Every session statistic comes from one fused aggregation instead of one
grouping per feature.  Product statistics of a bounded number of frequent
products are sent to all tasks, so their events don't move to be joined.
The user join is a shuffle join on the owner key, whose skew AQE also splits.

Statistics are retrospective: they span the whole log, including the session
itself and later sessions, exactly as the session-value model is trained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.functions.ratios import log_target
from sessionlens.operators.aggregates import buys, carts, categories, first_user_by_delivery, type_count, views
from sessionlens.operators.products import product_lookup, with_products
from sessionlens.operators.sessions import funnel_rates
from sessionlens.operators.users import user_profiles, with_purchase_rate
from sessionlens.schema import FEATURE_EVENT_TYPES, USER_FEATURES, feature_columns

LABEL = "session_value"
#: Events that one task rolls up, about, where a log has more.
EVENTS_PER_TASK = 250_000


def session_rollup(
    ev: DataFrame,
    conv: DataFrame | None = None,
    types: Sequence[str] = FEATURE_EVENT_TYPES,
    label: str | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """All per-session statistics in one aggregation (owner key included)."""
    lookup = product_lookup(ev, conv) if lookup is None else lookup
    cols = ["user_session", "event_seq", "event_type", "product_id", "category_id",
            "user_id", "weekday", "hour_sin", "hour_cos"] + ([label] if label else [])
    enriched = by_session(with_products(ev.filter(F.col("user_session").isNotNull()).select(*cols), lookup), ev.count())
    return enriched.groupBy("user_session").agg(
        *own_statistics(types, label),
        F.avg("product_popularity").alias("avg_product_popularity"),
        F.avg(F.coalesce("product_conv_rate", F.lit(0.0))).alias("session_avg_product_conv"),
    )


def by_session(ev: DataFrame, events: int) -> DataFrame:
    """Deal a large log's rows by session, so that larger logs get more tasks and not larger ones.

    The roll-up sorts its rows.  Before the shuffle, a task would sort a whole
    split of the log, most of whose sessions have too few rows to shrink there.
    """
    return ev.repartition(-(-events // EVENTS_PER_TASK), "user_session") if events > EVENTS_PER_TASK else ev


def own_statistics(types: Sequence[str], label: str | None) -> list[Column]:
    """What a session's own rows say, whatever the rest of the log holds."""
    aggs = [
        categories().alias("unique_category"),
        F.avg("weekday").alias("weekday"),
        F.avg("hour_sin").alias("hour_sin"),
        F.avg("hour_cos").alias("hour_cos"),
        first_user_by_delivery().alias("user_id"),
        *[type_count(t).alias(t) for t in types],
        views().alias("_views"),
        carts().alias("_carts"),
        buys().alias("_buys"),
    ]
    if label:
        aggs.append(F.avg(label).alias("_label_mean"))
    return aggs


def owner_profiles(ev: DataFrame) -> DataFrame:
    """User profiles plus purchase rate: the owner half of the features."""
    return with_purchase_rate(user_profiles(ev))


def session_features(
    ev: DataFrame,
    conv: DataFrame | None = None,
    types: Sequence[str] = FEATURE_EVENT_TYPES,
    label: str | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Feature matrix of a typed event log, keyed by user_session.

    ``conv`` is the stored conversion table of the labelled log; when given
    (scoring) the rates come from it and products it lacks count 0, while
    popularity and user statistics still come from ``ev`` itself.  With
    ``label`` the log-scaled session label is appended as ``session_value``.
    ``lookup`` gives popularity and rate per product where they are stored already.
    """
    sessions = session_rollup(ev, conv, types, label, lookup)
    joined = sessions.join(owner_profiles(ev), "user_id", "left").withColumns(
        funnel_rates(F.col("_views"), F.col("_carts"), F.col("_buys"))
    )
    out = feature_columns(types)
    if label:
        joined = joined.withColumn(LABEL, log_target(F.col("_label_mean")))
        out = out + [LABEL]
    return joined.select("user_session", *out)


def training_table(ev: DataFrame, types: Sequence[str] = FEATURE_EVENT_TYPES, lookup: DataFrame | None = None) -> DataFrame:
    """Feature matrix of the labelled log plus ``session_value = ln(1 + mean label)``."""
    return session_features(ev, None, types, LABEL, lookup)


def sessions_with_user_features(ev: DataFrame) -> DataFrame:
    """Each session's owner and the owner's whole-log profile and purchase rate."""
    owners = ev.filter(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        first_user_by_delivery().alias("user_id")
    )
    return owners.join(owner_profiles(ev), "user_id", "left").select(
        "user_session", "user_id", *USER_FEATURES
    )


def _features_sql(log: str, conv_log: str, label: bool) -> str:
    label_mean = ", avg(session_value) AS label_mean" if label else ""
    label_col = (", CASE WHEN s.label_mean > -1 THEN ln(1 + s.label_mean) END AS session_value"
                 if label else "")
    return f"""
WITH ev AS ({log}), cv AS ({conv_log}),
pop AS (SELECT product_id, count(*) AS p FROM ev WHERE product_id IS NOT NULL GROUP BY product_id),
conv AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'BUY')
                / (count(*) FILTER (WHERE event_type = 'VIEW') + 1e-6) AS rate
         FROM cv WHERE product_id IS NOT NULL GROUP BY product_id),
users AS (SELECT user_id, count(DISTINCT user_session) AS ts, count(event_type) AS te,
                 count(*) FILTER (WHERE event_type = 'VIEW') AS tv,
                 count(*) FILTER (WHERE event_type = 'ADD_CART') AS tc,
                 count(*) FILTER (WHERE event_type = 'BUY') AS tb,
                 count(DISTINCT product_id) AS tp
          FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT ev.user_session, count(DISTINCT category_id) AS unique_category,
             avg(weekday) AS weekday, avg(hour_sin) AS hour_sin, avg(hour_cos) AS hour_cos,
             arg_min(user_id, event_seq) FILTER (WHERE user_id IS NOT NULL) AS owner,
             avg(pop.p) AS avg_product_popularity,
             count(*) FILTER (WHERE event_type = 'ADD_CART') AS ADD_CART,
             count(*) FILTER (WHERE event_type = 'BUY') AS BUY,
             count(*) FILTER (WHERE event_type = 'REMOVE_CART') AS REMOVE_CART,
             count(*) FILTER (WHERE event_type = 'VIEW') AS VIEW,
             avg(coalesce(conv.rate, 0.0)) AS session_avg_product_conv{label_mean}
      FROM ev LEFT JOIN pop ON ev.product_id = pop.product_id
              LEFT JOIN conv ON ev.product_id = conv.product_id
      WHERE ev.user_session IS NOT NULL GROUP BY ev.user_session)
SELECT s.user_session, s.unique_category, s.weekday, s.hour_sin, s.hour_cos,
       u.ts AS user_total_sessions, u.te AS user_total_events, u.tv AS user_total_views,
       u.tc AS user_total_add_carts, u.tb AS user_total_buys,
       u.tp AS user_unique_products_interacted,
       u.tb / (u.tv + 1e-6) AS user_buy_to_view_ratio,
       u.tc / (u.tv + 1e-6) AS user_add_cart_to_view_ratio,
       u.tb / (u.te + 1e-6) AS purchase_rate,
       s.avg_product_popularity, s.ADD_CART, s.BUY, s.REMOVE_CART, s.VIEW,
       s.ADD_CART / (s.VIEW + 1e-6) AS view_to_add_cart_rate,
       s.BUY / (s.ADD_CART + 1e-6) AS add_cart_to_buy_rate,
       s.session_avg_product_conv{label_col}
FROM s LEFT JOIN users u ON s.owner = u.user_id
"""


TRAIN_FEATURE_MATRIX_SQL = _features_sql(sql.TRAIN, sql.TRAIN, label=False)
TEST_FEATURE_MATRIX_SQL = _features_sql(sql.TEST, sql.TRAIN, label=False)
TRAINING_TABLE_SQL = _features_sql(sql.TRAIN, sql.TRAIN, label=True)

SESSIONS_WITH_USER_FEATURES_SQL = f"""
WITH ev AS ({sql.TRAIN}),
o AS (SELECT user_session, arg_min(user_id, event_seq) FILTER (WHERE user_id IS NOT NULL) AS user_id
      FROM ev WHERE user_session IS NOT NULL GROUP BY user_session),
u AS (SELECT user_id, count(DISTINCT user_session) AS ts, count(event_type) AS te,
             count(*) FILTER (WHERE event_type = 'VIEW') AS tv,
             count(*) FILTER (WHERE event_type = 'ADD_CART') AS tc,
             count(*) FILTER (WHERE event_type = 'BUY') AS tb,
             count(DISTINCT product_id) AS tp
      FROM ev WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT o.user_session, o.user_id, u.ts AS user_total_sessions, u.te AS user_total_events,
       u.tv AS user_total_views, u.tc AS user_total_add_carts, u.tb AS user_total_buys,
       u.tp AS user_unique_products_interacted,
       u.tb / (u.tv + 1e-6) AS user_buy_to_view_ratio,
       u.tc / (u.tv + 1e-6) AS user_add_cart_to_view_ratio,
       u.tb / (u.te + 1e-6) AS purchase_rate
FROM o LEFT JOIN u ON o.user_id = u.user_id
"""
