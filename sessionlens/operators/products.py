"""Product statistics: popularity and buy-per-view conversion.

Products are few next to events, so these aggregations shrink the data
early; the partial (map-side) aggregation keeps the hot product from
overloading a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.functions.ratios import smoothed_ratio
from sessionlens.operators.aggregates import buys, views
from sessionlens.storage import stored

#: Most products, and longest keys in bytes, of a table that is sent to every task (under 60 MB).
SENT_PRODUCTS = 200_000
SENT_KEY_BYTES = 200


def _with_product(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("product_id").isNotNull())


def product_popularity(ev: DataFrame) -> DataFrame:
    """Counted rows of any type per non-null product."""
    return _with_product(ev).groupBy("product_id").agg(F.count(F.lit(1)).alias("product_popularity"))


def product_conversion(ev: DataFrame) -> DataFrame:
    """Views, buys and ``buys / (views + ε)`` per non-null product."""
    return (
        _with_product(ev)
        .groupBy("product_id")
        .agg(views().alias("product_views"), buys().alias("product_buys"))
        .withColumn("product_conv_rate", smoothed_ratio(F.col("product_buys"), F.col("product_views")))
    )


def product_statistics(ev: DataFrame) -> DataFrame:
    """Popularity, views, buys and conversion rate per non-null product, from one aggregation."""
    return (
        _with_product(ev)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("product_popularity"), views().alias("product_views"), buys().alias("product_buys"))
        .withColumn("product_conv_rate", smoothed_ratio(F.col("product_buys"), F.col("product_views")))
    )


def product_lookup(ev: DataFrame, conv: DataFrame | None = None) -> DataFrame:
    """Per product of ``ev``: its popularity in ``ev`` and its conversion rate.

    Without ``conv`` both come from one aggregation of ``ev`` (the labelled
    log).  With ``conv`` (a stored :func:`product_conversion` table) the rate
    comes from it; products it lacks get a null rate.
    """
    if conv is None:
        return product_statistics(ev).select("product_id", "product_popularity", "product_conv_rate")
    return product_popularity(ev).join(
        conv.select("product_id", "product_conv_rate"), "product_id", "left"
    )


def with_products(ev: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each event with the columns that ``lookup`` holds for its product, null where it has none.

    ``lookup`` has one row per product and counts its events as
    ``product_popularity``.  The events of frequent products stay where they are
    and meet a broadcast table of at most ``SENT_PRODUCTS`` products; only events
    of rarer products, if there are that many, move to theirs.
    """
    lookup = stored(lookup, "product-lookup")
    products, events, longest = lookup.agg(
        F.count(F.lit(1)), F.sum("product_popularity"), F.max(F.octet_length("product_id"))
    ).first()
    if products <= SENT_PRODUCTS and (longest or 0) <= SENT_KEY_BYTES:
        return ev.join(F.broadcast(lookup), "product_id", "left")
    # Fewer than SENT_PRODUCTS products can each have more than this share of the events.
    frequent = (F.col("product_popularity") > events / SENT_PRODUCTS) & (F.octet_length("product_id") <= SENT_KEY_BYTES)
    sent = F.broadcast(lookup.filter(frequent))
    found = ev.join(sent, "product_id", "left").filter("product_id is null or product_popularity is not null")
    moved = ev.filter("product_id is not null").join(sent.select("product_id"), "product_id", "left_anti")
    return found.unionByName(moved.join(lookup.filter(~frequent), "product_id", "left"))


def with_product_popularity(ev: DataFrame) -> DataFrame:
    """Each event with its product's popularity in the same log (null product: null)."""
    return with_products(ev, product_popularity(ev))


def with_product_conversion(ev: DataFrame, conv: DataFrame) -> DataFrame:
    """Each event with its product's rate from ``conv``; 0 when null or unseen."""
    return with_products(ev, product_lookup(ev, conv)).drop("product_popularity").withColumn(
        "product_conv_rate", F.coalesce(F.col("product_conv_rate"), F.lit(0.0))
    )


PRODUCT_POPULARITY_SQL = f"""
SELECT product_id, count(*) AS product_popularity
FROM ({sql.TRAIN}) WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_CONVERSION_SQL = f"""
SELECT product_id, product_views, product_buys,
       product_buys / (product_views + 1e-6) AS product_conv_rate
FROM (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'VIEW') AS product_views,
             count(*) FILTER (WHERE event_type = 'BUY') AS product_buys
      FROM ({sql.TRAIN}) WHERE product_id IS NOT NULL GROUP BY product_id)
"""

EVENTS_WITH_PRODUCT_POPULARITY_SQL = f"""
WITH ev AS ({sql.TRAIN}),
pop AS (SELECT product_id, count(*) AS product_popularity FROM ev
        WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT ev.event_seq, ev.user_session, ev.product_id, pop.product_popularity
FROM ev LEFT JOIN pop ON ev.product_id = pop.product_id
"""

EVENTS_WITH_PRODUCT_CONVERSION_SQL = f"""
WITH tr AS ({sql.TRAIN}), te AS ({sql.TEST}),
conv AS (SELECT product_id,
                count(*) FILTER (WHERE event_type = 'BUY')
                / (count(*) FILTER (WHERE event_type = 'VIEW') + 1e-6) AS rate
         FROM tr WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT te.event_seq, te.user_session, te.product_id, coalesce(conv.rate, 0.0) AS product_conv_rate
FROM te LEFT JOIN conv ON te.product_id = conv.product_id
"""
