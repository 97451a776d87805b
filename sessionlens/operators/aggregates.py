"""Aggregate expressions shared by the session, user and product roll-ups.

Building each statistic once here lets the fused feature aggregation and the
stand-alone operators compute exactly the same thing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.schema import ADD_CART, BUY, VIEW


def type_count(event_type: str) -> Column:
    """Rows whose event_type equals ``event_type`` exactly."""
    return F.count_if(F.col("event_type") == F.lit(event_type))


def views() -> Column:
    return type_count(VIEW)


def carts() -> Column:
    return type_count(ADD_CART)


def buys() -> Column:
    return type_count(BUY)


def typed_events() -> Column:
    """Rows with a non-null event_type, whatever the type."""
    return F.count("event_type")


def categories() -> Column:
    """Distinct non-null categories, of which few enough exist to hold a group's in memory.

    Next to other statistics, ``count_distinct`` would move every row's share of
    them once by group and category and once more by group; a set moves once.
    """
    return F.size(F.collect_set("category_id")).cast("long")


def first_user_by_delivery() -> Column:
    """user_id of the row with the least event_seq among rows with a user.

    ``min`` over a struct ordered by event_seq is deterministic and ignores
    the null structs of rows without a user.
    """
    return F.min(
        F.when(F.col("user_id").isNotNull(), F.struct("event_seq", "user_id"))
    )["user_id"]
