"""Declared schemas, column names and constants shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Smoothing term added to every ratio denominator, so that a zero count
# divides to a large finite number instead of failing.
EPS = 1e-6

# Funnel event types, as written in the logs.
VIEW = "VIEW"
ADD_CART = "ADD_CART"
BUY = "BUY"

# Event types that get a per-session count column: the types that occur in
# the labelled log, sorted by name.  Types outside this list (a type first
# seen when scoring, for instance) still count in the user totals.
FEATURE_EVENT_TYPES = ("ADD_CART", "BUY", "REMOVE_CART", "VIEW")

# Raw click log as delivered.  event_time stays text until it is validated.
RAW_EVENT_FIELDS = [
    StructField("event_seq", LongType(), False),
    StructField("event_time", StringType(), True),
    StructField("event_type", StringType(), True),
    StructField("product_id", StringType(), True),
    StructField("category_id", StringType(), True),
    StructField("user_id", StringType(), True),
    StructField("user_session", StringType(), True),
]
LABEL_FIELD = StructField("session_value", DoubleType(), True)

TRAIN_EVENTS_SCHEMA = StructType(RAW_EVENT_FIELDS + [LABEL_FIELD])
TEST_EVENTS_SCHEMA = StructType(RAW_EVENT_FIELDS)

RAW_COLUMNS = [f.name for f in TRAIN_EVENTS_SCHEMA.fields]
CALENDAR_PARTS = ["year", "month", "day", "hour", "weekday"]

# Feature columns of the session matrix, in order, for a given type list.
USER_FEATURES = [
    "user_total_sessions",
    "user_total_events",
    "user_total_views",
    "user_total_add_carts",
    "user_total_buys",
    "user_unique_products_interacted",
    "user_buy_to_view_ratio",
    "user_add_cart_to_view_ratio",
    "purchase_rate",
]


def feature_columns(types=FEATURE_EVENT_TYPES) -> list[str]:
    """Names of the session features, in matrix order, for an event type list."""
    return (
        ["unique_category", "weekday", "hour_sin", "hour_cos"]
        + USER_FEATURES
        + ["avg_product_popularity"]
        + list(types)
        + ["view_to_add_cart_rate", "add_cart_to_buy_rate", "session_avg_product_conv"]
    )
