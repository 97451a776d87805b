"""Properties of the feature matrix on random small logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same
from sessionlens.operators import sessions
from sessionlens.plans import features
from sessionlens.sources import load_events
from sessionlens.schema import TRAIN_EVENTS_SCHEMA

TYPES = ["VIEW", "ADD_CART", "BUY", "REMOVE_CART", "WISHLIST", None]

# Made-up events: a few users, sessions, products and categories with nulls
# and repeats, so keys collide often.
event = st.tuples(
    st.sampled_from(TYPES),
    st.sampled_from(["P1", "P2", "P1 ", "P3", None]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["U1", "U2", "U3", None]),
    st.sampled_from(["S1", "S2", "S3", "S4", None]),
    st.integers(0, 3 * 24 * 60),
    st.sampled_from([5.0, 20.0, 130.5, None]),
    st.booleans(),
)


def build(spark, rows):
    base = dt.datetime(2025, 6, 1)
    data = []
    for seq, (typ, prod, cat, user, sess, minute, value, zulu) in enumerate(rows):
        t = base + dt.timedelta(minutes=minute)
        text = t.strftime("%Y-%m-%dT%H:%M:%SZ") if zulu else t.strftime("%Y-%m-%d %H:%M:%S+00:00")
        data.append((seq, text, typ, prod, cat, user, sess, value))
    return load_events(spark.createDataFrame(data, TRAIN_EVENTS_SCHEMA))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_feature_matrix_properties(spark, rows):
    ev = build(spark, rows)
    feats = features.session_features(ev)
    pdf = feats.toPandas()
    keyed = [r for r in rows if r[4] is not None]
    assert sorted(pdf["user_session"]) == sorted({r[4] for r in keyed})
    typed = sum(1 for r in keyed if r[0] in ("VIEW", "ADD_CART", "BUY", "REMOVE_CART"))
    assert int(pdf[["ADD_CART", "BUY", "REMOVE_CART", "VIEW"]].to_numpy().sum()) == typed
    assert_same(features.session_features(ev.repartition(3, "product_id")).toPandas(), pdf)

    # The fused aggregation equals the separate operators joined on the session key.
    parts = (
        sessions.session_summary(ev).drop("session_start", "session_end")
        .join(features.sessions_with_user_features(ev).drop("user_id"), "user_session", "left")
        .join(sessions.session_product_popularity(ev), "user_session", "left")
        .join(sessions.session_event_counts(ev), "user_session", "left")
        .join(sessions.session_funnel_rates(ev).select("user_session", "view_to_add_cart_rate",
                                                       "add_cart_to_buy_rate"), "user_session", "left")
        .join(sessions.session_product_conversion(ev), "user_session", "left")
        .fillna(0, subset=["ADD_CART", "BUY", "REMOVE_CART", "VIEW"])
        .fillna(0.0, subset=["view_to_add_cart_rate", "add_cart_to_buy_rate"])
        .select(*feats.columns)
    )
    assert_same(parts.toPandas(), pdf)
    assert feats.filter(F.col("session_avg_product_conv").isNull()).count() == 0
