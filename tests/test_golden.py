"""Hand-worked expectations on a tiny invented click log (CSV in, features out)."""

import math

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import explore, overlap, products, sessions, timing, users
from sessionlens.plans import features
from sessionlens.sources import load_events, read_events_csv

# Made-up events for the test: four train sessions and two test sessions that
# cover a full funnel, midnight between Sunday and Monday, a lone buy, two
# users in one session with rows out of time order, an extra event type, a
# null product, a product unseen in train and a brand-new user.
TRAIN_CSV = """event_seq,event_time,event_type,product_id,category_id,user_id,user_session,session_value
0,2024-01-01 06:00:00+00:00,VIEW,P1,C1,U1,S1,100
1,2024-01-01 06:00:30+00:00,ADD_CART,P1,C1,U1,S1,100
2,2024-01-01 06:02:00+00:00,BUY,P1,C1,U1,S1,100
3,2024-01-07 23:59:00+00:00,VIEW,P1,C1,U1,S2,10
4,2024-01-08 00:01:00+00:00,VIEW,P2,C2,U1,S2,10
5,2024-01-03 12:00:00+00:00,BUY,P3,C3,U2,S3,54
6,2024-01-04 18:05:00+00:00,VIEW,P2,C2,U3,S4,40
7,2024-01-04 18:00:00+00:00,OTHER,P2,C2,U4,S4,40
8,2024-01-04 18:10:00+00:00,VIEW,,,U3,S4,40
"""
TEST_CSV = """event_seq,event_time,event_type,product_id,category_id,user_id,user_session
0,2024-01-09 06:00:00+00:00,VIEW,P1,C1,U1,T1
1,2024-01-09 06:01:00+00:00,ADD_CART,P9,C9,U1,T1
2,2024-01-09 06:02:00+00:00,BUY,P9,C9,U1,T1
3,2024-01-10 12:00:00+00:00,VIEW,P3,C3,U9,T2
"""
TYPES = ("ADD_CART", "BUY", "OTHER", "VIEW")

EXPECTED = {
    "unique_category": [1, 2, 1, 1, 2, 1],
    "weekday": [0, 3, 2, 3, 1, 2],
    "hour_sin": [1, -0.129410, 0, -1, 1, 0],
    "hour_cos": [0, 0.982963, -1, 0, 0, -1],
    "user_total_sessions": [2, 2, 1, 1, 1, 1],
    "user_total_events": [5, 5, 1, 2, 3, 1],
    "user_total_views": [3, 3, 0, 2, 1, 1],
    "user_total_add_carts": [1, 1, 0, 0, 1, 0],
    "user_total_buys": [1, 1, 1, 0, 1, 0],
    "user_unique_products_interacted": [2, 2, 1, 1, 2, 1],
    "user_buy_to_view_ratio": [0.333333, 0.333333, 1000000, 0, 0.999999, 0],
    "user_add_cart_to_view_ratio": [0.333333, 0.333333, 0, 0, 0.999999, 0],
    "purchase_rate": [0.2, 0.2, 0.999999, 0, 0.333333, 0],
    "avg_product_popularity": [4, 3.5, 1, 3, 1.666667, 1],
    "ADD_CART": [1, 0, 0, 0, 1, 0],
    "BUY": [1, 0, 1, 0, 1, 0],
    "OTHER": [0, 0, 0, 1, 0, 0],
    "VIEW": [1, 2, 0, 2, 1, 1],
    "view_to_add_cart_rate": [0.999999, 0, 0, 0, 0.999999, 0],
    "add_cart_to_buy_rate": [0.999999, 0, 1000000, 0, 0.999999, 0],
    "session_avg_product_conv": [0.5, 0.25, 1000000, 0, 0.166667, 1000000],
}
SESSIONS = ["S1", "S2", "S3", "S4", "T1", "T2"]


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    (root / "train.csv").write_text(TRAIN_CSV)
    (root / "test.csv").write_text(TEST_CSV)
    train = load_events(read_events_csv(spark, str(root / "train.csv"), labelled=True))
    test = load_events(read_events_csv(spark, str(root / "test.csv"), labelled=False))
    return train, test


def by_session(df, col):
    return {r["user_session"]: r[col] for r in df.select("user_session", col).collect()}


def test_feature_matrix_matches_hand_worked_values(logs):
    train, test = logs
    conv = products.product_conversion(train)
    feats = features.session_features(train, types=TYPES).unionByName(
        features.session_features(test, conv, types=TYPES))
    got = {r["user_session"]: r for r in feats.collect()}
    assert sorted(got) == SESSIONS
    for col, values in EXPECTED.items():
        for s, v in zip(SESSIONS, values):
            assert round(float(got[s][col]), 6) == pytest.approx(v, abs=1e-6), (col, s)


def test_owner_follows_delivery_order_not_time(logs):
    train, _ = logs
    assert by_session(sessions.session_owner(train), "user_id") == {
        "S1": "U1", "S2": "U1", "S3": "U2", "S4": "U3"}


def test_targets_popularity_and_repeats(logs):
    train, _ = logs
    assert by_session(sessions.session_targets(train), "session_value") == {
        "S1": 100, "S2": 10, "S3": 54, "S4": 40}
    pop = {r["product_id"]: r["product_popularity"] for r in products.product_popularity(train).collect()}
    assert pop == {"P1": 4, "P2": 3, "P3": 1}
    rep = {r["user_id"]: r["session_count"] for r in users.repeat_users(train).collect()}
    assert rep == {"U1": 5, "U3": 2}


def test_above_average_uses_unweighted_threshold(logs):
    train, _ = logs
    cats = explore.above_average_groups(train, ["category_id"]).collect()
    assert {r["category_id"] for r in cats} == {"C1", "C3"}
    assert cats[0]["threshold"] == pytest.approx(53.833333, abs=1e-6)
    pairs = explore.above_average_groups(train, ["event_type", "category_id"]).collect()
    assert {(r["event_type"], r["category_id"]) for r in pairs} == {("ADD_CART", "C1"), ("BUY", "C1")}
    assert pairs[0]["threshold"] == pytest.approx(62.333333, abs=1e-6)


def test_split_overlap_on_users(logs):
    train, test = logs
    row = overlap.split_overlap(train, test, ["user_id"]).collect()[0]
    assert (row["shared_keys"], row["train_rows"], row["test_rows"]) == (1, 5, 3)


def test_gap_stats_and_duration(logs):
    train, _ = logs
    stats = {r["user_session"]: (r["gap_mean"], r["gap_std"]) for r in timing.session_gap_stats(train).collect()}
    assert stats["S1"][0] == pytest.approx(60) and stats["S1"][1] == pytest.approx(42.426407, abs=1e-6)
    assert stats["S2"] == (120, 0) and stats["S3"] == (0, 0) and stats["S4"] == (300, 0)
    assert by_session(timing.session_duration(train), "duration_seconds") == {
        "S1": 120, "S2": 120, "S3": 0, "S4": 600}


def test_box_summary_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "session_value double")
    r = explore.box_summary(df).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.75, 4.5, 6.25)
    assert (r["lower_fence"], r["upper_fence"]) == (-2.5, 11.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"], r["n"]) == (1, 7, 1, 8)


def test_empty_log_gives_empty_features(spark, logs):
    train, _ = logs
    empty = train.filter(F.lit(False))
    assert features.session_features(empty).count() == 0
    r = explore.box_summary(empty).collect()[0]
    assert r["n"] == 0 and r["q1"] is None and math.isclose(0, r["outliers"] or 0)
