"""Large logs: session features move each event's statistics only once."""

from sessionlens.operators.users import user_profiles
from sessionlens.plans import features
from sessionlens.plans.features import own_statistics

EVENTS = """event_seq long, event_type string, category_id string, user_id string, user_session string,
            weekday int, hour_sin double, hour_cos double"""


def test_session_statistics_move_once_and_count_categories(spark, capsys):
    rows = [(i, "VIEW", category, "u", session, 1, 0.0, 1.0) for i, (session, category) in enumerate(
        [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("b", None), ("c", "")])]
    sessions = spark.createDataFrame(rows, EVENTS).groupBy("user_session").agg(*own_statistics(["VIEW"], None))
    assert {r["user_session"]: r["unique_category"] for r in sessions.collect()} == {"a": 2, "b": 0, "c": 1}
    assert dict(sessions.dtypes)["unique_category"] == "bigint"
    capsys.readouterr()
    spark.createDataFrame(rows, EVENTS).groupBy("user_session").agg(*own_statistics(["VIEW"], None)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def events(spark):
    """Invented events of two users; some lack a session, a product or a type."""
    rows = [(0, "VIEW", "c", "u", "a", 1, 0.0, 1.0, "p"), (1, "BUY", "c", "u", "a", 1, 0.0, 1.0, "q"), (2, None, "c", "u", "b", 1, 0.0, 1.0, "p"),
            (3, "VIEW", "d", "u", None, 1, 0.0, 1.0, None), (4, "ADD_CART", "d", "v", None, 1, 0.0, 1.0, None)]
    return spark.createDataFrame(rows, EVENTS + ", product_id string")


def test_large_logs_are_dealt_by_session_before_they_are_rolled_up(spark, monkeypatch, capsys):
    lookup = spark.createDataFrame([("p", 2, 0.0), ("q", 1, 1.0)], "product_id string, product_popularity long, product_conv_rate double")
    small = features.session_rollup(events(spark), lookup=lookup).orderBy("user_session").collect()
    monkeypatch.setattr(features, "EVENTS_PER_TASK", 2)
    large = features.session_rollup(events(spark), lookup=lookup)
    assert large.orderBy("user_session").collect() == small and len(small) == 2
    capsys.readouterr()
    large.explain()
    # The last operator printed is the first to run.
    before = capsys.readouterr().out.split("Exchange hashpartitioning(user_session")[-1]
    assert "hashpartitioning" not in before and "Aggregate" not in before


def test_users_sessions_and_products_are_not_rolled_up_side_by_side(spark, capsys):
    found = {r["user_id"]: r for r in user_profiles(events(spark)).collect()}
    counts = ["user_total_sessions", "user_total_events", "user_total_views", "user_total_add_carts", "user_total_buys", "user_unique_products_interacted"]
    assert [found["u"][c] for c in counts] == [2, 3, 2, 0, 1, 2] and [found["v"][c] for c in counts] == [0, 1, 0, 1, 0, 0]
    capsys.readouterr()
    user_profiles(events(spark)).explain()
    assert "Expand" not in capsys.readouterr().out
