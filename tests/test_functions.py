"""Column helpers: time validation, calendar parts, ratios and the log label."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sessionlens.functions import log_target, parse_event_time, restore_target, smoothed_ratio
from sessionlens.sources import load_events, quarantine_events


def test_only_the_two_utc_layouts_parse(spark):
    cases = {
        "2025-06-03 14:22:05+00:00": dt.datetime(2025, 6, 3, 14, 22, 5),
        "2025-06-03T14:22:05Z": dt.datetime(2025, 6, 3, 14, 22, 5),
        "2024-02-29 23:59:59+00:00": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2025-06-31 10:15:00+00:00": None,
        "2025-13-02 08:00:00+00:00": None,
        "2025-02-29 00:00:00+00:00": None,
        "2025-06-03 24:00:00+00:00": None,
        " 2025-06-03 14:22:05+00:00": None,
        "2025-06-03 14:22:05+03:00": None,
        "06/14/2025 18:02": None,
        "unknown": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", parse_event_time(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_calendar_parts_weekday_is_monday_based(spark):
    raw = spark.createDataFrame(
        [(1, "2024-01-01 06:00:00+00:00"), (2, "2024-01-07T23:59:00Z"), (3, None), (4, "bad")],
        "event_seq long, event_time string")
    rows = {r["event_seq"]: r for r in load_events(raw).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["weekday"] == 0 and rows[2]["weekday"] == 6
    assert rows[1]["hour"] == 6 and math.isclose(rows[1]["hour_sin"], 1.0)
    q = {r["event_seq"]: r["reason"] for r in quarantine_events(raw, "train").collect()}
    assert q == {3: "missing", 4: "malformed"}


def test_ratio_and_label_scale(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (0, 0, -1.0), (2, 4, None)], "a long, b long, y double")
    r = df.select(smoothed_ratio(F.col("a"), F.col("b")).alias("r"), log_target(F.col("y")).alias("l"),
                  restore_target(log_target(F.col("y"))).alias("back")).collect()
    assert r[0]["r"] == 1e6 and r[1]["r"] == 0.0 and math.isclose(r[2]["r"], 0.5, rel_tol=1e-5)
    assert math.isclose(r[0]["back"], 5.0) and r[1]["l"] is None and r[2]["l"] is None
