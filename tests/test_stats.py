"""Exact distributed quantiles and the delivery-order running maximum."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.operators import ordered, stats, timing


@pytest.mark.parametrize("seed", [0, 1])
def test_exact_quantiles_match_numpy_with_a_hot_value(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.lognormal(3, 1.5, 2000).round(2), np.full(1000, 20.0)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    with_nulls = df.unionByName(spark.createDataFrame([(None,)] * 5, "x double"))
    r = stats.exact_quantiles(with_nulls, "x", [0.25, 0.5, 0.75, 0.9], ["a", "b", "c", "d"]).collect()[0]
    assert r["n"] == len(values)
    for name, p in zip("abcd", [0.25, 0.5, 0.75, 0.9]):
        assert r[name] == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_late_events_across_blocks_match_brute_force(spark, many_blocks):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 6, 1)
    offsets = np.cumsum(rng.integers(0, 600, 600))
    late = rng.random(600) < 0.1
    offsets = np.where(late, offsets - rng.integers(3000, 200000, 600), offsets)
    rows = [(int(i * 3), f"S{i % 17}", base + dt.timedelta(seconds=int(o))) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(rows, "event_seq long, user_session string, event_time timestamp_ntz")
    got = {r["event_seq"]: r["lateness_seconds"] for r in timing.late_events(df).collect()}
    expected, prior = {}, None
    for seq, _, t in rows:
        if prior is not None and (prior - t).total_seconds() > 3600:
            expected[seq] = (prior - t).total_seconds()
        prior = t if prior is None or t > prior else prior
    assert got == expected
    assert timing.late_events(df.filter(F.lit(False))).count() == 0


def test_event_gaps_with_split_hot_session_match_brute_force(spark, many_blocks):
    rng = np.random.default_rng(3)
    t0 = dt.datetime(2025, 6, 1)
    rows, seq = [], 0
    # One session with most rows and many equal times, a few small ones, a lone row, a null session.
    for session, n in (("HOT", 3000), ("A", 7), ("B", 2), ("C", 1), (None, 4)):
        for _ in range(n):
            seq += 1
            rows.append((seq, session, t0 + dt.timedelta(seconds=int(rng.integers(0, 400)))))
    df = spark.createDataFrame(rows, "event_seq long, user_session string, event_time timestamp_ntz")
    got = {r["event_seq"]: r["gap_seconds"] for r in timing.event_gaps(df.repartition(5)).collect()}
    expected = {}
    for session in ("HOT", "A", "B", "C"):
        ordered = sorted((t, s) for s, u, t in rows if u == session)
        for i, (t, s) in enumerate(ordered):
            expected[s] = None if i == 0 else (t - ordered[i - 1][0]).total_seconds()
    assert got == expected
    stats_rows = {r["user_session"]: r for r in timing.session_timing(df).collect()}
    hot_gaps = [g for s, g in expected.items() if g is not None and rows[s - 1][1] == "HOT"]
    assert stats_rows["HOT"]["gap_mean"] == pytest.approx(np.mean(hot_gaps), rel=1e-12)
    assert stats_rows["HOT"]["gap_std"] == pytest.approx(np.std(hot_gaps, ddof=1), rel=1e-9)
    assert stats_rows["C"]["gap_mean"] == 0.0 and stats_rows["C"]["gap_std"] == 0.0


def test_larger_tables_get_more_blocks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 100)
    start = dt.datetime(2025, 6, 1)
    rows = [(i, f"S{i % 3}", start + dt.timedelta(seconds=i)) for i in range(3000)]
    blocks, in_blocks = [], ordered.in_blocks
    monkeypatch.setattr(timing, "in_blocks", lambda *args: blocks.append(in_blocks(*args)) or blocks[-1])
    gaps = timing.event_gaps(spark.createDataFrame(rows, "event_seq long, user_session string, event_time timestamp_ntz"))
    assert sorted(r["gap_seconds"] for r in gaps.filter("gap_seconds is not null").collect()) == [3.0] * 2997
    assert max(r["count"] for r in blocks[0].groupBy(ordered.BLOCK).count().collect()) < 300
