"""Purchases are traced back to their views, also where one user has most events of a product."""

import datetime as dt
import random

from sessionlens.operators.journeys import purchase_journeys


def test_a_busy_pair_is_scanned_once_and_in_blocks(spark, many_blocks):
    # Made-up events: one user views and buys one product again and again, others hardly ever.
    draw, start = random.Random(3), dt.datetime(2025, 6, 1)
    pairs = [("U1", "P1")] * 8 + [("U1", "P2"), ("U2", "P1")]
    events = [(*draw.choice(pairs), draw.randrange(400), draw.choice(["VIEW", "VIEW", "VIEW", "BUY"]), draw.choice(["S1", "S2", "S3", None])) for _ in range(900)]
    rows = [(u, p, start + dt.timedelta(minutes=m), t, s) for u, p, m, t, s in events]
    frame = spark.createDataFrame(rows, "user_id string, product_id string, event_time timestamp_ntz, event_type string, user_session string")
    found = purchase_journeys(frame)
    # A frame that reaches ahead to a key's end is scanned anew for every row.
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    expected = set()
    for pair in set(pairs):
        own = [r for r in rows if r[:2] == pair]
        before = dt.datetime.min
        for time in sorted({r[2] for r in own if r[3] == "BUY"}):
            views = [r for r in own if r[3] == "VIEW" and before < r[2] <= time]
            first = min((r[2] for r in views), default=None)
            expected.add((*pair, time, first, first and int((time - first).total_seconds()), len({r[4] for r in views} - {None})))
            before = time
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
